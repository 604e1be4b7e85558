"""Streaming jobs over small made-up feeds that arrive out of order or are replayed."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.streaming.store import StreamingStore


def test_replaying_a_compaction_batch_changes_nothing(spark, tmp_path):
    store = StreamingStore(spark, str(tmp_path), spark.createDataFrame([], schemas.IMPRESSION_STORE), compact_every=2)
    batches = [
        spark.createDataFrame([(i, "k", f"ad{i}", None, 1.0, "app", None, i, i)], schemas.IMPRESSION_EVENT) for i in range(4)
    ]
    for i, batch in enumerate(batches):
        store.process_batch(batch, i)
    before, versions = store.current().collect(), store.versions.versions()
    store.process_batch(batches[3], 3)
    assert store.current().collect() == before and store.versions.versions() == versions == [1, 3]
    assert store.current().where(F.col("ad_id") == "ad3").count() == 1
