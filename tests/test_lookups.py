"""Runs that continue from earlier ones read the history for a few keys: they neither shuffle nor write all of it."""

from __future__ import annotations

import pytest
from adtrail.schemas import CLICK_EVENT, IMPRESSION_EVENT, IMPRESSION_STORE, REQUEST_LOG
from adtrail.streaming.feeds import RequestReceiver
from adtrail.streaming.store import StreamingStore


def test_store_is_read_for_the_ids_asked(spark, tmp_path):
    store = StreamingStore(spark, str(tmp_path), spark.createDataFrame([("a", "old", "", 1.0, "", "", 5)], IMPRESSION_STORE))
    rows = [(i, k, f"ad{i}", "", 1.0, "", "", i, i) for i, k in enumerate("abc")]
    store.process_batch(spark.createDataFrame(rows, IMPRESSION_EVENT), 0)
    asked = spark.createDataFrame([("a",), ("x",)], "request_id string")
    assert [(r.request_id, r.ad_id) for r in store.current(asked).collect()] == [("a", "ad0")]


def test_one_large_file_of_requests_is_decoded_by_many_tasks(spark, tmp_path):
    body = '{"requestId": "r", "clickTime": "5"}'  # made up for the test
    batch = spark.createDataFrame([(i, 10, "click", body) for i in range(400)], "seq long, arrival_time long, kind string, body string")
    receiver = RequestReceiver(spark, str(tmp_path))
    receiver.process_batch(batch.select(*REQUEST_LOG.fieldNames()).coalesce(1), 0)
    assert receiver.result().count() == 400
    assert len(list((tmp_path / "decoded" / "batch_id=0").glob("part-*"))) == spark.sparkContext.defaultParallelism
