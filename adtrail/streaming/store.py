"""Streaming storing query: apply each micro-batch of impressions to the keyed store.

Every batch appends its accepted impressions to ``impressions/batch_id=N``;
every ``compact_every`` batches the store is compacted into
``store/version=N`` (the initial store upserted with everything logged so
far).  The current store is the last compacted version upserted with the
log written since, so it equals applying every impression in arrival order.
Replaying a batch id rewrites only that batch's folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adtrail import schemas
from adtrail.functions.validation import impression_accepted
from adtrail.operators.key_filter import may_match
from adtrail.operators.stores import upsert_impressions
from adtrail.schemas import IMPRESSION_COLUMNS
from adtrail.settings import MICRO_BATCH_MS
from adtrail.sources.stores import BatchParts, VersionedTable
from adtrail.streaming.sinks import query_name

LOGGED = schemas.IMPRESSION_EVENT


class StreamingStore:
    def __init__(self, spark: SparkSession, state_root: str, initial_store: DataFrame, compact_every: int = 20):
        self.spark = spark
        self.root = state_root.rstrip("/")
        self.initial = initial_store.select(*IMPRESSION_COLUMNS)
        self.compact_every = compact_every
        self.log = BatchParts(spark, f"{self.root}/impressions", LOGGED)
        self.versions = VersionedTable(spark, f"{self.root}/store", schemas.IMPRESSION_STORE)

    def _store_upto(self, batch_id: int, base_before: int | None = None, asked: DataFrame | None = None) -> DataFrame:
        """The store after applying batches ``<= batch_id``, built on a version before ``base_before`` if given.

        With ``asked``, at least the rows of its request ids.
        """
        below = batch_id + 1 if base_before is None else base_before
        versions = [v for v in self.versions.versions() if v < below]
        base = self.versions.read(versions[-1]) if versions else self.initial
        since = versions[-1] if versions else -1
        parts = [b for b in self.log.batches() if since < b <= batch_id]
        if asked is not None:
            base = may_match(base, asked)
        if not parts:
            return base
        logged = self.spark.read.schema(LOGGED).parquet(*[self.log.path(b) for b in parts])
        if asked is not None:
            logged = may_match(logged, asked)
        return upsert_impressions(base, logged).select(*IMPRESSION_COLUMNS)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.log.write(impression_accepted(batch).select(*LOGGED.fieldNames()), batch_id)  # an upsert takes copies as one
        if self.compact_every and batch_id % self.compact_every == self.compact_every - 1:
            # A replayed batch must not build its version on the one it replaces.
            self.versions.write(self._store_upto(batch_id, base_before=batch_id), batch_id)

    def start(
        self, impressions: DataFrame, checkpoint: str, trigger_ms: int = MICRO_BATCH_MS, available_now: bool = False
    ) -> StreamingQuery:
        writer = (
            impressions.writeStream.queryName(query_name("store_impressions"))
            .option("checkpointLocation", checkpoint)
            .foreachBatch(self.process_batch)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_ms} milliseconds")
        return writer.start()

    def current(self, asked: DataFrame | None = None) -> DataFrame:
        """The store as it stands; with ``asked``, the rows of its request ids and perhaps some others."""
        ids = self.log.batches()
        return self._store_upto(ids[-1] if ids else -1, asked=asked)
