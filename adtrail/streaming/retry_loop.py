"""The two-query transporter with a retry topic, as a live deployment runs it.

Two independent streaming queries share only the impression store:

* the storing query upserts every micro-batch of impressions into the store;
* the click query looks each micro-batch of clicks up in the store as it
  stands at that moment.  Found and dated at or after the impression: an ad
  (the index keeps the last one written per request).  Found but dated
  before it: dropped as invalid.  Not found: re-published unchanged to the
  click feed for another try while ``click_time + ttl`` is after the clock,
  else dropped as expired.

Nothing orders the two queries, so a click can miss an impression that is
already on its way to the store, and whether a retried click expires depends
on the clock when it is looked up.  The outcome of a run therefore depends on
timing; ``adtrail.streaming.ledger`` is the repeatable form.

Retries are written as new files into the click feed folder itself (staged,
then moved in whole, so the file source never sees a partial file); the click
query's source picks them up on a later trigger, the way the retry topic
feeds the same subscription.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adtrail import schemas
from adtrail.functions.validation import click_accepted
from adtrail.operators.latest import latest_per_key
from adtrail.schemas import AD_COLUMNS
from adtrail.settings import CLICK_TTL_MS, MICRO_BATCH_MS
from adtrail.sources.stores import BatchParts
from adtrail.streaming.store import StreamingStore
from adtrail.streaming.sinks import query_name

AD_PART = T.StructType(
    schemas.AD_INDEX.fields
    + [
        T.StructField("arrival_time", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
AUDIT_PART = T.StructType(schemas.CLICK_EVENT.fields + [T.StructField("status", T.StringType())])


def wall_clock_ms() -> int:
    return int(time.time() * 1000)


class RetryLoopTransporter:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        click_feed: str,
        initial_store: DataFrame,
        ttl_ms: int = CLICK_TTL_MS,
        clock: Callable[[], int] = wall_clock_ms,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.click_feed = click_feed.rstrip("/")
        self.ttl_ms = ttl_ms
        self.clock = clock
        self.store = StreamingStore(spark, f"{self.root}/store", initial_store)
        self.ads = BatchParts(spark, f"{self.root}/ads", AD_PART)
        self.audit = BatchParts(spark, f"{self.root}/audit", AUDIT_PART)

    def _lookup(self, clicks: DataFrame, batch_id: int) -> None:
        clicks = click_accepted(clicks).persist()
        looked_up = clicks.join(self.store.current(clicks).withColumn("stored", F.lit(True)), "request_id", "left").persist()
        try:
            matched = looked_up.where("stored")
            valid = matched.where(F.col("click_time") >= F.col("impression_time"))
            self.ads.write(
                valid.select(*AD_COLUMNS, "arrival_time", "seq", F.lit(batch_id).cast("long").alias("batch_id")),
                batch_id,
            )
            unmatched = looked_up.where("stored IS NULL")
            deadline_passed = F.col("click_time") <= F.lit(self.clock() - self.ttl_ms)
            retry = unmatched.where(~deadline_passed)
            click_columns = schemas.CLICK_EVENT.fieldNames()
            audit = (
                matched.where(F.col("click_time") < F.col("impression_time"))
                .select(*click_columns, F.lit("invalid").alias("status"))
                .unionByName(unmatched.where(deadline_passed).select(*click_columns, F.lit("expired").alias("status")))
                .unionByName(retry.select(*click_columns, F.lit("retried").alias("status")))
            )
            self.audit.write(audit, batch_id)
            self._republish(retry.select(*click_columns), batch_id)
        finally:
            looked_up.unpersist()
            clicks.unpersist()

    def _republish(self, retry: DataFrame, batch_id: int) -> None:
        if retry.isEmpty():
            return
        staging = f"{self.root}/retry-staging/batch_id={batch_id}"
        retry.write.mode("overwrite").parquet(staging)
        jvm = self.spark.sparkContext._jvm
        src = jvm.org.apache.hadoop.fs.Path(staging)
        fs = src.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        for status in fs.listStatus(src):
            name = status.getPath().getName()
            if name.startswith("part-"):
                fs.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(f"{self.click_feed}/retry-{batch_id}-{name}"))

    def start(
        self, impressions: DataFrame, clicks: DataFrame, checkpoint: str, trigger_ms: int = MICRO_BATCH_MS
    ) -> tuple[StreamingQuery, StreamingQuery]:
        """Start both queries; they run independently, as two consumers would."""
        store_query = self.store.start(impressions, f"{checkpoint}/impression", trigger_ms=trigger_ms)
        click_query = (
            clicks.writeStream.queryName(query_name("click_lookup"))
            .option("checkpointLocation", f"{checkpoint}/click")
            .trigger(processingTime=f"{trigger_ms} milliseconds")
            .foreachBatch(self._lookup)
            .start()
        )
        return store_query, click_query

    def ad_index(self) -> DataFrame:
        """The index as the search store keeps it: the last ad written per request."""
        return latest_per_key(self.ads.read(), "request_id", ["batch_id", "arrival_time", "seq"], AD_COLUMNS)

    def outcome_counts(self) -> DataFrame:
        """Lookups per result: invalid, expired or retried (one row per lookup, retries repeat)."""
        return self.audit.read().groupBy("status").agg(F.count(F.lit(1)).alias("lookups"))
