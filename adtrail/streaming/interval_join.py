"""Stream-stream interval join of clicks to impression versions, with bounded state.

Each accepted click pairs with every accepted impression version of its
request whose impression time lies in ``[click_time - retention, click_time +
ttl]``; a click that pairs with none gives one row with null impression columns.

Events may come very late, yet state must not grow with the latest of them.  So the
work has three steps:

* **Sort.** Every micro-batch is split at ``delay_ms`` behind the newest event time so
  far.  Newer events are punctual, the others go to a side table.
* **Join.** A streaming join pairs the punctual events.  Its watermarks trail by the same
  delay, so it drops none of them and keeps only the rows that can still pair.
* **Close.** At the end of input, closing rows move the watermarks past everything, which
  releases the clicks without a pair; a batch join adds the pairs of the side table.

The result is the same for events in any order and batches cut anywhere.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adtrail.functions.validation import click_accepted, impression_accepted, one_per_seq
from adtrail.settings import CLICK_TTL_MS, MICRO_BATCH_MS
from adtrail.sources.stores import BatchParts, make_folder
from adtrail.streaming.sinks import query_name
from adtrail.streaming.sources import EVENT_FEED, clicks_of, file_stream, impressions_of

# Request id of the closing rows; real request ids are never empty-prefixed this way.
END_OF_INPUT = "\u0000end-of-input"

#: How far an event may be behind the newest one and still take part in the streaming join.
DELAY_MS = 3_600_000
#: How long before its click an impression may be dated.
RETENTION_MS = 3_600_000

IMPRESSION_VALUES = ["ad_id", "ad_title", "advertiser_cost", "app_id", "app_title", "impression_time"]
PAIR = T.StructType(
    [
        T.StructField("click_seq", T.LongType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("click_time", T.LongType()),
        T.StructField("impression_seq", T.LongType()),
        *[EVENT_FEED[c] for c in IMPRESSION_VALUES],
    ]
)
PROGRESS = T.StructType([T.StructField("newest", T.LongType())])


def interval_join(
    clicks: DataFrame,
    impressions: DataFrame,
    retention_ms: int = RETENTION_MS,
    ttl_ms: int = CLICK_TTL_MS,
    delay_ms: int = DELAY_MS,
) -> DataFrame:
    """Left outer interval join of accepted clicks to accepted impressions (streams or tables).

    Of a stream, Spark drops the rows that are ``delay_ms`` or more behind the newest one.
    """
    c = (
        click_accepted(clicks)
        .select(
            F.col("seq").alias("click_seq"),
            F.col("request_id").alias("c_request_id"),
            "click_time",
            F.timestamp_millis("click_time").alias("c_ts"),
        )
        .withWatermark("c_ts", f"{delay_ms} milliseconds")
    )
    i = (
        impression_accepted(impressions)
        .select(
            F.col("seq").alias("impression_seq"),
            F.col("request_id").alias("i_request_id"),
            *IMPRESSION_VALUES,
            F.timestamp_millis("impression_time").alias("i_ts"),
        )
        .withWatermark("i_ts", f"{delay_ms} milliseconds")
    )
    if clicks.isStreaming:
        c = c.dropDuplicatesWithinWatermark(["click_seq"])
        i = i.dropDuplicatesWithinWatermark(["impression_seq"])
    else:
        c = c.dropDuplicates(["click_seq"])
        i = i.dropDuplicates(["impression_seq"])
    cond = (
        (F.col("c_request_id") == F.col("i_request_id"))
        & (F.col("i_ts") >= F.col("c_ts") - F.expr(f"INTERVAL {retention_ms / 1000} SECONDS"))
        & (F.col("i_ts") <= F.col("c_ts") + F.expr(f"INTERVAL {ttl_ms / 1000} SECONDS"))
    )
    joined = c.join(i, cond, "leftOuter")
    return joined.where(F.col("c_request_id") != END_OF_INPUT).select(
        "click_seq", F.col("c_request_id").alias("request_id"), "click_time", "impression_seq", *IMPRESSION_VALUES
    )


def pairs_within(clicks: DataFrame, impressions: DataFrame, retention_ms: int, ttl_ms: int) -> DataFrame:
    """Pairs of a batch join, once each even if events are repeated.

    Time is cut into slices as long as the interval.  A click looks into the two it
    touches, so a request id with very many events is spread over its slices.
    """
    width = retention_ms + ttl_ms + 1
    first = F.floor((F.col("click_time") - retention_ms) / width)
    c = clicks.select(
        F.col("seq").alias("click_seq"), "request_id", "click_time", F.explode(F.array(first, first + 1)).alias("slice")
    )
    i = impressions.select(
        F.col("seq").alias("impression_seq"),
        "request_id",
        *IMPRESSION_VALUES,
        F.floor(F.col("impression_time") / width).alias("slice"),
    )
    near = F.col("impression_time").between(F.col("click_time") - retention_ms, F.col("click_time") + ttl_ms)
    found = c.join(i, ["request_id", "slice"]).where(near)
    return found.select(*PAIR.fieldNames()).dropDuplicates(["click_seq", "impression_seq"])


class IntervalJoin:
    """The tables and streams of one interval join under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        retention_ms: int = RETENTION_MS,
        ttl_ms: int = CLICK_TTL_MS,
        delay_ms: int = DELAY_MS,
    ):
        self.spark, self.root = spark, root.rstrip("/")
        self.retention_ms, self.ttl_ms, self.delay_ms = retention_ms, ttl_ms, delay_ms
        self.punctual = BatchParts(spark, f"{self.root}/punctual", EVENT_FEED)
        self.late = BatchParts(spark, f"{self.root}/late", EVENT_FEED)
        self.progress = BatchParts(spark, f"{self.root}/progress", PROGRESS)

    def _newest(self, batches: list[int]) -> int | None:
        return self.progress.read(only=batches[-1]).collect()[0].newest if batches else None

    def sort(self, batch: DataFrame, batch_id: int) -> None:
        """Split a micro-batch of the event feed; doing so again changes nothing."""
        committed = self.progress.batches()
        if batch_id in committed:
            return
        clicks = click_accepted(batch.where("kind = 'click'"))
        events = clicks.unionByName(impression_accepted(batch.where("kind = 'impression'")))
        events = events.select(*EVENT_FEED.fieldNames()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            time = F.when(F.col("kind") == "click", F.col("click_time")).otherwise(F.col("impression_time"))
            times = [events.agg(F.max(time)).collect()[0][0], self._newest([b for b in committed if b < batch_id])]
            newest = max((t for t in times if t is not None), default=None)
            # Spark's watermark starts at 0 and drops what is not after it.
            is_late = time <= max((newest or 0) - self.delay_ms, 0)
            self.late.write(events.where(is_late), batch_id)
            self.punctual.write(events.where(~is_late), batch_id)
            self.progress.write(self.spark.createDataFrame([(newest,)], PROGRESS).coalesce(1), batch_id)
        finally:
            events.unpersist()

    def start_sorting(
        self, feed: DataFrame, checkpoint: str, trigger_ms: int = MICRO_BATCH_MS, available_now: bool = False
    ) -> StreamingQuery:
        """Sort a feed of mixed events into punctual and late ones."""
        writer = (
            feed.writeStream.queryName(query_name("interval_sort"))
            .option("checkpointLocation", checkpoint)
            .foreachBatch(self.sort)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_ms} milliseconds")
        return writer.start()

    def start_joining(
        self,
        checkpoint: str,
        trigger_ms: int = MICRO_BATCH_MS,
        available_now: bool = False,
        files_per_trigger: int | None = None,
    ) -> StreamingQuery:
        """Pair the punctual events, in the order in which they were sorted."""
        make_folder(self.spark, self.punctual.root)
        clicks, impressions = (
            of(file_stream(self.spark, self.punctual.root, EVENT_FEED, files_per_trigger)) for of in (clicks_of, impressions_of)
        )
        writer = (
            interval_join(clicks, impressions, self.retention_ms, self.ttl_ms, self.delay_ms)
            .writeStream.queryName(query_name("interval_join"))
            .format("parquet")
            .option("path", f"{self.root}/pairs")
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_ms} milliseconds")
        return writer.start()

    def close(self) -> None:
        """End the input: add a click and an impression that lie past all intervals."""
        batches = self.progress.batches()
        time = (self._newest(batches) or 0) + 2 * (self.delay_ms + self.retention_ms + self.ttl_ms)
        empty = dict.fromkeys(EVENT_FEED.fieldNames()) | {"seq": -1, "request_id": END_OF_INPUT, "arrival_time": time}
        rows = [empty | {"kind": kind, f"{kind}_time": time} for kind in ("click", "impression")]
        closing = self.spark.createDataFrame([tuple(r.values()) for r in rows], EVENT_FEED)
        self.punctual.write(closing.coalesce(1), batches[-1] + 1 if batches else 0)

    def result(self) -> DataFrame:
        """All pairs, and the clicks without one, once the closed input has been joined."""
        streamed = self.spark.read.schema(PAIR).parquet(f"{self.root}/pairs")
        punctual = self.punctual.read()
        # A late copy of a punctual event adds nothing.
        late = self.late.read().join(punctual.select("kind", "seq"), ["kind", "seq"], "left_anti")
        late_clicks, late_impressions = one_per_seq(clicks_of(late)), impressions_of(late)
        added = pairs_within(clicks_of(punctual), late_impressions, self.retention_ms, self.ttl_ms).unionByName(
            pairs_within(late_clicks, impressions_of(punctual).unionByName(late_impressions), self.retention_ms, self.ttl_ms)
        )
        alone = streamed.where("impression_seq is null").unionByName(
            late_clicks.select(F.col("seq").alias("click_seq"), "request_id", "click_time"), allowMissingColumns=True
        )
        return (
            streamed.where("impression_seq is not null")
            .unionByName(added)
            .unionByName(alone.join(added.select("click_seq"), "click_seq", "left_anti"))
        )
