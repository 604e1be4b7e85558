"""Streaming decode, de-duplication and receiver jobs.

Each function takes a streaming DataFrame and either returns the streaming
transform or starts a query whose ``foreachBatch`` sink writes one folder
per batch id.  The batch transforms are the same ones the backfill jobs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtrail.functions.json_codec import decode_bodies
from adtrail.plans.ingest_jobs import INGEST_COLUMNS, topic_values
from adtrail.plans.topic_jobs import DECODED_COLUMNS, decode_records
from adtrail.settings import MICRO_BATCH_MS
from adtrail.sources.stores import BatchParts
from adtrail.sources.topics import dedup_records
from adtrail.streaming.sinks import query_name


def _trigger(writer, trigger_ms: int, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_ms} milliseconds")


# ---------------------------------------------------------------- click de-duplication


def dedup_deliveries(clicks: DataFrame, key: str = "seq", delay: str = "1 hour") -> DataFrame:
    """Drop redelivered rows: one row per ``key`` while copies arrive within ``delay``.

    The de-duplication state of a key expires once the watermark on arrival
    time passes it, so state stays bounded by the delay.
    """
    return (
        clicks.withColumn("_arrival_ts", F.timestamp_millis("arrival_time"))
        .withWatermark("_arrival_ts", delay)
        .dropDuplicatesWithinWatermark([key])
        .drop("_arrival_ts")
    )


def start_dedup(clicks: DataFrame, out: str, checkpoint: str, trigger_ms: int = MICRO_BATCH_MS, available_now: bool = False) -> StreamingQuery:
    """De-duplicate a click stream into a Parquet folder (append mode, exactly once)."""
    writer = (
        dedup_deliveries(clicks)
        .writeStream.queryName(query_name("dedup_clicks"))
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, trigger_ms, available_now).start()


# ---------------------------------------------------------------- topic decoding


class TopicDecoder:
    """Decode topic records as they arrive; bad records go to a quarantine sink, never stop the query."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.decoded = BatchParts(spark, f"{self.root}/decoded", None)
        self.quarantine = BatchParts(spark, f"{self.root}/quarantine", None)
        self.spark = spark

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        decoded = decode_records(batch)
        path = self.decoded.path(batch_id)
        decoded.write.mode("overwrite").parquet(path)
        stored = self.spark.read.parquet(path)
        stored.where(F.col("status") != "accepted").select(
            "topic", "partition", "offset", "arrival_time", "value", "status"
        ).write.mode("overwrite").parquet(self.quarantine.path(batch_id))

    def start(self, records: DataFrame, checkpoint: str, trigger_ms: int = MICRO_BATCH_MS, available_now: bool = False) -> StreamingQuery:
        """Decode every record, however late: topic partitions need not advance together."""
        writer = records.writeStream.queryName(query_name("decode_topics")).option("checkpointLocation", checkpoint).foreachBatch(self.process_batch)
        return _trigger(writer, trigger_ms, available_now).start()

    def _merged(self, parts: BatchParts) -> DataFrame:
        """Rows of all batches; a record redelivered in a later batch counts once."""
        ids = parts.batches()
        if not ids:
            raise FileNotFoundError(f"nothing decoded under {self.root}")
        return dedup_records(self.spark.read.parquet(*[parts.path(b) for b in ids]))

    def result(self) -> DataFrame:
        return self._merged(self.decoded).select(*DECODED_COLUMNS)

    def quarantined(self) -> DataFrame:
        """Records that were not accepted, raw, with their status."""
        return self._merged(self.quarantine)


# ---------------------------------------------------------------- receiver


class RequestReceiver:
    """Streaming receiver: decode request bodies per batch; write decoded rows, quarantine and topics."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, what: str, batch_id: int) -> str:
        return f"{self.root}/{what}/batch_id={batch_id}"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        decoded_path = self._path("decoded", batch_id)
        # A batch may come as one large file, which a single task would decode.
        spread = batch.repartition(self.spark.sparkContext.defaultParallelism)
        decode_bodies(spread).write.mode("overwrite").parquet(decoded_path)
        decoded = self.spark.read.parquet(decoded_path)
        decoded.where(F.col("status") != "accepted").select("seq", "arrival_time", "kind", "body", "status").write.mode(
            "overwrite"
        ).parquet(self._path("quarantine", batch_id))
        topic_values(decoded.where(F.col("status") == "accepted")).write.mode("overwrite").partitionBy("topic").parquet(
            self._path("topics", batch_id)
        )

    def start(self, requests: DataFrame, checkpoint: str, trigger_ms: int = MICRO_BATCH_MS, available_now: bool = False) -> StreamingQuery:
        writer = requests.writeStream.queryName(query_name("receiver")).option("checkpointLocation", checkpoint).foreachBatch(self.process_batch)
        return _trigger(writer, trigger_ms, available_now).start()

    def result(self) -> DataFrame:
        parts = BatchParts(self.spark, f"{self.root}/decoded", None)
        ids = parts.batches()
        if not ids:
            raise FileNotFoundError(f"nothing decoded under {self.root}")
        return self.spark.read.parquet(*[parts.path(b) for b in ids]).select(*INGEST_COLUMNS)
