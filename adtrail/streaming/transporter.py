"""The whole event system as streams: requests to topics, topics to impression store and ad index.

``publish_requests`` decodes request bodies and publishes accepted events, one topic
for each kind.  ``TopicTransporter`` consumes topic records: it quarantines what it can't
decode, stores the impressions and attributes the clicks.  The topics are written by
Spark's own file sink, whose log names the committed files, and a consumer reads
only these; so the two streams can stop and resume independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtrail import schemas
from adtrail.functions.json_codec import decode_bodies
from adtrail.plans.ingest_jobs import topic_values
from adtrail.settings import CLICK_TTL_MS, MICRO_BATCH_MS
from adtrail.streaming.feeds import TopicDecoder
from adtrail.streaming.ledger import AttributionLedger
from adtrail.streaming.sinks import query_name
from adtrail.streaming.sources import EVENT_FEED_COLUMNS, file_stream

#: Offsets of a partition stay below two to this power.
OFFSET_BITS = 40


def publish_requests(
    requests: DataFrame, root: str, trigger_ms: int = MICRO_BATCH_MS, available_now: bool = False
) -> list[StreamingQuery]:
    """Publish the accepted events of a stream of request bodies under ``root/topics``, the others under ``root/quarantine``.

    A request's ``seq`` becomes the offset of its record.  Each output has a query and a checkpoint of its own.
    """
    decoded = decode_bodies(requests)
    records = topic_values(decoded.where("status = 'accepted'")).select(
        "topic", F.lit(0).alias("partition"), F.col("seq").alias("offset"), "timestamp", "value"
    )
    rejected = decoded.where("status != 'accepted'").select("seq", "arrival_time", "kind", "body", "status")
    queries = []
    for name, rows, keys in (("topics", records, ["topic"]), ("quarantine", rejected, [])):
        writer = rows.writeStream.queryName(query_name(f"publish-{name}")).format("parquet").partitionBy(*keys)
        writer = writer.option("path", f"{root}/{name}").option("checkpointLocation", f"{root}/checkpoints/{name}")
        trigger = {"availableNow": True} if available_now else {"processingTime": f"{trigger_ms} milliseconds"}
        queries.append(writer.trigger(**trigger).start())
    return queries


def published_records(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """The committed records under ``root/topics`` as a stream."""
    return file_stream(spark, f"{root}/topics", schemas.TOPIC_RECORD, files_per_trigger)


class TopicTransporter:
    """Stores impressions and attributes clicks from a stream of topic records.

    Each record is one delivery: it arrived at its timestamp, and equal timestamps
    are ordered by partition and offset.  Decoding checks the bytes only, not event
    times.  Results are in ``ledger``, undecodable records in ``decoder.quarantined()``.
    """

    def __init__(
        self, spark: SparkSession, root: str, store: DataFrame | None = None, index: DataFrame | None = None,
        partitions: int = 1, idle_ms: int | None = None, ttl_ms: int = CLICK_TTL_MS, compact_every: int = 20,
    ):
        self.decoder = TopicDecoder(spark, f"{root}/records")
        self.ledger = AttributionLedger(
            spark, f"{root}/ledger", ttl_ms, partitions, idle_ms, store=store, index=index, compact_every=compact_every
        )

    def events(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Decode a batch, quarantine what can't be decoded and return the other records as events."""
        self.decoder.process_batch(records, batch_id)
        decoded = records.sparkSession.read.parquet(self.decoder.decoded.path(batch_id)).where("status = 'accepted'")
        place = F.shiftleft(F.col("partition").cast("long"), OFFSET_BITS) + F.col("offset")
        return decoded.withColumns(
            {"kind": F.col("topic"), "seq": place, "source": F.concat_ws("-", "topic", "partition")}
        ).select(*EVENT_FEED_COLUMNS, "source")

    def start(
        self, records: DataFrame, checkpoint: str, trigger_ms: int = MICRO_BATCH_MS, available_now: bool = False
    ) -> StreamingQuery:
        return self.ledger.start(records, checkpoint, trigger_ms, available_now, prepare=self.events)
