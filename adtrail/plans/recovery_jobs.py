"""A second chance for rejected requests: known faults of client software are repaired and the events published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.functions.json_codec import CLICK_KEYS, IMPRESSION_KEYS, decode_bodies
from adtrail.plans.ingest_jobs import INGEST_COLUMNS, topic_values
from adtrail.schemas import WIRE_NAMES
from adtrail.session import run_dir
from adtrail.sources import tables
from adtrail.sources.stores import BatchParts

RECOVERED_COLUMNS = ["seq", "arrival_time", "old_status", *INGEST_COLUMNS[2:]]

_LONG = ("seq", "arrival_time", "impression_time", "click_time")
RECOVERED = T.StructType(
    [
        T.StructField(c, T.LongType() if c in _LONG else T.DoubleType() if c == "advertiser_cost" else T.StringType())
        for c in [*RECOVERED_COLUMNS, "body", "repaired"]
    ]
)
PUBLISHED = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
    ]
)
QUARANTINED = T.StructType([f for f in RECOVERED if f.name in ("seq", "arrival_time", "kind", "status", "body", "repaired")])


def _names(columns: list[str]) -> Column:
    return F.array(*[F.lit(WIRE_NAMES[c]) for c in columns])


def repaired(requests: DataFrame) -> DataFrame:
    """Requests with ``repaired``, their body without the known faults, and the ``kind`` that it shows.

    Takes ``kind``, ``body`` and ``old_status``.  In a body that is a JSON object, snake_case keys become
    the camelCase fields unless it has those too; a body with only one of the two event
    times is of that kind; keys that this kind doesn't have are dropped.  Values stay as
    they are.  Other bodies are left alone.
    """
    camel = F.create_map(*[F.lit(n) for pair in WIRE_NAMES.items() for n in pair])
    fields = F.when(F.col("old_status") != "malformed", F.try_variant_get(F.try_parse_json("body"), "$", "map<string,variant>"))
    read = requests.withColumn("fields", fields).withColumn("given", F.map_keys("fields"))

    def field(key: Column) -> Column:
        name = F.try_element_at(camel, key)
        return F.when(name.isNotNull() & ~F.array_contains("given", name), name).otherwise(key)

    renamed = read.withColumn("fields", F.transform_keys("fields", lambda k, v: field(k)))
    click, shown = [F.array_contains(F.map_keys("fields"), WIRE_NAMES[c]) for c in ("click_time", "impression_time")]
    kind = F.when(click & ~shown, "click").when(shown & ~click, "impression").otherwise(F.col("kind"))
    known = F.when(F.col("kind") == "click", _names(CLICK_KEYS)).when(F.col("kind") == "impression", _names(IMPRESSION_KEYS))
    kept = F.map_filter("fields", lambda k, v: F.coalesce(F.array_contains(known, k), F.lit(False)))
    return renamed.withColumn("kind", kind).withColumn("repaired", F.coalesce(F.to_json(kept), "body")).drop("fields", "given")


class RequestRecovery:
    """Recovers rejected requests run by run; a request is handled once, however often it is given.

    A run first writes ``recovered``, which names the requests that it handles, then from
    it ``topics`` (protobuf records, a folder for each topic) and ``quarantine`` (requests
    still rejected, with their body as received and as repaired).  What a run left undone,
    the next one completes from its ``recovered`` table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.recovered = BatchParts(spark, f"{root}/recovered", RECOVERED)
        self.topics = BatchParts(spark, f"{root}/topics", PUBLISHED)
        self.quarantine = BatchParts(spark, f"{root}/quarantine", QUARANTINED)

    def _publish(self, run: int) -> None:
        rows = self.recovered.read(only=run)
        rejected = rows.where("status != 'accepted'").select(*QUARANTINED.fieldNames())
        self.quarantine.write(rejected, run)
        events = topic_values(rows.where("status = 'accepted'"))
        events.write.mode("overwrite").partitionBy("topic").parquet(self.topics.path(run))

    def run(self, requests: DataFrame) -> None:
        """Recover the rejected ones among ``requests`` that no earlier run has handled."""
        runs = self.recovered.batches()
        for run in sorted(set(runs) - set(self.topics.batches())):
            self._publish(run)
        rejected = decode_bodies(requests).where("status != 'accepted'")
        rejected = rejected.select("seq", "arrival_time", "kind", "body", F.col("status").alias("old_status"))
        if runs:
            rejected = rejected.join(self.recovered.read().select("seq"), "seq", "left_anti")
        found = decode_bodies(repaired(rejected), body="repaired").select(*RECOVERED.fieldNames())
        number = runs[-1] + 1 if runs else 0
        self.recovered.write(found, number)
        self._publish(number)

    def published(self) -> DataFrame:
        """The events recovered so far, as topic records."""
        # Each run's folder is partitioned by topic on its own.
        parts = [self.topics.spark.read.schema(PUBLISHED).parquet(self.topics.path(r)) for r in self.topics.batches()]
        found = self.topics.spark.createDataFrame([], PUBLISHED)
        for part in parts:
            found = found.unionByName(part)
        return found


def recover_rejected_requests(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every rejected request with its status before and after repair, and the event that it holds.

    Publishes recovered events and keeps the rest in quarantine under ``root``; by
    default in a new folder of the shared work folder.
    """
    job = RequestRecovery(spark, root or run_dir(spark, "recovery"))
    job.run(tables.load(spark, data_dir, "request_log"))
    return job.recovered.read().select(*RECOVERED_COLUMNS)
