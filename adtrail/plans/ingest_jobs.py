"""Receiver jobs: raw JSON request bodies in, validated events and topics out.

The receiver takes one JSON body per request on a per-kind route, rejects
bodies it cannot decode or that are dated in the future, and publishes the
accepted events as protobuf messages to the topic of their kind.  Here the
requests are a table (or a stream, see ``adtrail.streaming``); the response
becomes a ``status`` column, rejected rows go to a quarantine table with
their raw body, and the topics are Parquet folders partitioned by topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.json_codec import decode_bodies
from adtrail.functions.protobuf import encode_click, encode_impression
from adtrail.plans.attribution_jobs import validate_clicks, validate_impressions
from adtrail.plans.attribution_jobs import outcomes as attribution_outcomes
from adtrail.plans import inputs
from adtrail.session import run_dir
from adtrail.sources import tables
from adtrail.sources.topics import write_topic_records

INGEST_COLUMNS = [
    "seq",
    "arrival_time",
    "kind",
    "status",
    "request_id",
    "ad_id",
    "ad_title",
    "advertiser_cost",
    "app_id",
    "app_title",
    "impression_time",
    "click_time",
]


def topic_values(accepted: DataFrame) -> DataFrame:
    """Accepted decoded events as topic records: topic, timestamp, seq and protobuf value."""
    value = F.when(F.col("kind") == "impression", encode_impression()).otherwise(encode_click())
    return accepted.select(
        F.col("kind").alias("topic"),
        F.timestamp_millis("arrival_time").alias("timestamp"),
        "seq",
        value.alias("value"),
    )


def publish_decoded(decoded: DataFrame, root: str) -> None:
    """Write the quarantine table and the per-kind topic folders of decoded requests."""
    decoded.where(F.col("status") != "accepted").select("seq", "arrival_time", "kind", "body", "status").write.mode(
        "errorifexists"
    ).parquet(f"{root}/quarantine")
    write_topic_records(
        topic_values(decoded.where(F.col("status") == "accepted")), f"{root}/topics", mode="errorifexists"
    )


def ingest_request_log(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Decode and validate every request body; write quarantine and topics; return one row per request."""
    root = out_root or run_dir(spark, "ingest")
    decoded = decode_bodies(tables.load(spark, data_dir, "request_log"))
    decoded.write.mode("errorifexists").parquet(f"{root}/decoded")
    stored = spark.read.parquet(f"{root}/decoded")
    publish_decoded(stored, root)
    return stored.select(*INGEST_COLUMNS)


def request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every request without writing anything."""
    return decode_bodies(tables.load(spark, data_dir, "request_log"))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per route, status and UTC day of arrival."""
    day = F.date_from_unix_date(F.floor(F.col("arrival_time") / F.lit(86_400_000)).cast("int"))
    return (
        request_status(spark, data_dir)
        .groupBy("kind", "status", day.alias("day"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest invariants: every input row accepted or quarantined, one outcome per accepted click."""

    def check(name: str, left: DataFrame, right: DataFrame) -> DataFrame:
        counts = left.agg(
            F.count(F.lit(1)).alias("input_rows"),
            right.agg(F.count(F.lit(1))).scalar().alias("output_rows"),
        )
        return counts.select(
            F.lit(name).alias("check"), "input_rows", "output_rows", (F.col("input_rows") == F.col("output_rows")).alias("ok")
        )

    log = tables.load(spark, data_dir, "request_log")
    imps = tables.impression_events(spark, data_dir)
    clicks = tables.click_events(spark, data_dir)
    checks = [
        check("request_log", log, request_status(spark, data_dir).where(F.col("status").isNotNull())),
        check("impressions", imps.select("seq").distinct(), validate_impressions(spark, data_dir)),
        check("clicks", clicks.select("seq").distinct(), validate_clicks(spark, data_dir)),
        check("outcomes", inputs.clicks(spark, data_dir), attribution_outcomes(spark, data_dir)),
    ]
    out = checks[0]
    for more in checks[1:]:
        out = out.unionByName(more)
    return out


# DuckDB statement of the decoding rules, for the tests.
INGEST_REQUEST_LOG_SQL = """
WITH r AS (
  SELECT *, coalesce(json_type(CASE WHEN json_valid(body) THEN body ELSE '0' END) = 'OBJECT', false) AS obj
  FROM request_log
), g AS (
  SELECT *, CASE WHEN obj THEN body ELSE '{}' END AS jb FROM r
), t AS (
  SELECT *,
    CASE WHEN obj THEN len(list_filter(json_keys(jb), lambda k: NOT list_contains(
      CASE kind WHEN 'impression' THEN ['requestId','adId','adTitle','advertiserCost','appId','appTitle','impressionTime']
                WHEN 'click' THEN ['requestId','clickTime'] ELSE [] END, k))) > 0 END AS unknown,
    CASE WHEN obj THEN json_type(jb, '$.requestId') END AS t_rid,
    CASE WHEN obj THEN json_type(jb, '$.adId') END AS t_ad,
    CASE WHEN obj THEN json_type(jb, '$.adTitle') END AS t_adt,
    CASE WHEN obj THEN json_type(jb, '$.appId') END AS t_app,
    CASE WHEN obj THEN json_type(jb, '$.appTitle') END AS t_appt,
    CASE WHEN obj THEN json_type(jb, '$.advertiserCost') END AS t_cost,
    CASE WHEN obj THEN json_type(jb, CASE kind WHEN 'impression' THEN '$.impressionTime' ELSE '$.clickTime' END) END
      AS t_time,
    CASE WHEN obj THEN json_extract_string(jb, CASE kind WHEN 'impression' THEN '$.impressionTime'
                                                        ELSE '$.clickTime' END) END AS s_time
  FROM g
), v AS (
  SELECT *,
    coalesce(TRY_CAST(s_time AS DECIMAL(38,18)), TRY_CAST(TRY_CAST(s_time AS DOUBLE) AS DECIMAL(38,18))) AS d_time,
    TRY_CAST(json_extract_string(jb, '$.advertiserCost') AS DOUBLE) AS d_cost
  FROM t
), s AS (
  SELECT *,
    (t_time IS NULL OR t_time = 'NULL' OR (t_time IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE')
       AND d_time IS NOT NULL AND d_time = floor(d_time) AND d_time >= 0 AND d_time <= 9223372036854775807)) AS time_ok,
    (t_cost IS NULL OR t_cost = 'NULL' OR (t_cost IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE') AND d_cost IS NOT NULL))
      AS cost_ok,
    coalesce(t_rid, 'NULL') IN ('VARCHAR','NULL') AND coalesce(t_ad, 'NULL') IN ('VARCHAR','NULL')
      AND coalesce(t_adt, 'NULL') IN ('VARCHAR','NULL') AND coalesce(t_app, 'NULL') IN ('VARCHAR','NULL')
      AND coalesce(t_appt, 'NULL') IN ('VARCHAR','NULL') AS str_ok,
    coalesce(CASE WHEN obj THEN json_extract_string(jb, '$.requestId') END, '') AS rid,
    CASE WHEN t_time IS NULL OR t_time = 'NULL' THEN 0 ELSE TRY_CAST(d_time AS BIGINT) END AS tm
  FROM v
), st AS (
  SELECT *, CASE WHEN NOT obj THEN 'malformed'
                 WHEN unknown THEN 'unknown_field'
                 WHEN NOT (str_ok AND time_ok AND (kind <> 'impression' OR cost_ok)) THEN 'bad_value'
                 WHEN rid = '' THEN 'empty_key'
                 WHEN tm > arrival_time THEN 'future'
                 ELSE 'accepted' END AS status
  FROM s
)
SELECT seq, arrival_time, kind, status,
  CASE WHEN status IN ('accepted','future') THEN rid END AS request_id,
  CASE WHEN status IN ('accepted','future') AND kind = 'impression'
       THEN coalesce(json_extract_string(jb, '$.adId'), '') END AS ad_id,
  CASE WHEN status IN ('accepted','future') AND kind = 'impression'
       THEN coalesce(json_extract_string(jb, '$.adTitle'), '') END AS ad_title,
  CASE WHEN status IN ('accepted','future') AND kind = 'impression' THEN coalesce(d_cost, 0.0) END AS advertiser_cost,
  CASE WHEN status IN ('accepted','future') AND kind = 'impression'
       THEN coalesce(json_extract_string(jb, '$.appId'), '') END AS app_id,
  CASE WHEN status IN ('accepted','future') AND kind = 'impression'
       THEN coalesce(json_extract_string(jb, '$.appTitle'), '') END AS app_title,
  CASE WHEN status IN ('accepted','future') AND kind = 'impression' THEN tm END AS impression_time,
  CASE WHEN status IN ('accepted','future') AND kind = 'click' THEN tm END AS click_time
FROM st"""

QUARANTINE_SUMMARY_SQL = (
    INGEST_REQUEST_LOG_SQL.replace("\nSELECT seq, arrival_time, kind, status,", "\n, fin AS (SELECT seq, arrival_time, kind, status,", 1)
    + """)
SELECT kind, status, CAST(to_timestamp(arrival_time // 1000) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests
FROM fin GROUP BY ALL"""
)
