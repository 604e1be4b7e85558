"""Backfill jobs over the impression and click event tables.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the raw
tables; the tests compare the Spark job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.functions import validation
from adtrail.operators.attribution import ads_from_outcomes, attribute
from adtrail.operators.latest import latest_per_key
from adtrail.plans import inputs
from adtrail.plans.inputs import ACCEPTED_EVENTS_SQL, outcomes_sql
from adtrail.schemas import IMPRESSION_COLUMNS, IMPRESSION_PAYLOAD, OUTCOME_COLUMNS
from adtrail.session import run_dir
from adtrail.settings import CLICK_TTL_MS
from adtrail.sources import tables
from adtrail.sources.stores import VersionedTable


def outcomes(
    spark: SparkSession,
    data_dir: str,
    ttl_ms: int = CLICK_TTL_MS,
    keep_choice: bool = False,
    impression_columns: list[str] = IMPRESSION_PAYLOAD,
) -> DataFrame:
    """Outcome of every accepted click over the complete input, with the impression columns named."""
    return attribute(
        inputs.impression_rows(spark, data_dir),
        inputs.click_rows(spark, data_dir),
        ttl_ms=ttl_ms,
        keep_choice=keep_choice,
        impression_columns=impression_columns,
    )


def ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ad document per request with an attributed click."""
    return ads_from_outcomes(outcomes(spark, data_dir))


def latest_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last accepted impression per request id, with its seq and arrival."""
    # Redelivered copies do not change a maximum, so they need not be removed first.
    return latest_per_key(
        inputs.impression_rows(spark, data_dir),
        "request_id",
        ["arrival_time", "seq"],
        IMPRESSION_COLUMNS[1:] + ["seq", "arrival_time"],
    )


# ---------------------------------------------------------------- validation


def validate_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered impression (one per seq) with its acceptance status."""
    return validation.validate_impressions(tables.impression_events(spark, data_dir))


VALIDATE_IMPRESSIONS_SQL = """
SELECT seq, request_id, impression_time, arrival_time,
       CASE WHEN request_id IS NULL OR request_id = '' THEN 'empty_key'
            WHEN impression_time < 0 THEN 'bad_value'
            WHEN impression_time > arrival_time THEN 'future'
            ELSE 'accepted' END AS status
FROM (SELECT DISTINCT ON (seq) * FROM impression_events)"""


def validate_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered click (one per seq) with its acceptance status."""
    return validation.validate_clicks(tables.click_events(spark, data_dir))


VALIDATE_CLICKS_SQL = """
SELECT seq, request_id, click_time, arrival_time,
       CASE WHEN request_id IS NULL OR request_id = '' THEN 'empty_key'
            WHEN click_time < 0 THEN 'bad_value'
            WHEN click_time > arrival_time THEN 'future'
            ELSE 'accepted' END AS status
FROM (SELECT DISTINCT ON (seq) * FROM click_events)"""


# ---------------------------------------------------------------- store


def latest_impression(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed store's view of the impressions: last write per request id."""
    return latest_impressions(spark, data_dir)


LATEST_IMPRESSION_SQL = (
    ACCEPTED_EVENTS_SQL
    + """
SELECT request_id, ad_id, ad_title, advertiser_cost, app_id, app_title, impression_time, seq, arrival_time
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY arrival_time DESC, seq DESC) AS rn FROM imp)
WHERE rn = 1"""
)


# ---------------------------------------------------------------- attribution


def attribute_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill attribution: exactly one outcome per accepted click."""
    return outcomes(spark, data_dir).select(*OUTCOME_COLUMNS)


ATTRIBUTE_CLICKS_SQL = (
    outcomes_sql()
    + """
SELECT seq, request_id, click_time, arrival_time, ad_id, ad_title, advertiser_cost,
       app_id, app_title, impression_time, status, waited FROM outcomes"""
)


def build_ad_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ad document per request with at least one attributed click."""
    return ads(spark, data_dir)


BUILD_AD_INDEX_SQL = outcomes_sql() + "\nSELECT * FROM ads"


def outcome_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click counts per (status, waited): what the retry loop used to log."""
    found = outcomes(spark, data_dir, impression_columns=["impression_time"])
    return found.groupBy("status", "waited").agg(F.count(F.lit(1)).alias("clicks"))


OUTCOME_AUDIT_SQL = outcomes_sql() + "\nSELECT status, waited, count(*) AS clicks FROM outcomes GROUP BY ALL"


def invalid_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched pairs dropped by the causality check: click dated before its impression."""
    return (
        outcomes(spark, data_dir, impression_columns=["impression_time", "ad_id", "app_id"])
        .where(F.col("status") == "invalid")
        .select(
            "seq",
            "request_id",
            "click_time",
            "impression_time",
            "ad_id",
            "app_id",
            (F.col("impression_time") - F.col("click_time")).alias("gap_ms"),
        )
    )


INVALID_CLICKS_SQL = (
    outcomes_sql()
    + """
SELECT seq, request_id, click_time, impression_time, ad_id, app_id, impression_time - click_time AS gap_ms
FROM outcomes WHERE status = 'invalid'"""
)


# ---------------------------------------------------------------- final-store joins


def join_clicks_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted click joined to the final store row of its request."""
    store = latest_impressions(spark, data_dir).select(*IMPRESSION_COLUMNS)
    clicks = inputs.clicks(spark, data_dir).select("seq", "request_id", "click_time")
    return clicks.join(store, "request_id", "inner").select(
        "seq", "request_id", "click_time", *IMPRESSION_PAYLOAD
    )


JOIN_CLICKS_IMPRESSIONS_SQL = (
    outcomes_sql()
    + """
SELECT c.seq, c.request_id, c.click_time, l.ad_id, l.ad_title, l.advertiser_cost, l.app_id, l.app_title,
       l.impression_time
FROM clk c JOIN latest l ON l.request_id = c.request_id"""
)


def unmatched_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted clicks whose request has no accepted impression; repeats kept."""
    keys = inputs.impressions(spark, data_dir).select("request_id").distinct()
    clicks = inputs.clicks(spark, data_dir).select("seq", "request_id", "click_time", "arrival_time")
    return clicks.join(keys, "request_id", "left_anti").select("seq", "request_id", "click_time", "arrival_time")


UNMATCHED_CLICKS_SQL = (
    ACCEPTED_EVENTS_SQL
    + """
SELECT seq, request_id, click_time, arrival_time FROM clk
WHERE request_id NOT IN (SELECT request_id FROM imp)"""
)


def split_unmatched_clicks(
    spark: SparkSession, data_dir: str, now: int | None = None, out_root: str | None = None
) -> DataFrame:
    """At a moment ``now``, each click without an impression yet: retry or expired.

    The clicks to retry are also written as the next version of the pending-click
    table under ``out_root`` (by default a new folder of the shared work folder).
    ``now`` defaults to the greatest arrival time of both tables.
    """
    imps = inputs.impressions(spark, data_dir)
    clicks = inputs.clicks(spark, data_dir)
    if now is None:
        all_arrivals = (
            tables.impression_events(spark, data_dir)
            .select("arrival_time")
            .unionByName(tables.click_events(spark, data_dir).select("arrival_time"))
        )
        now_col = all_arrivals.agg(F.max("arrival_time")).scalar()
    else:
        now_col = F.lit(now).cast("long")
    clicks = clicks.where(F.col("arrival_time") <= now_col).withColumn("_now", now_col)
    seen = imps.where(F.col("arrival_time") <= now_col).select("request_id").distinct()
    unmatched = clicks.join(seen, "request_id", "left_anti")
    split = unmatched.select(
        "seq",
        "request_id",
        "click_time",
        "arrival_time",
        F.when(F.col("click_time") > F.col("_now") - F.lit(CLICK_TTL_MS), F.lit("retry"))
        .otherwise(F.lit("expired"))
        .alias("state"),
    )
    root = out_root or run_dir(spark, "unmatched_clicks")
    done = VersionedTable(spark, f"{root}/split")
    result = done.read(done.write(split))
    VersionedTable(spark, f"{root}/pending_clicks", schemas.CLICK_EVENT).write(
        result.where("state = 'retry'").drop("state")
    )
    return result


SPLIT_UNMATCHED_CLICKS_SQL = (
    ACCEPTED_EVENTS_SQL
    + """,
now AS (SELECT max(arrival_time) AS now FROM (SELECT arrival_time FROM impression_events
                                             UNION ALL SELECT arrival_time FROM click_events))
SELECT c.seq, c.request_id, c.click_time, c.arrival_time,
       CASE WHEN c.click_time > now.now - 300000 THEN 'retry' ELSE 'expired' END AS state
FROM clk c, now
WHERE c.arrival_time <= now.now
  AND NOT EXISTS (SELECT 1 FROM imp i WHERE i.request_id = c.request_id AND i.arrival_time <= now.now)"""
)


def scan_impression_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored impressions for the request ids that clicks carry."""
    store = tables.load(spark, data_dir, "impression_store")
    # Distinct keys first: a request id clicked very often is one row per map task.
    keys = tables.click_events(spark, data_dir).select("request_id").distinct()
    return store.join(keys, "request_id", "left_semi")


SCAN_IMPRESSION_STORE_SQL = """
SELECT * FROM impression_store s
WHERE EXISTS (SELECT 1 FROM click_events c WHERE c.request_id = s.request_id)"""
