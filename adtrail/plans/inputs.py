"""Accepted event inputs shared by the jobs, and the SQL that states them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtrail.functions.validation import accepted_clicks, accepted_impressions, click_accepted, impression_accepted
from adtrail.sources import tables


def impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted impression deliveries, one per seq."""
    return accepted_impressions(tables.impression_events(spark, data_dir))


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted click deliveries, one per seq."""
    return accepted_clicks(tables.click_events(spark, data_dir))


def impression_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted impression rows, redelivered copies still in (for operators that collapse them)."""
    return impression_accepted(tables.impression_events(spark, data_dir))


def click_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted click rows, redelivered copies still in (for operators that collapse them)."""
    return click_accepted(tables.click_events(spark, data_dir))


def clicks_from(df: DataFrame) -> DataFrame:
    """Accepted clicks, one per seq, of any table with the click columns."""
    return accepted_clicks(df)


# DuckDB statement of the accepted events, the prefix of the test SQL below:
# one row per seq, non-empty request id, 0 <= event time <= arrival time.
ACCEPTED_EVENTS_SQL = """
WITH imp AS (
  SELECT DISTINCT ON (seq) * FROM impression_events
  WHERE request_id IS NOT NULL AND request_id <> ''
    AND impression_time >= 0 AND impression_time <= arrival_time
), clk AS (
  SELECT DISTINCT ON (seq) * FROM click_events
  WHERE request_id IS NOT NULL AND request_id <> ''
    AND click_time >= 0 AND click_time <= arrival_time
)"""

# Outcome of every accepted click by brute force: every click paired with
# every impression of its request, then ranked.
OUTCOMES_SQL = (
    ACCEPTED_EVENTS_SQL
    + """,
before AS (
  SELECT c.seq AS cseq, i.*, row_number() OVER (
           PARTITION BY c.seq ORDER BY i.arrival_time DESC, i.seq DESC) AS rn
  FROM clk c JOIN imp i
    ON i.request_id = c.request_id AND i.arrival_time <= c.arrival_time
), after AS (
  SELECT c.seq AS cseq, i.*, row_number() OVER (
           PARTITION BY c.seq ORDER BY i.arrival_time ASC, i.seq DESC) AS rn
  FROM clk c JOIN imp i
    ON i.request_id = c.request_id AND i.arrival_time > c.arrival_time
   AND i.arrival_time < c.click_time + {ttl}
), chosen AS (
  SELECT c.seq, c.request_id, c.click_time, c.arrival_time,
         b.cseq IS NULL AS waited,
         CASE WHEN b.cseq IS NOT NULL THEN b.seq ELSE a.seq END AS imp_seq
  FROM clk c
  LEFT JOIN before b ON b.cseq = c.seq AND b.rn = 1
  LEFT JOIN after a ON a.cseq = c.seq AND a.rn = 1
), outcomes AS (
  SELECT ch.seq, ch.request_id, ch.click_time, ch.arrival_time,
         i.ad_id, i.ad_title, i.advertiser_cost, i.app_id, i.app_title, i.impression_time,
         CASE WHEN ch.imp_seq IS NULL THEN 'expired'
              WHEN ch.click_time < i.impression_time THEN 'invalid'
              ELSE 'attributed' END AS status,
         ch.waited,
         i.arrival_time AS impression_arrival
  FROM chosen ch LEFT JOIN imp i ON i.seq = ch.imp_seq
), ads AS (
  SELECT request_id, ad_id, ad_title, advertiser_cost, app_id, app_title, impression_time, click_time
  FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY arrival_time DESC, seq DESC) AS rn
        FROM outcomes WHERE status = 'attributed')
  WHERE rn = 1
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (
                   PARTITION BY request_id ORDER BY arrival_time DESC, seq DESC) AS rn FROM imp)
  WHERE rn = 1
)"""
)


def outcomes_sql(ttl_ms: int = 300_000) -> str:
    """The brute-force outcome CTEs for a given time-to-live."""
    return OUTCOMES_SQL.replace("{ttl}", str(ttl_ms))
