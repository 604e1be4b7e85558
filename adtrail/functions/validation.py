"""Event validation: which deliveries are accepted, and why others are not.

The receiver accepts an event when its event time is not after the time it
was received (no allowance for clock skew; equal is accepted).  On top of
that, an event must carry a usable request id, since that is the store key,
and its time must be an unsigned 64-bit value that fits a long (a negative
long is an overflowed unsigned time).

Exact redeliveries share their ``seq`` and all values, so one row per
``seq`` is kept.  Filters run before de-duplication: they are per-row and
copies agree, so the predicates reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPTED = "accepted"


def _status(key: Column, event_time: Column, arrival_time: Column) -> Column:
    return (
        F.when(key.isNull() | (key == ""), F.lit("empty_key"))
        .when(event_time < 0, F.lit("bad_value"))
        .when(event_time > arrival_time, F.lit("future"))
        .otherwise(F.lit(ACCEPTED))
    )


def impression_status(df: DataFrame) -> Column:
    """Status of a decoded impression: empty_key, bad_value, future or accepted."""
    return _status(df["request_id"], df["impression_time"], df["arrival_time"])


def click_status(df: DataFrame) -> Column:
    """Status of a decoded click: empty_key, bad_value, future or accepted."""
    return _status(df["request_id"], df["click_time"], df["arrival_time"])


def _accept(time_col: str) -> Column:
    return (
        F.col("request_id").isNotNull()
        & (F.col("request_id") != "")
        & (F.col(time_col) >= 0)
        & (F.col(time_col) <= F.col("arrival_time"))
    )


def impression_accepted(impressions: DataFrame) -> DataFrame:
    """Rows of accepted impressions, copies not collapsed (works on streams too)."""
    return impressions.where(_accept("impression_time"))


def click_accepted(clicks: DataFrame) -> DataFrame:
    """Rows of accepted clicks, copies not collapsed (works on streams too)."""
    return clicks.where(_accept("click_time"))


def impression_rejected(impressions: DataFrame) -> DataFrame:
    """Rows of impressions that are not accepted."""
    return impressions.where(~F.coalesce(_accept("impression_time"), F.lit(False)))


def click_rejected(clicks: DataFrame) -> DataFrame:
    """Rows of clicks that are not accepted."""
    return clicks.where(~F.coalesce(_accept("click_time"), F.lit(False)))


def one_per_seq(df: DataFrame) -> DataFrame:
    """Collapse exact redeliveries: one row per ``seq``."""
    return df.dropDuplicates(["seq"])


def accepted_impressions(impressions: DataFrame) -> DataFrame:
    """Accepted impression deliveries, one per ``seq``."""
    return one_per_seq(impressions.where(_accept("impression_time")))


def accepted_clicks(clicks: DataFrame) -> DataFrame:
    """Accepted click deliveries, one per ``seq``."""
    return one_per_seq(clicks.where(_accept("click_time")))


def validate_impressions(impressions: DataFrame) -> DataFrame:
    """One row per delivered impression with its validation status."""
    d = one_per_seq(impressions.select("seq", "request_id", "impression_time", "arrival_time"))
    return d.select("seq", "request_id", "impression_time", "arrival_time", impression_status(d).alias("status"))


def validate_clicks(clicks: DataFrame) -> DataFrame:
    """One row per delivered click with its validation status."""
    d = one_per_seq(clicks.select("seq", "request_id", "click_time", "arrival_time"))
    return d.select("seq", "request_id", "click_time", "arrival_time", click_status(d).alias("status"))
