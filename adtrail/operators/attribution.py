"""Click attribution: one outcome per click.

A live pipeline looks each click up in the impression store; if found it
becomes an ad (or is dropped as invalid when dated before its impression);
if not, it is retried until a time-to-live counted from its event time runs
out.  Taking the retry interval to zero gives this exact rule over arrival
times (``nearest_impressions`` supplies
the two candidates):

1. If an impression of the request arrived at or before the click, the last
   one is chosen and ``waited`` is false.
2. Otherwise ``waited`` is true and the first impression to arrive after the
   click is chosen if it arrived before ``click_time + ttl``.
3. A chosen impression gives ``invalid`` when the click is dated before it,
   else ``attributed``.  Without one the click is ``pending`` while
   ``click_time + ttl > now`` and ``expired`` after; with no ``now`` the
   input is complete and nothing is pending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.operators.asof import nearest_impressions
from adtrail.operators.latest import latest_per_key
from adtrail.schemas import IMPRESSION_PAYLOAD, OUTCOME_COLUMNS
from adtrail.settings import ASOF_SLICE_MS, CLICK_TTL_MS

# Arrival time and seq given to rows of an existing store: before every
# delivered event, and small enough to stay clear of long overflow.
BEFORE_ALL = -(2**62)


def store_as_impressions(store: DataFrame) -> DataFrame:
    """Rows of a keyed impression store as impressions that arrived first."""
    return store.select(
        F.lit(BEFORE_ALL).alias("seq"),
        *store.columns,
        F.lit(BEFORE_ALL).alias("arrival_time"),
    )


def choose(found: DataFrame, ttl_ms: int | Column, now: int | Column | None) -> DataFrame:
    """Turn the before/after candidates into a chosen impression and status.

    ``ttl_ms`` is a number or a column (one TTL per row).
    """
    before, after = F.col("_before"), F.col("_after")
    ttl = ttl_ms if isinstance(ttl_ms, Column) else F.lit(ttl_ms)
    in_time = after.isNotNull() & ((after["arrival_time"] - ttl) < F.col("click_time"))
    chosen = F.when(before.isNotNull(), before).when(in_time, after)
    unresolved: Column = F.lit("expired")
    if now is not None:
        now_col = now if isinstance(now, Column) else F.lit(now)
        unresolved = F.when(F.col("click_time") > now_col - ttl, F.lit("pending")).otherwise(
            F.lit("expired")
        )
    status = (
        F.when(F.col("_chosen").isNull(), unresolved)
        .when(F.col("click_time") < F.col("_chosen")["impression_time"], F.lit("invalid"))
        .otherwise(F.lit("attributed"))
    )
    return (
        found.withColumn("_chosen", chosen)
        .withColumn("waited", before.isNull())
        .withColumn("status", status)
        .withColumn("_next_arrival", after["arrival_time"])
        .drop("_before", "_after")
    )


def attribute(
    impressions: DataFrame,
    clicks: DataFrame,
    ttl_ms: int = CLICK_TTL_MS,
    now: int | Column | None = None,
    slice_ms: int = ASOF_SLICE_MS,
    keep_choice: bool = False,
    impression_columns: list[str] = IMPRESSION_PAYLOAD,
) -> DataFrame:
    """One outcome row per click.

    ``impressions`` and ``clicks`` are accepted, de-duplicated deliveries.
    Extra click columns (besides seq, request_id, click_time, arrival_time)
    are carried through.  ``now`` (a number or a scalar column) is the
    moment of evaluation: only events that arrived by then count, and
    unresolved clicks are pending until their TTL ends.  With ``keep_choice`` the chosen impression's
    ``impression_arrival`` and ``impression_seq`` are kept as well, and
    ``next_arrival``, the arrival of the first impression after the click.
    ``impression_columns`` are the impression's columns to return, ``impression_time``
    among them; name only those needed, since all of them are shuffled.
    """
    if now is not None:
        impressions = impressions.where(F.col("arrival_time") <= now)
        clicks = clicks.where(F.col("arrival_time") <= now)
    found = nearest_impressions(impressions, clicks, impression_columns, slice_ms)
    decided = choose(found, ttl_ms, now)
    extra = [c for c in clicks.columns if c not in OUTCOME_COLUMNS]
    chosen = F.col("_chosen")
    cols = [
        "seq",
        "request_id",
        "click_time",
        "arrival_time",
        *[chosen[c].alias(c) for c in impression_columns],
        "status",
        "waited",
        *extra,
    ]
    if keep_choice:
        cols += [
            chosen["arrival_time"].alias("impression_arrival"),
            chosen["seq"].alias("impression_seq"),
            F.col("_next_arrival").alias("next_arrival"),
        ]
    return decided.select(*cols)


def ads_from_outcomes(outcomes: DataFrame) -> DataFrame:
    """One ad per request: its attributed click with the greatest (arrival_time, seq)."""
    return latest_per_key(
        outcomes.where(F.col("status") == "attributed"),
        "request_id",
        ["arrival_time", "seq"],
        IMPRESSION_PAYLOAD + ["click_time"],
    )
