"""As-of lookup of impressions around each click, by arrival time.

For every click this finds, among impressions with the same request id,

* ``_before``: the last impression that arrived at or before the click
  (greatest ``(arrival_time, seq)`` with ``arrival_time <= click arrival``);
* ``_after``: the first impression that arrived after it (least
  ``arrival_time``, ties broken by the greatest ``seq``).

Both are structs ``(arrival_time, seq, <impression columns>)`` or null.

Plan.  A request id may carry a large share of all events (a constant id
sent by a broken client), so the work is never grouped by request id alone.
Events are cut into arrival-time slices and each ``(request_id, slice)`` is
one window partition:

1. Slice summaries: per ``(request_id, slice)`` the last and the first
   impression, and whether the slice holds clicks.  A partial aggregation,
   so only one row per slice and map task is shuffled.  Ids with one event
   each gain nothing from it, so pass only the impression columns needed.
2. Carry: a window per request id over its slice summaries hands every slice
   with clicks the last impression of all earlier slices and the first
   impression of all later slices.  A hot request id has one row per slice
   it spans, bounded by its time range, not by its event count.
3. The shuffle of all events: impressions, clicks and the carried impressions
   (as extra rows, outside the slice's own time range so they sort first or
   last) go to ``(request_id, slice)`` partitions, where running
   ``last(..., ignorenulls)`` windows over growing frames (linear time) give
   each click its neighbours.  Copies of a click share their slice, so they
   collapse there without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.settings import ASOF_SLICE_MS


def _last(col: str, window) -> Column:
    return F.last(col, ignorenulls=True).over(window)


def _descending_key(col: Column, dtype: T.DataType) -> Column:
    """A key that orders like ``col`` reversed (numbers or structs of numbers)."""
    if isinstance(dtype, T.StructType):
        return F.struct(*[(-col[f.name]).alias(f.name) for f in dtype.fields])
    return -col


def nearest_impressions(
    impressions: DataFrame,
    clicks: DataFrame,
    impression_columns: list[str],
    slice_ms: int = ASOF_SLICE_MS,
) -> DataFrame:
    """Attach ``_before`` and ``_after`` impression structs to every click.

    ``impressions`` needs ``request_id``, ``arrival_time``, ``seq`` and the
    ``impression_columns``; ``clicks`` needs ``request_id``, ``arrival_time``
    and ``seq``.  Exact copies of an impression or a click (same seq, same
    values) may be present; each click seq comes out once, with all its
    columns unchanged.
    """
    click_columns = clicks.columns
    slice_of = F.floor(F.col("arrival_time") / F.lit(slice_ms))
    imp = impressions.select(
        "request_id",
        "arrival_time",
        "seq",
        slice_of.alias("_slice"),
        F.struct("arrival_time", "seq", *impression_columns).alias("_imp"),
    )
    imp_type = imp.schema["_imp"].dataType
    seq_type = imp.schema["seq"].dataType

    # 1. Slice summaries, in one partial aggregation over impressions and clicks.
    first_key = F.struct("arrival_time", _descending_key(F.col("seq"), seq_type).alias("_k"), "_imp")
    summary = (
        imp.select("request_id", "_slice", "_imp", first_key.alias("_first"), F.lit(0).alias("_clicked"))
        .unionByName(
            clicks.select(
                "request_id",
                slice_of.alias("_slice"),
                F.lit(None).cast(imp_type).alias("_imp"),
                F.lit(None).cast(imp.select(first_key).schema[0].dataType).alias("_first"),
                F.lit(1).alias("_clicked"),
            )
        )
        .groupBy("request_id", "_slice")
        .agg(
            F.max("_imp").alias("_slice_last"),
            F.min("_first")["_imp"].alias("_slice_first"),
            F.max("_clicked").alias("_clicked"),
        )
    )

    # 2. Carry neighbours from other slices into slices with clicks.
    by_request = Window.partitionBy("request_id")
    earlier = by_request.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    later = by_request.orderBy(F.desc("_slice")).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        summary.select(
            "request_id",
            "_slice",
            "_clicked",
            _last("_slice_last", earlier).alias("_carry_before"),
            _last("_slice_first", later).alias("_carry_after"),
        )
        .where(F.col("_clicked") == 1)
        .select("request_id", "_slice", F.explode(F.array("_carry_before", "_carry_after")).alias("_imp"))
        .where(F.col("_imp").isNotNull())
    )

    # 3. One shuffle of everything on (request_id, slice).
    no_click = F.lit(None).cast(T.StructType([clicks.schema[c] for c in click_columns]))
    rows = (
        imp.select("request_id", "_slice", "_imp", F.lit(0).alias("_is_click"), no_click.alias("_click"))
        .unionByName(carry.select("request_id", "_slice", "_imp", F.lit(0).alias("_is_click"), no_click.alias("_click")))
        .unionByName(
            clicks.select(
                "request_id",
                slice_of.alias("_slice"),
                F.lit(None).cast(imp_type).alias("_imp"),
                F.lit(1).alias("_is_click"),
                F.struct(*click_columns).alias("_click"),
            )
        )
        .select("*", F.col("_imp")["arrival_time"].alias("_ia"), F.col("_click")["arrival_time"].alias("_ca"))
        .withColumn("_t", F.coalesce("_ia", "_ca"))
        .withColumn("_s", F.coalesce(F.col("_imp")["seq"], F.col("_click")["seq"]))
    )
    part = Window.partitionBy("request_id", "_slice")
    # Forward order: at equal arrival, impressions come before clicks, so an
    # impression arriving in the same millisecond counts as "before".
    fwd = part.orderBy("_t", "_is_click", "_s").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Backward order: at equal arrival, clicks come first; among impressions
    # of equal arrival the greatest seq is met last, and so chosen.
    bwd = part.orderBy(F.desc("_t"), F.desc("_is_click"), "_s").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (
        rows.select(
            "request_id",
            "_slice",
            "_is_click",
            "_click",
            _last("_imp", fwd).alias("_before"),
            _last("_imp", bwd).alias("_after"),
        )
        .where(F.col("_is_click") == 1)
        .dropDuplicates(["request_id", "_slice", "_click"])
    )
    return found.select(*[F.col("_click")[c].alias(c) for c in click_columns], "_before", "_after")
