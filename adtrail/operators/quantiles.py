"""Exact nearest-rank percentiles without gathering a group in one task.

``pX`` of a group is the smallest value ``d`` such that at least X% of the
group's values are ``<= d``, i.e. the value at rank ``ceil(X * n / 100)``.

Plan: count each distinct value per group (partial aggregation), roll the
counts up into coarse value buckets, and run a cumulative sum over the
coarse buckets of each group; the bucket holding each target rank is then
refined with a cumulative sum over the distinct values of that one bucket.
No step holds more than one group's coarse buckets or one bucket's distinct
values, so a large group never lands whole in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    percents: Sequence[int],
    bucket_width: int = 1000,
) -> DataFrame:
    """One row per group: ``n``, ``max_<value>`` and ``p<X>`` for each X in ``percents``.

    ``value`` must be an integral column; nulls are ignored.
    """
    g = list(group)
    counts = df.where(F.col(value).isNotNull()).groupBy(*g, value).agg(F.count(F.lit(1)).alias("_c"))
    counts = counts.withColumn("_b", F.floor(F.col(value) / F.lit(bucket_width)))

    coarse = counts.groupBy(*g, "_b").agg(F.sum("_c").alias("_bc"))
    upto = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    coarse = coarse.withColumn("_hi", F.sum("_bc").over(upto)).withColumn("_n", F.sum("_bc").over(Window.partitionBy(*g)))
    coarse = coarse.withColumn("_lo", F.col("_hi") - F.col("_bc"))

    # Target rank of each percentile: ceil(n * p / 100) in integer arithmetic.
    targets = F.array(
        *[F.struct(F.lit(p).alias("pct"), F.expr(f"(_n * {int(p)} + 99) div 100").alias("rank")) for p in percents]
    )
    hits = (
        coarse.select(*g, "_b", "_lo", "_hi", F.explode(targets).alias("_t"))
        .where((F.col("_t.rank") > F.col("_lo")) & (F.col("_t.rank") <= F.col("_hi")))
        .select(*g, "_b", "_lo", F.col("_t.pct").alias("_pct"), F.col("_t.rank").alias("_rank"))
    )

    within = Window.partitionBy(*g, "_b", "_pct").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fine = (
        counts.join(hits, [*g, "_b"])
        .withColumn("_cum", F.col("_lo") + F.sum("_c").over(within))
        .where(F.col("_cum") >= F.col("_rank"))
        .groupBy(*g, "_pct")
        .agg(F.min(value).alias("_v"))
    )
    wide = fine.groupBy(*g).pivot("_pct", list(percents)).agg(F.first("_v"))
    totals = counts.groupBy(*g).agg(F.sum("_c").alias("n"), F.max(value).alias(f"max_{value}"))
    return totals.join(wide, g).select(
        *g, "n", *[F.col(str(p)).alias(f"p{p}") for p in percents], f"max_{value}"
    )
