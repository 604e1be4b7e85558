"""Cumulative counts over whole-number values, without one task that sees them all."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Width of a bucket of values, and so the most rows that a window inside one holds.
BUCKET_WIDTH = 1 << 21


def same_keys(left: str, right: str, keys: Sequence[str]) -> Column:
    """Join condition on ``keys`` of two aliased frames, where null equals null."""
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys], F.lit(True))


def running_counts(counts: DataFrame, group: Sequence[str], value: str, count: str, width: int = BUCKET_WIDTH) -> DataFrame:
    """Add ``upto``, the group's count of values up to this one, and ``total``, that of all its values.

    ``counts`` has one row for each group and value; null groups are groups too.  Values
    are summed up in buckets of ``width``, then inside each bucket, so a window
    holds the buckets of a group or the distinct values of one bucket.
    """
    keys = [*group, "bucket"]
    rows = counts.withColumn("bucket", F.floor(F.col(value) / width))
    of_group = Window.partitionBy(*(group or [F.lit(0)]))
    earlier = of_group.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy(*keys).agg(F.sum(count).alias("held")).select(
        *keys, F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"), F.sum("held").over(of_group).alias("total")
    )
    inside = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("within", F.sum(count).over(inside))
    return rows.alias("r").join(buckets.alias("b"), same_keys("r", "b", keys)).select(
        *[F.col(f"r.{c}") for c in counts.columns], (F.col("before") + F.col("within")).alias("upto"), "total"
    )
