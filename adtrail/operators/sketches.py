"""Bounded-memory summaries: heavy hitters.

Misra-Gries with ``k`` counters undercounts any key by at most ``N / (k + 1)``
and never overcounts.  Each task summarises its own rows batch by batch
(vectorised counts per Arrow batch, then at most ``k`` counters kept), so a
task's memory is bounded by ``k`` plus one batch.  Summaries of different
tasks add up key by key (the error bounds add up to ``N / (k + 1)``), which
is an ordinary aggregation over at most ``k`` rows per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _misra_gries(column: str, k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[column].value_counts(dropna=False)
            merged = counters.add(counts, fill_value=0).astype("int64")
            if len(merged) > k:
                # Subtract the (k+1)-th largest count and keep what stays positive.
                cut = merged.nlargest(k + 1).iloc[-1]
                merged = merged[merged > cut] - cut
            counters = merged
        yield pd.DataFrame({column: counters.index.astype(object), "count": counters.values.astype("int64")})

    return summarise


def heavy_hitters(df: DataFrame, column: str, min_share: float, k: int) -> DataFrame:
    """Keys whose estimated count is at least ``min_share`` of all rows.

    Returns ``column`` and ``est_rows``, a lower bound of the true count that
    is within ``N / (k + 1)`` of it.  Every key whose true share is at least
    ``min_share + 1 / (k + 1)`` is returned, and none below ``min_share``.
    """
    schema = f"`{column}` {df.schema[column].dataType.simpleString()}, count long"
    partial = df.select(column).mapInPandas(_misra_gries(column, k), schema)
    # The row count of a Parquet scan comes from file footers, so the one pass
    # over the data is the summaries above.
    total = df.agg(F.count(F.lit(1))).scalar()
    summed = partial.groupBy(column).agg(F.sum("count").alias("est_rows"))
    return summed.where(F.col("est_rows") >= total * F.lit(min_share))
