"""Latest row per key, the way a keyed store keeps it.

A keyed sink (a wide-column table or a search index keyed by document id)
keeps the last write per key.  Here "last" is the greatest value of an
ordering tuple, usually ``(arrival_time, seq)``.  The reduction is a
``max`` over a struct whose leading fields are the ordering, so Spark
aggregates partially on the map side: a key with millions of writes costs
one row per map task in the shuffle, never a single huge group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """One row per ``key`` holding ``values`` of the row with the greatest ``order``."""
    keys = [key] if isinstance(key, str) else list(key)
    values = [v for v in values if v not in keys]
    fields = list(order) + [v for v in values if v not in order]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col("_best")[v].alias(v) for v in values])

