"""Helpers for Spark column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` with its argument bound to ``value``, which is computed once per row.

    An expression named inside a lambda is otherwise computed for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it, for sums, maxima and the like.

    The distance over which elements are combined doubles each time, so n elements take about
    n log n steps; appending results one by one would copy the array n times.
    """
    doublings = F.ceil(F.log2(F.size(values) + F.lit(1))).cast("int")

    def double(found: Column, step: Column) -> Column:
        back = lambda i: i - F.pow(F.lit(2), step).cast("int")
        return F.transform(found, lambda v, i: F.when(back(i) >= 0, combine(F.get(found, back(i)), v)).otherwise(v))

    return F.aggregate(F.sequence(F.lit(0), doublings), values, double)
