"""Intermediate tables are read back, and only those written by the same object can be dropped."""

from __future__ import annotations

import pytest

from adtrail.sources.scratch import Scratch


def test_keep_and_drop(spark):
    scratch = Scratch(spark, "scratch-test")
    kept = scratch.keep(spark.range(3), "numbers")
    assert kept.count() == 3
    with pytest.raises(KeyError):
        scratch.drop("others")
    scratch.drop("numbers")
    assert scratch.keep(spark.range(2), "numbers").count() == 2
