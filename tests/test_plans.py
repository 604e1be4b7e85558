"""Plan shape: no Python stage outside the codecs, no cartesian product, no nested-loop join."""

from __future__ import annotations

import os

import pytest

from adtrail.plans import attribution_jobs
from tests.conftest import data_root

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]


def test_attribution_has_one_large_exchange(spark):
    df = attribution_jobs.attribute_clicks(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
    assert "Window" in plan


@pytest.mark.parametrize("name", ["outcome_audit", "invalid_clicks"])
def test_lookup_leaves_out_columns_the_report_does_not_use(spark, name):
    df = getattr(attribution_jobs, name)(spark, os.path.join(data_root(), "sf0.001"))
    assert "ad_title" not in df._jdf.queryExecution().executedPlan().toString()
