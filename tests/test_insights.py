"""Click rhythm against a direct computation, running counts across buckets, and the forecast's error."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from adtrail.operators.distribution import running_counts
from adtrail.plans.insight_jobs import DAY_MS, FORECAST_FROM, forecast_ad_space, unusual_delays
from adtrail.plans import inputs
from tests.conftest import data_root


def test_distance_equals_direct_computation(spark):
    rng = random.Random(5)
    apps = ["a"] * 60 + ["b"] * 30 + [None] * 20 + ["fast"] * 25
    rows = [(app, rng.randrange(3) if app == "fast" else rng.choice([0, 7, 10**7, rng.randrange(10**8)])) for app in apps]
    got = {r.app_id: r for r in unusual_delays(spark.createDataFrame(rows, "app_id string, delay long")).collect()}
    assert set(got) == set(apps)
    for app in set(apps):
        own, others = [d for a, d in rows if a == app], [d for a, d in rows if a != app]
        share = lambda ds, x: sum(d <= x for d in ds) / len(ds)
        distance = max(abs(share(own, x) - share(others, x)) for _, x in rows)
        assert got[app].clicks == len(own) and got[app].distance == pytest.approx(distance)
        limit = 1.628 * math.sqrt((len(own) + len(others)) / (len(own) * len(others)))
        assert got[app].suspicious == (distance > limit)
    assert got["fast"].suspicious


def test_a_single_app_has_nothing_to_differ_from(spark):
    rows = unusual_delays(spark.createDataFrame([(None, 5), (None, 6)], "app_id string, delay long")).collect()
    assert [tuple(r) for r in rows] == [(None, 2, None, False)]


def test_running_counts_across_buckets(spark):
    rows = [(g, v, n) for g in ("a", None) for v, n in ((-3, 1), (0, 2), (9, 4), (10, 8), (35, 16))]
    found = running_counts(spark.createDataFrame(rows, "g string, v long, n long"), ["g"], "v", "n", width=10)
    assert sorted(((r.g or "", r.v, r.upto, r.total) for r in found.collect())) == sorted(
        (g, v, upto, 31) for g in ("a", "") for v, upto in ((-3, 1), (0, 3), (9, 7), (10, 15), (35, 31))
    )


def test_forecast_beats_the_day_before(spark):
    folder = os.path.join(data_root(), "sf0.01")
    forecast = forecast_ad_space(spark, folder)
    yesterday = (
        inputs.impressions(spark, folder)
        .where((F.col("arrival_time") < FORECAST_FROM) & (F.col("impression_time") >= FORECAST_FROM - DAY_MS))
        .groupBy("app_id", (F.floor(F.col("impression_time") / 3_600_000) * 3_600_000 + DAY_MS).alias("hour_start"))
        .count()
    )
    both = forecast.join(yesterday, ["app_id", "hour_start"], "left").fillna(0, ["count"])
    error = lambda c: F.sum(F.pow(F.col(c) - F.col("actual"), 2))
    r = both.agg(error("expected").alias("own"), error("count").alias("naive"), F.sum("expected").alias("e"), F.sum("actual").alias("a")).first()
    assert r.own <= 0.6 * r.naive
    assert r.e >= 0.8 * r.a
