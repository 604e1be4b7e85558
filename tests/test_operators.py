"""Operators checked against brute force: percentiles, sketches, replay, decode, stores."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from adtrail.operators.quantiles import exact_percentiles
from adtrail.operators.sketches import heavy_hitters
from adtrail.plans import attribution_jobs, reports, store_jobs
from adtrail.plans.inputs import ACCEPTED_EVENTS_SQL, outcomes_sql
from adtrail.sources.stores import BatchParts, VersionedTable
from tests.conftest import data_root, duck


def test_exact_percentiles_match_nearest_rank(spark):
    rng = random.Random(3)
    rows = [("g%d" % (i % 3), rng.choice([rng.randrange(0, 50), rng.randrange(0, 10**7)])) for i in range(3000)]
    rows += [("one", 42)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", [50, 90, 99], bucket_width=1000).collect()}
    for g, vals in pd.DataFrame(rows, columns=["g", "v"]).groupby("g")["v"]:
        s = np.sort(vals.values)
        n = len(s)
        for p in (50, 90, 99):
            rank = -(-n * p // 100)
            assert getattr(got[g], f"p{p}") == s[rank - 1]
        assert got[g].n == n and got[g].max_v == s[-1]


def test_heavy_hitters_bounds(spark):
    # A skewed key column: one id holds a third of the rows.
    rng = random.Random(5)
    keys = ["hot"] * 20000 + [f"k{rng.randrange(0, 50)}" for _ in range(20000)] + [f"r{i}" for i in range(20000)]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "request_id string").repartition(7)
    got = {r.request_id: r.est_rows for r in heavy_hitters(df, "request_id", 0.0005, 4000).collect()}
    n = len(keys)
    exact = collections.Counter(keys)
    for k, c in exact.items():
        if c >= 0.001 * n:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= 0.0005 * n
        assert abs(exact[k] - est) <= 0.0005 * n


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


def test_microbatch_replay_matches_batch_by_batch_loop(spark, small):
    con = duck(small)
    imps = con.sql(ACCEPTED_EVENTS_SQL + " SELECT request_id, arrival_time, seq, impression_time FROM imp ORDER BY arrival_time, seq").fetchall()
    clicks = con.sql(ACCEPTED_EVENTS_SQL + " SELECT seq, request_id, click_time, arrival_time FROM clk").fetchall()
    batch, ttl = 3000, 300_000
    by_batch = collections.defaultdict(list)
    for r in imps:
        by_batch[r[1] // batch].append(r)
    clicks_by_batch = collections.defaultdict(list)
    for c in clicks:
        clicks_by_batch[c[3] // batch].append(c)
    store, expected, retry, lookups = {}, {}, [], collections.Counter()
    batches = sorted(set(by_batch) | set(clicks_by_batch))
    b = batches[0]
    while True:
        for r in by_batch.get(b, []):
            store[r[0]] = r
        todo, retry = clicks_by_batch.get(b, []) + retry, []
        for c in todo:
            lookups[c[0]] += 1
            if c[1] in store:
                it = store[c[1]][3]
                expected[c[0]] = ("invalid" if c[2] < it else "attributed", b, lookups[c[0]], it)
            elif c[2] + ttl > batch * b + batch:
                retry.append(c)
            else:
                expected[c[0]] = ("expired", b, lookups[c[0]], None)
        later = [x for x in batches if x > b]
        if retry:
            b += 1
        elif later:
            b = later[0]
        else:
            break
    got = store_jobs.microbatch_attribution_replay(spark, small).collect()
    assert len(got) == len(expected)
    for r in got:
        assert (r.status, r.resolved_batch, r.lookups, r.impression_time) == expected[r.seq]


def test_sketch_counts_exact_for_small_groups(spark, small):
    got = reports.approx_distinct_requests_by_app_day(spark, small).toPandas()
    con = duck(small)
    exact = con.sql(
        ACCEPTED_EVENTS_SQL
        + " SELECT app_id, CAST(to_timestamp(impression_time // 1000) AT TIME ZONE 'UTC' AS DATE) AS day,"
        " count(DISTINCT request_id) AS n FROM imp GROUP BY ALL"
    ).df()
    got["day"] = got["day"].astype(str)
    exact["day"] = exact["day"].astype(str)
    merged = exact.merge(got, on=["app_id", "day"], how="outer")
    assert merged["n"].notna().all() and merged["approx_requests"].notna().all()
    small_groups = merged[merged["n"] <= 100]
    assert (small_groups["n"] == small_groups["approx_requests"]).all()


def test_approx_quantiles_within_rank_error(spark, small):
    got = reports.approx_click_delay_quantiles(spark, small).toPandas()
    delays = duck(small).sql(
        outcomes_sql() + " SELECT app_id, click_time - impression_time AS d FROM outcomes WHERE status = 'attributed'"
    ).df()
    for r in got.itertuples():
        v = np.sort(delays[delays.app_id == r.app_id].d.values)
        n = len(v)
        assert n == r.n
        for p, q in ((50, r.q50), (90, r.q90), (99, r.q99)):
            lo = np.searchsorted(v, q, "left") + 1
            hi = np.searchsorted(v, q, "right")
            tol = max(1, 0.01 * n)
            assert lo - tol <= p / 100 * n <= hi + tol


def test_versioned_table_and_batch_parts(spark, tmp_path):
    root = str(tmp_path / "t")
    table = VersionedTable(spark, root)
    df = spark.createDataFrame([(1, "a")], "k long, v string")
    assert table.write(df) == 0
    assert table.write(df.withColumn("v", F.lit("b"))) == 1
    assert table.read().first().v == "b"
    assert table.read(0).first().v == "a"
    parts = BatchParts(spark, str(tmp_path / "p"), df.schema)
    parts.write(df, 3)
    parts.write(df, 3)
    parts.write(df, 4)
    assert parts.read().count() == 2


def test_ingest_invariants_hold(spark, small):
    from adtrail.plans import ingest_jobs

    rows = ingest_jobs.ingest_reconciliation(spark, small).collect()
    assert {r.check for r in rows} == {"request_log", "impressions", "clicks", "outcomes"}
    assert all(r.ok for r in rows)


def test_outcome_per_accepted_click(spark, small):
    out = attribution_jobs.attribute_clicks(spark, small)
    assert out.count() == out.select("seq").distinct().count()
