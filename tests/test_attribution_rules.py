"""Boundary cases of validation and attribution on small hand-made rows.

All ids and times below are made up for the tests.
"""

from __future__ import annotations

import pytest

from adtrail.functions import validation
from adtrail.operators.attribution import ads_from_outcomes, attribute
from adtrail.schemas import CLICK_EVENT, IMPRESSION_EVENT

TTL = 300_000


def imp(spark, rows):
    """rows: (seq, request_id, impression_time, arrival_time[, cost])"""
    full = [
        (r[0], r[1], f"ad-{r[1]}", "title", r[4] if len(r) > 4 else 1.0, "app", "App", r[2], r[3]) for r in rows
    ]
    return spark.createDataFrame(full, IMPRESSION_EVENT)


def clk(spark, rows):
    """rows: (seq, request_id, click_time, arrival_time)"""
    return spark.createDataFrame(rows, CLICK_EVENT)


def outcome(spark, imps, clicks, **kw):
    out = attribute(imp(spark, imps), clk(spark, clicks), **kw).orderBy("seq").collect()
    return {r.seq: r for r in out}


def test_in_order_click_is_attributed(spark):
    o = outcome(spark, [(1, "a", 1000, 1000)], [(10, "a", 2000, 2000)])
    assert (o[10].status, o[10].waited, o[10].impression_time) == ("attributed", False, 1000)


def test_equal_times_are_valid_and_earlier_click_is_invalid(spark):
    o = outcome(spark, [(1, "a", 1000, 1000), (2, "b", 1000, 1000)], [(10, "a", 1000, 1000), (11, "b", 999, 1001)])
    assert o[10].status == "attributed"
    assert o[11].status == "invalid"


def test_impression_arriving_with_the_click_counts_as_before(spark):
    o = outcome(spark, [(5, "a", 1000, 2000)], [(1, "a", 2000, 2000)])
    assert (o[1].status, o[1].waited) == ("attributed", False)


def test_last_impression_before_click_wins_ties_by_seq(spark):
    o = outcome(
        spark,
        [(1, "a", 100, 1000, 1.0), (3, "a", 100, 1000, 3.0), (2, "a", 100, 1000, 2.0), (9, "a", 100, 5000, 9.0)],
        [(10, "a", 2000, 2000)],
    )
    assert o[10].advertiser_cost == 3.0


def test_early_click_waits_for_first_impression_after_it(spark):
    # Two impressions arrive after the click at the same time: the greatest seq wins.
    o = outcome(
        spark,
        [(1, "a", 900, 3000, 1.0), (2, "a", 900, 3000, 2.0), (3, "a", 900, 4000, 3.0)],
        [(10, "a", 1000, 1000)],
    )
    assert (o[10].status, o[10].waited, o[10].advertiser_cost) == ("attributed", True, 2.0)


def test_ttl_boundary_from_click_time(spark):
    # Deadline is click_time + ttl = 301000; arriving at it is too late.
    o = outcome(
        spark,
        [(1, "a", 900, 300_999), (2, "b", 900, 301_000)],
        [(10, "a", 1000, 1500), (11, "b", 1000, 1500)],
    )
    assert (o[10].status, o[10].waited) == ("attributed", True)
    assert (o[11].status, o[11].waited) == ("expired", True)
    assert o[11].ad_id is None


def test_lookup_ignores_ttl_for_stored_impressions(spark):
    two_days = 172_800_000
    o = outcome(spark, [(1, "a", 1000, 1000)], [(10, "a", 1000 + two_days, 1000 + two_days)])
    assert o[10].status == "attributed"


def test_pending_until_now_passes_the_deadline(spark):
    clicks = [(10, "a", 1000, 1000)]
    assert outcome(spark, [], clicks, now=1000)[10].status == "pending"
    assert outcome(spark, [], clicks, now=301_000)[10].status == "expired"


def test_ids_match_byte_for_byte(spark):
    o = outcome(spark, [(1, "abc", 10, 10)], [(10, "ABC", 20, 20), (11, " abc", 20, 20)])
    assert o[10].status == "expired" and o[11].status == "expired"


@pytest.mark.parametrize("slice_ms", [1, 7, 1000, 10_000_000])
def test_result_does_not_depend_on_slicing(spark, slice_ms):
    # One hot request id with events spread over many slices.
    imps = [(i, "hot", t, t) for i, t in enumerate(range(0, 50_000, 997))]
    imps += [(1000 + i, "hot", t - 1000, t) for i, t in enumerate(range(60_000, 70_000, 1_500))]
    clicks = [(5000 + i, "hot", t - 3, t) for i, t in enumerate(range(5, 80_000, 1_313))]
    clicks += [(9000, "cold", 5, 10)]
    base = outcome(spark, imps, clicks, slice_ms=10_000)
    other = outcome(spark, imps, clicks, slice_ms=slice_ms)
    assert base.keys() == other.keys()
    for k in base:
        assert base[k] == other[k]


def test_one_ad_per_request_from_latest_attributed_click(spark):
    out = attribute(
        imp(spark, [(1, "a", 100, 100)]),
        clk(spark, [(10, "a", 200, 500), (11, "a", 300, 400), (12, "a", 50, 600)]),
    )
    ads = ads_from_outcomes(out).collect()
    assert len(ads) == 1 and ads[0].click_time == 200


def test_validation_statuses(spark):
    rows = [
        (1, "a", 100, 100),
        (2, "", 100, 100),
        (3, None, 100, 100),
        (4, "a", -5, 100),
        (5, "a", 101, 100),
        (6, "a", 0, 100),
        (6, "a", 0, 100),
    ]
    imps = imp(spark, rows)
    got = {r.seq: r.status for r in validation.validate_impressions(imps).collect()}
    assert got == {1: "accepted", 2: "empty_key", 3: "empty_key", 4: "bad_value", 5: "future", 6: "accepted"}
    assert validation.accepted_impressions(imps).count() == 2


def test_accepted_clicks_collapse_redeliveries(spark):
    clicks = clk(spark, [(1, "a", 5, 10), (1, "a", 5, 10), (2, "a", 5, 10), (3, "a", 11, 10)])
    assert sorted(r.seq for r in validation.accepted_clicks(clicks).collect()) == [1, 2]

