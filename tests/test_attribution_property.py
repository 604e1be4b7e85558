"""Attribution equals a brute-force evaluation of the rule on random inputs.

Inputs are small random event sets made up for the test, with few request
ids (so keys repeat heavily), colliding arrival times, copies of deliveries
and slice widths from one millisecond up.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adtrail.operators.attribution import attribute
from adtrail.schemas import CLICK_EVENT, IMPRESSION_EVENT

TTL = 50


def brute_force(imps, clicks, ttl):
    """The rule, written the obvious way: pair each click with every impression."""
    out = {}
    for seq, rid, click_time, arrival in clicks:
        same = [i for i in imps if i[1] == rid]
        before = [i for i in same if i[3] <= arrival]
        if before:
            chosen = max(before, key=lambda i: (i[3], i[0]))
            waited = False
        else:
            waited = True
            later = [i for i in same if i[3] > arrival and i[3] < click_time + ttl]
            chosen = min(later, key=lambda i: (i[3], -i[0])) if later else None
        if chosen is None:
            status = "expired"
        elif click_time < chosen[2]:
            status = "invalid"
        else:
            status = "attributed"
        out[seq] = (status, waited, chosen[0] if chosen else None)
    return out


events = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 200), st.integers(0, 60)), min_size=0, max_size=25
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(imp_events=events, click_events=events, slice_ms=st.sampled_from([1, 13, 1000]), copies=st.booleans())
def test_attribution_matches_brute_force(spark, imp_events, click_events, slice_ms, copies):
    imps = [(i, rid, max(0, arrival - lag), arrival) for i, (rid, arrival, lag) in enumerate(imp_events)]
    clicks = [(1000 + i, rid, max(0, arrival - lag), arrival) for i, (rid, arrival, lag) in enumerate(click_events)]
    imp_rows = [(s, r, f"ad{s}", None, float(s), "app", None, t, a) for s, r, t, a in imps]
    click_rows = list(clicks)
    if copies:
        imp_rows += imp_rows[:3]
        click_rows += click_rows[:3]
    got = attribute(
        spark.createDataFrame(imp_rows, IMPRESSION_EVENT),
        spark.createDataFrame(click_rows, CLICK_EVENT),
        ttl_ms=TTL,
        slice_ms=slice_ms,
        keep_choice=True,
    ).collect()
    expected = brute_force(imps, clicks, TTL)
    assert len(got) == len(expected)
    for r in got:
        assert (r.status, r.waited, r.impression_seq) == expected[r.seq]
