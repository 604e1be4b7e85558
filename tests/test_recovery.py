"""Rejected requests are repaired by the stated rules and published once."""

from __future__ import annotations

import json

from adtrail.plans.recovery_jobs import RequestRecovery
from adtrail.schemas import REQUEST_LOG
from tests.wire_format import read_event

# Bodies made up for the test: (kind, body, status after repair, kind after repair).
REQUESTS = [
    ("click", '{"request_id": "a", "click_time": 5}', "accepted", "click"),
    ("impression", '{"requestId": "b", "clickTime": "6"}', "accepted", "click"),
    ("click", '{"requestId":"c","impressionTime":1e1,"adTitle":"\\u00e9 \\"x\\"","advertiser_cost":"1.50"}', "accepted", "impression"),
    ("click", '{"requestId": "d", "request_id": "other", "clickTime": 7, "extra": {"click_time": [1]}}', "accepted", "click"),
    ("click", '{"requestId": "e", "clickTime": 7.5}', "bad_value", "click"),
    ("click", '{"requestId": 4, "click_time": 7}', "bad_value", "click"),
    ("click", '{"clicktime": 7}', "empty_key", "click"),
    ("impression", '{"request_id": "f", "click_time": 5000}', "future", "click"),
    ("impression", '{"request_id": "g", "click_time": null, "impression_time": 3}', "accepted", "impression"),
    ("click", '["request_id"]', "malformed", "click"),
    ("click", '{"request_id": "h"', "malformed", "click"),
    ("click", "", "malformed", "click"),
    ("click", '{"requestId": "fine", "clickTime": 1}', None, None),
]


def _log(spark, rows, start=0):
    values = [{"seq": start + i, "arrival_time": 1000, "kind": k, "body": b} for i, (k, b, _, _) in enumerate(rows)]
    return spark.createDataFrame([tuple(v[f.name] for f in REQUEST_LOG) for v in values], REQUEST_LOG)


def test_repair_rules(spark, tmp_path):
    job = RequestRecovery(spark, str(tmp_path))
    job.run(_log(spark, REQUESTS))
    found = {r.seq: r for r in job.recovered.read().collect()}
    assert {s: (r.status, r.kind) for s, r in found.items()} == {
        i: (status, kind) for i, (_, _, status, kind) in enumerate(REQUESTS) if status
    }
    assert (found[0].request_id, found[0].click_time) == ("a", 5)
    assert (found[2].ad_title, found[2].advertiser_cost, found[2].impression_time) == ('é "x"', 1.5, 10)
    assert found[3].request_id == "d"
    left = {r.seq: r for r in job.quarantine.read().collect()}
    assert set(left) == {s for s, r in found.items() if r.status != "accepted"}
    assert left[5].body == REQUESTS[5][1] and json.loads(left[5].repaired) == {"requestId": 4, "clickTime": 7}


def test_nothing_is_published_twice(spark, tmp_path):
    job = RequestRecovery(spark, str(tmp_path))
    job.run(_log(spark, REQUESTS))
    first = sorted((r.topic, r.seq, bytes(r.value)) for r in job.published().collect())
    assert [(t, s) for t, s, _ in first] == [("click", 0), ("click", 1), ("click", 3), ("impression", 2), ("impression", 8)]
    assert [read_event(t, v)[1] for t, _, v in first] == ["a", "b", "d", "c", "g"]
    # A run that stopped before it published, and then one over the old and some new requests.
    job._publish = lambda run: None
    job.run(_log(spark, REQUESTS[:2], start=100))
    again = RequestRecovery(spark, str(tmp_path))
    again.run(_log(spark, REQUESTS).unionByName(_log(spark, REQUESTS[:2], start=100)))
    seqs = sorted(r.seq for r in again.published().collect())
    assert seqs == [0, 1, 2, 3, 8, 100, 101]
