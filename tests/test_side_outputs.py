"""Fixed cases of the codecs, and tables that jobs write beside their results."""

from __future__ import annotations

import pytest

from adtrail import schemas
from adtrail.functions.json_codec import decode_bodies
from adtrail.plans import attribution_jobs
from adtrail.sources.stores import VersionedTable
from tests.conftest import data_root


@pytest.mark.parametrize(
    ("body", "status"),
    [
        ('{"requestId":"a"}', "accepted"),
        ('{"requestId":"a","adTitle":"{x}"}  ', "accepted"),
        ('{"requestId":"a"}{"x":2}', "malformed"),
        ('{"requestId":"a"}}', "malformed"),
        ('{"requestId":"a"},{"requestId":"b"}', "malformed"),
        ('{"requestId":"a"}]{}', "malformed"),
        ('{"requestId":"a"},"end":1}', "malformed"),
        ('{"requestId":"a","advertiserCost":"1.5"}', "accepted"),
        ('{"requestId":"a","advertiserCost":"1.5d"}', "bad_value"),
        ('{"requestId":"a","advertiserCost":"2F"}', "bad_value"),
        ('{"requestId":"a","advertiserCost":"0x1p3"}', "bad_value"),
        ('{"requestId":"a","advertiserCost":"-.5e2"}', "accepted"),
        ('{"requestId":"","requestId":"b"}', "accepted"),
        ('{"requestId":"a","requestId":""}', "empty_key"),
    ],
)
def test_body_status(spark, body, status):
    rows = spark.createDataFrame([("impression", body, 10)], "kind string, body string, arrival_time long")
    assert decode_bodies(rows).first()["status"] == status


def test_clicks_to_retry_are_written_as_pending(spark, tmp_path):
    data_dir = f"{data_root()}/sf0.001"
    result = attribution_jobs.split_unmatched_clicks(spark, data_dir, out_root=str(tmp_path))
    pending = VersionedTable(spark, str(tmp_path / "pending_clicks"), schemas.CLICK_EVENT).read(0)
    retry = result.where("state = 'retry'").drop("state")
    assert sorted(pending.collect()) == sorted(retry.collect())
