"""The command line lists the jobs and writes a job's result."""

from __future__ import annotations

from adtrail.__main__ import jobs


def test_jobs_listed():
    names = jobs()
    for expected in ("attribute_clicks", "build_ad_index", "ingest_request_log", "click_probability_model"):
        assert expected in names


def test_job_output_written(spark, tmp_path):
    import os

    from tests.conftest import data_root

    jobs()["delivery_profile"](spark, os.path.join(data_root(), "sf0.001")).write.parquet(str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1
