"""The command-line runner finds the jobs and writes a result."""

import os

from panelkit.__main__ import jobs, main


def test_jobs_are_discovered():
    found = jobs()
    for name in ("monthly_usage", "full_refresh", "ridge_coefficients", "row_policy_view", "upload_stream_ingest"):
        assert name in found


def test_runs_a_job_to_a_folder(spark, data_root, scratch):
    out = os.path.join(scratch, "monthly")
    assert main(["monthly_usage", os.path.join(data_root, "sf0.001"), "--output", out, "--format", "json"]) == 0
    assert spark.read.json(out).count() == 5
