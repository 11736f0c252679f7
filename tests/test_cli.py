"""The command-line runner lists every job and runs one."""

from __future__ import annotations

from farebox.__main__ import main


def test_runs_a_job(spark, sf001, tmp_path):
    out = str(tmp_path / "flow")
    assert main(["zone_flow_by_hour", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_runs_a_job_with_several_reports(spark, sf001, tmp_path):
    out = str(tmp_path / "speeds")
    assert main(["speed_reports", sf001, "--out", out]) == 0
    assert spark.read.parquet(f"{out}/speed_by_hour").count() == 24
