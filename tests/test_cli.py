"""The command line finds the jobs and writes a job's result."""

from __future__ import annotations

from shoplake.__main__ import jobs, main


def test_run_writes_the_result(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/row_counts"
    assert main(["run", "row_counts", "--tables", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 3
