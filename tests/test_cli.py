"""The command-line runner lists and runs table jobs."""

from riverbed.__main__ import main


def test_runs_a_job_into_parquet(spark, tables_dir, tmp_path):
    out = str(tmp_path / "out")
    assert main(["number_stats", tables_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
