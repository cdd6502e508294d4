"""The command line runs a job and stores its result."""

from __future__ import annotations

from strata.__main__ import available_jobs, main
from strata.sources.tables import fresh_location
from tests.conftest import assert_same_rows, tables_dir


def test_lists_jobs():
    jobs = available_jobs()
    assert "household_income" in jobs and "dividend_payout" in jobs and len(jobs) > 50


def test_runs_a_job(spark):
    out = fresh_location(spark, "cli_test")
    assert main(["household_income", tables_dir("sf0.001"), out]) == 0
    expected = available_jobs()["household_income"](spark, tables_dir("sf0.001")).collect()
    assert_same_rows(spark.read.parquet(out), expected)
