"""Streaming jobs give the batch answer whatever the batch boundaries, and resume after a stop."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from strata.plans.holdings import dividend_payout
from strata.sources.tables import fresh_location, read_table
from strata.streaming import activity, payouts
from tests.conftest import assert_same_rows, tables_dir


def _arrive(df, folder, pieces, order):
    """Write ``df`` as ``pieces`` files in ``order`` (this is how the test feeds a stream)."""
    scratch = folder + "__parts"
    df.repartitionByRange(pieces, F.col(order)).sortWithinPartitions(order).write.parquet(scratch)
    os.makedirs(folder.removeprefix("file:"), exist_ok=True)
    parts = sorted(p for p in os.listdir(scratch.removeprefix("file:")) if p.endswith(".parquet"))
    names = []
    for i, p in enumerate(parts):
        dest = os.path.join(folder.removeprefix("file:"), f"{i:04d}.parquet")
        os.rename(os.path.join(scratch.removeprefix("file:"), p), dest)
        os.utime(dest, (1_600_000_000 + i, 1_600_000_000 + i))
        names.append(dest)
    return names


def test_activity_stream_equals_batch_and_resumes(spark):
    holdings = read_table(spark, tables_dir("odd"), "holdings")
    area = fresh_location(spark, "activity_test")
    staged = fresh_location(spark, "activity_files")
    paths = _arrive(holdings, staged, 4, "received_at")
    source = f"{area}/source"
    os.makedirs(source.removeprefix("file:"))
    # two files arrive, the job runs, two more arrive, the job runs again from its checkpoint
    for batch in (paths[:2], paths[2:]):
        for p in batch:
            os.rename(p, os.path.join(source.removeprefix("file:"), os.path.basename(p)))
        activity.run_activity_stream(spark, source, f"{area}/out", f"{area}/cp", max_files_per_trigger=1)
    assert_same_rows(activity.read_activity(spark, f"{area}/out"), activity.activity_counts(holdings).collect())


def test_watermarked_activity_only_final_windows(spark):
    holdings = read_table(spark, tables_dir("sf0.001"), "holdings")
    area = fresh_location(spark, "activity_wm_test")
    _arrive(holdings, f"{area}/source", 3, "received_at")
    activity.run_watermarked_activity(spark, f"{area}/source", f"{area}/out", f"{area}/cp", "1 hour", 1)
    out = activity.read_watermarked_activity(spark, f"{area}/out")
    full = {(r.stock_ticket, r.window_start): r.updates for r in activity.activity_counts(holdings).collect()}
    got = out.collect()
    assert got and len({(r.stock_ticket, r.window_start) for r in got}) == len(got)
    assert all(r.updates <= full[(r.stock_ticket, r.window_start)] for r in got)


def test_payout_stream_equals_batch(spark):
    d = tables_dir("odd")
    dividends, holdings = read_table(spark, d, "dividends"), read_table(spark, d, "holdings")
    area = fresh_location(spark, "payout_test")
    paths = _arrive(dividends, fresh_location(spark, "payout_files"), 4, "timestamp")
    source = f"{area}/source"
    os.makedirs(source.removeprefix("file:"))
    # half the files arrive, the stream runs and stops; the rest arrive and it resumes
    for wave in (paths[:2], paths[2:], []):
        for p in wave:
            os.rename(p, os.path.join(source.removeprefix("file:"), os.path.basename(p)))
        payouts.run_payout_stream(spark, source, holdings, f"{area}/out", f"{area}/cp", 1)
    assert_same_rows(payouts.read_payouts(spark, f"{area}/out"), dividend_payout(dividends, holdings).collect())
