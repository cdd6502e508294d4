"""Positions, corrections, month grids and monthly loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.plans import holdings as hp
from strata.sources.tables import fresh_location, read_table
from tests.conftest import tables_dir

SCHEMA = "timestamp TIMESTAMP_NTZ, stock_ticket STRING, stock_value DOUBLE, holding BIGINT, received_at TIMESTAMP_NTZ"


def _t(*args):
    return dt.datetime(*args)


def test_latest_and_changes_resolve_corrections(spark):
    rows = [
        (_t(2020, 1, 1), "X", 1.0, 10, _t(2020, 1, 1)),
        (_t(2020, 1, 1), "X", 1.0, 12, _t(2020, 1, 2)),  # correction arrives later and wins
        (_t(2020, 2, 1), "X", 2.0, None, _t(2020, 2, 1)),
        (_t(2020, 3, 1), "X", 3.0, 15, _t(2020, 3, 1)),
        (_t(2020, 3, 1), "X", 3.0, 15, _t(2020, 3, 1)),  # exact repeat
        (_t(2020, 3, 1), "x", 3.0, 1, _t(2020, 3, 1)),  # other case, other symbol
        (None, "X", 9.0, 99, _t(2020, 3, 1)),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    latest = {r.stock_ticket: (r.holding, r.updates) for r in hp.latest_holding_per_ticker(df).collect()}
    assert latest == {"X": (15, 5), "x": (1, 1)}
    changes = hp.holding_changes(df).where(F.col("stock_ticket") == "X").orderBy("timestamp").collect()
    assert [(r.holding, r.prev_holding, r.change, r.corrections) for r in changes] == [
        (12, None, None, 1), (None, 12, None, 0), (15, None, None, 1)
    ]


def test_month_end_positions_carry_forward(spark):
    rows = [(_t(2026, 9, 30, 23, 59, 59), "X", 2.0, 10, _t(2026, 9, 30)), (_t(2026, 11, 1), "X", 3.0, None, _t(2026, 11, 1))]
    out = hp.month_end_positions(spark.createDataFrame(rows, SCHEMA)).orderBy("month").collect()
    assert [(r.month, r.holding, r.position_value) for r in out] == [
        (dt.date(2026, 9, 1), 10, 20.0), (dt.date(2026, 10, 1), 10, 20.0),
        (dt.date(2026, 11, 1), None, None), (dt.date(2026, 12, 1), None, None),
    ]


def test_dividend_yield_by_year(spark):
    holdings = spark.createDataFrame(
        [(_t(2026, 1, 15), "X", 2.0, 10, _t(2026, 1, 15)), (_t(2026, 3, 1), "Z", 5.0, 0, _t(2026, 3, 1))], SCHEMA
    )
    dividends = spark.createDataFrame(
        [
            (_t(2026, 6, 1), "X", 0.5),
            (_t(2026, 7, 1), "X", None),  # no amount: pays nothing
            (_t(2025, 12, 1), "X", 1.0),  # before the first holding, a year without positions
            (_t(2026, 4, 1), "Z", 1.0),  # position value 0: no yield
            (_t(2025, 5, 1), "Y", 1.0),  # unknown symbol
        ],
        "timestamp TIMESTAMP_NTZ, stock_ticket STRING, amount DOUBLE",
    )
    out = hp.dividend_yield_by_year(hp.dividend_payout(dividends, holdings), hp.month_end_positions(holdings))
    got = {(r.stock_ticket, r.year): (r.total_amount, r.mean_position_value, r.dividend_yield) for r in out.collect()}
    assert got == {
        ("X", 2026): (5.0, 20.0, 0.25),
        ("X", 2025): (None, None, None),
        ("Z", 2026): (0.0, 0.0, None),
        ("Y", 2025): (None, None, None),
    }


def test_top_dividend_symbols_orders_and_limits(spark):
    payout = spark.createDataFrame(
        [
            (_t(2020, 1, 1), "A", 1.0, 10, 10.0),
            (_t(2021, 1, 1), "A", 1.0, None, None),
            (_t(2020, 1, 1), "B", 2.0, 5, 10.0),  # ties with A on total: symbol order decides
            (_t(2020, 1, 1), "C", 3.0, 10, 30.0),
            (_t(2020, 1, 1), "D", None, 10, None),  # pays nothing: not ranked
        ],
        "timestamp TIMESTAMP_NTZ, stock_ticket STRING, amount DOUBLE, holding BIGINT, dividend_amount DOUBLE",
    )
    got = [(r.stock_ticket, r.paid, r.total_amount) for r in hp.top_dividend_symbols(payout, 10).collect()]
    assert got == [("C", 1, 30.0), ("A", 1, 10.0), ("B", 1, 10.0)]
    assert [r.stock_ticket for r in hp.top_dividend_symbols(payout, 2).collect()] == ["C", "A"]


def test_cutoff_is_exclusive(spark):
    rows = [(_t(2023, 2, 28, 23, 59, 59, 999999), "X", 1.0, 1, _t(2023, 3, 1)), (_t(2023, 3, 1), "X", 1.0, 1, _t(2023, 3, 1)), (None, "X", 1.0, 1, _t(2023, 3, 1))]
    assert hp.holdings_before(spark.createDataFrame(rows, SCHEMA)).count() == 1


def test_cutoff_is_pushed_to_the_scan(spark):
    plan = hp.holdings_before(read_table(spark, tables_dir("sf0.01"), "holdings"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(timestamp), LessThan(timestamp," in plan


def test_monthly_load_reruns_and_order(spark):
    df = read_table(spark, tables_dir("sf0.001"), "holdings")
    path_a, path_b = fresh_location(spark, "months_a"), fresh_location(spark, "months_b")
    full = hp.load_months(df, path_a).collect()
    again = hp.load_months(df, path_a).collect()
    assert full == again and len(full) == 144
    months = [dt.date(2020, m, 1) for m in (5, 1, 3)]
    hp.load_months(df, path_b, months)
    got = {r.month: r.rows for r in hp.month_counts(spark, path_b).collect() if r.rows}
    want = {r.month: r.rows for r in full if r.month in months and r.rows}
    assert got == want
    # reloading a month with no rows empties it
    hp.load_months(df.limit(0), path_b, [dt.date(2020, 5, 1)])
    assert {r.month: r.rows for r in hp.month_counts(spark, path_b).collect()}[dt.date(2020, 5, 1)] == 0


def test_heavy_hitters_exact(spark):
    df = read_table(spark, tables_dir("sf0.01"), "holdings")
    got = {r.stock_ticket: r.rows_est for r in hp.heavy_hitter_tickers(df).collect()}
    n = df.where("stock_ticket IS NOT NULL").count()
    counts = {r[0]: r[1] for r in df.where("stock_ticket IS NOT NULL").groupBy("stock_ticket").count().collect()}
    assert got == {k: v for k, v in counts.items() if v >= 0.02 * n}
    assert "NRDQ" in got


def test_ticker_month_grid_size(spark):
    df = read_table(spark, tables_dir("odd"), "holdings")
    symbols = df.where("stock_ticket IS NOT NULL").select("stock_ticket").distinct().count()
    grid = hp.ticker_month_grid(df)
    assert grid.count() == 144 * symbols == grid.distinct().count()


def test_sample_rows_limit_returns_actual_rows(spark):
    from collections import Counter

    d = tables_dir("odd")
    table = Counter(map(tuple, read_table(spark, d, "holdings").collect()))
    for n in (16, 0, 10**9):
        got = Counter(map(tuple, hp.sample_rows_limit_job(spark, d, n).collect()))
        assert sum(got.values()) == min(n, sum(table.values()))
        assert all(table[row] >= count for row, count in got.items())
