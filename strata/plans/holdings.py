"""Stock holdings and dividends: keyed time series of positions per symbol.

A holdings row states the number of shares held from its ``timestamp`` on, until the next row
of the symbol; rows may arrive late (``received_at``) and later rows at the same time correct
earlier ones. Dividends are paid on the holding in force at their date (an as-of join).

Symbols are compared as exact text: ``"NRDQ"``, ``"nrdq"`` and ``"NRDQ "`` are different keys.
One symbol may carry a large share of all rows, so per-symbol work is done with map-side
pre-aggregation (``max_by``) or spread over (symbol, time bucket) pairs, never by sorting all of
a symbol's rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.asof import PreparedRight, asof_join, asof_join_prepared, day_bucket, prepare_right
from strata.operators.ordering import null_lowest_key
from strata.operators.sequence import previous_value
from strata.sources import schemas
from strata.sources.tables import fresh_location, read_table, write_partitioned

FIRST_MONTH = dt.date(2015, 1, 1)
LAST_MONTH = dt.date(2026, 12, 1)

# Holdings stored partitioned by calendar month.
MONTHLY_TABLE = T.StructType([*schemas.HOLDINGS.fields, T.StructField("month", T.DateType())])

# Order of holdings rows at equal position time: later arrival, then larger holding (NULL lowest).
TIE_BREAK = ("received_at", "holding")


def _ntz(value: dt.date | dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal (a date means its first instant)."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def _month(c: Column | str) -> Column:
    return F.trunc((F.col(c) if isinstance(c, str) else c).cast("date"), "month")


# ---------------------------------------------------------------------------------------
# Dividend payout
# ---------------------------------------------------------------------------------------


def _payout(dividends: DataFrame, holdings: DataFrame, with_match: bool, bucket=day_bucket) -> DataFrame:
    right = holdings.withColumn("__matched", F.lit(True)) if with_match else holdings
    cols = {"holding": "holding", "__matched": "__matched"} if with_match else {"holding": "holding"}
    left = dividends.select("timestamp", "stock_ticket", "amount")
    joined = asof_join(left, right, ["stock_ticket"], "timestamp", "timestamp", cols, TIE_BREAK, bucket)
    return joined.withColumn("dividend_amount", (F.col("amount") * F.col("holding")).cast("double"))


def prepare_holdings(holdings: DataFrame, bucket=day_bucket) -> PreparedRight:
    """Holdings laid out as the right side of the payout join (reusable across dividend batches)."""
    return prepare_right(holdings, ["stock_ticket"], "timestamp", {"holding": "holding"}, TIE_BREAK, bucket)


def pay_dividends(dividends: DataFrame, prepared: PreparedRight) -> DataFrame:
    """``dividend_payout`` against holdings prepared once with ``prepare_holdings``."""
    left = dividends.select("timestamp", "stock_ticket", "amount")
    joined = asof_join_prepared(left, prepared, "timestamp")
    return joined.withColumn("dividend_amount", (F.col("amount") * F.col("holding")).cast("double")).select(
        "timestamp", "stock_ticket", "amount", "holding", "dividend_amount"
    )


def dividend_payout(dividends: DataFrame, holdings: DataFrame, bucket=day_bucket) -> DataFrame:
    """Each dividend with the holding in force at its date and ``dividend_amount`` = amount x holding.

    One output row per dividend row. The holding in force is the holdings row of the same
    symbol with the latest timestamp at or before the dividend's, then the latest arrival,
    then the largest holding; a matched NULL holding stays NULL.
    """
    return _payout(dividends, holdings, False, bucket).select(
        "timestamp", "stock_ticket", "amount", "holding", "dividend_amount"
    )


def unmatched_dividends(dividends: DataFrame, holdings: DataFrame) -> DataFrame:
    """Dividends that pay nothing, with the first reason that applies."""
    paid = _payout(dividends, holdings, True)
    known = (
        holdings.where(F.col("stock_ticket").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("stock_ticket")
        .agg(F.lit(True).alias("__known"))
    )
    rows = paid.where(F.col("dividend_amount").isNull()).join(known, on="stock_ticket", how="left")
    reason = (
        F.when(F.col("amount").isNull(), F.lit("no_amount"))
        .when(F.col("__known").isNull(), F.lit("unknown_ticker"))
        .when(F.col("__matched").isNull(), F.lit("before_first_holding"))
        .otherwise(F.lit("no_holding"))
    )
    return rows.select("timestamp", "stock_ticket", "amount", reason.alias("reason"))


def dividend_income_by_year(payout: DataFrame) -> DataFrame:
    """Dividend rows, paid rows and total paid per (symbol, calendar year)."""
    return payout.groupBy("stock_ticket", F.year("timestamp").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count("dividend_amount").alias("paid"),
        F.sum("dividend_amount").alias("total_amount"),
    )


# ---------------------------------------------------------------------------------------
# Positions
# ---------------------------------------------------------------------------------------


def _valid(holdings: DataFrame) -> DataFrame:
    return holdings.where(F.col("stock_ticket").isNotNull() & F.col("timestamp").isNotNull())


def latest_holding_per_ticker(holdings: DataFrame) -> DataFrame:
    """The position in force now for each symbol, and the symbol's number of rows."""
    order = null_lowest_key("timestamp", *TIE_BREAK, "stock_value")
    return (
        _valid(holdings)
        .groupBy("stock_ticket")
        .agg(
            F.max_by(F.struct("timestamp", "holding", "stock_value"), order).alias("__row"),
            F.count(F.lit(1)).alias("updates"),
        )
        .select("stock_ticket", "__row.timestamp", "__row.holding", "__row.stock_value", "updates")
    )


def month_end_positions(holdings: DataFrame, last_month: dt.date = LAST_MONTH) -> DataFrame:
    """Holding, price and value of every symbol at each month end from its first month.

    The last row of each (symbol, month) comes from a grouped ``max_by`` (partial map-side).
    Each such month then fills itself and the months up to the symbol's next month with rows,
    found by a ``lead`` over the symbol's months (at most one row per month, so bounded
    however many rows the symbol carries). One scan of holdings and no join.
    """
    rows = _valid(holdings)
    order = null_lowest_key("timestamp", *TIE_BREAK, "stock_value")
    end = F.lit(last_month).cast("date")
    per_month = (
        rows.groupBy("stock_ticket", _month("timestamp").alias("__from"))
        .agg(F.max_by(F.struct("holding", "stock_value"), order).alias("__pos"))
        .where(F.col("__from") <= end)
    )
    w = Window.partitionBy("stock_ticket").orderBy("__from")
    until = F.least(F.add_months(F.lead("__from").over(w), -1), end)
    spans = per_month.withColumn("__until", until)
    filled = spans.select(
        "stock_ticket",
        F.explode(F.sequence(F.col("__from"), F.col("__until"), F.expr("INTERVAL 1 MONTH"))).alias("month"),
        "__pos",
    )
    return filled.select(
        "stock_ticket",
        "month",
        F.col("__pos.holding").alias("holding"),
        F.col("__pos.stock_value").alias("stock_value"),
        (F.col("__pos.holding") * F.col("__pos.stock_value")).cast("double").alias("position_value"),
    )


def dividend_yield_by_year(payout: DataFrame, positions: DataFrame) -> DataFrame:
    """Dividends paid per (symbol, year) over the mean month-end position value of that year.

    Both sides are reduced to one row per (symbol, year) before they meet (partial aggregates
    map-side), so the join carries at most symbols x years rows whatever the holdings volume.
    Every dividend (symbol, year) is kept; the yield is NULL without positions or when their
    mean value is 0.
    """
    income = dividend_income_by_year(payout)
    mean_value = positions.groupBy("stock_ticket", F.year("month").cast("int").alias("year")).agg(
        F.avg("position_value").alias("mean_position_value")
    )
    joined = income.join(mean_value, on=["stock_ticket", "year"], how="left")
    return joined.select(
        "stock_ticket",
        "year",
        "total_amount",
        "mean_position_value",
        F.try_divide(F.col("total_amount"), F.nullif(F.col("mean_position_value"), F.lit(0.0))).alias("dividend_yield"),
    )


def top_dividend_symbols(payout: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` symbols that received the most dividends in total, largest first (ties by symbol).

    A top-k report: the limit is the feature. The per-symbol totals are a partial aggregate
    map-side, and the ordered limit keeps only ``n`` rows per task before the final merge.
    Symbols whose dividends all paid nothing are not ranked.
    """
    totals = payout.groupBy("stock_ticket").agg(
        F.count("dividend_amount").alias("paid"), F.sum("dividend_amount").alias("total_amount")
    )
    return (
        totals.where(F.col("total_amount").isNotNull())
        .orderBy(F.col("total_amount").desc(), F.col("stock_ticket").asc_nulls_last())
        .limit(int(n))
    )


def portfolio_value_by_month(positions: DataFrame) -> DataFrame:
    """Symbols holding a position and total position value at each month end."""
    return positions.groupBy("month").agg(
        F.count("holding").alias("symbols"),
        F.sum("position_value").alias("total_value"),
    )


def effective_positions(holdings: DataFrame) -> DataFrame:
    """One row per (symbol, time): the latest arrival, then the largest holding, then the highest price.

    ``corrections`` counts the other rows at that time. A partial aggregate, so a time with very many rows
    costs one row per task.
    """
    order = null_lowest_key(*TIE_BREAK, "stock_value")
    return (
        _valid(holdings)
        .groupBy("stock_ticket", "timestamp")
        .agg(F.max_by(F.struct("holding", "stock_value"), order).alias("__row"), (F.count(F.lit(1)) - 1).alias("corrections"))
        .select("stock_ticket", "timestamp", "__row.holding", "__row.stock_value", "corrections")
    )


def holding_changes(holdings: DataFrame) -> DataFrame:
    """Effective holding at each distinct (symbol, time), the previous one and the change.

    The lag runs within (symbol, day) and carries the previous day's last holding into each day's
    first row, so a symbol with very many rows is spread over day-sized window partitions.
    """
    out = previous_value(effective_positions(holdings), ["stock_ticket"], "timestamp", "holding", "prev_holding", day_bucket)
    return out.select(
        "stock_ticket", "timestamp", "holding", "prev_holding", (F.col("holding") - F.col("prev_holding")).alias("change"), "corrections"
    )


def late_arrival_by_month(holdings: DataFrame) -> DataFrame:
    """Rows, rows late by more than an hour or a day, and the largest delay, per month."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("received_at"))
    hour, day = F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 DAY")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    agg = holdings.where(F.col("timestamp").isNotNull()).groupBy(_month("timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        n(F.col("received_at") > F.col("timestamp") + hour).alias("late_1h"),
        n(F.col("received_at") > F.col("timestamp") + day).alias("late_1d"),
        F.max(delay_us).alias("__max_us"),
    )
    max_s = (F.col("__max_us") - F.col("__max_us") % F.lit(1_000_000)) / F.lit(1_000_000)
    return agg.select("month", "rows", "late_1h", "late_1d", max_s.cast("long").alias("max_delay_seconds"))


def month_sequence(first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> Column:
    """Array of month starts from ``first`` through ``last``."""
    return F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))


def ticker_month_grid(holdings: DataFrame, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> DataFrame:
    """Every (symbol, month) pair: each distinct symbol row generates its months (no join)."""
    symbols = holdings.where(F.col("stock_ticket").isNotNull()).select("stock_ticket").distinct()
    return symbols.select("stock_ticket", F.explode(month_sequence(first, last)).alias("month"))


def holdings_before(holdings: DataFrame, cutoff: dt.date | dt.datetime = dt.date(2023, 3, 1)) -> DataFrame:
    """Rows strictly before the cut-off instant (a date means its first instant)."""
    return holdings.where(F.col("timestamp") < _ntz(cutoff))


def load_months(
    holdings: DataFrame,
    table_path: str,
    months: list[dt.date] | None = None,
    first: dt.date = FIRST_MONTH,
    last: dt.date = LAST_MONTH,
) -> DataFrame:
    """Load holdings into a table partitioned by calendar month, replacing only the loaded months.

    ``months`` (default: every month from ``first`` through ``last``) are written with dynamic
    partition overwrite; a listed month without rows gets an empty partition, so reloading any
    month, in any order, leaves the same table. Listed months may lie outside ``first``..``last``.
    Returns rows per month of the range.
    """
    spark = holdings.sparkSession
    months = None if months is None else [m.replace(day=1) for m in months]
    lo, hi = _ntz(min([first, *(months or [])])), _ntz(_next_month(max([last, *(months or [])])))
    rows = holdings.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi)).withColumn(
        "month", _month("timestamp")
    )
    if months is not None:
        rows = rows.where(F.col("month").isin([F.lit(m).cast("date") for m in months]))
    write_partitioned(rows, table_path, "month", ["stock_ticket", "timestamp"])
    listed = months if months is not None else _months(first, last)
    present = {r[0] for r in rows.select("month").distinct().collect()}
    empty = spark.createDataFrame([], schemas.HOLDINGS)
    for m in listed:
        if m not in present:
            empty.write.mode("overwrite").parquet(f"{table_path}/month={m.isoformat()}")
    return month_counts(spark, table_path, first, last)


def month_counts(spark: SparkSession, table_path: str, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> DataFrame:
    """Rows per month of a month-partitioned holdings table, 0 for empty months."""
    table = spark.read.schema(MONTHLY_TABLE).parquet(table_path)
    counts = table.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))
    frame = spark.range(1).select(F.explode(month_sequence(first, last)).alias("month"))
    return frame.join(counts, on="month", how="left").select("month", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def _next_month(d: dt.date) -> dt.date:
    return dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)


def _months(first: dt.date, last: dt.date) -> list[dt.date]:
    out, m = [], dt.date(first.year, first.month, 1)
    while m <= last:
        out.append(m)
        m = _next_month(m)
    return out


def rows_per_symbol_sql(spark: SparkSession, holdings: DataFrame) -> DataFrame:
    """Program -> SQL -> program: filter in the DataFrame API, count per symbol in SQL."""
    named = holdings.where(F.col("stock_ticket").isNotNull())
    counted = spark.sql("SELECT stock_ticket, COUNT(*) AS rows FROM {t} GROUP BY stock_ticket", t=named)
    return counted.select("stock_ticket", F.col("rows").cast("long").alias("rows"))


def heavy_hitter_tickers(holdings: DataFrame, share: float = 0.02) -> DataFrame:
    """Symbols holding at least ``share`` of the rows with a symbol, with their counts.

    Counts are exact: a grouped count is pre-aggregated map-side, so it costs one row per
    symbol and task however skewed the symbols are. The total is a scalar subquery summing
    those counts, so both read the same shuffle output and holdings is scanned once.
    """
    rows = holdings.where(F.col("stock_ticket").isNotNull())
    counts = rows.groupBy("stock_ticket").agg(F.count(F.lit(1)).alias("rows_est"))
    n = counts.agg(F.sum("rows_est")).scalar()
    return counts.where(F.col("rows_est") >= F.lit(share) * n).select(
        "stock_ticket", "rows_est", (F.col("rows_est") / n).cast("double").alias("share_est")
    )


# ---------------------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------------------


def _holdings(spark, tables_dir):
    return read_table(spark, tables_dir, "holdings")


def _dividends(spark, tables_dir):
    return read_table(spark, tables_dir, "dividends")


def dividend_payout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dividend_payout(_dividends(spark, tables_dir), _holdings(spark, tables_dir))


def unmatched_dividends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_dividends(_dividends(spark, tables_dir), _holdings(spark, tables_dir))


def dividend_income_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dividend_income_by_year(dividend_payout_job(spark, tables_dir))


def latest_holding_per_ticker_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_holding_per_ticker(_holdings(spark, tables_dir))


def month_end_positions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_end_positions(_holdings(spark, tables_dir))


def portfolio_value_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio_value_by_month(month_end_positions_job(spark, tables_dir))


def dividend_yield_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dividend_yield_by_year(dividend_payout_job(spark, tables_dir), month_end_positions_job(spark, tables_dir))


def top_dividend_symbols_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_dividend_symbols(dividend_payout_job(spark, tables_dir))


def holding_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holding_changes(_holdings(spark, tables_dir))


def late_arrival_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrival_by_month(_holdings(spark, tables_dir))


def ticker_month_grid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticker_month_grid(_holdings(spark, tables_dir))


def holdings_before_cutoff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdings_before(_holdings(spark, tables_dir))


def holdings_monthly_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_months(_holdings(spark, tables_dir), f"{fresh_location(spark, 'holdings_monthly')}/holdings")


def sql_over_frame_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rows_per_symbol_sql(spark, _holdings(spark, tables_dir))


def heavy_hitter_tickers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitter_tickers(_holdings(spark, tables_dir))


def sample_rows_limit_job(spark: SparkSession, tables_dir: str, n: int = 16) -> DataFrame:
    """Any ``n`` rows of holdings: a limit is the feature here, not a shortcut."""
    return _holdings(spark, tables_dir).limit(int(n))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each query returns; the tests compare against it.
# ---------------------------------------------------------------------------------------

# One row per (symbol, time): the latest arrival, then the largest holding, then price.
SQL_EFFECTIVE_HOLDINGS = """
SELECT * FROM holdings WHERE stock_ticket IS NOT NULL AND timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stock_ticket, timestamp
  ORDER BY received_at DESC NULLS LAST, holding DESC NULLS LAST, stock_value DESC NULLS LAST) = 1
"""

DIVIDEND_PAYOUT_SQL = f"""
WITH h AS ({SQL_EFFECTIVE_HOLDINGS})
SELECT d.timestamp, d.stock_ticket, d.amount, h.holding, d.amount * h.holding AS dividend_amount
FROM dividends d ASOF LEFT JOIN h ON d.stock_ticket = h.stock_ticket AND d.timestamp >= h.timestamp
"""

UNMATCHED_DIVIDENDS_SQL = f"""
WITH h AS ({SQL_EFFECTIVE_HOLDINGS})
SELECT d.timestamp, d.stock_ticket, d.amount,
  CASE WHEN d.amount IS NULL THEN 'no_amount'
       WHEN d.stock_ticket NOT IN (SELECT stock_ticket FROM h) THEN 'unknown_ticker'
       WHEN h.timestamp IS NULL THEN 'before_first_holding'
       ELSE 'no_holding' END AS reason
FROM dividends d ASOF LEFT JOIN h ON d.stock_ticket = h.stock_ticket AND d.timestamp >= h.timestamp
WHERE d.amount * h.holding IS NULL
"""

DIVIDEND_INCOME_BY_YEAR_SQL = f"""
WITH p AS ({DIVIDEND_PAYOUT_SQL})
SELECT stock_ticket, CAST(year(timestamp) AS INTEGER) AS year, count(*) AS payments,
       count(dividend_amount) AS paid, sum(dividend_amount) AS total_amount
FROM p GROUP BY 1, 2
"""

LATEST_HOLDING_PER_TICKER_SQL = """
SELECT stock_ticket, timestamp, holding, stock_value, updates FROM (
  SELECT *, count(*) OVER (PARTITION BY stock_ticket) AS updates FROM holdings
  WHERE stock_ticket IS NOT NULL AND timestamp IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY stock_ticket ORDER BY timestamp DESC, received_at DESC NULLS LAST,
  holding DESC NULLS LAST, stock_value DESC NULLS LAST) = 1
"""

MONTH_END_POSITIONS_SQL = f"""
WITH h AS ({SQL_EFFECTIVE_HOLDINGS}),
firsts AS (SELECT stock_ticket, CAST(date_trunc('month', min(timestamp)) AS DATE) AS first FROM h GROUP BY 1),
grid AS (SELECT stock_ticket, CAST(m AS DATE) AS month,
                CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) - INTERVAL 1 MICROSECOND AS month_end
         FROM firsts, generate_series(CAST(first AS TIMESTAMP), TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) g(m)
         WHERE first <= DATE '2026-12-01')
SELECT g.stock_ticket, g.month, h.holding, h.stock_value, h.holding * h.stock_value AS position_value
FROM grid g ASOF LEFT JOIN h ON g.stock_ticket = h.stock_ticket AND g.month_end >= h.timestamp
"""

HOLDING_CHANGES_SQL = """
WITH r AS (
  SELECT stock_ticket, timestamp, holding,
         count(*) OVER (PARTITION BY stock_ticket, timestamp) - 1 AS corrections,
         row_number() OVER (PARTITION BY stock_ticket, timestamp ORDER BY received_at DESC NULLS LAST,
                            holding DESC NULLS LAST) AS rn
  FROM holdings WHERE stock_ticket IS NOT NULL AND timestamp IS NOT NULL),
e AS (SELECT * FROM r WHERE rn = 1)
SELECT stock_ticket, timestamp, holding,
       lag(holding) OVER (PARTITION BY stock_ticket ORDER BY timestamp) AS prev_holding,
       holding - lag(holding) OVER (PARTITION BY stock_ticket ORDER BY timestamp) AS change,
       CAST(corrections AS BIGINT) AS corrections
FROM e
"""

LATE_ARRIVAL_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month, count(*) AS rows,
  count(*) FILTER (WHERE received_at > timestamp + INTERVAL 1 HOUR) AS late_1h,
  count(*) FILTER (WHERE received_at > timestamp + INTERVAL 1 DAY) AS late_1d,
  CAST(trunc(max(epoch_us(received_at) - epoch_us(timestamp)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM holdings WHERE timestamp IS NOT NULL GROUP BY 1
"""

TICKER_MONTH_GRID_SQL = """
SELECT t.stock_ticket, CAST(m AS DATE) AS month
FROM (SELECT DISTINCT stock_ticket FROM holdings WHERE stock_ticket IS NOT NULL) t,
     generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) g(m)
"""

HOLDINGS_BEFORE_CUTOFF_SQL = "SELECT * FROM holdings WHERE timestamp < TIMESTAMP '2023-03-01 00:00:00'"

HOLDINGS_MONTHLY_LOAD_SQL = """
WITH months AS (SELECT CAST(m AS DATE) AS month
                FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) g(m)),
     c AS (SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month, count(*) AS rows FROM holdings
           WHERE timestamp >= TIMESTAMP '2015-01-01' AND timestamp < TIMESTAMP '2027-01-01' GROUP BY 1)
SELECT months.month, coalesce(c.rows, 0) AS rows FROM months LEFT JOIN c ON months.month = c.month
"""

SQL_OVER_FRAME_SQL = "SELECT stock_ticket, count(*) AS rows FROM holdings WHERE stock_ticket IS NOT NULL GROUP BY 1"

HEAVY_HITTER_TICKERS_SQL = """
WITH c AS (SELECT stock_ticket, count(*) AS rows_est FROM holdings WHERE stock_ticket IS NOT NULL GROUP BY 1),
     n AS (SELECT count(*) AS n FROM holdings WHERE stock_ticket IS NOT NULL)
SELECT stock_ticket, rows_est, rows_est / n AS share_est FROM c, n WHERE rows_est >= 0.02 * n
"""

TICKER_DAILY_ACTIVITY_SQL = """
SELECT stock_ticket, date_trunc('day', timestamp) AS window_start,
       date_trunc('day', timestamp) + INTERVAL 1 DAY AS window_end,
       count(*) AS updates, max(holding) AS max_holding
FROM holdings WHERE stock_ticket IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2, 3
"""

PORTFOLIO_VALUE_BY_MONTH_SQL = f"""
SELECT month, count(holding) AS symbols, sum(position_value) AS total_value
FROM ({MONTH_END_POSITIONS_SQL}) GROUP BY month
"""

DIVIDEND_YIELD_BY_YEAR_SQL = f"""
WITH d AS ({DIVIDEND_INCOME_BY_YEAR_SQL}),
p AS (SELECT stock_ticket, CAST(year(month) AS INTEGER) AS year, avg(position_value) AS mean_position_value
      FROM ({MONTH_END_POSITIONS_SQL}) GROUP BY 1, 2)
SELECT d.stock_ticket, d.year, d.total_amount, p.mean_position_value,
       CASE WHEN p.mean_position_value <> 0 THEN d.total_amount / p.mean_position_value END AS dividend_yield
FROM d LEFT JOIN p ON d.stock_ticket = p.stock_ticket AND d.year = p.year
"""

TOP_DIVIDEND_SYMBOLS_SQL = f"""
SELECT stock_ticket, count(dividend_amount) AS paid, sum(dividend_amount) AS total_amount
FROM ({DIVIDEND_PAYOUT_SQL}) GROUP BY stock_ticket HAVING sum(dividend_amount) IS NOT NULL
ORDER BY total_amount DESC, stock_ticket ASC NULLS LAST LIMIT 10
"""
