"""Gains realised by selling shares, and dividends to settle again after late or corrected holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.asof import asof_join_known, day_bucket
from strata.operators.sequence import previous_value, running_total
from strata.plans.holdings import SQL_EFFECTIVE_HOLDINGS, TIE_BREAK, dividend_payout, effective_positions
from strata.sources.tables import read_table


def trades(holdings: DataFrame) -> DataFrame:
    """Shares bought and sold at each time, from the changes of a symbol's effective holding.

    The first position is bought. Times whose effective row has no holding, a negative one or no price are left out.
    """
    usable = effective_positions(holdings).where("holding >= 0 AND stock_value IS NOT NULL")
    moved = previous_value(usable, ["stock_ticket"], "timestamp", "holding", "before", day_bucket)
    change = F.col("holding") - F.coalesce("before", F.lit(0))
    return moved.select(
        "stock_ticket", "timestamp", F.greatest(change, F.lit(0)).alias("bought"), F.greatest(-change, F.lit(0)).alias("sold"),
        F.col("stock_value").alias("price"),
    ).where("bought > 0 OR sold > 0")


def realised_gains(holdings: DataFrame) -> DataFrame:
    """Shares sold, proceeds, cost and gain per symbol and calendar year, the oldest shares being sold first.

    Number a symbol's shares in the order in which they were bought. They are sold in the same order, so the sales of a year take one run
    of numbers, and so does each purchase. The cost of a year's sales is the overlap of its run with those of the purchases, times
    their prices. A purchase is compared with the years of its own symbol only, and no queue is replayed.
    """
    moved = trades(holdings).checkpoint()
    years = moved.where("sold > 0").groupBy("stock_ticket", F.year("timestamp").alias("year")).agg(
        F.sum("sold").alias("shares_sold"), F.sum(F.col("sold") * F.col("price")).alias("proceeds")
    )
    # One row per symbol, with as many entries as it has years with sales.
    sales = years.groupBy("stock_ticket").agg(F.sort_array(F.collect_list(F.struct("year", "shares_sold"))).alias("sales"))
    start = F.aggregate(
        F.filter("sales", lambda earlier: earlier["year"] < F.col("sale.year")), F.lit(0).cast("long"), lambda n, s: n + s["shares_sold"]
    )
    runs = sales.select("stock_ticket", "sales", F.explode("sales").alias("sale")).select(
        "stock_ticket", F.struct("sale.year", start.alias("start"), (start + F.col("sale.shares_sold")).alias("stop")).alias("run")
    )
    runs = runs.groupBy("stock_ticket").agg(F.collect_list("run").alias("runs"))

    purchases = running_total(
        moved.where("bought > 0").drop("sold"), ["stock_ticket"], "timestamp", "bought", "first", day_bucket
    ).withColumn("last", F.col("first") + F.col("bought"))
    met = F.filter("runs", lambda run: (run["start"] < F.col("last")) & (run["stop"] > F.col("first")))
    parts = purchases.join(runs, "stock_ticket").select("stock_ticket", "price", "first", "last", F.explode(met).alias("run"))
    shares = F.least("last", "run.stop") - F.greatest("first", "run.start")
    costs = parts.groupBy("stock_ticket", F.col("run.year").alias("year")).agg(F.sum(shares * F.col("price")).alias("cost"))
    return years.join(costs, ["stock_ticket", "year"]).select(
        "stock_ticket", "year", "shares_sold", "proceeds", "cost", (F.col("proceeds") - F.col("cost")).alias("gain")
    )


def dividend_corrections(dividends: DataFrame, holdings: DataFrame) -> DataFrame:
    """Dividends paid on another holding than the one now known to have been in force, and the amount still owed.

    ``paid_holding`` comes from the holdings rows that had arrived by the dividend's date, ``holding`` from all rows. Both stay NULL where
    nothing matches or the matched row has no holding, and count as 0 then. A negative ``correction`` means too much was paid.
    """
    due = dividend_payout(dividends.where("amount IS NOT NULL"), holdings).drop("dividend_amount")
    both = asof_join_known(
        due, holdings.withColumnRenamed("holding", "known_holding"), ["stock_ticket"], "timestamp", "timestamp", "received_at",
        {"paid_holding": "known_holding"}, [name.replace("holding", "known_holding") for name in TIE_BREAK],
    )
    missing = F.coalesce("holding", F.lit(0)) - F.coalesce("paid_holding", F.lit(0))
    return both.where(missing != 0).select(
        "timestamp", "stock_ticket", "amount", "paid_holding", "holding", (F.col("amount") * missing).alias("correction")
    )


# ---------------------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------------------


def realised_gains_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return realised_gains(read_table(spark, tables_dir, "holdings"))


def dividend_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dividend_corrections(read_table(spark, tables_dir, "dividends"), read_table(spark, tables_dir, "holdings"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each query returns; the tests compare against it.
# ---------------------------------------------------------------------------------------

REALISED_GAINS_SQL = f"""
WITH e AS ({SQL_EFFECTIVE_HOLDINGS}),
m AS (SELECT stock_ticket, timestamp, stock_value AS price,
        holding - coalesce(lag(holding) OVER (PARTITION BY stock_ticket ORDER BY timestamp), 0) AS change
      FROM e WHERE holding >= 0 AND stock_value IS NOT NULL),
b AS (SELECT *, sum(change) OVER (PARTITION BY stock_ticket ORDER BY timestamp) AS stop FROM m WHERE change > 0),
s AS (SELECT *, sum(-change) OVER (PARTITION BY stock_ticket ORDER BY timestamp) AS stop FROM m WHERE change < 0),
c AS (SELECT s.stock_ticket, s.timestamp, sum((least(b.stop, s.stop) - greatest(b.stop - b.change, s.stop + s.change)) * b.price) AS cost
      FROM s JOIN b ON b.stock_ticket = s.stock_ticket AND b.stop > s.stop + s.change AND b.stop - b.change < s.stop GROUP BY 1, 2)
SELECT stock_ticket, CAST(year(timestamp) AS INTEGER) AS year, CAST(sum(-change) AS BIGINT) AS shares_sold,
       sum(-change * price) AS proceeds, sum(cost) AS cost, sum(-change * price) - sum(cost) AS gain
FROM s JOIN c USING (stock_ticket, timestamp) GROUP BY 1, 2
"""

DIVIDEND_CORRECTIONS_SQL = f"""
WITH e AS ({SQL_EFFECTIVE_HOLDINGS}),
d AS (SELECT row_number() OVER () AS n, * FROM dividends WHERE amount IS NOT NULL),
k AS (SELECT d.n, h.holding FROM d JOIN holdings h
      ON d.stock_ticket = h.stock_ticket AND h.timestamp <= d.timestamp AND h.received_at <= d.timestamp
      QUALIFY row_number() OVER (PARTITION BY n ORDER BY h.timestamp DESC, h.received_at DESC, h.holding DESC NULLS LAST) = 1)
SELECT d.timestamp, d.stock_ticket, d.amount, k.holding AS paid_holding, e.holding,
       d.amount * (coalesce(e.holding, 0) - coalesce(k.holding, 0)) AS correction
FROM d ASOF LEFT JOIN e ON d.stock_ticket = e.stock_ticket AND d.timestamp >= e.timestamp LEFT JOIN k ON k.n = d.n
WHERE coalesce(e.holding, 0) <> coalesce(k.holding, 0)
"""
