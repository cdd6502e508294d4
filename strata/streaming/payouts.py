"""Dividends paid as they arrive on a stream, joined as-of to a static holdings table.

Window functions are not allowed on a streaming DataFrame, so each micro-batch of dividends is
handed to ``foreachBatch`` and paid with the batch as-of join. The holdings side is prepared
once before the stream starts: the list of (symbol, day) pairs holding rows, which the join
uses to find the day a position is carried in from, is written next to the checkpoint, so a
micro-batch only reads the holdings of the days it needs. The batch's payouts are written to
``output/batch=N`` with overwrite: a retried batch replaces its own rows, and the checkpoint
makes a restarted query resume after the last committed batch, so each dividend is paid once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans.holdings import pay_dividends, prepare_holdings
from strata.sources import schemas

PAYOUT_DDL = "timestamp TIMESTAMP_NTZ, stock_ticket STRING, amount DOUBLE, holding BIGINT, dividend_amount DOUBLE"


def run_payout_stream(
    spark: SparkSession,
    dividend_source: str,
    holdings: DataFrame,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Pay every dividend file available under ``dividend_source``, then stop."""
    reader = spark.readStream.schema(schemas.DIVIDENDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    dividends = reader.parquet(dividend_source)

    prepared = prepare_holdings(holdings)
    buckets_path = f"{checkpoint}_holdings_days"
    prepared.buckets.write.mode("overwrite").parquet(buckets_path)
    prepared = prepared.with_buckets(spark.read.parquet(buckets_path))

    def pay(batch: DataFrame, batch_id: int) -> None:
        pay_dividends(batch, prepared).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    query = (
        dividends.writeStream.foreachBatch(pay)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_payouts(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(PAYOUT_DDL + ", batch BIGINT").parquet(output).drop("batch")
