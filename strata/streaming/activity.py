"""Per-symbol daily activity over a stream of holdings rows.

Two variants:

* ``run_activity_stream``: no row is ever dropped as late. The aggregate runs in update mode
  and every micro-batch's changed windows are written to ``output/batch=N`` with overwrite,
  so a retried batch replaces its own output and the current result is the latest row per
  window across batches (``read_activity``).
* ``run_watermarked_activity``: windows are finalised once the event-time watermark (largest
  position time seen minus the allowed lateness) passes their end; later rows for a
  finalised window are dropped. Append mode into a Parquet file sink gives exactly-once output.

Both are checkpointed: a restart resumes from the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.time import instant_to_ntz, ntz_to_instant
from strata.operators.latest import latest_per_key
from strata.sources import schemas


def activity_counts(rows: DataFrame) -> DataFrame:
    """updates and max_holding per (symbol, day of position time); works on batch or stream input."""
    valid = rows.where(F.col("stock_ticket").isNotNull() & F.col("timestamp").isNotNull())
    return valid.groupBy("stock_ticket", F.window("timestamp", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("updates"), F.max("holding").alias("max_holding")
    ).select(
        "stock_ticket",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "updates",
        "max_holding",
    )


def read_holdings_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.HOLDINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def _write_batch(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    return write


def run_activity_stream(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Process every file available under ``source`` and stop (``availableNow`` trigger)."""
    counts = activity_counts(read_holdings_stream(spark, source, max_files_per_trigger))
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_write_batch(output))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_activity(spark: SparkSession, output: str) -> DataFrame:
    """The current count per window: its row from the latest batch that updated it."""
    batches = spark.read.schema(
        "stock_ticket STRING, window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, updates BIGINT, "
        "max_holding BIGINT, batch BIGINT"
    ).parquet(output)
    latest = latest_per_key(batches, ["stock_ticket", "window_start"], ["batch"])
    return latest.select("stock_ticket", "window_start", "window_end", "updates", "max_holding")


def watermarked_counts(rows: DataFrame, lateness: str) -> DataFrame:
    """Daily counts on an instant event time with a watermark; window bounds back as NTZ."""
    valid = rows.where(F.col("stock_ticket").isNotNull() & F.col("timestamp").isNotNull())
    timed = valid.withColumn("__event", ntz_to_instant("timestamp")).withWatermark("__event", lateness)
    return timed.groupBy("stock_ticket", F.window("__event", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("updates"), F.max("holding").alias("max_holding")
    ).select(
        "stock_ticket",
        instant_to_ntz(F.col("w.start")).alias("window_start"),
        instant_to_ntz(F.col("w.end")).alias("window_end"),
        "updates",
        "max_holding",
    )


def run_watermarked_activity(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    lateness: str = "1 hour",
    max_files_per_trigger: int | None = None,
) -> None:
    """Daily counts finalised after ``lateness``; rows later than that are dropped."""
    counts = watermarked_counts(read_holdings_stream(spark, source, max_files_per_trigger), lateness)
    query = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_watermarked_activity(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(
        "stock_ticket STRING, window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, updates BIGINT, max_holding BIGINT"
    ).parquet(output)
