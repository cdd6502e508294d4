"""Tables with a version history on plain Parquet.

Layout under a table folder::

    data/version=N/   full state after version N (copy-on-write)
    log/              one row per write: version, operation, rows, total_amount, written_at

A new version is written next to the old ones, so every earlier state stays readable and
a reader never sees a half-written table (the log row is appended only after the data write
finishes). Row count and totals are gathered with ``observe`` during that same write, so the
history needs no second scan. One writer at a time is assumed; there are no transactions.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.tables import read_if_present

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.IntegerType()),
        T.StructField("operation", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("total_amount", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)


def _data(path: str, version: int | None = None) -> str:
    return f"{path}/data" if version is None else f"{path}/data/version={int(version)}"


def write_version(df: DataFrame, path: str, version: int, operation: str, amount: str | None = None) -> None:
    """Store ``df`` as version ``version`` of the table at ``path`` and log it.

    Rewriting the same version replaces it (a retried job leaves one copy).
    """
    spark = df.sparkSession
    obs = Observation(f"version_{version}")
    metrics = [F.count(F.lit(1)).alias("rows")]
    metrics.append(F.sum(F.col(amount)).cast("long").alias("total") if amount else F.lit(None).cast("long").alias("total"))
    observed = df.observe(obs, *metrics)
    observed.write.mode("overwrite").parquet(_data(path, version))
    m = obs.get
    total = None if m["total"] is None else int(m["total"])
    log_row = [(int(version), operation, int(m["rows"]), total, datetime.datetime.now(datetime.timezone.utc))]
    spark.createDataFrame(log_row, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/log")


def history(spark: SparkSession, path: str) -> DataFrame:
    """The version log, one row per version (the latest write wins if a version was rewritten)."""
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{path}/log")
    entry = F.max_by(F.struct("operation", "rows", "total_amount"), F.col("written_at"))
    return log.groupBy("version").agg(entry.alias("__e")).select(
        "version", "__e.operation", "__e.rows", "__e.total_amount"
    )


def last_version_or_none(spark: SparkSession, path: str) -> int | None:
    """The latest version's number, or None for a table that was never written."""
    return read_if_present(spark, f"{path}/log", LOG_SCHEMA).agg(F.max("version")).first()[0]


def latest_version(spark: SparkSession, path: str) -> int:
    version = last_version_or_none(spark, path)
    if version is None:
        raise FileNotFoundError(f"no versions written under {path}")
    return version


def read_version(spark: SparkSession, path: str, version: int | None = None, schema: T.StructType | None = None) -> DataFrame:
    """The table as of ``version`` (default: the latest)."""
    v = latest_version(spark, path) if version is None else int(version)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(_data(path, v))


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """UPDATE ... SET col = value WHERE condition, as a projection.

    Rows where the condition is false or NULL keep their values; assigned values are cast to the
    column's type; the column order and types stay as they were.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    unknown = set(assignments) - set(types)
    if unknown:
        raise ValueError(f"no column(s) {sorted(unknown)}")
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns(
        {c: F.when(hit, v.cast(types[c])).otherwise(F.col(f"`{c}`")) for c, v in assignments.items()}
    )
