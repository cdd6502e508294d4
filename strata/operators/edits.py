"""Cell-level edit feeds applied to a keyed table, one version per batch.

An edit names a row (key), a column and a new value as text. Edits are validated once into a
*journal* (valid edits plus rejects with a reason), stored partitioned by batch. The table as of
version v is the base table with, for every (row, column), the value of the winning edit among
batches <= v: higher batch first, then later ``updated_at``, then higher ``update_id``.

Everything is grouped aggregation (``max_by``, pre-aggregated map-side) plus one join with the
base table: there is no loop over batches, and a popular row costs one row per map task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import strip_ws
from strata.sources.tables import write_partitioned

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def classify_edits(
    updates: DataFrame,
    base: DataFrame,
    editable: Mapping[str, T.DataType],
    key: str = "id",
) -> DataFrame:
    """Distinct edits (by ``update_id``) with ``target`` column, stored ``value`` text and ``reason``.

    ``target`` is the column name with outer white space removed, lower-cased. ``reason`` is
    NULL for a valid edit, else the first of ``unknown_column``, ``unknown_row`` (key not in
    ``base``, whose keys are unique) and ``bad_value`` (integral column text that is not an
    optional sign and digits within the column's range). A NULL value always means "set NULL";
    text columns take the value verbatim; integral values are stored in canonical form.
    """
    edits = updates.dropDuplicates(["update_id"])
    known = base.select(F.col(key), F.lit(True).alias("__known"))
    edits = edits.join(known, on=key, how="left")
    target = F.lower(strip_ws("column_name"))
    trimmed = strip_ws("new_value")
    value = F.col("new_value")
    bad = F.lit(False)
    for name, dtype in editable.items():
        if isinstance(dtype, _INTEGRAL):
            parsed = trimmed.try_cast(dtype)
            ok = F.col("new_value").isNull() | (trimmed.rlike(r"^[+-]?[0-9]+$") & parsed.isNotNull())
            bad = bad | ((target == F.lit(name)) & ~ok)
            value = F.when(target == F.lit(name), parsed.cast("string")).otherwise(value)
    reason = (
        F.when(~target.isin(*editable.keys()), F.lit("unknown_column"))
        .when(F.col("__known").isNull(), F.lit("unknown_row"))
        .when(bad, F.lit("bad_value"))
    )
    return edits.select(
        *[F.col(c) for c in updates.columns],
        target.alias("target"),
        value.alias("value"),
        reason.alias("reason"),
    )


def batch_winners(valid: DataFrame, key: str = "id") -> DataFrame:
    """The winning edit per (key, target, batch): latest ``updated_at``, then highest ``update_id``."""
    order = F.struct(F.col("updated_at"), F.col("update_id"))
    won = valid.groupBy(key, "target", "batch_id").agg(F.max_by(F.struct("value", "update_id"), order).alias("__won"))
    return won.select(key, "target", "batch_id", "__won.value", "__won.update_id")


def value_changes(base: DataFrame, valid: DataFrame, editable: Mapping[str, T.DataType], key: str = "id") -> DataFrame:
    """(key, target, batch_id, old_value, new_value, update_id): each value that a batch changed, and the edit that set it.

    A batch's winning edit changes a value if it differs (NULL-safe) from what the last earlier batch with an edit for it set, or else
    from the base table's. So changes come from the edits and the base values alone; no table state is made per version.
    """
    base_text = base.select(F.col(key), *[F.col(c).cast("string").alias(f"__b_{c}") for c in editable])
    cells = batch_winners(valid, key).join(base_text, on=key, how="inner")
    base_value = F.lit(None).cast("string")
    for c in editable:
        base_value = F.when(F.col("target") == F.lit(c), F.col(f"__b_{c}")).otherwise(base_value)
    w = Window.partitionBy(key, "target").orderBy("batch_id")
    before = F.coalesce(F.lag(F.struct(F.col("value").alias("v"))).over(w), F.struct(base_value.alias("v")))
    return (
        cells.withColumn("__before", before)
        .select(key, "target", "batch_id", F.col("__before.v").alias("old_value"), F.col("value").alias("new_value"), "update_id")
        .where(~F.col("new_value").eqNullSafe(F.col("old_value")))
    )


def apply_edits(
    base: DataFrame,
    valid: DataFrame,
    editable: Mapping[str, T.DataType],
    key: str = "id",
    upto_batch: int | None = None,
) -> DataFrame:
    """``base`` after applying the valid edits of batches <= ``upto_batch`` (all when None)."""
    edits = valid if upto_batch is None else valid.where(F.col("batch_id") <= F.lit(int(upto_batch)))
    order = F.struct(F.col("batch_id"), F.col("updated_at"), F.col("update_id"))
    aggs = [
        F.max_by(F.struct(F.col("value").alias("v")), F.when(F.col("target") == F.lit(c), order)).alias(f"__e_{c}")
        for c in editable
    ]
    per_key = edits.groupBy(key).agg(*aggs)
    types = {f.name: f.dataType for f in base.schema.fields}
    joined = base.join(per_key, on=key, how="left")
    return joined.select(
        *[
            (
                F.when(F.col(f"__e_{c}").isNotNull(), F.col(f"__e_{c}.v").cast(types[c])).otherwise(F.col(c)).alias(c)
                if c in editable
                else F.col(c)
            )
            for c in base.columns
        ]
    )


def version_history(
    base: DataFrame,
    classified: DataFrame,
    editable: Mapping[str, T.DataType],
    key: str = "id",
    amount: str = "amount",
) -> DataFrame:
    """version, operation, rows, changed_rows, total_amount for version 0 and every batch present.

    A version's figures come from its ``value_changes`` alone. Batches whose edits were all rejected still make a version.
    """
    changes = value_changes(base, classified.where(F.col("reason").isNull()), editable, key)
    changed = changes.groupBy("batch_id").agg(F.count_distinct(F.col(key)).alias("changed_rows"))
    amount_type = dict((f.name, f.dataType) for f in base.schema.fields)[amount]
    new_amt = F.col("new_value").cast(amount_type).cast("long")
    old_amt = F.col("old_value").cast(amount_type).cast("long")
    deltas = (
        changes.where(F.col("target") == F.lit(amount))
        .groupBy("batch_id")
        .agg(
            F.sum(F.coalesce(new_amt, F.lit(0)) - F.coalesce(old_amt, F.lit(0))).alias("__d_total"),
            F.sum(new_amt.isNotNull().cast("long") - old_amt.isNotNull().cast("long")).alias("__d_present"),
        )
    )
    stats = base.agg(
        F.count(F.lit(1)).alias("__rows"),
        F.coalesce(F.sum(F.col(amount).cast("long")), F.lit(0)).alias("__total0"),
        F.count(F.col(amount)).alias("__present0"),
    ).first()
    versions = (
        classified.select(F.col("batch_id").cast("int").alias("version")).distinct()
        .unionByName(base.sparkSession.range(1).select(F.lit(0).cast("int").alias("version")))
        .distinct()
    )
    v = (
        versions.join(changed.withColumnRenamed("batch_id", "version"), on="version", how="left")
        .join(deltas.withColumnRenamed("batch_id", "version"), on="version", how="left")
    )
    wv = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.lit(int(stats["__total0"])) + F.sum(F.coalesce(F.col("__d_total"), F.lit(0))).over(wv)
    present = F.lit(int(stats["__present0"])) + F.sum(F.coalesce(F.col("__d_present"), F.lit(0))).over(wv)
    return v.select(
        F.col("version"),
        F.when(F.col("version") == 0, F.lit("insert")).otherwise(F.lit("update")).alias("operation"),
        F.lit(int(stats["__rows"])).cast("long").alias("rows"),
        F.coalesce(F.col("changed_rows"), F.lit(0)).cast("long").alias("changed_rows"),
        F.when(present > 0, total).cast("long").alias("total_amount"),
    )


def write_journal(classified: DataFrame, path: str) -> None:
    """Store classified edits partitioned by batch, so version v reads batches <= v only.

    There are about as many files as batches and tasks together.
    """
    write_partitioned(classified, path, "batch_id", dynamic=False)
