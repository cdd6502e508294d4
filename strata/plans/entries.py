"""Edited keyed tables: conditional updates, batched edit feeds and version history.

Two storage patterns are used, both plain Parquet:

* copy-on-write versions (``operators.versions``) for whole-table updates such as
  ``UPDATE ... SET ... WHERE``: each version is a full state, earlier ones stay readable;
* an edit journal (``operators.edits``) for cell-level feeds: the base table is stored once
  as version 0 and the validated edits are stored partitioned by batch, so version v is the
  base plus the winning edits of batches <= v, read with partition pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import SQL_WHITESPACE
from strata.functions.keyed_random import keyed_uniform
from strata.operators import edits, versions
from strata.operators.profile import preview
from strata.sources import schemas
from strata.sources.tables import fresh_location, read_table

# Columns of the keyed table an edit may change, with their types.
EDITABLE = {"category": T.StringType(), "amount": T.IntegerType(), "flag": T.StringType()}

JOURNAL_SCHEMA = T.StructType(
    [
        *[f for f in schemas.ENTRY_UPDATES.fields if f.name != "batch_id"],
        T.StructField("target", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("batch_id", T.IntegerType()),
    ]
)


def labelled_sequence(spark: SparkSession, n: int = 20, threshold: int = 10) -> DataFrame:
    """Ids 1..n with parity label, amount = 10 x id and flag A up to ``threshold``, else B."""
    ids = spark.range(1, int(n) + 1)
    return ids.select(
        F.col("id").cast("long").alias("id"),
        F.when(F.col("id") % 2 == 0, F.lit("even")).otherwise(F.lit("odd")).alias("category"),
        (F.col("id") * 10).cast("int").alias("amount"),
        F.when(F.col("id") <= threshold, F.lit("A")).otherwise(F.lit("B")).alias("flag"),
    )


# ---------------------------------------------------------------------------------------
# Copy-on-write edits of the demo table and of entry_base
# ---------------------------------------------------------------------------------------


def run_demo_edits(spark: SparkSession, store: str) -> DataFrame:
    """Create the 20-row demo table, apply two single-row updates as versions 2 and 3."""
    versions.write_version(labelled_sequence(spark, 20, 10), store, 1, "insert", amount="amount")
    v2 = versions.update_where(versions.read_version(spark, store, 1), F.col("id") == 4, {"category": F.lit("updated_even")})
    versions.write_version(v2, store, 2, "update", amount="amount")
    v3 = versions.update_where(versions.read_version(spark, store, 2), F.col("id") == 17, {"amount": F.lit(999)})
    versions.write_version(v3, store, 3, "update", amount="amount")
    return versions.read_version(spark, store).orderBy("id")


def demo_history(spark: SparkSession, store: str) -> DataFrame:
    """Versions that hold rows, with their operation, rows and total amount."""
    return versions.history(spark, store).where(F.col("rows") > 0).select(
        F.col("version").cast("int"), "operation", F.col("rows").cast("long"), F.col("total_amount").cast("long")
    )


def conditional_update(base: DataFrame, store: str) -> DataFrame:
    """Store ``base`` as version 1, then ``amount := 999 WHERE flag = 'B' AND category = 'odd'``."""
    spark = base.sparkSession
    versions.write_version(base, store, 1, "insert", amount="amount")
    current = versions.read_version(spark, store, 1)
    cond = (F.col("flag") == F.lit("B")) & (F.col("category") == F.lit("odd"))
    versions.write_version(versions.update_where(current, cond, {"amount": F.lit(999)}), store, 2, "update", amount="amount")
    return versions.read_version(spark, store)


# ---------------------------------------------------------------------------------------
# Batched edit feed
# ---------------------------------------------------------------------------------------


def write_edit_store(base: DataFrame, updates: DataFrame, store: str) -> None:
    """Version 0 (the base table), the classified edit journal partitioned by batch (one
    version per batch), and the rejected edits as a quarantine table."""
    spark = base.sparkSession
    base.write.mode("overwrite").parquet(f"{store}/base")
    stored_base = spark.read.schema(base.schema).parquet(f"{store}/base")
    edits.write_journal(edits.classify_edits(updates, stored_base, EDITABLE), f"{store}/journal")
    edit_rejects(spark, store).write.mode("overwrite").parquet(f"{store}/rejects")


def read_base(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(schemas.ENTRY_BASE).parquet(f"{store}/base")


def read_journal(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(JOURNAL_SCHEMA).parquet(f"{store}/journal")


def read_edit_version(spark: SparkSession, store: str, version: int | None = None) -> DataFrame:
    """The table after the batches <= ``version`` (all batches when None; 0 is the base)."""
    valid = read_journal(spark, store).where(F.col("reason").isNull())
    return edits.apply_edits(read_base(spark, store), valid, EDITABLE, upto_batch=version)


def edit_rejects(spark: SparkSession, store: str) -> DataFrame:
    """Edits that cannot be applied, with the first reason that applies."""
    return read_journal(spark, store).where(F.col("reason").isNotNull()).select(
        "update_id", "id", "column_name", "new_value", "batch_id", "reason"
    )


def edit_history(spark: SparkSession, store: str) -> DataFrame:
    return edits.version_history(read_base(spark, store), read_journal(spark, store), EDITABLE)


def edit_changes(spark: SparkSession, store: str) -> DataFrame:
    """Every value that differs between a version and the one before it, with the edit that set it.

    Writing the new values onto version 0 in version order gives the latest version.
    """
    valid = read_journal(spark, store).where(F.col("reason").isNull())
    return edits.value_changes(read_base(spark, store), valid, EDITABLE).select(
        F.col("batch_id").alias("version"), "id", F.col("target").alias("column_name"), "old_value", "new_value", "update_id"
    )


def median_batch(spark: SparkSession, store: str) -> int:
    """The median of the batch ids present, rounded down (0 when there are none)."""
    m = read_journal(spark, store).select("batch_id").distinct().agg(F.median("batch_id")).first()[0]
    return 0 if m is None else int(m // 1)


def category_totals(state: DataFrame) -> DataFrame:
    """Rows, total amount and NULL amounts per (category, flag)."""
    return state.groupBy("category", "flag").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("amount").cast("long")).alias("total_amount"),
        F.sum(F.when(F.col("amount").isNull(), 1).otherwise(0)).cast("long").alias("null_amounts"),
    )


def random_keys(rows: DataFrame, key: str = "id", buckets: int = 16, seed: int = 42) -> DataFrame:
    """Per row: CRC-32 of the key's decimal text, its bucket, a random UUID and a keyed uniform draw.

    The checksum and the draw depend only on the key (and seed), so they are the same on any
    cluster layout; the UUID is a fresh version-4 identifier per row.
    """
    crc = F.crc32(F.col(key).cast("string"))
    return rows.select(
        F.col(key),
        crc.alias("crc"),
        (crc % F.lit(int(buckets))).cast("int").alias("bucket"),
        F.uuid().alias("row_uuid"),
        keyed_uniform(seed, "draw", key).alias("draw"),
    )


# ---------------------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------------------


def _edit_store(spark: SparkSession, tables_dir: str) -> str:
    store = fresh_location(spark, "entry_edits")
    write_edit_store(read_table(spark, tables_dir, "entry_base"), read_table(spark, tables_dir, "entry_updates"), store)
    return store


def labelled_sequence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled_sequence(spark)


def sim_data_edits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_demo_edits(spark, fresh_location(spark, "sim_data"))


def sim_data_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = fresh_location(spark, "sim_data")
    run_demo_edits(spark, store)
    return demo_history(spark, store)


def conditional_update_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conditional_update(read_table(spark, tables_dir, "entry_base"), fresh_location(spark, "entry_update"))


def apply_entry_updates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_edit_version(spark, _edit_store(spark, tables_dir))


def entry_update_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _edit_store(spark, tables_dir)
    return spark.read.parquet(f"{store}/rejects")


def entry_version_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edit_history(spark, _edit_store(spark, tables_dir))


def entry_change_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edit_changes(spark, _edit_store(spark, tables_dir))


def entry_as_of_version_job(spark: SparkSession, tables_dir: str, version: int | None = None) -> DataFrame:
    store = _edit_store(spark, tables_dir)
    v = median_batch(spark, store) if version is None else int(version)
    return read_edit_version(spark, store, v)


def random_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return random_keys(read_table(spark, tables_dir, "entry_base"))


def sorted_preview_job(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest id, as a run report shows them."""
    return preview(read_table(spark, tables_dir, "entry_base"), ["id"], n)


def current_category_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_totals(apply_entry_updates_job(spark, tables_dir))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each query returns; the tests compare against it.
# ---------------------------------------------------------------------------------------

SQL_DEMO_SEQUENCE = """
SELECT CAST(i AS BIGINT) AS id, CASE WHEN i % 2 = 0 THEN 'even' ELSE 'odd' END AS category,
       CAST(10 * i AS INTEGER) AS amount, CASE WHEN i <= 10 THEN 'A' ELSE 'B' END AS flag
FROM range(1, 21) t(i)
"""

LABELLED_SEQUENCE_SQL = SQL_DEMO_SEQUENCE

SIM_DATA_EDITS_SQL = f"""
SELECT id, CASE WHEN id = 4 THEN 'updated_even' ELSE category END AS category,
       CASE WHEN id = 17 THEN 999 ELSE amount END AS amount, flag
FROM ({SQL_DEMO_SEQUENCE}) ORDER BY id
"""

SIM_DATA_HISTORY_SQL = f"""
SELECT 1 AS version, 'insert' AS operation, count(*) AS rows, sum(amount) AS total_amount FROM ({SQL_DEMO_SEQUENCE})
UNION ALL SELECT 2, 'update', count(*), sum(amount) FROM ({SQL_DEMO_SEQUENCE})
UNION ALL SELECT 3, 'update', count(*), sum(amount) FROM ({SIM_DATA_EDITS_SQL})
"""

CONDITIONAL_UPDATE_SQL = """
SELECT id, category, CASE WHEN flag = 'B' AND category = 'odd' THEN 999 ELSE amount END AS amount, flag
FROM entry_base
"""


# Distinct edits with target column, trimmed text and reject reason (NULL when valid).
SQL_CLASSIFIED_EDITS = f"""
SELECT *, CASE WHEN target NOT IN ('category', 'amount', 'flag') THEN 'unknown_column'
               WHEN id NOT IN (SELECT id FROM entry_base) THEN 'unknown_row'
               WHEN target = 'amount' AND new_value IS NOT NULL
                    AND NOT (regexp_full_match(tv, '[+-]?[0-9]+') AND TRY_CAST(tv AS INTEGER) IS NOT NULL)
                 THEN 'bad_value' END AS reason,
          CASE WHEN target = 'amount' THEN CAST(TRY_CAST(tv AS INTEGER) AS VARCHAR) ELSE new_value END AS value
FROM (SELECT *, lower(trim(column_name, {SQL_WHITESPACE})) AS target, trim(new_value, {SQL_WHITESPACE}) AS tv
      FROM (SELECT * FROM entry_updates QUALIFY row_number() OVER (PARTITION BY update_id) = 1))
"""


def _sql_state(upto: str) -> str:
    return f"""
WITH w AS (SELECT id, target, value FROM ({SQL_CLASSIFIED_EDITS}) WHERE reason IS NULL AND batch_id <= {upto}
           QUALIFY row_number() OVER (PARTITION BY id, target ORDER BY batch_id DESC, updated_at DESC, update_id DESC) = 1)
SELECT b.id,
  CASE WHEN wc.id IS NOT NULL THEN wc.value ELSE b.category END AS category,
  CASE WHEN wa.id IS NOT NULL THEN CAST(wa.value AS INTEGER) ELSE b.amount END AS amount,
  CASE WHEN wf.id IS NOT NULL THEN wf.value ELSE b.flag END AS flag
FROM entry_base b
LEFT JOIN w wc ON wc.id = b.id AND wc.target = 'category'
LEFT JOIN w wa ON wa.id = b.id AND wa.target = 'amount'
LEFT JOIN w wf ON wf.id = b.id AND wf.target = 'flag'
"""


APPLY_ENTRY_UPDATES_SQL = _sql_state("2147483647")

ENTRY_AS_OF_VERSION_SQL = _sql_state(
    "(SELECT CAST(floor(median(batch_id)) AS INTEGER) FROM (SELECT DISTINCT batch_id FROM entry_updates))"
)

ENTRY_UPDATE_REJECTS_SQL = f"""
SELECT update_id, id, column_name, new_value, batch_id, reason FROM ({SQL_CLASSIFIED_EDITS}) WHERE reason IS NOT NULL
"""

CURRENT_CATEGORY_TOTALS_SQL = f"""
SELECT category, flag, count(*) AS rows, CAST(sum(amount) AS BIGINT) AS total_amount,
       count(*) FILTER (WHERE amount IS NULL) AS null_amounts
FROM ({APPLY_ENTRY_UPDATES_SQL}) GROUP BY category, flag
"""

# Brute force: materialise the full state of every version, then compare neighbours.
ENTRY_VERSION_HISTORY_SQL = f"""
WITH vers AS (SELECT 0 AS version UNION SELECT DISTINCT batch_id FROM entry_updates),
e AS (SELECT * FROM ({SQL_CLASSIFIED_EDITS}) WHERE reason IS NULL),
cells AS (SELECT vers.version, e.id, e.target, e.value FROM vers JOIN e ON e.batch_id <= vers.version
          QUALIFY row_number() OVER (PARTITION BY vers.version, e.id, e.target
                                     ORDER BY e.batch_id DESC, e.updated_at DESC, e.update_id DESC) = 1),
state AS (SELECT vers.version, b.id,
            CASE WHEN wc.id IS NOT NULL THEN wc.value ELSE b.category END AS category,
            CASE WHEN wa.id IS NOT NULL THEN CAST(wa.value AS INTEGER) ELSE b.amount END AS amount,
            CASE WHEN wf.id IS NOT NULL THEN wf.value ELSE b.flag END AS flag
          FROM vers CROSS JOIN entry_base b
          LEFT JOIN cells wc ON wc.version = vers.version AND wc.id = b.id AND wc.target = 'category'
          LEFT JOIN cells wa ON wa.version = vers.version AND wa.id = b.id AND wa.target = 'amount'
          LEFT JOIN cells wf ON wf.version = vers.version AND wf.id = b.id AND wf.target = 'flag'),
prev AS (SELECT version, lag(version) OVER (ORDER BY version) AS prev_version FROM vers),
changed AS (SELECT p.version, count(*) AS n FROM prev p
            JOIN state s ON s.version = p.version JOIN state o ON o.version = p.prev_version AND o.id = s.id
            WHERE s.category IS DISTINCT FROM o.category OR s.amount IS DISTINCT FROM o.amount
               OR s.flag IS DISTINCT FROM o.flag
            GROUP BY p.version),
totals AS (SELECT version, count(*) AS rows, CAST(sum(amount) AS BIGINT) AS total_amount FROM state GROUP BY version)
SELECT CAST(t.version AS INTEGER) AS version, CASE WHEN t.version = 0 THEN 'insert' ELSE 'update' END AS operation,
       t.rows, coalesce(c.n, 0) AS changed_rows, t.total_amount
FROM totals t LEFT JOIN changed c ON c.version = t.version
"""

SORTED_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS ordinal, id, category, amount, flag
FROM entry_base ORDER BY id LIMIT 5
"""

ENTRY_CHANGE_FEED_SQL = f"""
WITH e AS (SELECT * FROM ({SQL_CLASSIFIED_EDITS}) WHERE reason IS NULL
           QUALIFY row_number() OVER (PARTITION BY id, target, batch_id ORDER BY updated_at DESC, update_id DESC) = 1),
b AS (UNPIVOT (SELECT id, category, CAST(amount AS VARCHAR) AS amount, flag FROM entry_base)
      ON COLUMNS(* EXCLUDE id) INTO NAME target VALUE value),
v AS (SELECT id, target, batch_id, value, update_id FROM e UNION ALL
      SELECT k.id, k.target, 0, b.value, NULL FROM (SELECT DISTINCT id, target FROM e) k LEFT JOIN b USING (id, target)),
o AS (SELECT *, lag(value) OVER (PARTITION BY id, target ORDER BY batch_id) AS old_value FROM v)
SELECT batch_id AS version, id, target AS column_name, old_value, value AS new_value, update_id
FROM o WHERE batch_id > 0 AND value IS DISTINCT FROM old_value
"""
