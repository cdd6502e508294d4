"""Join benchmark: a unique-key build side and a probe side with hot keys.

The probe ids are mostly uniform, but a few ids carry a large share of rows. Counting is done
on pre-aggregated (id, rows) pairs so skew cannot concentrate the work; materialising the
matched rows splits hot ids off to a broadcast of their few build rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.keyed_random import keyed_uniform
from strata.operators.joins import hot_key_join, match_count
from strata.operators.numbering import number_rows
from strata.operators.profile import key_summary, write_report
from strata.sources.tables import create_namespace, create_table_as, fresh_location, read_table


def join_match_count(keys: DataFrame, probes: DataFrame) -> DataFrame:
    return match_count(probes, keys, "id")


def inner_join_rows(keys: DataFrame, probes: DataFrame) -> DataFrame:
    """Each probe row with the build row of the same id: id, value1, value2."""
    return hot_key_join(probes, keys, "id").select("id", "value1", "value2")


def key_summaries(keys: DataFrame, probes: DataFrame) -> DataFrame:
    return key_summary(keys, "bench_keys", "id").unionByName(key_summary(probes, "bench_probes", "id"))


def probe_key_skew(probes: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most frequent probe ids (NULL is a group) with rank, rows and share."""
    total = probes.agg(F.count(F.lit(1))).scalar()
    counts = probes.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc(), F.col("id").asc_nulls_last()]
    best = counts.orderBy(*order).limit(int(top))
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "id",
        "rows",
        (F.col("rows") / total).cast("double").alias("share"),
    )


def row_numbering(probes: DataFrame) -> DataFrame:
    """Zero-based consecutive numbers in (id ascending, NULL last; value2 ascending) order."""
    order = [F.col("id").asc_nulls_last(), F.col("value2").asc_nulls_last()]
    return number_rows(probes, order, "row_number", start=0).select("row_number", "id", "value2")


def generate_join_inputs(spark: SparkSession, n: int, m: int, mode: str = "uniform", seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Tables t1 (ids 0..n-1, value1) and t2 (m rows, id uniform in [0, n) or only 0 and 1).

    Every value is a keyed draw on the row's index, so the tables do not depend on the
    cluster layout.
    """
    if mode not in ("uniform", "skewed"):
        raise ValueError("mode must be 'uniform' or 'skewed'")
    t1 = spark.range(int(n)).select(F.col("id"), keyed_uniform(seed, "value1", "id").alias("value1"))
    span = int(n) if mode == "uniform" else 2
    t2 = spark.range(int(m)).select(
        F.floor(keyed_uniform(seed, f"t2_{mode}", "id") * F.lit(span)).cast("long").alias("id"),
        keyed_uniform(seed, "value2", "id").alias("value2"),
    )
    return t1, t2


def generate_join_tables(spark: SparkSession, n: int, m: int, namespace: str, location: str, seed: int = 7):
    """Write t1, t2_uniform and t2_skewed as new tables (failing if they exist) and count matches.

    Returns (one row per mode: mode, t1_rows, t2_rows, match_count; key range check per table).
    """
    create_namespace(spark, namespace, location, use=False)
    t1, _ = generate_join_inputs(spark, n, 0, "uniform", seed)
    stored_t1 = create_table_as(t1, f"{namespace}.t1")
    results, checks = [], [key_summary(stored_t1, "t1", "id")]
    for mode in ("uniform", "skewed"):
        _, t2 = generate_join_inputs(spark, n, m, mode, seed)
        stored_t2 = create_table_as(t2, f"{namespace}.t2_{mode}")
        checks.append(key_summary(stored_t2, f"t2_{mode}", "id"))
        count = match_count(stored_t2, stored_t1, "id")
        results.append(
            count.select(
                F.lit(mode).alias("mode"),
                F.lit(int(n)).cast("long").alias("t1_rows"),
                F.lit(int(m)).cast("long").alias("t2_rows"),
                "match_count",
            )
        )
    out, check = results[0], checks[0]
    for r in results[1:]:
        out = out.unionByName(r)
    for c in checks[1:]:
        check = check.unionByName(c)
    return out, check


# ---------------------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------------------


def _keys(spark, tables_dir):
    return read_table(spark, tables_dir, "bench_keys")


def _probes(spark, tables_dir):
    return read_table(spark, tables_dir, "bench_probes")


def join_match_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_match_count(_keys(spark, tables_dir), _probes(spark, tables_dir))


def inner_join_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inner_join_rows(_keys(spark, tables_dir), _probes(spark, tables_dir))


def key_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_summaries(_keys(spark, tables_dir), _probes(spark, tables_dir))


def probe_key_skew_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return probe_key_skew(_probes(spark, tables_dir))


def row_numbering_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return row_numbering(_probes(spark, tables_dir))


def generate_join_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    n = _keys(spark, tables_dir).count()
    m = _probes(spark, tables_dir).count()
    location = fresh_location(spark, "join_bench")
    namespace = "join_bench_" + location.rsplit("-", 1)[-1]
    out, check = generate_join_tables(spark, n, m, namespace, location)
    ranges = write_report(check, f"{location}/key_check").collect()
    wrong = [r.label for r in ranges if r.ids != r.rows or r.rows and not 0 <= r.min_id <= r.max_id < max(n, 2)]
    if wrong:
        raise ValueError(f"ids outside of the generated range in {', '.join(wrong)}")
    return out


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each query returns; the tests compare against it.
# ---------------------------------------------------------------------------------------

JOIN_MATCH_COUNT_SQL = "SELECT count(*) AS match_count FROM bench_probes p JOIN bench_keys k ON p.id = k.id"

INNER_JOIN_ROWS_SQL = "SELECT p.id, k.value1, p.value2 FROM bench_probes p JOIN bench_keys k ON p.id = k.id"

KEY_SUMMARY_SQL = """
SELECT 'bench_keys' AS label, count(*) AS rows, count(id) AS ids, count(DISTINCT id) AS distinct_ids,
       min(id) AS min_id, max(id) AS max_id FROM bench_keys
UNION ALL
SELECT 'bench_probes', count(*), count(id), count(DISTINCT id), min(id), max(id) FROM bench_probes
"""

PROBE_KEY_SKEW_SQL = """
WITH c AS (SELECT id, count(*) AS rows FROM bench_probes GROUP BY id)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY rows DESC, id ASC NULLS LAST) AS INTEGER) AS rank, id, rows,
         rows / (SELECT count(*) FROM bench_probes) AS share FROM c) WHERE rank <= 10
"""

ROW_NUMBERING_SQL = """
SELECT row_number() OVER (ORDER BY id ASC NULLS LAST, value2 ASC) - 1 AS row_number, id, value2 FROM bench_probes
"""

GENERATE_JOIN_TABLES_SQL = """
SELECT m.mode, (SELECT count(*) FROM bench_keys) AS t1_rows, (SELECT count(*) FROM bench_probes) AS t2_rows,
       (SELECT count(*) FROM bench_probes) AS match_count
FROM (VALUES ('uniform'), ('skewed')) m(mode)
"""
