"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

from strata.operators.joins import hot_key_join, match_count
from strata.plans import households as h
from strata.sources.tables import read_table
from tests.conftest import tables_dir


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_household_income_aggregates_before_joining(spark):
    d = tables_dir("sf0.01")
    plan = _plan(h.household_income_job(spark, d))
    join_at = min(plan.find("BroadcastHashJoin") if "BroadcastHashJoin" in plan else 10**9,
                  plan.find("SortMergeJoin") if "SortMergeJoin" in plan else 10**9)
    assert join_at < 10**9
    below = plan[join_at:]
    # both join inputs are aggregates fed by partial (map-side) aggregates
    assert below.count("partial_sum") >= 1 and below.count("partial_count") >= 2
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_match_count_joins_pre_aggregated_counts(spark):
    d = tables_dir("sf0.01")
    keys, probes = read_table(spark, d, "bench_keys"), read_table(spark, d, "bench_probes")
    plan = _plan(match_count(probes, keys, "id"))
    join_at = plan.find("Join")
    assert plan[join_at:].count("partial_count") == 2


def test_hot_key_join_broadcasts_only_hot_build_rows(spark):
    d = tables_dir("sf0.01")
    keys, probes = read_table(spark, d, "bench_keys"), read_table(spark, d, "bench_probes")
    plan = _plan(hot_key_join(probes, keys, "id"))
    assert "Union" in plan
    assert re.search(r"Filter .*id#\d+L? IN \(", plan) or "In(" in plan or " IN (" in plan


def test_partitioned_layout_splits_a_hot_partition(spark):
    from pyspark.sql import functions as F

    from strata.sources.tables import partitioned_layout

    # made-up rows: partition value 0 holds most of them
    df = spark.range(20000).select(F.when(F.col("id") % 10 < 8, 0).otherwise(F.col("id") % 7).alias("chunk"), "id")
    laid = partitioned_layout(df, "chunk", ["id"], tasks=8)
    assert "rangepartitioning(chunk" in laid._jdf.queryExecution().executedPlan().toString()
    per_task = laid.groupBy(F.spark_partition_id().alias("p")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("chunk") == 0, 1).otherwise(0)).alias("hot")
    ).collect()
    assert sum(1 for r in per_task if r.hot > 0) >= 5
    assert max(r.n for r in per_task) < 20000 / 8 * 2


def test_month_end_positions_and_heavy_hitters_scan_holdings_once(spark):
    from strata.plans import holdings as hp

    d = tables_dir("sf0.01")
    for job in (hp.month_end_positions_job, hp.heavy_hitter_tickers_job):
        df = job(spark, d)
        df.collect()
        # the final adaptive plan prints scalar subqueries inline; a reused shuffle shows no scan
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in plan
        final = plan.split("== Initial Plan ==")[0]
        assert final.count("FileScan parquet") <= 1, job.__name__
        assert "Join" not in final, job.__name__
        if job is hp.heavy_hitter_tickers_job:
            # the total is summed from the very shuffle that holds the per-symbol counts
            assert "ReusedExchange" in final


def test_person_record_changes_reads_persons_once(spark):
    df = h.person_record_changes_job(spark, tables_dir("sf0.01"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # the per-month summary reuses the de-duplicated shuffle rather than scanning again
    assert final.count("FileScan parquet") == 1
    assert "ReusedExchange" in final and "NestedLoop" not in final
