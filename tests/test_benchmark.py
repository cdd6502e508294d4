"""Join counting under skew, generated join inputs, consecutive numbering."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.operators.joins import hot_key_join, match_count
from strata.operators.numbering import number_rows
from strata.plans import benchmark
from strata.sources.tables import read_table
from tests.conftest import assert_same_rows, tables_dir


def test_generated_inputs(spark):
    for mode in ("uniform", "skewed"):
        t1, t2 = benchmark.generate_join_inputs(spark, 5000, 1000, mode)
        assert match_count(t2, t1, "id").first()[0] == 1000
        lo, hi = t2.agg(F.min("id"), F.max("id")).first()
        assert 0 <= lo and hi < (5000 if mode == "uniform" else 2)
        again = benchmark.generate_join_inputs(spark, 5000, 1000, mode)[1].repartition(7)
        assert sorted(map(tuple, t2.collect())) == sorted(map(tuple, again.collect()))
    assert t1.select("id").distinct().count() == 5000


def test_match_count_with_duplicates_on_both_sides(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id BIGINT")
    b = spark.createDataFrame([(1,), (1,), (1,), (3,), (None,)], "id BIGINT")
    assert match_count(a, b, "id").first()[0] == 6
    assert match_count(a.limit(0), b, "id").first()[0] == 0


def test_hot_key_join_equals_plain_join(spark):
    d = tables_dir("odd")
    keys, probes = read_table(spark, d, "bench_keys"), read_table(spark, d, "bench_probes")
    plain = probes.join(keys, "id").select("id", "value1", "value2").collect()
    assert_same_rows(hot_key_join(probes, keys, "id").select("id", "value1", "value2"), plain)
    salted = hot_key_join(probes, keys, "id", broadcast_rows=0).select("id", "value1", "value2")
    assert_same_rows(salted, plain)


def test_numbering_is_consecutive_and_ordered(spark):
    probes = read_table(spark, tables_dir("odd"), "bench_probes")
    out = benchmark.row_numbering(probes).orderBy("row_number").collect()
    assert [r.row_number for r in out] == list(range(len(out)))
    keys = [((r.id is None), r.id or 0, r.value2) for r in out]
    assert keys == sorted(keys)
    few = number_rows(spark.createDataFrame([(3,), (1,), (2,)], "x INT"), ["x"], "n", start=1, partitions=4)
    assert sorted((r.x, r.n) for r in few.collect()) == [(1, 1), (2, 2), (3, 3)]


def test_probe_skew_ranks(spark):
    probes = read_table(spark, tables_dir("sf0.01"), "bench_probes")
    top = benchmark.probe_key_skew(probes).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, 11))
    assert {top[0].id, top[1].id} == {0, 1}
