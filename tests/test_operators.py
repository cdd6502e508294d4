"""Generic operators against brute-force Python versions on small rows the test builds."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from strata.operators.numbering import number_rows
from strata.operators.sequence import previous_value


def _rows(seed):
    rnd = random.Random(seed)
    keys = ["a", "b", "hot"]
    out = []
    for t in rnd.sample(range(1000), 300):
        k = rnd.choice(keys + ["hot"] * 4)
        out.append((k, t, rnd.choice([None, rnd.randint(-5, 50)])))
    return out


@pytest.mark.parametrize("seed", [11, 12])
def test_previous_value_with_and_without_buckets(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "k STRING, t INT, v INT")
    expected = {}
    for k in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: r[1])
        for prev, cur in zip([None] + seq[:-1], seq):
            expected[(k, cur[1])] = None if prev is None else prev[2]
    for bucket in (None, lambda t: F.floor(t / 37)):
        got = previous_value(df, ["k"], "t", "v", "prev", bucket=bucket).collect()
        assert {(r.k, r.t): r.prev for r in got} == expected


def test_previous_value_treats_a_null_key_as_one_sequence(spark):
    rows = [(None, 1, 10), (None, 50, 20), (None, 51, 30), ("a", 2, 5), ("a", 90, 6)]
    df = spark.createDataFrame(rows, "k STRING, t INT, v INT")
    expected = {(None, 1): None, (None, 50): 10, (None, 51): 20, ("a", 2): None, ("a", 90): 5}
    for bucket in (None, lambda t: F.floor(t / 37)):
        got = previous_value(df, ["k"], "t", "v", "prev", bucket=bucket).collect()
        assert {(r.k, r.t): r.prev for r in got} == expected


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_number_rows_any_partition_count(spark, partitions):
    rnd = random.Random(partitions)
    rows = [(rnd.choice([None, rnd.randint(0, 20)]), rnd.random()) for _ in range(500)]
    df = spark.createDataFrame(rows, "id BIGINT, v DOUBLE")
    order = [F.col("id").asc_nulls_last(), F.col("v")]
    got = sorted(number_rows(df, order, "n", partitions=partitions).collect(), key=lambda r: r.n)
    assert [r.n for r in got] == list(range(500))
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert [(r.id, r.v) for r in got] == expected
