"""As-of join: edge cases, dividend payouts, and agreement with a brute-force search."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from strata.operators import asof
from strata.operators.asof import _carried_rows, asof_join, prepare_right
from strata.plans import holdings as hp
from tests.conftest import assert_same_rows

RIGHT = [("A", 10, 1, 1), ("A", 20, 2, None), ("A", 30, 3, 3), ("A", 30, 4, 4), ("A", None, 5, 5), (None, 10, 6, 6)]
LEFT = [("A", 5, None), ("A", 10, 1), ("A", 15, 1), ("A", 25, None), ("A", 35, 4), ("B", 15, None), (None, 15, None), ("A", None, None)]


@pytest.mark.parametrize("bucket", [None, lambda t: F.floor(t / 10)])
def test_edge_cases(spark, bucket):
    right = spark.createDataFrame(RIGHT, "k STRING, t INT, tb INT, v INT")
    left = spark.createDataFrame([r[:2] for r in LEFT], "k STRING, lt INT")
    out = asof_join(left, right, ["k"], "lt", "t", ["v"], ["tb"], bucket)
    assert_same_rows(out, LEFT)


def _at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2020, 2, day, hour)


def test_dividend_payout_takes_the_position_in_force(spark):
    # Invented for the test: a sale on the payment day, a correction, a position without shares, and no position yet.
    holdings = [
        (_at(3, 9), "KELP", 4.0, 70, _at(3, 9)), (_at(10), "KELP", 4.5, 64, _at(10)), (_at(10), "KELP", 4.5, 61, _at(12)),
        (_at(10, 15), "KELP", 4.5, 11, _at(10, 15)), (_at(5), "MOSS", 9.0, 0, _at(5)), (_at(20), "FERN", 1.0, 8, _at(20)),
    ]
    dividends = [(_at(4), "KELP", 0.5), (_at(10), "KELP", 2.0), (_at(25), "KELP", 1.0), (_at(6), "MOSS", 3.0), (_at(19), "FERN", 7.0)]
    columns = "timestamp TIMESTAMP_NTZ, stock_ticket STRING"
    held = spark.createDataFrame(holdings, f"{columns}, stock_value DOUBLE, holding BIGINT, received_at TIMESTAMP_NTZ")
    out = hp.dividend_payout(spark.createDataFrame(dividends, f"{columns}, amount DOUBLE"), held)
    expected = zip(dividends, [(70, 35.0), (61, 122.0), (11, 11.0), (0, 0.0), (None, None)])
    assert_same_rows(out, [(*dividend, *paid) for dividend, paid in expected])
    assert hp.holdings_before(held, _at(10)).count() == 2


def test_one_row_is_carried_in_from_an_earlier_day(spark):
    busy = spark.range(500).select(F.lit("K").alias("k"), F.col("id").cast("int").alias("t"), F.col("id").alias("v"))
    later = spark.range(200).select(F.lit("K").alias("k"), (F.col("id") * 1000 + 1000).cast("int").alias("lt"))
    prepared = prepare_right(busy, ["k"], "t", ["v"], bucket=lambda t: F.floor(t / 1000))
    earlier = later.select("k", F.lit(0).cast("long"), F.floor(F.col("lt") / 1000)).toDF(f"{asof._K}0", asof._B, asof._TGT)
    assert _carried_rows(prepared, [f"{asof._K}0"], earlier, F.broadcast).count() == 200
    out = asof_join(later, busy, ["k"], "lt", "t", ["v"], bucket=lambda t: F.floor(t / 1000))
    assert {row.v for row in out.collect()} == {499} and out.count() == 200


def test_a_busy_day_is_cut_into_even_windows(spark):
    at = F.timestamp_micros(F.lit(1_600_000_000_000_000) + (F.pow(F.col("id") / 20_000, 4) * 10**10).cast("long"))
    held = spark.range(20_000).select(F.lit("K").alias("k"), at.alias("t"), F.col("id").alias("v"))
    paid = held.where("v % 7 = 0").select("k", F.col("t").alias("lt")).union(spark.createDataFrame([("K", None), (None, None)], "k string, t timestamp"))
    plain, cut = (asof_join(paid, held, ["k"], "lt", "t", ["v"], busy_rows=rows) for rows in (10**6, 1000))
    assert_same_rows(cut, [tuple(row) for row in plain.collect()])

    key, times = f"{asof._K}0", held.select(F.col("k").alias(f"{asof._K}0"), F.col("t").alias(asof._T)).withColumn(asof._B, F.to_date(asof._T))
    busy = times.select(key, asof._B).distinct()
    windows = asof._cut_buckets(times, times.limit(0), [key], busy, F.broadcast)[0].groupBy(key, asof._B).count()
    assert windows.agg(F.max("count")).first()[0] <= 3 * 20_000 / asof.BUSY_SLICES


def _brute_force(left, right):
    out = []
    for k, t in left:
        best = None
        if k is not None and t is not None:
            for rk, rt, tb, v in right:
                if rk == k and rt is not None and rt <= t:
                    cand = (rt, tb, v is not None, v if v is not None else 0)
                    if best is None or cand > best[0]:
                        best = (cand, v)
        out.append((k, t, None if best is None else best[1]))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_agrees_with_brute_force(spark, seed):
    rnd = random.Random(seed)
    keys = ["A", "B", "C", None]
    right = [
        (rnd.choice(keys), rnd.choice([None] + list(range(0, 200))), rnd.randint(0, 3), rnd.choice([None, 1, 2, 3, 4, 5]))
        for _ in range(300)
    ]
    # one hot key carries most rows
    right += [("A", rnd.randint(0, 200), rnd.randint(0, 3), rnd.randint(0, 9)) for _ in range(300)]
    left = [(rnd.choice(keys), rnd.choice([None] + list(range(-5, 210)))) for _ in range(200)]
    r = spark.createDataFrame(right, "k STRING, t INT, tb INT, v INT")
    lf = spark.createDataFrame(left, "k STRING, lt INT")
    expected = _brute_force(left, right)
    for bucket, busy_rows in ((None, 1), (lambda t: F.floor(t / 7), 10**6), (lambda t: F.floor(t / 70), 30)):
        out = asof_join(lf, r, ["k"], "lt", "t", ["v"], ["tb"], bucket, busy_rows)
        assert out.count() == len(left)
        assert_same_rows(out, expected)


def test_plan_has_no_nested_loop_or_python(spark):
    right = spark.createDataFrame(RIGHT, "k STRING, t INT, tb INT, v INT")
    left = spark.createDataFrame([r[:2] for r in LEFT], "k STRING, lt INT")
    plan = asof_join(left, right, ["k"], "lt", "t", ["v"], ["tb"], lambda t: F.floor(t / 10))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
