"""Realised gains against a queue of shares, and dividend corrections against a search of all rows, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque

import pytest

from strata.plans import settlement
from strata.sources import schemas
from tests.conftest import assert_same_rows

DAY = dt.datetime(2020, 1, 1)


def holdings_of(seed: int, rows: int = 400) -> list[tuple]:
    """Late, repeated, corrected and incomplete holdings of a few symbols over four years."""
    draw, found = random.Random(seed), []
    for _ in range(rows):
        at = DAY + dt.timedelta(days=draw.randrange(1400), hours=draw.choice([0, 0, 9]))
        late = dt.timedelta(hours=draw.choice([0, 0, 1, 30, 2000]))
        row = (draw.choice([at] * 20 + [None]), draw.choice(["A", "A", "B", "b", "C ", None]), draw.choice([1.5, 2.0, 7.25, None]),
               draw.choice([0, 3, 10, 25, 40, -2, None]), at + late)
        found += [row] * draw.choice([1, 1, 1, 2])
        if draw.random() < 0.2:  # the same time again, corrected later
            found.append((*row[:2], 3.0, draw.choice([5, 12, None]), row[4] + dt.timedelta(hours=draw.choice([0, 5, 900]))))
    return found


def low(value):
    return (value is not None, value or 0)


def sold_from_a_queue(rows):
    at = defaultdict(list)
    for time, symbol, price, holding, received in rows:
        if time is not None and symbol is not None:
            at[symbol, time].append((low(received), low(holding), low(price), holding, price))
    queues, held, years = defaultdict(deque), defaultdict(int), defaultdict(lambda: [0, 0.0, 0.0])
    for (symbol, time), own in sorted(at.items()):
        holding, price = max(own)[3:]
        if holding is None or holding < 0 or price is None:
            continue
        change, held[symbol] = holding - held[symbol], holding
        queues[symbol].extend([price] * change)
        for _ in range(-change):
            year = years[symbol, time.year]
            year[0], year[1], year[2] = year[0] + 1, year[1] + price, year[2] + queues[symbol].popleft()
    assert all(len(queues[symbol]) == held[symbol] for symbol in held)
    return [(*key, n, proceeds, cost, proceeds - cost) for key, (n, proceeds, cost) in years.items()]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_gains_match_a_queue_of_shares(spark, seed):
    rows = holdings_of(seed)
    found = settlement.realised_gains(spark.createDataFrame(rows, schemas.HOLDINGS))
    assert_same_rows(found, sold_from_a_queue(rows))


def test_gains_of_repeated_rows_and_without_sales(spark):
    rows = holdings_of(4)
    once, twice = (settlement.realised_gains(spark.createDataFrame(r, schemas.HOLDINGS)).collect() for r in (rows, rows * 2))
    assert_same_rows(once, [tuple(r) for r in twice])
    only_bought = [(DAY, "A", 1.0, 5, DAY), (DAY + dt.timedelta(days=1), "A", 1.0, 9, DAY)]
    for some in (only_bought, []):
        assert settlement.realised_gains(spark.createDataFrame(some, schemas.HOLDINGS)).count() == 0


def test_gains_do_not_pair_rows(spark):
    plan = settlement.realised_gains(spark.createDataFrame(holdings_of(1, 20), schemas.HOLDINGS))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def dividends_of(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    return [(draw.choice([DAY + dt.timedelta(days=draw.randrange(-5, 1500))] * 15 + [None]), draw.choice(["A", "B", "b", "X", None]),
             draw.choice([0.5, 1.25, 3.0, None])) for _ in range(150)] * 2


def found_by_search(dividends, holdings):
    for time, symbol, amount in dividends:
        match = [r for r in holdings if None not in (time, symbol, r[0]) and r[1] == symbol and r[0] <= time]
        best = lambda rows: max(rows, key=lambda r: (r[0], r[4], low(r[3])))[3] if rows else None
        holding, paid = best(match), best([r for r in match if r[4] <= time])
        if amount is not None and (holding or 0) != (paid or 0):
            yield (time, symbol, amount, paid, holding, amount * ((holding or 0) - (paid or 0)))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_corrections_match_a_search_of_all_rows(spark, seed):
    dividends, holdings = dividends_of(seed), holdings_of(seed + 10)
    found = settlement.dividend_corrections(
        spark.createDataFrame(dividends, schemas.DIVIDENDS), spark.createDataFrame(holdings, schemas.HOLDINGS)
    )
    expected = list(found_by_search(dividends, holdings))
    assert expected
    assert_same_rows(found, expected)


def test_nothing_to_correct_if_all_arrived_on_time(spark):
    on_time = [(*row[:4], row[0] or DAY) for row in holdings_of(5)]
    found = settlement.dividend_corrections(
        spark.createDataFrame(dividends_of(5), schemas.DIVIDENDS), spark.createDataFrame(on_time, schemas.HOLDINGS)
    )
    assert found.count() == 0
