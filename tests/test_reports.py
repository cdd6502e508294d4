"""Report queries on a few rows whose results can be worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from strata.plans import holdings, households
from strata.sources import schemas

DAY = [dt.datetime(2024, 1, d) for d in range(1, 29)]


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def addresses(spark):
    rows = [
        (10, "Kaia 1", "0042", "Vik", "a", DAY[0]),
        (10, "Kaia 1", "0042", "Vik", "a", DAY[0]),
        (10, " kaia 1", "0042", "VIK", "b", DAY[1]),  # the same address, padded and in other case
        (11, "Kaia 2", "0042", "Vik", "a", DAY[0]),
        (11, "Bakken 5", None, " ", "b", DAY[2]),
        (20, None, "", None, "b", DAY[3]),
        (None, "Kaia 9", "0042", "Vik", "b", DAY[3]),
    ]
    return spark.createDataFrame(rows, schemas.ADDRESS_LANDING)


@pytest.fixture(scope="module")
def persons(spark):
    rows = [
        (1, 10, "Ada", 1990, 1500, "a", DAY[0]),
        (1, 10, "Ada", 1990, 2500, "b", DAY[1]),
        (2, 10, "Bo", 1899, -1500, "a", DAY[0]),
        (3, 30, "Cy", 2025, None, "a", DAY[0]),
        (4, 30, "Di", None, 0, "a", DAY[0]),
        (-5, None, "Ed", 1950, 500, "a", DAY[0]),
        (-5, None, "Ed", 1950, 500, "a", DAY[0]),
    ]
    return spark.createDataFrame(rows, schemas.PERSON_LANDING)


def test_address_quality(addresses):
    # Ids 10 and 20 end the chunks that start at 0 and 10; 11 begins the second one.
    found = rows_of(households.address_quality_by_chunk(addresses, 10))
    assert found == [(0, 3, 0, 0, 0, 0, 1), (10, 3, 1, 2, 2, 1, 1)]


def test_moves_compare_cleaned_addresses(addresses):
    assert rows_of(households.household_moves(addresses)) == [(11, 2, "bakken 5", DAY[0], DAY[2])]


def test_orphans_on_both_sides(addresses, persons):
    assert rows_of(households.orphan_households(addresses, persons)) == [
        (11, "no_persons", 2), (20, "no_persons", 1), (30, "no_address", 2),
    ]


def test_household_sizes_count_a_person_once(persons):
    # Households 10 and 30 have two persons each; those without a household count as one more, of one person.
    assert rows_of(households.household_size_distribution(persons)) == [(1, 1, 1), (2, 2, 4)]


def test_distinct_addresses_keep_raw_text(addresses):
    found = rows_of(households.distinct_addresses(addresses))
    assert len(found) == 6
    assert (10, "Kaia 1", "0042", "Vik", 2) in found and (10, " kaia 1", "0042", "VIK", 1) in found
    assert (20, None, "", None, 1) in found and (None, "Kaia 9", "0042", "Vik", 1) in found


def test_household_references_keep_repeats(addresses, persons):
    found = [tuple(r) for r in households.household_id_union(addresses, persons).collect()]
    assert len(found) == 14
    assert found.count((10, "address")) == found.count((10, "person")) == 3
    assert found.count((None, "address")) == 1 and found.count((None, "person")) == 2


def test_density_cells_round_down(persons):
    assert rows_of(households.income_density(persons, 5, 1000)) == [
        (1895, -2000, 1), (1950, 0, 2), (1990, 1000, 1), (1990, 2000, 1),
    ]


def test_gold_density_skips_missing_values(spark):
    gold = spark.createDataFrame([(1989.9, 99_999), (1985.0, 0), (1990.0, 100_000), (None, 5)], "mean_yob DOUBLE, household_income LONG")
    assert rows_of(households.gold_income_density(gold)) == [(1985, 0, 2), (1990, 100_000, 1)]


def test_numeric_scalars_at_halves_and_below_zero(persons):
    found = set(rows_of(households.numeric_scalars(persons)))
    assert found == {
        (1, 1, 2, 1990, 1500, 1), (1, 2, 2, 1990, 2500, 1), (2, -1, -2, 1950, 1500, 2),
        (3, None, None, 1995, None, 3), (4, 0, 0, None, 0, 4), (-5, 0, 0, 1950, 500, 2),
    }


def test_first_reason_that_applies_to_a_person(persons):
    found = {(r.person_id, r.reason) for r in households.person_reasons(persons).collect()}
    assert found == {(1, None), (2, "birth_year_out_of_range"), (3, None), (4, None), (-5, None)}


def test_trend_follows_a_line(spark):
    # Income is 1000 + 100 * age; the old delivery, the negative income and the late birth year don't count.
    rows = [(i, 1, "x", 2025 - age, 1000 + 100 * age, "a", DAY[1]) for i, age in enumerate((30, 40, 75))]
    rows += [(0, 1, "x", 1995, 9, "a", DAY[0]), (8, 1, "x", 1990, -1, "a", DAY[0]), (9, 1, "x", 1996, 9, "a", DAY[0])]
    line = households.income_age_trend(spark.createDataFrame(rows, schemas.PERSON_LANDING)).first()
    assert (line.intercept, line.slope, line.r2) == pytest.approx((1000, 100, 1))
    assert line.n == 3


def test_income_by_county_uses_the_current_address(spark, persons):
    postal = spark.createDataFrame([("0042", "Vik", "West"), ("0050", "Nes", "East")], schemas.POSTAL_CODES)
    moved = [(10, "Kaia 1", "0042", "Vik", "a", DAY[0]), (10, "Ness 2", "0050", "Nes", "b", DAY[1])]
    found = households.income_by_county(persons, spark.createDataFrame(moved, schemas.ADDRESS_LANDING), postal).collect()
    east = [r for r in found if r.county == "East"]
    assert len(east) == 1 and not [r for r in found if r.county == "West"]
    assert (east[0].households, east[0].persons) == (1, 2)


def test_late_arrivals_start_after_the_full_hour_and_day(spark):
    at = DAY[4]
    delays = [dt.timedelta(0), dt.timedelta(hours=1), dt.timedelta(hours=1, microseconds=1), dt.timedelta(days=1), dt.timedelta(days=1, seconds=2.9)]
    rows = [(at, "NRDQ", 1.0, 1, at + delay) for delay in delays] + [(None, "NRDQ", 1.0, 1, at), (dt.datetime(2024, 2, 1), "NRDQ", 1.0, 1, None)]
    assert rows_of(holdings.late_arrival_by_month(spark.createDataFrame(rows, schemas.HOLDINGS))) == [
        (dt.date(2024, 1, 1), 5, 3, 1, 86_402), (dt.date(2024, 2, 1), 1, 0, 0, None),
    ]


def test_reasons_for_unpaid_dividends(spark):
    held = [(DAY[5], "NRDQ", 1.0, 10, DAY[5]), (DAY[9], "NRDQ", 1.0, None, DAY[9])]
    due = [(DAY[4], "NRDQ", 2.0), (DAY[5], "NRDQ", 2.0), (DAY[10], "NRDQ", 2.0), (DAY[6], "NRDQ", None), (DAY[6], "VLKE", 2.0), (DAY[6], "VLKE", None)]
    found = holdings.unmatched_dividends(spark.createDataFrame(due, schemas.DIVIDENDS), spark.createDataFrame(held, schemas.HOLDINGS))
    assert {(r.timestamp, r.stock_ticket, r.amount, r.reason) for r in found.collect()} == {
        (DAY[4], "NRDQ", 2.0, "before_first_holding"), (DAY[10], "NRDQ", 2.0, "no_holding"), (DAY[6], "NRDQ", None, "no_amount"),
        (DAY[6], "VLKE", 2.0, "unknown_ticker"), (DAY[6], "VLKE", None, "no_amount"),
    }


def test_portfolio_value_counts_held_symbols(spark):
    month = dt.date(2024, 1, 1)
    positions = spark.createDataFrame(
        [(month, "NRDQ", 2, 5.0), (month, "VLKE", 1, 2.5), (month, "OSTR", None, None)],
        "month DATE, stock_ticket STRING, holding LONG, position_value DOUBLE",
    )
    assert rows_of(holdings.portfolio_value_by_month(positions)) == [(month, 2, 7.5)]
