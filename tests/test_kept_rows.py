"""Loads that run again, late, halfway or over changed input keep every stored row that should stay."""

from __future__ import annotations

import datetime as dt

import pytest
from strata.plans import holdings, households
from strata.sources import schemas
from strata.sources.tables import fresh_location
from tests.conftest import assert_same_rows, tables_dir

DAY = dt.datetime(2024, 5, 1)


def _addresses(spark, rows):
    full = [(h, street, "0150", "Vik", f"file-{day}", DAY + dt.timedelta(days=day)) for h, street, day in rows]
    return spark.createDataFrame(full, schemas.ADDRESS_LANDING)


def _persons(spark, rows):
    full = [(p, h, "Kari", 1980, income, f"file-{day}", DAY + dt.timedelta(days=day)) for p, h, income, day in rows]
    names = "person_id household_id name year_of_birth income source_file loaded_at".split()
    return spark.createDataFrame(full, ", ".join(f"{n} {schemas.PERSON_LANDING[n].dataType.simpleString()}" for n in names)).select(
        *schemas.PERSON_LANDING.fieldNames()
    )


def test_month_outside_the_default_range_survives_a_reload(spark):
    month, path = dt.date(2031, 1, 1), fresh_location(spark, "months")
    moment = dt.datetime(2031, 1, 9)
    rows = spark.createDataFrame([(moment, "KELP", 1.0, 5, moment)], schemas.HOLDINGS)
    for _ in range(2):
        holdings.load_months(rows, path, [month])
        assert [r.rows for r in holdings.month_counts(spark, path, month, month).collect()] == [1]


def test_withdrawn_chunk_leaves_silver_and_gold(spark):
    warehouse = fresh_location(spark, "refresh")
    persons, addresses = _persons(spark, [(1, 1, 10, 0), (2, 900_000, 20, 0)]), _addresses(spark, [(1, "Vollen 1", 0), (900_000, "Vollen 2", 0)])
    households.refresh_silver_and_gold(addresses, persons, warehouse)
    left = addresses.where("household_id = 1")
    gold = households.refresh_silver_and_gold(left, persons, warehouse).gold
    assert_same_rows(gold, households.household_income(persons, households.with_full_address(left)).collect())
