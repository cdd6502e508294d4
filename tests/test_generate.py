"""Generated addresses and persons obey their rules at any partition count."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.plans import generate
from strata.sources.tables import fresh_location, read_table
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def postal(spark):
    return read_table(spark, tables_dir("sf0.01"), "postal_codes")


def test_addresses(spark, postal):
    out = generate.generate_addresses(postal, 5000)
    rows = out.collect()
    assert len(rows) == 5000
    assert len({r.household_id for r in rows}) == 5000
    assert all(10000 <= r.household_id <= 99998 for r in rows)
    assert len({(r.street_address, r.zip_code, r.location) for r in rows}) == 5000
    codes = {(r.zip_code, r.location) for r in postal.collect()}
    assert all((r.zip_code, r.location) in codes for r in rows)
    assert all(r.street_address.rsplit(" ", 1)[1].isdigit() for r in rows)
    assert all(v is not None for r in rows for v in r)
    again = generate.generate_addresses(postal.repartition(5), 5000)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_address_range_too_small_fails_early(spark, postal):
    with pytest.raises(ValueError):
        generate.generate_addresses(postal, 100, lo=1, hi=50)


def test_persons(spark):
    households = spark.range(6000).select((F.col("id") * 7 + 100).alias("household_id"))
    rows = generate.generate_persons(households).collect()
    assert len(rows) == 12000
    assert len({r.person_id for r in rows}) == 12000
    assert all(100000 <= r.person_id <= 999999 for r in rows)
    by_household = {}
    for r in rows:
        by_household.setdefault(r.household_id, []).append(r)
    assert all(len(v) == 2 for v in by_household.values())
    for pair in by_household.values():
        years = sorted(p.year_of_birth for p in pair)
        assert all(1950 <= y <= 1995 for y in years) and years[1] - years[0] <= 5
    g = [r.income / ((2025 - r.year_of_birth) * 10000) for r in rows]
    assert abs(sum(g) / len(g) - 1.2) < 0.01
    assert all(0.6 < x < 1.8 for x in g)
    assert all(r.name and " " in r.name for r in rows)
    again = generate.generate_persons(households.repartition(9)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_person_range_too_small_fails_early(spark):
    with pytest.raises(ValueError):
        generate.generate_persons(spark.range(10).withColumnRenamed("id", "household_id"), lo=1, hi=5)


def test_simulate_bronze_rerun(spark, postal):
    warehouse = fresh_location(spark, "bronze_sim_test")
    first, report = generate.simulate_bronze(postal, 300, warehouse)
    first_rows = sorted(map(tuple, first.collect()))
    assert report["persons_bronze"][0].first()["num_rows"] == 600
    assert report["adress_bronze"][1].count() == 5
    second, _ = generate.simulate_bronze(postal, 300, warehouse)
    assert sorted(map(tuple, second.collect())) == first_rows
    stored = spark.read.parquet(f"{warehouse}/adress_bronze")
    assert stored.count() == 300 and second.count() == 600
    assert second.join(stored, "household_id", "left_anti").count() == 0
