"""Household reports against plain replays and their own laws, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from strata.plans import household_reports as reports
from strata.plans.entries import EDITABLE, edit_changes, read_edit_version, write_edit_store
from strata.plans.households import current_addresses, household_income
from strata.sources import schemas
from strata.sources.tables import fresh_location, read_table
from tests.conftest import assert_same_rows, tables_dir

START = dt.datetime(2024, 3, 1)


def deliveries(seed: int):
    draw = random.Random(seed)
    time = lambda: START + dt.timedelta(hours=draw.choice([0, 1, 1, 2, 23, 25]), days=draw.randrange(5))
    persons = [(draw.randrange(99), draw.randrange(8), "n", draw.choice([1980, 1991, None]), draw.choice([10, 700, None]), "f", time()) for _ in range(50)]
    homes = [(draw.randrange(2, 10), draw.choice(["A 1", "B 2", None]), "0001", None, "f", time()) for _ in range(40)]
    homes += [(3, None, " ", "", "f", time())]
    return persons, homes


def test_income_changes_match_a_replay_of_every_refresh(spark):
    for seed in (1, 2):
        persons, homes = deliveries(seed)
        p, a = spark.createDataFrame(persons, schemas.PERSON_LANDING), spark.createDataFrame(homes, schemas.ADDRESS_LANDING)
        states: dict[int, list] = {}
        for day in range(8):
            refresh = START + dt.timedelta(days=day, hours=1)
            took = {r[i] for rows, i in ((persons, 1), (homes, 0)) for r in rows if refresh - dt.timedelta(days=1) <= r[-1] < refresh}
            taken_p, taken_a = p.where(F.col("loaded_at") < F.lit(refresh)), a.where(F.col("loaded_at") < F.lit(refresh))
            full = reports.with_full_address(taken_a)
            home = {r.household_id: r.full_adress for r in current_addresses(taken_a).collect()}
            gold = {r.household_id: r for r in household_income(taken_p, full).collect() if r.full_adress == home.get(r.household_id)}
            for household in took:
                row = gold.get(household)
                states.setdefault(household, [(None,) * 3]).append((refresh, row and row.mean_yob, row and row.household_income))
        expected = [(h, *seen[-1], *seen[-2]) for h, seen in states.items() if h in {r[1] for r in persons}]
        assert_same_rows(reports.household_income_changes(p, a), expected)


def test_run_report(spark):
    folder = tables_dir("odd")
    addresses, persons = read_table(spark, folder, "address_landing"), read_table(spark, folder, "person_landing")
    warehouse = fresh_location(spark, "report_test")
    first, again = ({r.table_name: r for r in reports.run_households(addresses, persons, warehouse).collect()} for _ in range(2))
    gold = household_income(persons, reports.with_full_address(addresses)).count()
    counts = {"adress_bronze": addresses.count(), "adress_silver": addresses.count(), "persons_bronze": persons.count(), "household_gold": gold}
    assert {name: row.num_rows for name, row in first.items()} == {name: row.num_rows for name, row in again.items()} == counts
    for name, row in first.items():
        assert row["columns"] == schemas.HOUSEHOLD_TABLES[name].fieldNames() and row.num_columns == len(row["columns"])
        assert len(row.sample_data) == 5 and all(list(json.loads(text)) == row["columns"] for text in row.sample_data)


def test_completing_addresses_again_changes_nothing(spark):
    folder = tables_dir("sf0.01")
    codes = read_table(spark, folder, "postal_codes")
    once = reports.complete_addresses(read_table(spark, folder, "address_landing"), codes).cache()
    assert {r[0] for r in once.select("completed").distinct().collect()} == {None, "location", "zip_code"}
    twice = reports.complete_addresses(once.drop("completed", "full_adress"), codes)
    assert twice.where("completed IS NOT NULL").count() == 0
    assert_same_rows(twice.drop("completed"), [tuple(r) for r in once.drop("completed").collect()])


def test_replaying_changes_gives_the_latest_version(spark):
    folder = tables_dir("sf0.001")
    store = fresh_location(spark, "changes_test")
    write_edit_store(read_table(spark, folder, "entry_base"), read_table(spark, folder, "entry_updates"), store)
    table = {r.id: r.asDict() for r in read_edit_version(spark, store, 0).collect()}
    changes = edit_changes(spark, store).orderBy("version").collect()
    assert changes and {c.column_name for c in changes} == set(EDITABLE)
    for change in changes:
        before = table[change.id][change.column_name]
        assert (None if before is None else str(before)) == change.old_value != change.new_value
        value = change.new_value
        table[change.id][change.column_name] = int(value) if value and change.column_name == "amount" else value
    assert table == {r.id: r.asDict() for r in read_edit_version(spark, store).collect()}
