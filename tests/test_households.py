"""Household income, chunks, silver and gold refreshes, quarantine and current-record views."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from strata.functions.chunks import chunk_of
from strata.plans import households as h
from strata.sources import schemas
from strata.sources.tables import fresh_location, read_table
from tests.conftest import assert_same_rows, tables_dir

PERSONS = [
    # household 1: ordinary; 2: no address and a NULL income; 3: no persons;
    # 4: a repeated address doubles the sum; 5: two addresses give two rows
    (11, 1, "A", 1960, 700), (12, 1, "B", 1963, 600),
    (21, 2, "C", 1980, 500), (22, 2, "D", 1982, None),
    (41, 4, "E", 1990, 400),
    (51, 5, "F", 1970, 300),
]
ADDRESSES = [(1, "a"), (3, "c"), (4, "d"), (4, "d"), (5, "e"), (5, "f")]


def test_household_income_cases(spark):
    persons = spark.createDataFrame(PERSONS, schemas.PERSONS_BRONZE)
    addresses = spark.createDataFrame(ADDRESSES, "household_id BIGINT, full_adress STRING")
    got = h.household_income(persons, addresses)
    assert got.schema.simpleString() == "struct<household_id:bigint,mean_yob:float,household_income:bigint,full_adress:string>"
    assert_same_rows(
        got,
        [(1, 1961.5, 1300, "a"), (2, 1981.0, 500, None), (4, 1990.0, 800, "d"), (5, 1970.0, 300, "e"), (5, 1970.0, 300, "f")],
    )


def test_person_address_join_multiplies(spark):
    persons = spark.createDataFrame(PERSONS + [PERSONS[0]], schemas.PERSONS_BRONZE)
    addresses = spark.createDataFrame(ADDRESSES, "household_id BIGINT, full_adress STRING")
    got = h.person_address_join(persons, addresses)
    # household 1: 3 person rows x 1 address; household 4: 1 x 2; household 5: 1 x 2; household 2: 2 x NULL
    assert got.count() == 3 + 2 + 2 + 2
    assert got.where(F.col("household_id") == 2).where(F.col("full_adress").isNull()).count() == 2


def test_chunk_boundaries(spark):
    ids = [0, 1, 50000, 50001, 100000, 100001, None, -1]
    rows = spark.createDataFrame([(i,) for i in ids], "id BIGINT").select("id", chunk_of("id").alias("c")).collect()
    assert {r.id: r.c for r in rows} == {0: -50000, 1: 0, 50000: 0, 50001: 50000, 100000: 50000, 100001: 100000, None: None, -1: -50000}


def test_key_range_slices_partition_the_rows(spark):
    df = read_table(spark, tables_dir("odd"), "address_landing")
    total = df.where(F.col("household_id").isNotNull()).count()
    starts = [r[0] for r in df.select(chunk_of("household_id").alias("c")).where("c IS NOT NULL").distinct().collect()]
    slices = [h.key_range_slice(df, s).count() for s in starts[:50]]
    by_chunk = {r[0]: r[1] for r in h.address_chunks(df).select("chunk", "rows").collect()}
    assert slices == [by_chunk[s] for s in starts[:50]]
    assert sum(by_chunk.values()) == total
    zero = spark.createDataFrame([(0,), (50000,), (50001,)], "household_id BIGINT")
    assert [r[0] for r in h.key_range_slice(zero, 0).collect()] == [50000]


def test_range_predicate_reaches_the_scan(spark):
    plan = h.key_range_slice(read_table(spark, tables_dir("sf0.01"), "address_landing"), 0)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(household_id), GreaterThan(household_id,0), LessThanOrEqual(household_id,50000)]" in plan


def test_silver_refresh_replaces_only_listed_chunks(spark):
    path = fresh_location(spark, "silver_test") + "/adress_silver"
    first = spark.createDataFrame(
        [(1, "A 1", "0150", "Oslo"), (60000, "B 2", "0151", "Oslo"), (120000, "C 3", "0152", "Oslo")], schemas.ADDRESS_BRONZE
    )
    h.refresh_silver(first, path)
    second = spark.createDataFrame([(2, "D 4", "0153", "Oslo")], schemas.ADDRESS_BRONZE)
    h.refresh_silver(second, path, chunks=[0, 50000])
    got = sorted((r.household_id, r.chunk) for r in h.read_silver(spark, path).collect())
    # chunk 0 replaced, chunk 50000 listed without rows ends empty, chunk 100000 untouched
    assert got == [(2, 0), (120000, 100000)]
    h.refresh_silver(second, path, chunks=[0, 50000])
    assert sorted((r.household_id, r.chunk) for r in h.read_silver(spark, path).collect()) == got


def test_refresh_is_idempotent(spark):
    d = tables_dir("sf0.001")
    warehouse = fresh_location(spark, "refresh_test")
    addresses = h.load_bronze(read_table(spark, d, "address_landing"), f"{warehouse}/adress_bronze", schemas.ADDRESS_BRONZE)
    persons = h.load_bronze(read_table(spark, d, "person_landing"), f"{warehouse}/persons_bronze", schemas.PERSONS_BRONZE)
    once = h.refresh_silver_and_gold(addresses, persons, warehouse)
    first = sorted(map(tuple, once.gold.collect()), key=str)
    twice = h.refresh_silver_and_gold(addresses, persons, warehouse)
    assert sorted(map(tuple, twice.gold.collect()), key=str) == first
    assert twice.profile.first()["num_rows"] == len(first)
    assert [r.household_id for r in twice.preview.collect()] == sorted(r[0] for r in first)[:5]


def test_incremental_gold_equals_full_rebuild(spark):
    d = tables_dir("odd")
    persons = read_table(spark, d, "person_landing")
    addresses = read_table(spark, d, "address_landing")
    state = fresh_location(spark, "gold_test")
    files = sorted({r[0] for r in persons.select("source_file").distinct().collect()})
    a_files = sorted({r[0] for r in addresses.select("source_file").distinct().collect()})
    # deliveries arrive one by one: persons first, then addresses, then a run with nothing new
    for i in range(1, len(files) + 1):
        h.refresh_gold_incremental(persons.where(F.col("source_file").isin(files[:i])), addresses.limit(0), state)
    for i in range(1, len(a_files) + 1):
        h.refresh_gold_incremental(persons, addresses.where(F.col("source_file").isin(a_files[:i])), state)
    final = h.refresh_gold_incremental(persons, addresses, state)
    expected = h.household_income(persons, h.with_full_address(addresses))
    assert_same_rows(final, expected.collect())


def test_household_sample_is_layout_free_and_within_bounds(spark):
    persons = read_table(spark, tables_dir("sf0.1"), "person_landing")
    a = sorted(map(tuple, h.household_sample(persons.repartition(3)).collect()), key=str)
    b = sorted(map(tuple, h.household_sample(persons.repartition(11)).collect()), key=str)
    assert a == b
    households = persons.select("household_id").distinct().count()
    chosen = len({r[1] for r in a})
    sd = math.sqrt(households * 0.01 * 0.99)
    assert abs(chosen - 0.01 * households) <= 4 * sd
    chosen_ids = {r[1] for r in a}
    full = persons.where(F.col("household_id").isin(list(chosen_ids))).count()
    assert full == len(a)


def test_approximate_households_per_zip_within_tolerance(spark):
    df = read_table(spark, tables_dir("sf0.1"), "address_landing")
    est = {r.zip: (r.households_est, r.rows) for r in h.approx_households_per_zip(df).collect()}
    exact = {
        r.zip: (r.n, r.rows)
        for r in df.groupBy(h.part("zip_code").alias("zip"))
        .agg(F.count_distinct("household_id").alias("n"), F.count(F.lit(1)).alias("rows"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for z, (e, rows) in est.items():
        n, exact_rows = exact[z]
        assert rows == exact_rows
        assert abs(e - n) <= (2 if n < 40 else 0.05 * n)


def test_approximate_quantiles_rank_error(spark):
    persons = read_table(spark, tables_dir("sf0.1"), "person_landing")
    current = [r.income for r in h.latest_person_records(persons).where("income IS NOT NULL").collect()]
    n = len(current)
    for r in h.approx_income_quantiles(persons).collect():
        assert r.n == n and r.income_q in set(current)
        below = sum(1 for x in current if x < r.income_q)
        at_or_below = sum(1 for x in current if x <= r.income_q)
        assert below <= (r.p + 0.01) * n and at_or_below >= (r.p - 0.01) * n


def test_quarantine_law(spark):
    d = tables_dir("odd")
    addresses = read_table(spark, d, "address_landing")
    checked = h.address_reasons(addresses, read_table(spark, d, "postal_codes"))
    assert checked.count() == addresses.count()
    warehouse = fresh_location(spark, "quarantine_test")
    failed = h.quarantine(checked, f"{warehouse}/q", f"{warehouse}/ok")
    passed = spark.read.parquet(f"{warehouse}/ok")
    assert failed.count() + passed.count() == addresses.count()


def test_address_upsert_is_order_free_and_idempotent(spark):
    addresses = read_table(spark, tables_dir("odd"), "address_landing")
    files = sorted({r[0] for r in addresses.select("source_file").distinct().collect()})
    forward, backward = fresh_location(spark, "upsert_a"), fresh_location(spark, "upsert_b")
    for f in files:
        h.merge_address_deliveries(addresses.where(F.col("source_file") == f), forward)
    for f in reversed(files):
        h.merge_address_deliveries(addresses.where(F.col("source_file") == f), backward)
    again = h.merge_address_deliveries(addresses.where(F.col("source_file") == files[0]), forward)
    expected = h.current_addresses(addresses).collect()
    assert_same_rows(again, expected)
    assert_same_rows(h.merge_address_deliveries(addresses.limit(0), backward), expected)


def test_bronze_load_replaces_unless_appending(spark):
    landing = read_table(spark, tables_dir("sf0.001"), "person_landing")
    path = fresh_location(spark, "bronze_modes") + "/persons_bronze"
    n = landing.count()
    h.load_bronze(landing, path, schemas.PERSONS_BRONZE)
    assert h.load_bronze(landing, path, schemas.PERSONS_BRONZE).count() == n
    assert h.load_bronze(landing, path, schemas.PERSONS_BRONZE, mode="append").count() == 2 * n


def test_income_by_birth_decade_uses_current_records(spark):
    import datetime as dt

    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [
        (1, 1, "A", 1979, 100, "f1", early),
        (1, 1, "A", 1980, 300, "f2", late),  # a later delivery replaces person 1's record
        (2, 1, "B", 1989, None, "f2", late),
        (3, 2, "C", None, 50, "f2", late),
        (4, 2, "D", -5, 10, "f2", late),  # impossible year: floor division keeps it in decade -10
    ]
    persons = spark.createDataFrame(rows, schemas.PERSON_LANDING)
    got = {r.decade: (r.persons, r.with_income, r.mean_income, r.total_income) for r in h.income_by_birth_decade(persons).collect()}
    assert got == {1980: (2, 1, 300.0, 300), None: (1, 1, 50.0, 50), -10: (1, 1, 10.0, 10)}


def test_person_record_changes_across_months_and_copies(spark):
    import datetime as dt

    def t(m, d):
        return dt.datetime(2024, m, d)

    rows = [
        (1, 1, "A", 1980, 100, "f1", t(1, 5)),
        (1, 1, "A", 1980, 100, "f2", t(1, 20)),
        (1, 1, "A", 1980, None, "f3", t(3, 3)),  # no delivery in February: the January record is previous
        (1, 1, "A", 1980, None, "f3", t(3, 3)),  # a copy counts once
        (1, 1, "A", 1981, 150, "f4", t(3, 9)),
        (2, 2, "B", 1990, 10, "f1", t(1, 5)),
    ]
    persons = spark.createDataFrame(rows, schemas.PERSON_LANDING)
    got = [
        (r.person_id, r.loaded_at.month, r.loaded_at.day, r.prev_year_of_birth, r.prev_income, r.income_change, r.changed)
        for r in h.person_record_changes(persons).orderBy("person_id", "loaded_at").collect()
    ]
    assert got == [
        (1, 1, 5, None, None, None, None),
        (1, 1, 20, 1980, 100, 0, False),
        (1, 3, 3, 1980, 100, None, True),
        (1, 3, 9, 1980, None, None, True),
        (2, 1, 5, None, None, None, None),
    ]
