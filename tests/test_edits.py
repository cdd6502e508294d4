"""Conditional updates, version history and the batched edit feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.operators import edits, versions
from strata.plans import entries
from strata.sources import schemas
from strata.sources.tables import fresh_location, read_table
from tests.conftest import assert_same_rows, tables_dir


def test_demo_versions(spark):
    store = fresh_location(spark, "demo_test")
    current = entries.run_demo_edits(spark, store).collect()
    assert [r.id for r in current] == list(range(1, 21))
    assert sum(r.amount for r in current) == 2929
    cats = [r.category for r in current]
    assert (cats.count("even"), cats.count("odd"), cats.count("updated_even")) == (9, 10, 1)
    assert sorted(map(tuple, entries.demo_history(spark, store).collect())) == [
        (1, "insert", 20, 2100), (2, "update", 20, 2100), (3, "update", 20, 2929)
    ]
    assert versions.read_version(spark, store, 1).where("id = 4").first().category == "even"


def test_update_where_keeps_types_and_null_condition(spark):
    df = spark.createDataFrame([(1, "odd", 10, "B"), (2, "odd", 20, None), (3, "even", 30, "B")], schemas.ENTRY_BASE)
    cond = (F.col("flag") == "B") & (F.col("category") == "odd")
    once = versions.update_where(df, cond, {"amount": F.lit(999)})
    twice = versions.update_where(once, cond, {"amount": F.lit(999)})
    assert once.schema == df.schema
    assert [tuple(r) for r in once.collect()] == [(1, "odd", 999, "B"), (2, "odd", 20, None), (3, "even", 30, "B")]
    assert once.collect() == twice.collect()


def _t(day, sec=0):
    return dt.datetime(2024, 1, day, 0, 0, sec)


UPDATES = [
    # update_id, id, column, value, batch, updated_at
    (1, 1, "amount", "100", 1, _t(1)),
    (2, 1, " AMOUNT ", "+0200", 1, _t(2)),  # later in the same batch wins; name trimmed, case ignored
    (3, 1, "amount", "300", 2, _t(1)),  # a later batch wins even with an earlier time
    (4, 2, "flag", None, 1, _t(1)),  # NULL sets NULL
    (5, 2, "flag", "Z", 1, _t(1)),  # same time: higher update id wins
    (5, 2, "flag", "Z", 1, _t(1)),  # exact repeat counts once
    (6, 3, "colour", "red", 1, _t(1)),
    (7, 99, "flag", "Q", 1, _t(1)),
    (8, 3, "amount", "12.5", 2, _t(3)),
    (9, 3, "amount", "99999999999", 2, _t(3)),
    (10, 3, "category", " odd ", 3, _t(3)),  # text values are taken verbatim
    (11, 3, "amount", None, 3, _t(4)),
]
BASE = [(1, "odd", 10, "A"), (2, "even", 20, "A"), (3, "odd", 30, "B"), (4, "even", None, None)]


def _store(spark):
    store = fresh_location(spark, "edits_test")
    entries.write_edit_store(
        spark.createDataFrame(BASE, schemas.ENTRY_BASE), spark.createDataFrame(UPDATES, schemas.ENTRY_UPDATES), store
    )
    return store


def test_feed_applies_and_rejects(spark):
    store = _store(spark)
    assert sorted(map(tuple, entries.read_edit_version(spark, store).collect())) == [
        (1, "odd", 300, "A"), (2, "even", 20, "Z"), (3, " odd ", None, "B"), (4, "even", None, None)
    ]
    rejects = {r.update_id: r.reason for r in entries.edit_rejects(spark, store).collect()}
    assert rejects == {6: "unknown_column", 7: "unknown_row", 8: "bad_value", 9: "bad_value"}
    assert sorted(map(tuple, entries.read_edit_version(spark, store, 1).collect())) == [
        (1, "odd", 200, "A"), (2, "even", 20, "Z"), (3, "odd", 30, "B"), (4, "even", None, None)
    ]
    assert sorted(map(tuple, entries.read_edit_version(spark, store, 0).collect())) == sorted(BASE)


def test_history(spark):
    store = _store(spark)
    hist = sorted(map(tuple, entries.edit_history(spark, store).collect()))
    assert hist == [
        (0, "insert", 4, 0, 60),
        (1, "update", 4, 2, 250),
        (2, "update", 4, 1, 350),
        (3, "update", 4, 1, 320),
    ]


def test_rejects_plus_accepted_equal_distinct_edits(spark):
    d = tables_dir("odd")
    base, updates = read_table(spark, d, "entry_base"), read_table(spark, d, "entry_updates")
    classified = edits.classify_edits(updates, base, entries.EDITABLE)
    assert classified.count() == updates.select("update_id").distinct().count()


def test_last_version_equals_current(spark):
    store = fresh_location(spark, "edits_law")
    d = tables_dir("sf0.001")
    entries.write_edit_store(read_table(spark, d, "entry_base"), read_table(spark, d, "entry_updates"), store)
    last = max(r.version for r in entries.edit_history(spark, store).collect())
    assert_same_rows(entries.read_edit_version(spark, store, last), entries.read_edit_version(spark, store).collect())


def test_random_keys(spark):
    import re
    import zlib

    base = read_table(spark, tables_dir("odd"), "entry_base")
    rows = entries.random_keys(base).collect()
    assert len(rows) == base.count()
    uuid_v4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert len({r.row_uuid for r in rows}) == len(rows) and all(uuid_v4.match(r.row_uuid) for r in rows)
    for r in rows:
        assert r.crc == zlib.crc32(str(r.id).encode("utf-8")) and r.bucket == r.crc % 16
        assert 0.0 <= r.draw < 1.0
    again = {r.id: r.draw for r in entries.random_keys(base.repartition(7)).collect()}
    assert all(again[r.id] == r.draw for r in rows)


def test_rewritten_version_keeps_one_history_row(spark):
    store = fresh_location(spark, "rewrite_test")
    df = spark.createDataFrame(BASE, schemas.ENTRY_BASE)
    versions.write_version(df, store, 1, "insert", amount="amount")
    versions.write_version(df.where("id < 3"), store, 1, "insert", amount="amount")
    hist = versions.history(spark, store).collect()
    assert [(r.version, r.rows, r.total_amount) for r in hist] == [(1, 2, 30)]
    assert versions.read_version(spark, store).count() == 2
