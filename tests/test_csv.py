"""CSV files written and read back under a declared schema keep every value."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from strata.sources import csv_types, schemas
from strata.sources.tables import csv_columns, fresh_location, read_csv, read_table, write_csv
from tests.conftest import assert_same_rows, tables_dir


def test_round_trip_keeps_odd_values(spark):
    rows = [
        (dt.datetime(2024, 1, 1, 0, 0, 0, 1), "NRDQ ", 1.1, 5, dt.datetime(2024, 1, 1, 0, 0, 1)),
        (None, None, None, None, dt.datetime(2024, 1, 2)),
        (dt.datetime(2024, 1, 3), " lead", 1e-9, 0, dt.datetime(2024, 1, 3)),
        (dt.datetime(2024, 1, 3), "", 0.0, -1, dt.datetime(2024, 1, 3)),
        (dt.datetime(2024, 1, 3), "two\nlines", 0.5, 1, dt.datetime(2024, 1, 3)),
        (dt.datetime(2024, 1, 3), 'a "quoted" word', 0.5, 1, dt.datetime(2024, 1, 3)),
        (dt.datetime(2024, 1, 3), "a,b", 123456789.123, 2**40, dt.datetime(2024, 1, 3)),
    ]
    df = spark.createDataFrame(rows, schemas.HOLDINGS)
    path = fresh_location(spark, "csv_test")
    write_csv(df, path)
    back = read_csv(spark, path, schemas.HOLDINGS, multi_line=True)
    assert back.schema == schemas.HOLDINGS
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_round_trip_of_the_table(spark):
    df = read_table(spark, tables_dir("odd"), "holdings")
    path = fresh_location(spark, "csv_table")
    write_csv(df, path)
    assert_same_rows(read_csv(spark, path, schemas.HOLDINGS), df.collect())


def test_schema_is_found_if_none_is_given(spark):
    path = fresh_location(spark, "csv_inferred")
    write_csv(spark.createDataFrame([(1, "x", 0.5), (None, "", 2.0)], "id INT, name STRING, share DOUBLE").coalesce(1), path)
    back = read_csv(spark, path)
    assert back.dtypes == [("id", "bigint"), ("name", "string"), ("share", "double")]
    assert sorted(map(tuple, back.collect()), key=str) == [(1, "x", 0.5), (None, "", 2.0)]


# Values of one column, and the type that fits all of them.
COLUMNS = {
    ("0042", "1234"): "STRING", ("0", "-12", ""): "BIGINT", ("9223372036854775807", "9223372036854775808"): "DOUBLE", ("1", "0.5", "1e-7"): "DOUBLE",
    ("NaN", "-Infinity", "3"): "DOUBLE", ("00.5", "1"): "STRING", (" 1", "2"): "STRING", ("1\n", "2"): "STRING", ("2024-02-29",): "DATE",
    ("2023-02-29",): "STRING", ("2024-01-01", "2024-01-01T10:00:00.000001"): "TIMESTAMP_NTZ", ("2024-01-01 25:00:00",): "STRING",
    ("", None): "STRING", ("1", "2024-01-01"): "STRING", ('say "hi", twice', "two\nlines"): "STRING", ("+1", "1"): "STRING",
}


@pytest.mark.parametrize("turned", [1, -1])
def test_types_of_columns(spark, turned):
    rows = [[(values * 3)[i] for values in COLUMNS] for i in range(3)][::turned]
    names = [f"a.{i}" for i in range(len(COLUMNS))]
    path = fresh_location(spark, "csv_types")
    schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
    write_csv(spark.createDataFrame(rows, schema).coalesce(1), path, sep=";")
    found = csv_columns(spark, path, ";").collect()
    assert [(r.position, r.column_name, r.data_type) for r in found] == [(i + 1, n, t) for i, (n, t) in enumerate(zip(names, COLUMNS.values()))]
    assert [(r.rows, r.missing) for r in found] == [(3, sum(not row[i] for row in rows)) for i in range(len(names))]
    back = read_csv(spark, path, sep=";")
    assert [str(r[0]) for r in back.select("`a.0`").collect()] == [row[0] for row in rows]
    assert back.where("`a.14` LIKE 'two_lines'").count() == sum(row[14] == "two\nlines" for row in rows)


def test_each_value_is_judged_once(spark):
    texts = spark.createDataFrame([("1", None), ("", "x"), (None, "")], "a STRING, b STRING")
    assert [tuple(c) for c in csv_types.column_types(texts)] == [(1, "a", "BIGINT", 3, 2), (2, "b", "STRING", 3, 2)]
    plan = csv_types._counted(texts)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert [line.count("RLIKE") for line in plan if "Aggregate" in line] == [0]
    assert sum(line.count("RLIKE") for line in plan) == len(csv_types.FORMS) * len(texts.columns)


def test_columns_without_rows(spark):
    path = fresh_location(spark, "csv_empty")
    write_csv(spark.createDataFrame([], "a INT, b STRING"), path)
    assert [tuple(r) for r in csv_columns(spark, path).collect()] == [(1, "a", "STRING", 0, 0), (2, "b", "STRING", 0, 0)]
