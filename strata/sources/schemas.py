"""Declared schemas of the landing, bronze, silver, gold, holdings and edit-feed tables.

Reading under a declared schema skips type inference, keeps postal codes as text (so "0042"
survives) and makes every job's output types independent of what a file happens to hold.
"""

from __future__ import annotations

from pyspark.sql import types as T

BIGINT = T.LongType()
INT = T.IntegerType()
STRING = T.StringType()
DOUBLE = T.DoubleType()
FLOAT = T.FloatType()
TS = T.TimestampNTZType()
DATE = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


POSTAL_CODES = _schema(("zip_code", STRING), ("location", STRING), ("county", STRING))

ADDRESS_LANDING = _schema(
    ("household_id", BIGINT),
    ("street_address", STRING),
    ("zip_code", STRING),
    ("location", STRING),
    ("source_file", STRING),
    ("loaded_at", TS),
)

PERSON_LANDING = _schema(
    ("person_id", BIGINT),
    ("household_id", BIGINT),
    ("name", STRING),
    ("year_of_birth", INT),
    ("income", INT),
    ("source_file", STRING),
    ("loaded_at", TS),
)

ADDRESS_BRONZE = _schema(
    ("household_id", BIGINT),
    ("street_address", STRING),
    ("zip_code", STRING),
    ("location", STRING),
)

ADDRESS_SILVER = _schema(
    ("household_id", BIGINT),
    ("street_address", STRING),
    ("zip_code", STRING),
    ("location", STRING),
    ("full_adress", STRING),
)

PERSONS_BRONZE = _schema(
    ("person_id", BIGINT),
    ("household_id", BIGINT),
    ("name", STRING),
    ("year_of_birth", INT),
    ("income", INT),
)

HOUSEHOLD_GOLD = _schema(
    ("household_id", BIGINT),
    ("mean_yob", FLOAT),
    ("household_income", BIGINT),
    ("full_adress", STRING),
)

HOLDINGS = _schema(
    ("timestamp", TS),
    ("stock_ticket", STRING),
    ("stock_value", DOUBLE),
    ("holding", BIGINT),
    ("received_at", TS),
)

DIVIDENDS = _schema(("timestamp", TS), ("stock_ticket", STRING), ("amount", DOUBLE))

ENTRY_BASE = _schema(("id", BIGINT), ("category", STRING), ("amount", INT), ("flag", STRING))

ENTRY_UPDATES = _schema(
    ("update_id", BIGINT),
    ("id", BIGINT),
    ("column_name", STRING),
    ("new_value", STRING),
    ("batch_id", INT),
    ("updated_at", TS),
)

BENCH_KEYS = _schema(("id", BIGINT), ("value1", DOUBLE))
BENCH_PROBES = _schema(("id", BIGINT), ("value2", DOUBLE))

# Table name -> declared schema, for every table the jobs read.
TABLES: dict[str, T.StructType] = {
    "postal_codes": POSTAL_CODES,
    "address_landing": ADDRESS_LANDING,
    "person_landing": PERSON_LANDING,
    "holdings": HOLDINGS,
    "dividends": DIVIDENDS,
    "entry_base": ENTRY_BASE,
    "entry_updates": ENTRY_UPDATES,
    "bench_keys": BENCH_KEYS,
    "bench_probes": BENCH_PROBES,
}

# The household tables declared before any load, in declaration order.
HOUSEHOLD_TABLES: dict[str, T.StructType] = {
    "adress_bronze": ADDRESS_BRONZE,
    "adress_silver": ADDRESS_SILVER,
    "persons_bronze": PERSONS_BRONZE,
    "household_gold": HOUSEHOLD_GOLD,
}


def sql_type_name(dt: T.DataType) -> str:
    """SQL name of a Spark type as used in DDL (BIGINT, INT, STRING, FLOAT, ...)."""
    return dt.simpleString().upper()


def ddl(schema: T.StructType) -> str:
    """Column list for CREATE TABLE, e.g. ``household_id BIGINT, zip_code STRING``."""
    return ", ".join(f"`{f.name}` {sql_type_name(f.dataType)}" for f in schema.fields)
