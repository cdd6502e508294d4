"""Repeatable generation of household addresses and persons at any size.

Values are keyed draws on (seed, row key), ids come from a modular permutation of a dense row
index, and addresses are unique by construction (the street and house number are digits of
the row index), so the tables are the same on any cluster layout and no retry loop is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.keyed_random import keyed_normal, keyed_randint, keyed_uniform, permute
from strata.functions.numeric import clamp
from strata.operators.numbering import number_rows
from strata.operators.profile import preview, profile, write_report
from strata.sources import schemas
from strata.sources.tables import fresh_location, read_parquet, read_table

# Street names: Norwegian-style tree, place and landscape words joined with street endings.
STREET_STEMS = (
    "Bjørke", "Eike", "Furu", "Gran", "Hassel", "Linde", "Rogne", "Selje", "Ospe", "Older",
    "Berg", "Dal", "Fjell", "Haug", "Kirke", "Skole", "Sjø", "Strand", "Elve", "Myr",
)
STREET_ENDINGS = ("veien", "gata", "bakken", "lia", "stien", "svingen")
STREETS = tuple(stem + ending for stem in STREET_STEMS for ending in STREET_ENDINGS)

# Invented given names and family names for generated persons.
GIVEN_NAMES = (
    "Ingrid", "Kari", "Solveig", "Astrid", "Marit", "Sigrid", "Liv", "Ragnhild", "Tone", "Hilde",
    "Ola", "Knut", "Lars", "Sindre", "Eirik", "Torbjørn", "Håkon", "Magnus", "Trond", "Vegard",
)
FAMILY_NAMES = (
    "Haugen", "Berg", "Dahl", "Lie", "Moen", "Bakke", "Strand", "Lund", "Solberg", "Nygård",
    "Eide", "Hagen", "Aas", "Fossum", "Brekke", "Vik", "Sæther", "Myhre", "Rønning", "Tveit",
)

ADDRESS_SEED = 42
PERSON_SEED = 105


def _pick(values: tuple[str, ...], u):
    """Element of ``values`` chosen by a uniform draw ``u``."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(u * F.lit(len(values))) + 1).cast("int"))


def generate_addresses(
    postal_codes: DataFrame, n: int, lo: int = 10000, hi: int = 99998, seed: int = ADDRESS_SEED
) -> DataFrame:
    """``n`` households with distinct ids in [lo, hi] and distinct (street, zip, place) triples.

    (zip_code, location) is a uniformly drawn row of ``postal_codes``. The postal list is
    numbered in zip order (distributed numbering) and broadcast to the generator when its
    counted size is small, joined by a shuffle otherwise.
    """
    spark = postal_codes.sparkSession
    span = int(hi) - int(lo) + 1
    if n > span:
        raise ValueError(f"{n} households do not fit in the id range [{lo}, {hi}]; widen it")
    codes = postal_codes.select("zip_code", "location").where(F.col("zip_code").isNotNull())
    size = codes.count()
    if size == 0:
        raise ValueError("the postal code list is empty")
    numbered = number_rows(codes, ["zip_code", "location"], "__code")
    lookup = F.broadcast(numbered) if size <= 1_000_000 else numbered
    s = len(STREETS)
    rows = spark.range(int(n)).select(
        permute("id", lo, span, seed).alias("household_id"),
        F.concat(
            F.element_at(F.array(*[F.lit(v) for v in STREETS]), (F.col("id") % s + 1).cast("int")),
            F.lit(" "),
            (F.floor(F.col("id") / s) + 1).cast("string"),
        ).alias("street_address"),
        F.floor(keyed_uniform(seed, "postal_code", "id") * F.lit(size)).cast("long").alias("__code"),
    )
    return rows.join(lookup, on="__code", how="inner").select("household_id", "street_address", "zip_code", "location")


def generate_persons(
    households: DataFrame, lo: int = 100000, hi: int = 999999, seed: int = PERSON_SEED, reference_year: int = 2025
) -> DataFrame:
    """Two persons per distinct household id, close in age, income growing with age.

    Birth years: the first uniform in 1950..1995, the second the first plus a uniform -5..5,
    clamped. Income: (reference_year - birth year) x Normal(1.2, 0.1) x 10000, rounded half to
    even. Person ids: a permutation of 2 x (household rank) + member into [lo, hi].
    """
    span = int(hi) - int(lo) + 1
    ids = households.select("household_id").where(F.col("household_id").isNotNull()).distinct()
    ranked = number_rows(ids, ["household_id"], "__rank")
    count = ranked.count()
    if 2 * count > span:
        raise ValueError(f"{2 * count} persons do not fit in the id range [{lo}, {hi}]; widen it")
    hh = F.col("household_id")
    member = F.col("__member")
    first = keyed_randint(1950, 1995, keyed_uniform(seed, "birth_year", hh))
    delta = keyed_randint(-5, 5, keyed_uniform(seed, "age_gap", hh))
    yob = F.when(member == 0, first).otherwise(clamp(first + delta, 1950, 1995))
    g = keyed_normal(1.2, 0.1, keyed_uniform(seed, "income_a", hh, member), keyed_uniform(seed, "income_b", hh, member))
    persons = ranked.select("household_id", "__rank", F.explode(F.array(F.lit(0), F.lit(1))).alias("__member"))
    persons = persons.withColumn("year_of_birth", yob.cast("int"))
    income = F.bround((F.lit(reference_year) - F.col("year_of_birth")).cast("double") * g * F.lit(10000.0), 0)
    return persons.select(
        permute(F.col("__rank") * 2 + member, lo, span, seed).alias("person_id"),
        F.col("household_id").cast("long"),
        F.concat(
            _pick(GIVEN_NAMES, keyed_uniform(seed, "given", hh, member)),
            F.lit(" "),
            _pick(FAMILY_NAMES, keyed_uniform(seed, "family", hh)),
        ).alias("name"),
        F.col("year_of_birth"),
        income.cast("int").alias("income"),
    )


def widened_range(n: int, lo: int, hi: int) -> tuple[int, int]:
    """The caller's widening rule: keep [lo, hi] when n fits, else grow hi to twice n."""
    return (lo, hi) if n <= hi - lo + 1 else (lo, lo + 2 * n - 1)


def simulate_bronze(postal_codes: DataFrame, n: int, warehouse: str, lo: int = 10000, hi: int = 99998):
    """Nightly bronze job: generate and replace adress_bronze, then persons for the stored ids.

    Returns (persons_bronze, report) where the report holds a profile and five-row preview of
    each written table.
    """
    spark = postal_codes.sparkSession
    lo, hi = widened_range(n, lo, hi)
    addresses = generate_addresses(postal_codes, n, lo, hi)
    addresses.write.mode("overwrite").parquet(f"{warehouse}/adress_bronze")
    stored = read_parquet(spark, f"{warehouse}/adress_bronze", schemas.ADDRESS_BRONZE)
    p_lo, p_hi = widened_range(2 * n, 100000, 999999)
    persons = generate_persons(stored, p_lo, p_hi)
    persons.write.mode("overwrite").parquet(f"{warehouse}/persons_bronze")
    persons_stored = read_parquet(spark, f"{warehouse}/persons_bronze", schemas.PERSONS_BRONZE)
    report = {
        name: (
            write_report(profile(table, name), f"{warehouse}/{name}_profile"),
            write_report(preview(table, [key], 5), f"{warehouse}/{name}_preview"),
        )
        for name, table, key in (
            ("adress_bronze", stored, "household_id"),
            ("persons_bronze", persons_stored, "person_id"),
        )
    }
    return persons_stored, report


# ---------------------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------------------


def _household_count(spark, tables_dir) -> int:
    return read_table(spark, tables_dir, "address_landing").agg(F.count_distinct("household_id")).first()[0]


def generate_addresses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    n = _household_count(spark, tables_dir)
    lo, hi = widened_range(n, 10000, 99998)
    return generate_addresses(read_table(spark, tables_dir, "postal_codes"), n, lo, hi)


def generate_persons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    households = read_table(spark, tables_dir, "address_landing")
    n = households.agg(F.count_distinct("household_id")).first()[0]
    lo, hi = widened_range(2 * n, 100000, 999999)
    return generate_persons(households, lo, hi)


def simulate_bronze_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    n = _household_count(spark, tables_dir)
    persons, _ = simulate_bronze(read_table(spark, tables_dir, "postal_codes"), n, fresh_location(spark, "bronze_sim"))
    return persons
