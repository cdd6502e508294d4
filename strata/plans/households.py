"""Household pipeline: landing -> bronze -> silver (normalised addresses) -> gold (income).

Addresses and persons arrive as landing files. Bronze keeps them raw; silver adds one cleaned
``full_adress`` per row and is stored partitioned by household id chunk; gold holds mean birth
year and total income per (household, address). Around these sit validation (quarantine),
current-record views, incremental refreshes and the reports a run prints.

Library functions take and return DataFrames; the ``*_job`` functions read the named tables
from a folder of Parquet tables, run one job and return its result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.chunks import DEFAULT_WIDTH, chunk_of, in_key_range
from strata.functions.keyed_random import keyed_uniform
from strata.functions.numeric import clamp, half_even_div, trunc_div
from strata.functions.text import SQL_WHITESPACE, is_missing, normalize_address, part, strip_ws
from strata.operators.buckets import BucketStore
from strata.operators.latest import latest_per_key
from strata.operators.profile import density, preview, profile, write_report
from strata.operators.sequence import previous_value
from strata.sources import schemas
from strata.sources.tables import fresh_location, read_if_present, read_parquet, read_table, write_partitioned

ADDRESS_PARTS = ("street_address", "zip_code", "location")

# ---------------------------------------------------------------------------------------
# Address cleaning and household income
# ---------------------------------------------------------------------------------------


def with_full_address(addresses: DataFrame, name: str = "full_adress") -> DataFrame:
    """Add the normalised address built from street, postal code and place."""
    return addresses.withColumn(name, normalize_address(*ADDRESS_PARTS))


def household_income(persons: DataFrame, addresses: DataFrame) -> DataFrame:
    """Mean birth year and total income per (household_id, full_adress).

    Same result as ``persons LEFT JOIN addresses USING (household_id) GROUP BY household_id,
    full_adress``: m address rows with one full_adress multiply that group's income by m and
    leave its mean alone; a household without address rows gets NULL; households without
    persons are absent. Both sides are aggregated before the join (persons per household,
    addresses per (household, address)), so the join never builds the m x k pairs of a hot
    household and moves only one row per group.
    """
    p = persons.groupBy("household_id").agg(
        F.sum(F.col("year_of_birth").cast("long")).alias("__sy"),
        F.count("year_of_birth").alias("__cy"),
        F.sum(F.col("income").cast("long")).alias("__si"),
    )
    a = (
        addresses.where(F.col("household_id").isNotNull())
        .groupBy("household_id", "full_adress")
        .agg(F.count(F.lit(1)).alias("__m"))
    )
    j = p.join(a, on="household_id", how="left")
    m = F.coalesce(F.col("__m"), F.lit(1)).cast("long")
    return j.select(
        F.col("household_id").cast("long").alias("household_id"),
        F.when(F.col("__cy") > 0, F.col("__sy").cast("double") / F.col("__cy").cast("double")).cast("float").alias("mean_yob"),
        (F.col("__si") * m).cast("long").alias("household_income"),
        F.col("full_adress"),
    )


def person_address_join(persons: DataFrame, addresses: DataFrame) -> DataFrame:
    """Every person row with every address row of its household (NULL address when none).

    A household's m person rows and k address rows give m x k output rows, as the join
    semantics require; adaptive execution splits a skewed household's partition.
    """
    return persons.select("person_id", "household_id", "year_of_birth", "income").join(
        addresses.select("household_id", "full_adress"), on="household_id", how="left"
    ).select("person_id", "household_id", "year_of_birth", "income", "full_adress")


# ---------------------------------------------------------------------------------------
# Bronze, silver and gold tables
# ---------------------------------------------------------------------------------------


def load_bronze(landing: DataFrame, table_path: str, schema, mode: str = "overwrite") -> DataFrame:
    """Load landing rows into a bronze table under its declared schema (raw values).

    The table is replaced by default, so a rerun leaves the same rows; ``mode="append"`` adds the
    rows again instead (and a rerun then doubles them).
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    out = landing.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    out.write.mode(mode).parquet(table_path)
    stored = read_parquet(landing.sparkSession, table_path, schema)
    write_report(profile(stored, table_path.rstrip("/").rsplit("/", 1)[-1]), f"{table_path}_profile")
    return stored


def silver_rows(landing: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Silver columns plus ``chunk`` for address rows with a household id."""
    return (
        with_full_address(landing.where(F.col("household_id").isNotNull()))
        .select(*[F.col(f.name) for f in schemas.ADDRESS_SILVER.fields], chunk_of("household_id", width).alias("chunk"))
    )


def refresh_silver(
    landing: DataFrame, silver_path: str, chunks: Sequence[int] | None = None, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Normalise the rows of the given chunks into the silver table, replacing only those chunks.

    The table is partitioned by ``chunk`` and written with dynamic partition overwrite, so
    chunks outside the list keep their files. A listed chunk without input rows is replaced
    by an empty partition. Without a list the whole table is replaced, so chunks that are no longer
    delivered go. Returns a profile per written chunk.
    """
    spark = landing.sparkSession
    rows = silver_rows(landing, width)
    if chunks is not None:
        rows = rows.where(F.col("chunk").isin([int(c) for c in chunks]))
    write_partitioned(rows, silver_path, "chunk", ["household_id"], dynamic=chunks is not None)
    if chunks is not None:
        present = {r[0] for r in rows.select("chunk").distinct().collect()}
        empty = spark.createDataFrame([], schemas.ADDRESS_SILVER)
        for c in sorted(set(int(x) for x in chunks) - present):
            empty.write.mode("overwrite").parquet(f"{silver_path}/chunk={c}")
    silver = read_silver(spark, silver_path)
    written = silver if chunks is None else silver.where(F.col("chunk").isin([int(c) for c in chunks]))
    report = written.groupBy("chunk").agg(F.count(F.lit(1)).alias("num_rows")).select(
        "chunk",
        "num_rows",
        F.lit(len(schemas.ADDRESS_SILVER.fields) + 1).alias("num_columns"),
        F.array(*[F.lit(n) for n in [*schemas.ADDRESS_SILVER.fieldNames(), "chunk"]]).alias("columns"),
    )
    return write_report(report, f"{silver_path}_chunk_profiles")


SILVER_TABLE = T.StructType([*schemas.ADDRESS_SILVER.fields, T.StructField("chunk", T.LongType())])


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    return spark.read.schema(SILVER_TABLE).parquet(silver_path)


@dataclass
class RefreshResult:
    gold: DataFrame
    profile: DataFrame
    preview: DataFrame
    silver_profile: DataFrame


def refresh_silver_and_gold(
    addresses_bronze: DataFrame, persons_bronze: DataFrame, warehouse: str, width: int = DEFAULT_WIDTH
) -> RefreshResult:
    """Scheduled run: refresh every silver chunk, then rebuild gold once from the whole silver table.

    Gold is computed only after all chunks are written and replaces the previous gold table,
    so it never mixes rows from a partly loaded silver table and reruns do not grow it.
    """
    spark = addresses_bronze.sparkSession
    silver_path = f"{warehouse}/adress_silver"
    gold_path = f"{warehouse}/household_gold"
    silver_profile = refresh_silver(addresses_bronze, silver_path, None, width)
    silver = read_silver(spark, silver_path)
    gold = household_income(persons_bronze, silver)
    gold.write.mode("overwrite").parquet(gold_path)
    stored = read_parquet(spark, gold_path, schemas.HOUSEHOLD_GOLD)
    order = [F.col("household_id").asc_nulls_last(), F.col("full_adress").asc_nulls_last()]
    return RefreshResult(
        gold=stored,
        profile=write_report(profile(stored, "household_gold"), f"{gold_path}_profile"),
        preview=write_report(preview(stored, order, 5), f"{gold_path}_preview"),
        silver_profile=silver_profile,
    )


# ---------------------------------------------------------------------------------------
# Incremental gold refresh
# ---------------------------------------------------------------------------------------

GOLD_RUNS = T.StructType([*schemas.HOUSEHOLD_GOLD.fields, T.StructField("refreshed", T.IntegerType())])


def _gold_store(spark: SparkSession, state: str) -> BucketStore:
    return BucketStore(spark, state, "household_id")


def _last_refreshed(gold: DataFrame) -> DataFrame:
    """The rows that each household got in the last run that it took part in."""
    last = F.max("refreshed").over(Window.partitionBy("household_id"))
    return gold.withColumn("__last", last).where(F.col("refreshed") == F.col("__last")).drop("__last")


def refresh_gold_incremental(persons_landing: DataFrame, addresses_landing: DataFrame, state: str) -> DataFrame:
    """One run of the incremental gold refresh; returns the current gold table.

    Rows come from landing files, named by ``source_file``; those of files that an earlier run took are skipped, so callers may
    pass everything that has landed or only what is new. New rows are added to the run's own copy of the landed rows, which is
    split by household like the gold table. Gold is recomputed for the households of the new files alone, from their
    buckets, and replaces what these households had.
    """
    spark = persons_landing.sparkSession
    store = _gold_store(spark, state)
    done = store.log().where(F.col("source_file").isNotNull())
    landed = {"person": (persons_landing, schemas.PERSON_LANDING), "address": (addresses_landing, schemas.ADDRESS_LANDING)}
    new = {
        kind: rows.where(F.col("household_id").isNotNull())
        .join(done.where(F.col("table_name") == kind), "source_file", "left_anti")
        .select(*schema.fieldNames())
        .persist()
        for kind, (rows, schema) in landed.items()
    }
    sizes = store.sizes(new)
    touched = Counter(sizes["person"]) + Counter(sizes["address"])
    if touched:
        households = new["person"].select("household_id").unionByName(new["address"].select("household_id")).distinct()
        known = {
            kind: store.read(kind, schema, touched).unionByName(new[kind]).join(households, "household_id", "left_semi")
            for kind, (_, schema) in landed.items()
        }
        gold = household_income(known["person"], with_full_address(known["address"])).withColumn("refreshed", F.lit(store.next_run()))
        store.add("gold", gold, touched, _last_refreshed)
        for kind in landed:
            if sizes[kind]:
                store.add(kind, new[kind], sizes[kind])
        files = [rows.select(F.lit(kind).alias("table_name"), "source_file").distinct() for kind, rows in new.items()]
        store.commit(files[0].unionByName(files[1]))
    for rows in new.values():
        rows.unpersist()
    return _current_gold(store)


def _current_gold(store: BucketStore) -> DataFrame:
    return _last_refreshed(store.read("gold", GOLD_RUNS)).select(*schemas.HOUSEHOLD_GOLD.fieldNames())


def current_gold(spark: SparkSession, state: str) -> DataFrame:
    """Gold rows after the latest finished run."""
    return _current_gold(_gold_store(spark, state))


# ---------------------------------------------------------------------------------------
# Validation
# ---------------------------------------------------------------------------------------


def address_reasons(addresses: DataFrame, postal_codes: DataFrame) -> DataFrame:
    """Address rows with ``reason``: no_address, missing_zip or unknown_zip (NULL when valid).

    The postal code list is unique by zip, so the lookup join never multiplies rows; it is
    small, and the planner broadcasts it from its measured size.
    """
    codes = postal_codes.select(F.col("zip_code").alias("__zip")).withColumn("__known", F.lit(True))
    zip_clean = part("zip_code")
    j = addresses.join(codes, zip_clean == F.col("__zip"), how="left")
    reason = (
        F.when(is_missing("street_address") & is_missing("zip_code") & is_missing("location"), F.lit("no_address"))
        .when(zip_clean.isNull(), F.lit("missing_zip"))
        .when(F.col("__known").isNull(), F.lit("unknown_zip"))
    )
    return j.withColumn("reason", reason).drop("__zip", "__known")


def person_reasons(persons: DataFrame) -> DataFrame:
    """Person rows with ``reason``: birth_year_out_of_range or negative_income (NULL when valid)."""
    y = F.col("year_of_birth")
    reason = (
        F.when(y.isNotNull() & ((y < 1900) | (y > 2025)), F.lit("birth_year_out_of_range"))
        .when(F.col("income") < 0, F.lit("negative_income"))
    )
    return persons.withColumn("reason", reason)


def quarantine(checked: DataFrame, quarantine_path: str, passing_path: str | None = None) -> DataFrame:
    """Write failing rows (non-NULL ``reason``) to quarantine and, optionally, passing rows onward."""
    spark = checked.sparkSession
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    if passing_path:
        checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(passing_path)
    return spark.read.parquet(quarantine_path)


# ---------------------------------------------------------------------------------------
# Current records and change views
# ---------------------------------------------------------------------------------------


def latest_person_records(persons: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per person: the most recently loaded delivery.

    With ``columns`` only those (plus ``person_id`` and ``loaded_at``) are kept, before the
    grouping, so a report over two columns reads two columns from the scan.
    """
    if columns is not None:
        persons = persons.select("person_id", "loaded_at", *[c for c in columns if c not in ("person_id", "loaded_at")])
    cols = persons.columns
    return latest_per_key(persons, ["person_id"], ["loaded_at"]).select(*cols)


def _month_of(t: Column) -> Column:
    return F.trunc(t.cast("date"), "month")


def person_record_changes(persons: DataFrame) -> DataFrame:
    """Each person's deliveries in load order, with the previous delivery's birth year and income.

    One row per (person, load time); repeated copies of a delivery count once. ``changed`` is
    NULL for a person's first delivery, else whether birth year or income differ from the
    previous delivery (NULL-safe). The previous record comes from a lag within (person, load
    month) plus the last record of the person's nearest earlier month, so a person delivered
    very often is spread over month-sized tasks instead of sorted in one.
    """
    records = latest_per_key(persons.select("person_id", "loaded_at", "year_of_birth", "income"), ["person_id", "loaded_at"], [])
    # Only (person, time, record) go on, so the lag and the per-month summary read the same
    # de-duplicated shuffle output instead of scanning the persons twice.
    packed = records.select("person_id", "loaded_at", F.struct("year_of_birth", "income").alias("__rec"))
    prev = previous_value(packed, ["person_id"], "loaded_at", "__rec", "__prev", bucket=_month_of)
    changed = ~F.col("__rec.year_of_birth").eqNullSafe(F.col("__prev.year_of_birth")) | ~F.col(
        "__rec.income"
    ).eqNullSafe(F.col("__prev.income"))
    return prev.select(
        "person_id",
        "loaded_at",
        F.col("__rec.year_of_birth").alias("year_of_birth"),
        F.col("__prev.year_of_birth").alias("prev_year_of_birth"),
        F.col("__rec.income").alias("income"),
        F.col("__prev.income").alias("prev_income"),
        (F.col("__rec.income").cast("long") - F.col("__prev.income").cast("long")).alias("income_change"),
        F.when(F.col("__prev").isNotNull(), changed).alias("changed"),
    )


def current_addresses(addresses: DataFrame) -> DataFrame:
    """One row per household from its latest delivery; ties go to the greatest full_adress."""
    rows = addresses if "full_adress" in addresses.columns else with_full_address(addresses)
    rows = rows.select("household_id", "full_adress", *ADDRESS_PARTS, "loaded_at")
    return latest_per_key(rows.where(F.col("household_id").isNotNull()), ["household_id"], ["loaded_at", "full_adress"])


def merge_address_deliveries(deliveries: DataFrame, table_path: str) -> DataFrame:
    """Upsert one or more address deliveries into the current-address table by household.

    The winner per household is the maximum of (loaded_at, full_adress), an order-free and
    idempotent reduction, so merging a delivery again or in another order leaves the same
    state. The table is split by household, and a merge opens only buckets with households of the
    deliveries. Large buckets keep what is new beside them until it is worth storing both together.
    """
    store = BucketStore(deliveries.sparkSession, table_path, "household_id")
    columns = ("household_id", "full_adress", *ADDRESS_PARTS, "loaded_at")
    incoming = with_full_address(deliveries).select(*columns).where(F.col("household_id").isNotNull())
    sizes = store.sizes({"addresses": deliveries})["addresses"]
    if sizes:
        store.add("addresses", incoming, sizes, current_addresses)
        store.commit()
    return current_addresses(store.read("addresses", incoming.schema))


def household_moves(addresses: DataFrame) -> DataFrame:
    """Households delivered with at least two distinct non-NULL addresses, and the latest one."""
    rows = with_full_address(addresses).where(F.col("full_adress").isNotNull())
    return (
        rows.groupBy("household_id")
        .agg(
            F.count_distinct("full_adress").alias("addresses"),
            F.max_by("full_adress", F.struct("loaded_at", "full_adress")).alias("latest_adress"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .where(F.col("addresses") >= 2)
    )


def orphan_households(addresses: DataFrame, persons: DataFrame) -> DataFrame:
    """Households present in only one of the two tables, with their row count there."""
    a = addresses.where(F.col("household_id").isNotNull()).groupBy("household_id").agg(F.count(F.lit(1)).alias("__a"))
    p = persons.where(F.col("household_id").isNotNull()).groupBy("household_id").agg(F.count(F.lit(1)).alias("__p"))
    j = a.join(p, on="household_id", how="full_outer").where(F.col("__a").isNull() | F.col("__p").isNull())
    return j.select(
        "household_id",
        F.when(F.col("__a").isNull(), F.lit("no_address")).otherwise(F.lit("no_persons")).alias("side"),
        F.coalesce(F.col("__a"), F.col("__p")).alias("rows"),
    )


def household_size_distribution(persons: DataFrame) -> DataFrame:
    """Households per number of distinct persons."""
    sizes = persons.groupBy("household_id").agg(F.count_distinct("person_id").alias("size"))
    return sizes.groupBy(F.col("size").cast("long").alias("size")).agg(F.count(F.lit(1)).alias("households")).select(
        "size", "households", (F.col("size") * F.col("households")).alias("persons")
    )


def address_chunks(addresses: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Chunks present in the address data with rows, households and id range."""
    return (
        addresses.where(F.col("household_id").isNotNull())
        .groupBy(chunk_of("household_id", width).alias("chunk"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("household_id").alias("households"),
            F.min("household_id").alias("min_id"),
            F.max("household_id").alias("max_id"),
        )
    )


def address_quality_by_chunk(addresses: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Missing and padded address parts per chunk."""

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    padded = F.lit(False)
    for c in ADDRESS_PARTS:
        padded = padded | (F.col(c).isNotNull() & (F.col(c) != strip_ws(c)))
    rows = with_full_address(addresses.where(F.col("household_id").isNotNull()))
    return rows.groupBy(chunk_of("household_id", width).alias("chunk")).agg(
        F.count(F.lit(1)).alias("rows"),
        n(is_missing("street_address")).alias("no_street"),
        n(is_missing("zip_code")).alias("no_zip"),
        n(is_missing("location")).alias("no_location"),
        n(F.col("full_adress").isNull()).alias("no_full_adress"),
        n(padded).alias("padded"),
    )


def key_range_slice(addresses: DataFrame, start: int, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Rows with ``start < household_id <= start + width`` (pushed down to the Parquet scan)."""
    return addresses.where(in_key_range("household_id", start, width))


def distinct_addresses(addresses: DataFrame) -> DataFrame:
    """Distinct raw (household, street, zip, place) with the number of deliveries of each."""
    return addresses.groupBy("household_id", *ADDRESS_PARTS).agg(F.count(F.lit(1)).alias("deliveries"))


def household_id_union(addresses: DataFrame, persons: DataFrame) -> DataFrame:
    """Every household reference from both tables with its origin; duplicates kept."""
    return addresses.select("household_id", F.lit("address").alias("source")).unionByName(
        persons.select("household_id", F.lit("person").alias("source"))
    )


def household_sample(persons: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """All person rows of households chosen independently with probability ``fraction``.

    The choice is a keyed draw on (seed, household_id): a map-only filter, the same on any
    cluster layout, and every chosen household keeps all its rows.
    """
    return persons.where(keyed_uniform(seed, "household_sample", "household_id") < F.lit(float(fraction)))


def income_age_trend(persons: DataFrame, reference_year: int = 2025) -> DataFrame:
    """Least-squares line income ~ intercept + slope * age over adult current records."""
    rows = latest_person_records(persons, ["year_of_birth", "income"]).where(
        F.col("income").isNotNull() & (F.col("income") >= 0) & F.col("year_of_birth").between(1950, 1995)
    )
    age = (F.lit(reference_year) - F.col("year_of_birth")).cast("double")
    inc = F.col("income").cast("double")
    return rows.agg(
        F.regr_intercept(inc, age).alias("intercept"),
        F.regr_slope(inc, age).alias("slope"),
        F.when(F.var_pop(age) > 0, F.regr_r2(inc, age)).alias("r2"),
        F.count(F.lit(1)).alias("n"),
    )


def approx_households_per_zip(addresses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct households per trimmed postal code (HyperLogLog++), exact row counts."""
    return addresses.groupBy(part("zip_code").alias("zip")).agg(
        F.approx_count_distinct("household_id", rsd).alias("households_est"),
        F.count(F.lit(1)).alias("rows"),
    )


QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_income_quantiles(persons: DataFrame, ps: Sequence[float] = QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate income quantiles over current records (rank error about 1 / accuracy)."""
    rows = latest_person_records(persons, ["income"]).where(F.col("income").isNotNull())
    agg = rows.agg(
        F.percentile_approx("income", list(ps), accuracy).alias("__q"),
        F.count(F.lit(1)).alias("n"),
    )
    zipped = F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col("__q").alias("q"))
    return agg.select(F.explode(zipped).alias("__z"), "n").select(
        F.col("__z.p").cast("double").alias("p"),
        F.col("__z.q").cast("int").alias("income_q"),
        F.col("n"),
    )


def numeric_scalars(persons: DataFrame) -> DataFrame:
    """Integer casts, truncation, half-even rounding, clamping, remainder and absolute value."""
    return persons.select(
        "person_id",
        trunc_div("income", 1000).alias("income_k_trunc"),
        half_even_div("income", 1000).alias("income_k_even"),
        clamp("year_of_birth", 1950, 1995).cast("int").alias("yob_clipped"),
        F.abs(F.col("income").cast("long")).alias("abs_income"),
        F.pmod(F.col("person_id"), F.lit(7)).cast("int").alias("id_mod_7"),
    )


def income_by_birth_decade(persons: DataFrame) -> DataFrame:
    """Persons, persons with an income, mean and total income per birth decade.

    Uses current person records (latest delivery per person). ``decade`` is the first year of
    the decade (1987 -> 1980); persons without a birth year fall under a NULL decade. The grouped
    aggregate is partial map-side, so a crowded decade costs one row per task before the shuffle.
    """
    decade = (F.floor(F.col("year_of_birth") / F.lit(10)) * F.lit(10)).cast("int")
    return (
        latest_person_records(persons, ["year_of_birth", "income"])
        .groupBy(decade.alias("decade"))
        .agg(
            F.count(F.lit(1)).alias("persons"),
            F.count("income").alias("with_income"),
            F.avg(F.col("income").cast("double")).alias("mean_income"),
            F.sum(F.col("income").cast("long")).alias("total_income"),
        )
    )


def income_density(persons: DataFrame, year_width: int = 5, income_width: int = 50000) -> DataFrame:
    return density(persons, "year_of_birth", "income", year_width, income_width, "year_from", "income_from", "persons")


def gold_income_density(gold: DataFrame, year_width: int = 5, income_width: int = 100000) -> DataFrame:
    return density(gold, "mean_yob", "household_income", year_width, income_width, "year_from", "income_from", "households")


def income_by_county(persons: DataFrame, addresses: DataFrame, postal_codes: DataFrame) -> DataFrame:
    """Households, persons and income per county of the household's current address.

    Persons are current records (latest delivery per person). A household's county comes from
    the postal code of its current address (latest delivery, ties to the greatest full
    address), looked up exactly in the postal code list; households without an address or with
    an unknown postal code fall under a NULL county. Persons are aggregated per household and
    addresses reduced to one per household before any join.
    """
    per_household = latest_person_records(persons, ["household_id", "income"]).groupBy("household_id").agg(
        F.count(F.lit(1)).alias("__persons"), F.sum(F.col("income").cast("long")).alias("__income")
    )
    homes = current_addresses(addresses).select("household_id", part("zip_code").alias("__zip"))
    counties = postal_codes.select(F.col("zip_code").alias("__zip"), "county")
    located = homes.join(counties, on="__zip", how="left").select("household_id", "county")
    return (
        per_household.join(located, on="household_id", how="left")
        .groupBy("county")
        .agg(
            F.count(F.lit(1)).alias("households"),
            F.sum("__persons").alias("persons"),
            F.sum("__income").alias("total_income"),
        )
    )


# ---------------------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------------------


def _addresses(spark, tables_dir):
    return read_table(spark, tables_dir, "address_landing")


def _persons(spark, tables_dir):
    return read_table(spark, tables_dir, "person_landing")


def normalize_address_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_full_address(_addresses(spark, tables_dir)).select("household_id", *ADDRESS_PARTS, "full_adress")


def household_income_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return household_income(_persons(spark, tables_dir), with_full_address(_addresses(spark, tables_dir)))


def person_address_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return person_address_join(_persons(spark, tables_dir), with_full_address(_addresses(spark, tables_dir)))


def bronze_address_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = fresh_location(spark, "bronze")
    return load_bronze(_addresses(spark, tables_dir), f"{warehouse}/adress_bronze", schemas.ADDRESS_BRONZE)


def bronze_person_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = fresh_location(spark, "bronze")
    return load_bronze(_persons(spark, tables_dir), f"{warehouse}/persons_bronze", schemas.PERSONS_BRONZE)


def key_range_slice_job(spark: SparkSession, tables_dir: str, start: int | None = None, width: int = DEFAULT_WIDTH) -> DataFrame:
    """One slice; by default the chunk holding the smallest household id."""
    addresses = _addresses(spark, tables_dir)
    if start is None:
        first = addresses.agg(F.min("household_id")).first()[0]
        start = 0 if first is None else (int(first) - 1) // width * width
    return key_range_slice(addresses, start, width)


def address_chunks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return address_chunks(_addresses(spark, tables_dir))


def silver_address_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = fresh_location(spark, "silver")
    refresh_silver(_addresses(spark, tables_dir), f"{warehouse}/adress_silver")
    return read_silver(spark, f"{warehouse}/adress_silver")


def household_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = fresh_location(spark, "households")
    addresses = load_bronze(_addresses(spark, tables_dir), f"{warehouse}/adress_bronze", schemas.ADDRESS_BRONZE)
    persons = load_bronze(_persons(spark, tables_dir), f"{warehouse}/persons_bronze", schemas.PERSONS_BRONZE)
    return refresh_silver_and_gold(addresses, persons, warehouse).gold


def address_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = fresh_location(spark, "quarantine")
    checked = address_reasons(_addresses(spark, tables_dir), read_table(spark, tables_dir, "postal_codes"))
    out = quarantine(checked, f"{warehouse}/address_quarantine", f"{warehouse}/address_valid")
    return out.select("household_id", "zip_code", "location", "reason")


def person_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = fresh_location(spark, "quarantine")
    out = quarantine(person_reasons(_persons(spark, tables_dir)), f"{warehouse}/person_quarantine")
    return out.select("person_id", "household_id", "year_of_birth", "income", "reason")


def latest_person_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_person_records(_persons(spark, tables_dir))


def address_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every delivery present in one call (a backfill); equal to merging them one by one."""
    table = fresh_location(spark, "current_address")
    return merge_address_deliveries(_addresses(spark, tables_dir), table)


def person_record_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return person_record_changes(_persons(spark, tables_dir))


def household_moves_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return household_moves(_addresses(spark, tables_dir))


def orphan_households_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_households(_addresses(spark, tables_dir), _persons(spark, tables_dir))


def household_size_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return household_size_distribution(_persons(spark, tables_dir))


def address_quality_by_chunk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return address_quality_by_chunk(_addresses(spark, tables_dir))


def distinct_addresses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_addresses(_addresses(spark, tables_dir))


def household_id_union_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return household_id_union(_addresses(spark, tables_dir), _persons(spark, tables_dir))


def household_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return household_sample(_persons(spark, tables_dir))


def income_age_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return income_age_trend(_persons(spark, tables_dir))


def approx_households_per_zip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_households_per_zip(_addresses(spark, tables_dir))


def approx_income_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_income_quantiles(_persons(spark, tables_dir))


def numeric_scalars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return numeric_scalars(_persons(spark, tables_dir))


def income_density_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return income_density(_persons(spark, tables_dir))


def income_by_birth_decade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return income_by_birth_decade(_persons(spark, tables_dir))


def household_income_by_county_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return income_by_county(_persons(spark, tables_dir), _addresses(spark, tables_dir), read_table(spark, tables_dir, "postal_codes"))


def gold_income_density_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_income_density(household_income_job(spark, tables_dir))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each query returns; the tests compare against it.
# The tables are views named as in the folder of tables.
# ---------------------------------------------------------------------------------------

def sql_part(c: str) -> str:
    return f"nullif(trim(CAST({c} AS VARCHAR), {SQL_WHITESPACE}), '')"


SQL_FULL_ADDRESS = (
    f"nullif(trim(concat_ws(', ', lower({sql_part('street_address')}), "
    f"nullif(concat_ws(' ', {sql_part('zip_code')}, lower({sql_part('location')})), '')), ', '), '')"
)

NORMALIZE_ADDRESS_SQL = f"""
SELECT household_id, street_address, zip_code, location, {SQL_FULL_ADDRESS} AS full_adress
FROM address_landing
"""

HOUSEHOLD_INCOME_SQL = f"""
WITH a AS (SELECT household_id, {SQL_FULL_ADDRESS} AS full_adress FROM address_landing)
SELECT CAST(p.household_id AS BIGINT) AS household_id,
       CAST(AVG(p.year_of_birth) AS FLOAT) AS mean_yob,
       CAST(SUM(p.income) AS BIGINT) AS household_income,
       a.full_adress
FROM person_landing p LEFT JOIN a ON p.household_id = a.household_id
GROUP BY p.household_id, a.full_adress
"""

PERSON_ADDRESS_JOIN_SQL = f"""
WITH a AS (SELECT household_id, {SQL_FULL_ADDRESS} AS full_adress FROM address_landing)
SELECT p.person_id, p.household_id, p.year_of_birth, p.income, a.full_adress
FROM person_landing p LEFT JOIN a ON p.household_id = a.household_id
"""

BRONZE_ADDRESS_LOAD_SQL = "SELECT household_id, street_address, zip_code, location FROM address_landing"

BRONZE_PERSON_LOAD_SQL = "SELECT person_id, household_id, name, year_of_birth, income FROM person_landing"

KEY_RANGE_SLICE_SQL = """
WITH s AS (SELECT CAST(floor((min(household_id) - 1) / 50000) * 50000 AS BIGINT) AS start FROM address_landing)
SELECT a.* FROM address_landing a, s
WHERE a.household_id > s.start AND a.household_id <= s.start + 50000
"""

SQL_CHUNK = "CAST(floor((household_id - 1) / 50000) * 50000 AS BIGINT)"

ADDRESS_CHUNKS_SQL = f"""
SELECT {SQL_CHUNK} AS chunk, count(*) AS rows, count(DISTINCT household_id) AS households,
       min(household_id) AS min_id, max(household_id) AS max_id
FROM address_landing WHERE household_id IS NOT NULL GROUP BY 1
"""

SILVER_ADDRESS_REFRESH_SQL = f"""
SELECT household_id, street_address, zip_code, location, {SQL_FULL_ADDRESS} AS full_adress, {SQL_CHUNK} AS chunk
FROM address_landing WHERE household_id IS NOT NULL
"""

INCOME_DENSITY_SQL = """
SELECT CAST(floor(year_of_birth / 5) * 5 AS BIGINT) AS year_from,
       CAST(floor(income / 50000) * 50000 AS BIGINT) AS income_from, count(*) AS persons
FROM person_landing WHERE year_of_birth IS NOT NULL AND income IS NOT NULL GROUP BY 1, 2
"""

GOLD_INCOME_DENSITY_SQL = f"""
WITH g AS ({HOUSEHOLD_INCOME_SQL})
SELECT CAST(floor(mean_yob / 5) * 5 AS BIGINT) AS year_from,
       CAST(floor(household_income / 100000) * 100000 AS BIGINT) AS income_from, count(*) AS households
FROM g WHERE mean_yob IS NOT NULL AND household_income IS NOT NULL GROUP BY 1, 2
"""

HOUSEHOLD_ID_UNION_SQL = """
SELECT household_id, 'address' AS source FROM address_landing
UNION ALL SELECT household_id, 'person' AS source FROM person_landing
"""

ADDRESS_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT household_id, zip_code, location,
    CASE WHEN {sql_part('street_address')} IS NULL AND {sql_part('zip_code')} IS NULL
              AND {sql_part('location')} IS NULL THEN 'no_address'
         WHEN {sql_part('zip_code')} IS NULL THEN 'missing_zip'
         WHEN {sql_part('zip_code')} NOT IN (SELECT zip_code FROM postal_codes) THEN 'unknown_zip'
    END AS reason
  FROM address_landing) WHERE reason IS NOT NULL
"""

PERSON_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT person_id, household_id, year_of_birth, income,
    CASE WHEN year_of_birth IS NOT NULL AND (year_of_birth < 1900 OR year_of_birth > 2025) THEN 'birth_year_out_of_range'
         WHEN income < 0 THEN 'negative_income' END AS reason
  FROM person_landing) WHERE reason IS NOT NULL
"""

LATEST_PERSON_RECORDS_SQL = """
SELECT * FROM person_landing
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY loaded_at DESC) = 1
"""

ADDRESS_UPSERT_SQL = f"""
SELECT household_id, full_adress, street_address, zip_code, location, loaded_at FROM (
  SELECT *, {SQL_FULL_ADDRESS} AS full_adress FROM address_landing WHERE household_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY loaded_at DESC NULLS LAST, full_adress DESC NULLS LAST,
  street_address DESC NULLS LAST, zip_code DESC NULLS LAST, location DESC NULLS LAST) = 1
"""

HOUSEHOLD_MOVES_SQL = f"""
WITH a AS (SELECT household_id, {SQL_FULL_ADDRESS} AS f, loaded_at FROM address_landing)
SELECT household_id, count(DISTINCT f) AS addresses, first(f ORDER BY loaded_at DESC, f DESC) AS latest_adress,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM a WHERE f IS NOT NULL GROUP BY household_id HAVING count(DISTINCT f) >= 2
"""

ORPHAN_HOUSEHOLDS_SQL = """
WITH a AS (SELECT household_id, count(*) AS n FROM address_landing WHERE household_id IS NOT NULL GROUP BY 1),
     p AS (SELECT household_id, count(*) AS n FROM person_landing WHERE household_id IS NOT NULL GROUP BY 1)
SELECT coalesce(a.household_id, p.household_id) AS household_id,
       CASE WHEN a.household_id IS NULL THEN 'no_address' ELSE 'no_persons' END AS side,
       coalesce(a.n, p.n) AS rows
FROM a FULL OUTER JOIN p ON a.household_id = p.household_id
WHERE a.household_id IS NULL OR p.household_id IS NULL
"""

HOUSEHOLD_SIZE_DISTRIBUTION_SQL = """
WITH s AS (SELECT household_id, count(DISTINCT person_id) AS size FROM person_landing GROUP BY 1)
SELECT CAST(size AS BIGINT) AS size, count(*) AS households, CAST(size * count(*) AS BIGINT) AS persons
FROM s GROUP BY size
"""

ADDRESS_QUALITY_BY_CHUNK_SQL = f"""
SELECT {SQL_CHUNK} AS chunk, count(*) AS rows,
  count(*) FILTER (WHERE {sql_part('street_address')} IS NULL) AS no_street,
  count(*) FILTER (WHERE {sql_part('zip_code')} IS NULL) AS no_zip,
  count(*) FILTER (WHERE {sql_part('location')} IS NULL) AS no_location,
  count(*) FILTER (WHERE {SQL_FULL_ADDRESS} IS NULL) AS no_full_adress,
  count(*) FILTER (WHERE coalesce(street_address <> trim(street_address, {SQL_WHITESPACE}), false)
                      OR coalesce(zip_code <> trim(zip_code, {SQL_WHITESPACE}), false)
                      OR coalesce(location <> trim(location, {SQL_WHITESPACE}), false)) AS padded
FROM address_landing WHERE household_id IS NOT NULL GROUP BY 1
"""

DISTINCT_ADDRESSES_SQL = """
SELECT household_id, street_address, zip_code, location, count(*) AS deliveries
FROM address_landing GROUP BY household_id, street_address, zip_code, location
"""

INCOME_AGE_TREND_SQL = f"""
WITH r AS ({LATEST_PERSON_RECORDS_SQL}),
     a AS (SELECT CAST(2025 - year_of_birth AS DOUBLE) AS age, CAST(income AS DOUBLE) AS inc FROM r
           WHERE income IS NOT NULL AND income >= 0 AND year_of_birth BETWEEN 1950 AND 1995)
SELECT regr_intercept(inc, age) AS intercept, regr_slope(inc, age) AS slope,
       CASE WHEN var_pop(age) > 0 THEN regr_r2(inc, age) END AS r2, count(*) AS n
FROM a
"""

NUMERIC_SCALARS_SQL = """
SELECT person_id,
  CAST(trunc(income / 1000) AS BIGINT) AS income_k_trunc,
  CAST(round_even(income / 1000, 0) AS BIGINT) AS income_k_even,
  CASE WHEN year_of_birth IS NULL THEN NULL ELSE CAST(least(greatest(year_of_birth, 1950), 1995) AS INTEGER) END AS yob_clipped,
  abs(CAST(income AS BIGINT)) AS abs_income,
  CAST(((person_id % 7) + 7) % 7 AS INTEGER) AS id_mod_7
FROM person_landing
"""

HOUSEHOLD_INCOME_BY_COUNTY_SQL = f"""
WITH p AS ({LATEST_PERSON_RECORDS_SQL}),
ph AS (SELECT household_id, count(*) AS n, sum(income) AS inc FROM p GROUP BY household_id),
home AS (SELECT household_id, {sql_part('zip_code')} AS zip FROM ({ADDRESS_UPSERT_SQL}))
SELECT c.county, count(*) AS households, CAST(sum(ph.n) AS BIGINT) AS persons, CAST(sum(ph.inc) AS BIGINT) AS total_income
FROM ph LEFT JOIN home ON ph.household_id = home.household_id
LEFT JOIN postal_codes c ON c.zip_code = home.zip
GROUP BY c.county
"""

INCOME_BY_BIRTH_DECADE_SQL = f"""
WITH r AS ({LATEST_PERSON_RECORDS_SQL})
SELECT CAST(floor(year_of_birth / 10) * 10 AS INTEGER) AS decade, count(*) AS persons, count(income) AS with_income,
       avg(CAST(income AS DOUBLE)) AS mean_income, CAST(sum(income) AS BIGINT) AS total_income
FROM r GROUP BY 1
"""

PERSON_RECORD_CHANGES_SQL = """
WITH d AS (
  SELECT person_id, loaded_at, year_of_birth, income FROM person_landing
  QUALIFY row_number() OVER (PARTITION BY person_id, loaded_at
                             ORDER BY year_of_birth DESC NULLS LAST, income DESC NULLS LAST) = 1)
SELECT person_id, loaded_at, year_of_birth, lag(year_of_birth) OVER w AS prev_year_of_birth,
       income, lag(income) OVER w AS prev_income,
       CAST(income AS BIGINT) - CAST(lag(income) OVER w AS BIGINT) AS income_change,
       CASE WHEN row_number() OVER w = 1 THEN NULL
            ELSE year_of_birth IS DISTINCT FROM lag(year_of_birth) OVER w
                 OR income IS DISTINCT FROM lag(income) OVER w END AS changed
FROM d WINDOW w AS (PARTITION BY person_id ORDER BY loaded_at)
"""
