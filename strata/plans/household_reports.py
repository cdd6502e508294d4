"""Reports on the household tables: what a run produced, how incomes changed between refreshes, and completed addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import normalize_address, part
from strata.operators.ordering import null_lowest_key
from strata.operators.profile import write_report
from strata.plans.households import SQL_FULL_ADDRESS, load_bronze, read_silver, refresh_silver_and_gold, sql_part, with_full_address
from strata.sources import schemas
from strata.sources.tables import fresh_location, read_table

REFRESH_HOUR = 1

# ---------------------------------------------------------------------------------------
# Run report
# ---------------------------------------------------------------------------------------


def run_households(address_landing: DataFrame, person_landing: DataFrame, warehouse: str, sample: int = 5) -> DataFrame:
    """Run the household loads from landed rows to gold, and report on each table produced.

    Both bronze tables are replaced, silver is refreshed from the stored bronze addresses, and gold is rebuilt once silver is complete. The report has
    a row per table with its number of rows, its columns and ``sample`` rows as JSON. It is stored next to the tables.
    """
    spark = address_landing.sparkSession
    addresses = load_bronze(address_landing, f"{warehouse}/adress_bronze", schemas.ADDRESS_BRONZE)
    persons = load_bronze(person_landing, f"{warehouse}/persons_bronze", schemas.PERSONS_BRONZE)
    gold = refresh_silver_and_gold(addresses, persons, warehouse).gold
    silver = read_silver(spark, f"{warehouse}/adress_silver").drop("chunk")
    tables = {"adress_bronze": addresses, "persons_bronze": persons, "adress_silver": silver, "household_gold": gold}
    found = []
    for name, rows in tables.items():
        texts = rows.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).limit(sample).collect()
        found.append((name, rows.count(), len(rows.columns), rows.columns, [text for (text,) in texts]))
    shape = "table_name STRING, num_rows BIGINT, num_columns INT, columns ARRAY<STRING>, sample_data ARRAY<STRING>"
    return write_report(spark.createDataFrame(found, shape), f"{warehouse}/run_report")


# ---------------------------------------------------------------------------------------
# Changes between refreshes
# ---------------------------------------------------------------------------------------


def refresh_after(loaded_at: Column, hour: int = REFRESH_HOUR) -> Column:
    """The first daily refresh, at ``hour``, that comes later than ``loaded_at``."""
    shift = F.expr(f"INTERVAL {int(hour)} HOUR")
    return F.date_add((loaded_at - shift).cast("date"), 1).cast("timestamp_ntz") + shift


def household_income_changes(persons: DataFrame, addresses: DataFrame, hour: int = REFRESH_HOUR) -> DataFrame:
    """Income and mean birth year of each household with persons, after its latest refresh and after the one before.

    Every day at ``hour`` a refresh takes what was loaded since the last one; it concerns a household if it took rows of it. The gold table
    then holds ``household_income`` over all rows taken so far. Of several rows for a household, the one with its current address counts: that
    of its latest delivery, ties to the greatest address.

    No refresh is replayed. After the latest refresh all rows of a household count, and after the one before all but those that the
    latest took, so both states come from the same sums per household and refresh.
    """
    born, income = F.col("year_of_birth").cast("long"), F.col("income").cast("long")
    p = persons.groupBy("household_id", refresh_after(F.col("loaded_at"), hour).alias("refresh")).agg(
        F.sum(born).alias("years"), F.count(born).alias("with_year"), F.sum(income).alias("income")
    )
    a = with_full_address(addresses).groupBy("household_id", "full_adress", refresh_after(F.col("loaded_at"), hour).alias("refresh")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("loaded_at").alias("loaded_at")
    )
    every = p.select("household_id", "refresh").unionByName(a.select("household_id", "refresh"))
    latest = every.groupBy("household_id").agg(F.max("refresh").alias("latest"))

    def both(total, name: str) -> list[Column]:
        """``total`` over all rows, and over those taken before the latest refresh."""
        return [total(F.col(name)).alias(name), total(F.when(F.col("refresh") < F.col("latest"), F.col(name))).alias(f"old_{name}")]

    p = p.join(latest, "household_id").groupBy("household_id", "latest").agg(
        *both(F.sum, "years"), *both(F.sum, "with_year"), *both(F.sum, "income"), both(F.max, "refresh")[1].alias("old_person_refresh")
    )
    a = a.join(latest, "household_id").groupBy("household_id", "full_adress").agg(
        *both(F.sum, "rows"), *both(F.max, "loaded_at"), both(F.max, "refresh")[1].alias("old_refresh")
    )

    def current(prefix: str) -> Column:
        order = null_lowest_key(f"{prefix}loaded_at", "full_adress")
        return F.max_by(f"{prefix}rows", F.when(F.col(f"{prefix}loaded_at").isNotNull(), order)).alias(f"{prefix}copies")

    a = a.groupBy("household_id").agg(current(""), current("old_"), F.max("old_refresh").alias("old_address_refresh"))

    def state(prefix: str, name: str) -> list[Column]:
        mean = F.try_divide(F.col(f"{prefix}years"), F.col(f"{prefix}with_year")).cast("float")
        # As in the join of persons and addresses, each delivery of the address repeats the household's income.
        return [mean.alias(f"{name}mean_yob"), (F.col(f"{prefix}income") * F.coalesce(f"{prefix}copies", F.lit(1))).alias(f"{name}household_income")]

    return p.join(a, "household_id", "left").select(
        "household_id", F.col("latest").alias("refreshed_at"), *state("", ""),
        F.greatest("old_person_refresh", "old_address_refresh").alias("previous_refreshed_at"), *state("old_", "previous_"),
    )


# ---------------------------------------------------------------------------------------
# Address completion
# ---------------------------------------------------------------------------------------


def complete_addresses(addresses: DataFrame, postal_codes: DataFrame) -> DataFrame:
    """Delivered addresses with a missing place or an unusable postal code filled in from the postal code list.

    A missing place is that of the postal code. A missing or unknown postal code is that of the place, if the place has only one. ``completed``
    names the column that was filled. Outer white space, and case in places, don't matter for the comparison; parts that are not filled
    stay as delivered. Completing the result again changes nothing.
    """
    by_code = postal_codes.groupBy(F.col("zip_code").alias("__zip")).agg(F.min("location").alias("__place"))
    by_place = postal_codes.groupBy(F.lower(part("location")).alias("__name")).agg(
        F.min("zip_code").alias("__code"), F.count(F.lit(1)).alias("__codes")
    ).where("__codes = 1")
    found = addresses.join(by_code, part("zip_code") == F.col("__zip"), "left").join(by_place, F.lower(part("location")) == F.col("__name"), "left")
    completed = F.when(F.col("__zip").isNotNull() & part("location").isNull() & part("__place").isNotNull(), "location").when(
        F.col("__zip").isNull() & F.col("__code").isNotNull(), "zip_code"
    )
    return found.withColumn("completed", completed).select(
        "household_id", "street_address",
        F.when(F.col("completed") == "zip_code", F.col("__code")).otherwise(F.col("zip_code")).alias("zip_code"),
        F.when(F.col("completed") == "location", F.col("__place")).otherwise(F.col("location")).alias("location"),
        "completed",
    ).withColumn("full_adress", normalize_address("street_address", "zip_code", "location")).select(
        "household_id", "street_address", "zip_code", "location", "full_adress", "completed"
    )


# ---------------------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------------------


def household_run_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    landing = [read_table(spark, tables_dir, name) for name in ("address_landing", "person_landing")]
    return run_households(*landing, fresh_location(spark, "household_run"))


def household_income_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return household_income_changes(read_table(spark, tables_dir, "person_landing"), read_table(spark, tables_dir, "address_landing"))


def address_completion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complete_addresses(read_table(spark, tables_dir, "address_landing"), read_table(spark, tables_dir, "postal_codes"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each query returns; the tests compare against it.
# ---------------------------------------------------------------------------------------

_SQL_REFRESH = "date_trunc('day', loaded_at - INTERVAL 1 HOUR) + INTERVAL 25 HOUR"

HOUSEHOLD_INCOME_CHANGES_SQL = f"""
WITH p AS (SELECT *, {_SQL_REFRESH} AS refresh FROM person_landing),
a AS (SELECT household_id, loaded_at, {SQL_FULL_ADDRESS} AS full_adress, {_SQL_REFRESH} AS refresh FROM address_landing),
r AS (SELECT *, row_number() OVER (PARTITION BY household_id ORDER BY refresh DESC) AS n
      FROM (SELECT household_id, refresh FROM p UNION SELECT household_id, refresh FROM a) QUALIFY n <= 2),
s AS (SELECT r.household_id, r.n, CAST(avg(year_of_birth) AS FLOAT) AS mean_yob, sum(income) AS income
      FROM r JOIN p ON p.household_id = r.household_id AND p.refresh <= r.refresh GROUP BY ALL),
c AS (SELECT r.household_id, r.n, full_adress, count(*) AS copies FROM r JOIN a ON a.household_id = r.household_id AND a.refresh <= r.refresh
      GROUP BY r.household_id, r.n, full_adress QUALIFY row_number() OVER (PARTITION BY r.household_id, r.n ORDER BY max(loaded_at) DESC, full_adress DESC NULLS LAST) = 1),
g AS (SELECT r.*, mean_yob, CAST(income * coalesce(copies, 1) AS BIGINT) AS household_income
      FROM r LEFT JOIN s USING (household_id, n) LEFT JOIN c USING (household_id, n))
SELECT g.household_id, g.refresh AS refreshed_at, g.mean_yob, g.household_income,
       o.refresh AS previous_refreshed_at, o.mean_yob AS previous_mean_yob, o.household_income AS previous_household_income
FROM g LEFT JOIN g o ON o.household_id = g.household_id AND o.n = 2
WHERE g.n = 1 AND g.household_id IN (SELECT household_id FROM person_landing)
"""


ADDRESS_COMPLETION_SQL = f"""
WITH n AS (SELECT lower({sql_part('location')}) AS name, min(zip_code) AS code FROM postal_codes GROUP BY 1 HAVING count(*) = 1),
j AS (SELECT a.*, c.location AS place, n.code,
        CASE WHEN c.zip_code IS NOT NULL AND {sql_part('a.location')} IS NULL THEN 'location'
             WHEN c.zip_code IS NULL AND n.code IS NOT NULL THEN 'zip_code' END AS completed
      FROM address_landing a LEFT JOIN postal_codes c ON c.zip_code = {sql_part('a.zip_code')}
      LEFT JOIN n ON n.name = lower({sql_part('a.location')})),
r AS (SELECT household_id, street_address, CASE WHEN completed = 'zip_code' THEN code ELSE zip_code END AS zip_code,
        CASE WHEN completed = 'location' THEN place ELSE location END AS location, completed FROM j)
SELECT household_id, street_address, zip_code, location, {SQL_FULL_ADDRESS} AS full_adress, completed FROM r
"""
