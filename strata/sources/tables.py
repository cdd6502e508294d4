"""Reading and writing tables: Parquet and CSV files, catalog tables and namespaces.

Table readers apply a declared schema, so no job pays for (or depends on) type inference.
Writers map directly onto Spark's save modes: ``errorifexists`` for CREATE TABLE AS,
``overwrite`` for a full replace, ``insertInto`` for positional appends, and dynamic partition
overwrite for replacing only some partitions.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources import schemas
from strata.sources.csv_types import column_types

# ISO timestamps with microseconds, as written and read by the CSV helpers.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Stands for a quoted empty field while a CSV file is read, which Spark would take for NULL otherwise.
_EMPTY_TEXT = "\x00empty\x00"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` under its declared schema (no inference)."""
    declared = schema if schema is not None else schemas.TABLES.get(name)
    reader = spark.read if declared is None else spark.read.schema(declared)
    return reader.parquet(table_path(tables_dir, name))


def register_views(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> list[str]:
    """Register the tables of a folder as temporary views (declared schemas) for ``spark.sql``."""
    chosen = names or list(schemas.TABLES)
    for name in chosen:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return chosen


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing was ever written there. Any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as failure:
        if failure.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _breaks_lines(spark: SparkSession, path: str) -> bool:
    """Whether some field of a comma-separated file goes on in the next line: the line then has an odd number of quotes."""
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"')))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, sep: str = ",", header: bool = True, multi_line: bool = False
) -> DataFrame:
    """Query comma-separated files in place, under a declared schema or else with types found by ``csv_columns``.

    Empty unquoted fields are NULL and quoted ones are empty text. Outer spaces inside fields are kept, a quote inside a quoted
    field is doubled, and under a declared schema timestamps are ISO text with microseconds. ``mode=FAILFAST`` turns a malformed row
    into an error instead of a silent NULL. ``multi_line`` is needed if fields hold line breaks; each file is then read by one task.
    Without a schema, the files are checked for such fields.
    """
    if schema is None:
        rows = _csv_texts(spark, path, sep, header)
        return rows.select([F.col(f"`{c.column_name}`").try_cast(c.data_type).alias(c.column_name) for c in column_types(rows)])
    reader = spark.read.schema(schema)
    rows = (
        reader.option("header", header)
        .option("sep", sep)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_TEXT)
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .csv(path)
    )
    texts = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(f"`{c}`") == _EMPTY_TEXT, "").otherwise(F.col(f"`{c}`")) for c in texts})


def _csv_texts(spark: SparkSession, path: str, sep: str, header: bool) -> DataFrame:
    """Comma-separated files with every column as text; names come from the header."""
    multi_line = _breaks_lines(spark, path)
    names = spark.read.option("header", header).option("sep", sep).option("escape", '"').option("multiLine", multi_line).csv(path).columns
    return read_csv(spark, path, T.StructType([T.StructField(name, T.StringType()) for name in names]), sep, header, multi_line)


def csv_columns(spark: SparkSession, path: str, sep: str = ",", header: bool = True) -> DataFrame:
    """Position, name, type, rows and missing values of each column of comma-separated files, found by reading them.

    These are the types under which ``read_csv`` opens the files without a schema.
    """
    found = column_types(_csv_texts(spark, path, sep, header))
    return spark.createDataFrame(found, "position INT, column_name STRING, data_type STRING, rows BIGINT, missing BIGINT")


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Write comma-separated files with a header that ``read_csv`` reads back unchanged.

    Text with line breaks comes back with ``multi_line``.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("sep", sep)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .csv(path)
    )


def partitioned_layout(df: DataFrame, by: str, spread: list[str] | None = None, tasks: int | None = None) -> DataFrame:
    """``df`` range-partitioned on (by, spread..., row hash) into ``tasks`` pieces of about equal size.

    Each piece holds a contiguous run of ``by`` values, so writing it partitioned by ``by`` gives
    about one file per value plus one per piece; a value holding a large share of the rows is
    split over several pieces, and small inputs still use every core.
    """
    spark = df.sparkSession
    n = tasks or max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    keys = [F.col(by), *[F.col(c) for c in (spread or [])], F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])]
    return df.repartitionByRange(int(n), *keys)


def write_partitioned(
    df: DataFrame,
    path: str,
    by: str,
    spread: list[str] | None = None,
    dynamic: bool = True,
    tasks: int | None = None,
) -> None:
    """Write ``df`` partitioned by ``by`` in ``partitioned_layout``; with ``dynamic`` only the
    partitions present in ``df`` are replaced."""
    writer = partitioned_layout(df, by, spread, tasks).write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(by).parquet(path)


# ---------------------------------------------------------------------------------------
# Working locations
# ---------------------------------------------------------------------------------------


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job-written tables.

    Taken from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint directory); it must
    live on storage every executor and the driver can reach.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at shared storage before running jobs "
            "that write tables, checkpoints or stream state"
        )
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"


# ---------------------------------------------------------------------------------------
# Catalog tables and namespaces
# ---------------------------------------------------------------------------------------


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def create_namespace(spark: SparkSession, name: str, location: str, use: bool = True) -> None:
    """Create a namespace (database) whose tables are stored under ``location`` and make it current."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)} LOCATION '{location}'")
    if use:
        spark.catalog.setCurrentDatabase(name)


def create_table(spark: SparkSession, name: str, schema: T.StructType, partitioned_by: list[str] | None = None) -> None:
    """Declare an empty Parquet table; an existing table and its rows are left alone."""
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({schemas.ddl(schema)}) USING parquet{parts}")


def create_table_as(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as a new table; fails, writing nothing, when the name is taken."""
    df.write.mode("errorifexists").format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def replace_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace a table's rows and schema in full (CREATE OR REPLACE TABLE AS)."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def append_rows(df: DataFrame, table: str, columns: list[str] | None = None) -> None:
    """INSERT INTO ``table`` [(columns)] SELECT ...: cast to the table's types, keep duplicates.

    With ``columns`` the i-th column of ``df`` goes to the table column named ``columns[i]``
    (unlisted table columns get NULL); without it columns are matched by position.
    """
    spark = df.sparkSession
    target = spark.table(table).schema
    if columns is None:
        if len(df.columns) != len(target.fields):
            raise ValueError(f"{table} has {len(target.fields)} columns, the rows have {len(df.columns)}")
        out = df.select([F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, target.fields)])
    else:
        if len(columns) != len(df.columns):
            raise ValueError("the column list and the rows differ in width")
        unknown = set(columns) - {f.name for f in target.fields}
        if unknown:
            raise ValueError(f"{table} has no column(s) {sorted(unknown)}")
        source_of = dict(zip(columns, df.columns))
        out = df.select(
            [
                (F.col(f"`{source_of[f.name]}`") if f.name in source_of else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in target.fields
            ]
        )
    out.write.insertInto(table)


def drop_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """DROP TABLE IF EXISTS for each name; reports whether it existed before and after."""
    report = []
    for name in names:
        existed = spark.catalog.tableExists(name)
        spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
        report.append((name, existed, spark.catalog.tableExists(name)))
    return spark.createDataFrame(report, "table_name STRING, existed BOOLEAN, exists BOOLEAN")


def namespace_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """One row per table of a namespace with its row count."""
    names = [t.name for t in spark.catalog.listTables(namespace) if not t.isTemporary]
    parts = [
        spark.table(f"{namespace}.{n}").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(namespace).alias("namespace"), F.lit(n).alias("table_name"), "rows")
        for n in sorted(names)
    ]
    if not parts:
        return spark.createDataFrame([], "namespace STRING, table_name STRING, rows BIGINT")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_location(spark: SparkSession, name: str) -> str:
    """Storage location of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else ""


def files_under(spark: SparkSession, path: str) -> list[str]:
    """Parquet data files below a folder, listed through the session's file system (any storage)."""
    files = spark.read.option("recursiveFileLookup", "true").parquet(path).inputFiles()
    return [f for f in files if f.endswith(".parquet")]
