"""Declared schemas, file and table readers and writers, catalog and JDBC helpers."""

from strata.sources import schemas
from strata.sources.tables import (
    append_rows,
    create_namespace,
    create_table,
    create_table_as,
    csv_columns,
    drop_tables,
    fresh_location,
    namespace_tables,
    read_csv,
    read_parquet,
    read_table,
    register_views,
    replace_table,
    shared_root,
    write_csv,
)

__all__ = [
    "create_namespace",
    "create_table",
    "csv_columns",
    "fresh_location",
    "namespace_tables",
    "read_csv",
    "read_parquet",
    "read_table",
    "register_views",
    "schemas",
    "shared_root",
    "write_csv",
]
