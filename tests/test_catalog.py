"""Namespaces, CREATE TABLE AS, replace, append, drop, declared tables and the JDBC round trip."""

from __future__ import annotations

import pytest
from tests.conftest import duck_rows, tables_dir


def test_sql_over_registered_views(spark):
    from strata.sources.tables import register_views

    d = tables_dir("sf0.001")
    register_views(spark, d, ["bench_keys", "bench_probes"])
    got = spark.sql("SELECT count(*) FROM bench_probes p JOIN bench_keys k USING (id)").first()[0]
    assert got == duck_rows("SELECT count(*) FROM bench_probes p JOIN bench_keys k USING (id)", d)[0][0]
