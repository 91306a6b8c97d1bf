"""Table reads and the JDBC reader's failure mode."""

from __future__ import annotations

import pytest

from bursar.schema import SCHEMAS
from bursar.sources.jdbc import jdbc_source
from bursar.sources.tables import table_counts, table_scan, load_ledger
from ledger_checks import data_path


def test_table_scan_uses_declared_schema(spark):
    df = table_scan(spark, data_path("odd"), "students")
    assert df.schema == SCHEMAS["students"]
    assert df.count() == spark.read.parquet(f"{data_path('odd')}/students.parquet").count()


def test_table_counts_cover_every_table(spark):
    counts = {r["table_name"]: r["row_count"]
              for r in table_counts(load_ledger(spark, data_path("sf0.001"))).collect()}
    assert set(counts) == set(SCHEMAS)
    assert counts["fee_structure"] == 259


def test_unreachable_database_is_an_error(spark):
    # A made-up URL that no installed driver accepts: nothing is contacted or started.
    with pytest.raises(Exception):
        jdbc_source(spark, "jdbc:nosuchdb://nowhere/ledger", "payments", "reader", "secret")
