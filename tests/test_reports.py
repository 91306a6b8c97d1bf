"""Reports, views and dashboard tables against their check SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bursar import entrypoints
from bursar.plans import jobs, reports
from bursar.plans.report_sql import REPORT_SQL
from bursar.schema import LEDGER_TABLES, SCHEMAS
from bursar.sources.snapshot import SnapshotStore
from bursar.sources.tables import Ledger
from ledger_checks import data_path, duck_for, duck_rows, spark_rows

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def ducks():
    return {scale: duck_for(data_path(scale)) for scale in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_matches_reference_sql(spark, ducks, name, scale):
    df = getattr(entrypoints, name)(spark, data_path(scale))
    expected = duck_rows(ducks[scale], REPORT_SQL[name])
    got = spark_rows(df)
    assert len(got) == len(expected)
    assert got == expected


def _paid_up_ledger(spark, students: int) -> Ledger:
    """Students with one paid bill each: every balance is the same."""
    rows = {"students": [(i, f"R{i}", f"Name {i}", None, None, "BS IT", "IT", 1, Decimal("3.90"),
                          None, 2024, "Active", None) for i in range(students)],
            "dues": [(i, i, 1, Decimal(500), Decimal(500), dt.date(2026, 1, 1), Decimal(0), "Paid",
                      None) for i in range(students)]}
    return Ledger(**{name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name])
                     for name in LEDGER_TABLES})


@pytest.fixture
def all_partitions(spark):
    """Small partitions are left apart, as large ones are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, "true")


@pytest.mark.parametrize("name", ["financial_summary_ranked", "eligible_non_applicants"])
def test_equal_balances_are_sorted_by_several_tasks(spark, all_partitions, name):
    ranked = reports.ANALYTICAL_REPORTS[name](_paid_up_ledger(spark, 4000))
    sizes = [r["count"] for r in
             ranked.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert sum(sizes) == 4000
    assert max(sizes) < 2000


def test_published_reports_are_written_by_several_tasks(spark, scratch, all_partitions):
    store = SnapshotStore(spark, f"{scratch}/even-reports")
    jobs.run_analytical_reports(_paid_up_ledger(spark, 4000), store)
    for name in ("financial_summary_ranked", "eligible_non_applicants"):
        files = store.read(name).groupBy(F.input_file_name().alias("f")).count().collect()
        assert sum(r["count"] for r in files) == 4000
        assert max(r["count"] for r in files) < 2000
