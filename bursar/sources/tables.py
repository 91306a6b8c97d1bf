"""The six-table ledger bundle and plain table reads.

A ``Ledger`` is an immutable set of six DataFrames. Jobs never mutate a table: a change yields a
new ``Ledger`` (and, when published, a new snapshot version).
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.schema import LEDGER_TABLES, schema_of


@dataclass(frozen=True)
class Ledger:
    fee_structure: DataFrame
    scholarships: DataFrame
    students: DataFrame
    dues: DataFrame
    payments: DataFrame
    scholarship_applications: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Ledger":
        return dataclasses.replace(self, **tables)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, self.table(name)) for name in LEDGER_TABLES]


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``{path}/{name}.parquet`` with the declared schema, never an inferred one.

    Filters and projections applied later are pushed into the Parquet scan by Catalyst.
    """
    return spark.read.schema(schema_of(name)).parquet(f"{path}/{name}.parquet")


def load_ledger(spark: SparkSession, path: str) -> Ledger:
    """The six ledger tables stored under ``path``, as stored: no row is dropped or repaired."""
    return Ledger(**{name: read_table(spark, path, name) for name in LEDGER_TABLES})


def table_scan(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Every stored row of one table, repeats and bad values included, with declared types."""
    return read_table(spark, path, name)


def table_counts(t: Ledger) -> DataFrame:
    """Row count per ledger table, repeated rows included; an empty table gives 0."""
    parts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
             for name, df in t.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
