"""Bulk loading of literal rows given as text under a column list."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bursar.operators.integrity import apply_defaults
from bursar.schema import SCHEMAS


def bulk_load(table: str, text: DataFrame, columns: list[str],
              now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Convert text rows to ``table``'s declared types; split off rows that do not convert.

    ``text`` has string columns named in ``columns`` (a NULL stays NULL). Each value is cast
    with ``try_cast``; a non-NULL value that gives NULL makes its row rejected. Accepted rows
    are completed with the table's defaults for the columns the list omits. Returns
    (rows to append, rejected rows with the names of the failing columns).
    """
    declared = {f.name: f.dataType for f in SCHEMAS[table].fields}
    unknown = [c for c in columns if c not in declared]
    if unknown:
        raise ValueError(f"{table} has no column(s) {unknown}")
    typed = text.select(*[F.col(c).alias(f"_t_{c}") for c in columns],
                        *[F.col(c).cast("string").try_cast(declared[c]).alias(c)
                          if not isinstance(declared[c], T.StringType) else F.col(c).alias(c)
                          for c in columns])
    failed = F.filter(F.array(*[F.when(F.col(f"_t_{c}").isNotNull() & F.col(c).isNull(),
                                       F.lit(c)) for c in columns]), lambda x: x.isNotNull())
    marked = typed.withColumn("_failed", failed)
    ok = marked.filter(F.size("_failed") == 0).select(*columns)
    rejected = marked.filter(F.size("_failed") > 0).select(
        *[F.col(f"_t_{c}").alias(c) for c in columns], F.col("_failed").alias("failed_columns"))
    return apply_defaults(table, ok, now), rejected


def render_as_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df``'s ``columns`` as their string form, NULL kept as NULL."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])

