"""Reading ledger tables from a relational database over JDBC, in parallel ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.schema import PRIMARY_KEYS, schema_of


def jdbc_source(spark: SparkSession, url: str, table: str, user: str, password: str,
                num_partitions: int = 8, driver: str | None = None,
                db_table: str | None = None) -> DataFrame:
    """Read ``table`` split into ``num_partitions`` ranges of its primary key.

    Credentials come from the caller and are passed only as connection properties. The key
    bounds are read first with one small query; the ranges then read in parallel, every row
    exactly once (the first and last range are open-ended). Columns are cast to the declared
    types. An unreachable database raises.
    """
    props = {"user": user, "password": password}
    if driver:
        props["driver"] = driver
    source = db_table or table
    key = PRIMARY_KEYS[table]
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {source}) bounds",
        properties=props).first()
    if bounds is None or bounds["lo"] is None:
        df = spark.read.jdbc(url, source, properties=props)
    else:
        df = spark.read.jdbc(url, source, column=key, lowerBound=int(bounds["lo"]),
                             upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                             properties=props)
    declared = schema_of(table)
    lowered = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lowered[f.name.lower()]).cast(f.dataType).alias(f.name)
                       for f in declared.fields])
