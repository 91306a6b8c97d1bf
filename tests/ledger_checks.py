"""Table paths and row comparison shared by the tests."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb

from bursar.schema import LEDGER_TABLES, REQUEST_SCHEMAS

DATA_DIR = os.environ["TEST_DATA_DIR"]
ALL_TABLES = LEDGER_TABLES + list(REQUEST_SCHEMAS)


def data_path(scale: str) -> str:
    return os.path.join(DATA_DIR, scale)


def duck_for(path: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``path`` registered as a view by its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ALL_TABLES:
        file = os.path.join(path, f"{name}.parquet")
        if os.path.exists(file):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def normalize_rows(rows) -> list[tuple]:
    """Rows as comparable tuples, sorted with NULLs placed deterministically."""
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0)
                                           for v in r))


def spark_rows(df) -> list[tuple]:
    return normalize_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return normalize_rows(con.execute(sql).fetchall())
