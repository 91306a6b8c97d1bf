"""Integrity checks and ledger rules against their check SQL, plus hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest

from bursar import entrypoints
from bursar.operators.integrity_sql import CHECK_SQL
from bursar.sources.tables import load_ledger
from ledger_checks import data_path, duck_for, duck_rows, spark_rows

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def ducks():
    return {scale: duck_for(data_path(scale)) for scale in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CHECK_SQL))
def test_matches_reference_sql(spark, ducks, name, scale):
    job = getattr(entrypoints, name)
    df = job(spark, data_path(scale))
    expected = duck_rows(ducks[scale], CHECK_SQL[name])
    got = spark_rows(df)
    assert len(got) == len(expected)
    assert got == expected


def test_touch_updated_marks_exactly_the_fined_dues(spark):
    from bursar.operators import ledger
    dues = load_ledger(spark, data_path("odd")).dues
    _, outcome = ledger.apply_late_fines(dues)
    touched = entrypoints.touch_updated(spark, data_path("odd"))
    got = {r["due_id"]: r["changed"] for r in touched.collect()}
    want = {r["due_id"]: r["changed"] for r in outcome.collect()}
    assert got == want
