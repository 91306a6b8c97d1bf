"""Accounts, reconciliation, billing and the day's close."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from bursar import entrypoints
from bursar.operators import ledger
from bursar.plans.account_sql import ACCOUNT_SQL
from bursar.plans.closing import close_ledger_day
from bursar.sources.snapshot import SnapshotStore
from bursar.sources.tables import load_ledger, read_table
from ledger_checks import data_path, duck_for, duck_rows, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ACCOUNT_SQL))
def test_matches_check_sql(spark, name, scale):
    got = spark_rows(getattr(entrypoints, name)(spark, data_path(scale)))
    assert got == duck_rows(duck_for(data_path(scale)), ACCOUNT_SQL[name])


def test_reconciliation_keeps_both_sums(spark):
    path = data_path("odd")
    t = load_ledger(spark, path)
    sums = entrypoints.reconcile_payments(spark, path).agg(F.sum("recorded"),
                                                           F.sum("posted")).first()
    assert sums[0] == t.dues.agg(F.sum("amount_paid")).first()[0]
    assert sums[1] == t.payments.dropDuplicates(["payment_id"]).agg(F.sum("amount_paid")).first()[0]


def test_a_second_billing_run_bills_nobody(spark, scratch):
    path, out = data_path("sf0.001"), os.path.join(scratch, f"bills-{uuid.uuid4().hex}")
    billed = entrypoints.bill_students(spark, path, out).where("outcome = 'billed'")
    new = billed.count()
    store = SnapshotStore(spark, out)
    dues = store.read("dues")
    assert new and dues.count() == read_table(spark, path, "dues").count() + new
    assert dues.join(billed, "due_id", "left_semi").where(
        "status = 'Unpaid' AND amount_paid = 0 AND late_fine = 0").count() == new
    again = entrypoints.bill_students(spark, path, out)
    assert again.where("outcome = 'billed'").count() == 0
    assert store.read("dues").count() == dues.count()


@pytest.mark.parametrize("stored_first", [False, True])
def test_closing_a_day(spark, scratch, stored_first):
    path = data_path("odd")
    t = load_ledger(spark, path)
    requests = read_table(spark, path, "payment_requests")
    awards = read_table(spark, path, "award_requests")
    store = SnapshotStore(spark, os.path.join(scratch, f"close-{uuid.uuid4().hex}"))
    if stored_first:
        store.publish(dict(t.items()))
    totals = close_ledger_day(t, requests, awards, store)
    rows = totals.collect()
    assert all(r["opening_balance"] - r["payments_posted"] == r["closing_balance"] for r in rows)

    # The same as the single jobs one after the other.
    posted = ledger.record_payments(t.dues, t.payments, requests)
    fined, outcome = ledger.apply_late_fines(posted.dues)
    assert spark_rows(store.read("dues")) == spark_rows(fined)
    assert spark_rows(store.read("payments")) == spark_rows(posted.payments)
    decisions = ledger.award_scholarships(t.students, t.scholarships, t.dues, awards)
    assert spark_rows(store.read("scholarship_applications")) == spark_rows(
        ledger.upsert_applications(t.scholarship_applications, decisions))
    assert sum(r["newly_overdue"] for r in rows) == outcome.where("changed").count()
    assert sum(r["fines_added"] for r in rows) == (
        fined.agg(F.sum("late_fine")).first()[0] - posted.dues.agg(F.sum("late_fine")).first()[0])

    again = close_ledger_day(t, requests, awards, store).collect()
    assert not any(r["payments_posted"] or r["newly_overdue"] or r["fines_added"] for r in again)


def test_published_tables_are_compressed_well(spark, scratch):
    store = SnapshotStore(spark, os.path.join(scratch, f"size-{uuid.uuid4().hex}"))
    store.publish({"numbers": spark.range(10)})
    files = store.read("numbers").inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)
