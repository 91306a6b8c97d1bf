"""Award credit, collection speed, and copies of the ledger for analysts."""

from __future__ import annotations

import hashlib
import hmac
import os
import random
import uuid
from collections import defaultdict
from decimal import Decimal

import pytest

from bursar import entrypoints
from bursar.plans.account_sql import SHARED_STUDENTS_SQL
from bursar.plans.sharing import PRIVATE_COLUMNS, student_key
from bursar.schema import LEDGER_TABLES
from bursar.sources.snapshot import SnapshotStore
from bursar.sources.tables import read_table
from ledger_checks import data_path, duck_for, duck_rows, spark_rows


def test_credit_and_unused_credit_are_published(spark, scratch):
    store = SnapshotStore(spark, os.path.join(scratch, f"credit-{uuid.uuid4().hex}"))
    bills = entrypoints.credit_awards_to_dues(spark, data_path("odd"), store.root)
    used = defaultdict(Decimal)
    for row in bills.collect():
        used[row["student_id"]] += row["award_credit"]
    students = store.read("unused_credit").collect()
    assert students
    for row in students:
        assert row["credited"] == used.pop(row["student_id"], 0)
        assert row["credited"] + row["unused"] == row["credit"]
    assert not any(used.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shared_copy_has_all_rows_and_nobodys_name(spark, scratch, scale):
    path, secret = data_path(scale), "made up for this test"
    store = SnapshotStore(spark, os.path.join(scratch, f"copy-{uuid.uuid4().hex}"))
    students = entrypoints.share_ledger_copy(spark, path, store.root, secret)
    assert spark_rows(students.drop("student_key")) == duck_rows(duck_for(path),
                                                                 SHARED_STUDENTS_SQL)
    for name in LEDGER_TABLES:
        stored, copy = read_table(spark, path, name), store.read(name, as_written=True)
        kept = [c for c in stored.columns
                if c != "student_id" and c not in PRIVATE_COLUMNS.get(name, [])]
        assert set(copy.columns) - {"student_key"} == set(kept)
        assert copy.select(kept).exceptAll(stored.select(kept)).isEmpty()
        assert copy.count() == stored.count()
        if "student_id" in stored.columns:
            keys = {hmac.new(secret.encode(), str(r[0]).encode(), hashlib.sha256).hexdigest()
                    for r in stored.select("student_id").distinct().collect()}
            assert {r[0] for r in copy.select("student_key").distinct().collect()} == keys


def test_other_secrets_give_other_keys(spark):
    path, secret = data_path("sf0.001"), "made up " * 20  # longer than a hash block
    first, again, other = [
        {r[0] for r in entrypoints.share_ledger_copy(spark, path, secret=s)
         .select("student_key").collect()} for s in (secret, secret, None)]
    assert first == again and not first & other


def test_the_secret_is_in_no_plan(spark):
    secret = "made up for this test"
    keyed = read_table(spark, data_path("sf0.001"), "students").select(
        student_key(spark, secret).alias("student_key"))
    keyed.collect()
    plan = keyed._jdf.queryExecution().toString()
    pad = bytes(b ^ 0x36 for b in secret.encode())
    assert secret not in plan and pad.hex() not in plan.lower() and pad.decode() not in plan
