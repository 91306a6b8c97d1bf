"""Ledger changes: payment posting against a sequential model, fines, status rules, awards."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from bursar.operators import ledger
from bursar.schema import PAYMENT_METHODS, SCHEMAS, REQUEST_SCHEMAS
from bursar.sources.tables import read_table
from ledger_checks import data_path
from test_plans import plan_text

METHODS = {m.lower() for m in PAYMENT_METHODS}


def loose(text):
    return None if text is None else text.rstrip(" ").lower()


def sequential_posting(dues, payments, requests, corrected=False):
    """The posting rules applied one request at a time, as a plain loop."""
    by_key = defaultdict(list)
    state = {}
    for d in dues:
        by_key[(d["student_id"], d["fee_id"])].append(d)
        state[d["due_id"]] = [d["amount_paid"], d["status"]]
    used = {loose(p["receipt_no"]) for p in payments}
    out = []
    for r in sorted(requests, key=lambda r: r["request_id"]):
        matches = by_key.get((r["student_id"], r["fee_id"]), [])
        receipt = loose(r["receipt_no"])
        if len(matches) != 1:
            out.append((r["request_id"], "no_due" if not matches else "ambiguous_due",
                        None, None, None))
            used.add(receipt)
            continue
        d = matches[0]
        paid, status = state[d["due_id"]]
        total = d["total_fee"]
        bal = None if paid is None or total is None else total - paid
        a = r["amount"]
        if bal is None:
            outcome = "no_due"
        elif receipt in used:
            outcome = "used_receipt"
        elif a is not None and a > bal:
            outcome = "exceeds_balance"
        elif a is None or a <= 0 or loose(r["method"]) not in METHODS:
            outcome = "invalid"
        else:
            outcome = "accepted"
            reached = paid + a if corrected else paid + a + a
            status = "Paid" if reached >= total else "Partial"
            paid = paid + a
            state[d["due_id"]] = [paid, status]
        used.add(receipt)
        out.append((r["request_id"], outcome, d["due_id"], paid, status))
    return sorted(out, key=lambda t: (t[0], t[1], str(t)))


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _post_rows(result):
    rows = result.outcomes.select(*ledger.OUTCOME_COLUMNS).collect()
    return sorted((tuple(r) for r in rows), key=lambda t: (t[0], t[1], str(t)))


def _toy(spark):
    # Made-up ledger rows for the test: one due per case, plus a duplicated (student, fee).
    d = dt.date(2026, 1, 1)
    dues = [
        (1, 10, 100, Decimal("100.00"), Decimal("0.00"), d, Decimal("0.00"), "Unpaid", None),
        (2, 11, 100, Decimal("50.00"), Decimal("60.00"), d, Decimal("0.00"), "Paid", None),
        (3, 12, 100, Decimal("80.00"), None, d, Decimal("0.00"), None, None),
        (4, 13, 100, Decimal("90.00"), Decimal("0.00"), d, Decimal("0.00"), "Unpaid", None),
        (5, 13, 100, Decimal("90.00"), Decimal("0.00"), d, Decimal("0.00"), "Unpaid", None),
        (6, 14, 100, Decimal("300.00"), Decimal("10.00"), d, Decimal("0.00"), "Partial", None),
    ]
    payments = [(1, 10, 100, Decimal("5.00"), d, "Cash", "RCP-OLD", None, None)]
    ts = dt.datetime(2026, 2, 1)
    reqs = [
        (1, 10, 100, Decimal("70.00"), "Cash", "R1", ts),
        (2, 10, 100, Decimal("50.00"), "cash ", "R2", ts),      # exceeds after the first
        (3, 10, 100, Decimal("30.00"), "Online", "R3", ts),     # fits the rest
        (4, 10, 100, Decimal("1.00"), "Cash", "r1 ", ts),       # receipt reused
        (5, 11, 100, Decimal("-5.00"), "Cash", "R5", ts),       # negative balance: exceeds
        (6, 12, 100, Decimal("10.00"), "Cash", "R6", ts),       # NULL balance
        (7, 13, 100, Decimal("10.00"), "Cash", "R7", ts),       # two dues
        (8, 99, 100, Decimal("10.00"), "Cash", "R8", ts),       # no due
        (9, 14, 100, Decimal("10.00"), "Card", "R9", ts),       # unknown method
        (10, 14, 100, None, "Cash", "R10", ts),                  # NULL amount
        (11, 14, 100, Decimal("0.00"), "Cash", "R11", ts),
        (12, 14, 100, Decimal("100.00"), " Cash", "R12", ts),   # leading blank: invalid
        (13, 14, 100, Decimal("20.00"), "BANK TRANSFER", "R13", ts),
        (13, 14, 100, Decimal("20.00"), "BANK TRANSFER", "R13", ts),  # repeated copy
        (14, 14, 100, Decimal("500.00"), "Cash", "rcp-old", ts),  # receipt in the ledger
        (15, 14, 100, Decimal("140.00"), "Cheque", "R15", ts),
        (16, 14, 100, Decimal("130.00"), "Cheque", "R16", ts),
        (17, 14, 100, Decimal("1.00"), "Cheque", "R17", ts),
    ]
    return (spark.createDataFrame(dues, SCHEMAS["dues"]),
            spark.createDataFrame(payments, SCHEMAS["payments"]),
            spark.createDataFrame(reqs, REQUEST_SCHEMAS["payment_requests"]))


@pytest.mark.parametrize("corrected", [False, True])
@pytest.mark.parametrize("fold_width", [10_000, 1])
def test_posting_matches_sequential_model_on_edge_cases(spark, corrected, fold_width):
    dues, payments, reqs = _toy(spark)
    expected = sequential_posting(_rows(dues), _rows(payments), _rows(reqs), corrected)
    result = ledger.record_payments(dues, payments, reqs, corrected=corrected,
                                    fold_width=fold_width)
    assert _post_rows(result) == expected


def test_posting_matches_sequential_model_on_table_data(spark):
    path = data_path("sf0.01")
    dues, payments = read_table(spark, path, "dues"), read_table(spark, path, "payments")
    reqs = read_table(spark, path, "payment_requests")
    expected = sequential_posting(_rows(dues), _rows(payments), _rows(reqs))
    # A narrow fold width sends the busiest dues through the rounds of running sums.
    result = ledger.record_payments(dues, payments, reqs, fold_width=200)
    got = _post_rows(result)
    assert len(got) == len(expected)
    assert got == expected


def test_rounds_do_not_grow_with_the_payments_of_a_due(spark):
    # Made-up payments: many small ones, and large ones that each just miss the balance left.
    cents = [100] * 20_000 + [c for i in range(300) for c in (1, 250_000 - i)]
    balance, wanted = 2_250_000, []
    for seq, amount in enumerate(cents):
        if amount <= balance:
            wanted.append((1, seq, Decimal(amount) / 100, Decimal(balance) / 100))
            balance -= amount
    cands = spark.createDataFrame(
        [(1, seq, Decimal(c) / 100, Decimal("22500.00")) for seq, c in enumerate(cents)],
        "due_id bigint, seq bigint, amount decimal(10,2), bal0 decimal(11,2)")
    accepted, rounds = ledger.accept_in_order(cands, fold_width=50)
    assert sorted(map(tuple, accepted.collect())) == wanted
    assert 1 <= rounds <= 22  # binary digits of the balance in cents


@pytest.mark.parametrize("corrected", [False, True])
def test_requests_move_once_to_be_decided(spark, corrected):
    dues, _, reqs = _toy(spark)
    due_keys = dues.selectExpr("student_id", "fee_id", "1L AS n_due", "due_id", "total_fee",
                               "amount_paid AS paid0", "status AS status0",
                               "CAST(total_fee - amount_paid AS DECIMAL(12,2)) AS bal0")
    marked = reqs.drop("received_at").selectExpr("request_id AS seq", "*", "false AS used",
                                                 "true AS open")
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        plan = plan_text(ledger._post_in_rows(marked, due_keys, corrected)).split("\n\n")[0]
    finally:
        spark.conf.set(name, before)
    assert plan.count("Exchange") == 2  # the requests and the dues, once each


def test_only_dues_with_many_requests_are_grouped_for_the_rounds(spark, monkeypatch):
    dues, payments, reqs = _toy(spark)
    busiest = reqs.groupBy("student_id", "fee_id").count().selectExpr("max(count)").first()[0]
    due_keys, grouped = ledger._due_keys, []
    monkeypatch.setattr(ledger, "_due_keys",
                        lambda rows: grouped.append(rows.count()) or due_keys(rows))
    ledger.record_payments(dues, payments, reqs, fold_width=busiest - 1)
    assert min(grouped) < max(grouped) == dues.count()


def test_posting_updates_dues_and_appends_payments(spark):
    dues, payments, reqs = _toy(spark)
    result = ledger.record_payments(dues, payments, reqs)
    new = {r["due_id"]: r for r in _rows(result.dues)}
    assert new[1]["amount_paid"] == Decimal("100.00") and new[1]["status"] == "Paid"
    assert new[6]["amount_paid"] == Decimal("300.00") and new[6]["status"] == "Paid"
    added = _rows(result.new_payments)
    assert sorted(r["payment_id"] for r in added) == list(range(2, 2 + len(added)))
    assert {r["receipt_no"] for r in added} == {"R1", "R3", "R13", "R15", "R16"}
    assert all(r["payment_date"] == dt.date(2026, 12, 31) for r in added)
    assert result.payments.count() == 1 + len(added)


def test_late_fines_rule_and_idempotence(spark):
    d = dt.date(2026, 12, 1)
    rows = [
        (1, 1, 1, Decimal("100"), Decimal("0"), d, Decimal("0.00"), "Unpaid", None),
        (2, 1, 1, Decimal("100"), Decimal("0"), d, Decimal("5000.00"), "Partial", None),
        (3, 1, 1, Decimal("100"), Decimal("0"), d, None, "Unpaid", None),
        (4, 1, 1, Decimal("100"), Decimal("0"), d, Decimal("0.00"), "Overdue", None),
        (5, 1, 1, Decimal("100"), Decimal("0"), dt.date(2027, 1, 5), Decimal("0"), "Unpaid", None),
        (6, 1, 1, Decimal("100"), Decimal("0"), d, Decimal("0.00"), None, None),
    ]
    dues = spark.createDataFrame(rows, SCHEMAS["dues"])
    new, outcome = ledger.apply_late_fines(dues)
    got = {r["due_id"]: (r["status"], r["late_fine"], r["changed"]) for r in outcome.collect()}
    assert got[1] == ("Overdue", Decimal("3000.00"), True)
    assert got[2] == ("Overdue", Decimal("5000.00"), True)
    assert got[3] == ("Overdue", None, True)
    assert got[4] == ("Overdue", Decimal("0.00"), False)
    assert got[5][2] is False and got[6][2] is False
    corrected = {r["due_id"]: r["late_fine"] for r in
                 ledger.apply_late_fines(dues, fine_per_day="50.00", corrected=True)[1].collect()}
    assert corrected[1] == Decimal("1500.00")
    _, again = ledger.apply_late_fines(new)
    assert again.filter("changed").count() == 0


def test_refresh_due_status_reads_stored_paid_amount(spark):
    d = dt.date(2026, 1, 1)
    dues = spark.createDataFrame([
        (1, 1, 1, Decimal("100"), Decimal("100"), d, Decimal("7.00"), "Overdue", None),
        (2, 1, 2, Decimal("100"), Decimal("10"), d, Decimal("7.00"), "Unpaid", None),
        (3, 1, 3, Decimal("100"), Decimal("0"), d, Decimal("7.00"), "Unpaid", None),
        (4, 1, 4, Decimal("100"), Decimal("100"), d, Decimal("7.00"), "Unpaid", None),
    ], SCHEMAS["dues"])
    payments = spark.createDataFrame(
        [(1, 1, f, Decimal("1"), d, "Cash", f"R{f}", None, None) for f in (1, 2, 3)],
        SCHEMAS["payments"])
    got = {r["due_id"]: tuple(r)[1:] for r in
           ledger.refresh_due_status(dues, payments).collect()}
    assert got[1] == (Decimal("100.00"), "Paid", Decimal("0.00"), True)
    assert got[2] == (Decimal("10.00"), "Partial", Decimal("7.00"), True)
    assert got[3] == (Decimal("0.00"), "Unpaid", Decimal("7.00"), False)
    assert got[4] == (Decimal("100.00"), "Unpaid", Decimal("7.00"), False)


def test_awards_and_upsert(spark):
    # Made-up students, scheme, dues and requests for the test.
    students = spark.createDataFrame([
        (1, "R1", "A", None, None, "BS IT", "Information Technology", 1, Decimal("3.90"),
         "Male", 2024, "Active", None),
        (2, "R2", "B", None, None, "BS IT", "Information Technology", 1, Decimal("2.00"),
         "Male", 2024, "Active", None),
        (3, "R3", "C", None, None, "BS IT", "Information Technology", 1, None,
         "Male", 2024, "Active", None),
    ], SCHEMAS["students"])
    schemes = spark.createDataFrame([
        (1001, "Gold", "Merit", Decimal("50.00"), Decimal("3.50"), None, None, True),
    ], SCHEMAS["scholarships"])
    d = dt.date(2026, 1, 1)
    dues = spark.createDataFrame([
        (9, 1, 1, Decimal("1000.05"), Decimal("0"), d, Decimal("0"), "Unpaid", None),
        (7, 1, 2, Decimal("2000.01"), Decimal("0"), d, Decimal("0"), "Unpaid", None),
    ], SCHEMAS["dues"])
    apps = spark.createDataFrame([
        (50, 1, 1001, d, "Rejected", None, Decimal("0"), "REV-001", "x"),
    ], SCHEMAS["scholarship_applications"])
    ts = dt.datetime(2026, 3, 1)
    reqs = spark.createDataFrame([(1, 1, 1001, ts), (2, 2, 1001, ts), (3, 3, 1001, ts),
                                  (4, 4, 1001, ts), (5, 1, 1077, ts)],
                                 REQUEST_SCHEMAS["award_requests"])
    decisions = ledger.award_scholarships(students, schemes, dues, reqs)
    got = {r["request_id"]: (r["outcome"], r["award"]) for r in decisions.collect()}
    assert got == {1: ("approved", Decimal("1000.01")), 2: ("rejected", None),
                   3: ("approved", None), 4: ("unknown", None), 5: ("unknown", None)}
    upserted = ledger.upsert_applications(apps, decisions)
    rows = {r["application_id"]: r for r in upserted.collect()}
    assert rows[50]["status"] == "Approved" and rows[50]["reviewed_by"] == "REV-001"
    assert rows[50]["awarded_amount"] == Decimal("1000.01")
    assert rows[51]["student_id"] == 3 and rows[51]["awarded_amount"] is None
    again = ledger.upsert_applications(upserted, decisions)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, upserted.collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["award_scholarships", "upsert_applications", "assign_ids",
                                  "cascade_delete", "restrict_delete"])
def test_ledger_jobs_match_reference_sql(spark, name, scale):
    from bursar import entrypoints
    from bursar.operators.ledger_sql import LEDGER_SQL
    from ledger_checks import duck_for, duck_rows, spark_rows
    got = spark_rows(getattr(entrypoints, name)(spark, data_path(scale)))
    expected = duck_rows(duck_for(data_path(scale)), LEDGER_SQL[name])
    assert got == expected


def test_posting_matches_sequential_model_on_odd_tables(spark):
    path = data_path("odd")
    dues, payments = read_table(spark, path, "dues"), read_table(spark, path, "payments")
    reqs = read_table(spark, path, "payment_requests")
    for corrected in (False, True):
        expected = sequential_posting(_rows(dues), _rows(payments), _rows(reqs), corrected)
        result = ledger.record_payments(dues, payments, reqs, corrected=corrected)
        assert _post_rows(result) == expected
