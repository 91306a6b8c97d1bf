"""Jobs of the billing calendar: billing an academic year and closing a day.

Each changes several things at once and publishes them as one ledger version. Both can be run
again: what is billed, posted or fined already is left alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursar.functions.enums import loose
from bursar.functions.money import SUM_TYPE, balance, fee_total
from bursar.operators import ledger
from bursar.operators.sequencing import dense_index
from bursar.plans.jobs import newest
from bursar.plans.views import DEFAULT_AS_OF
from bursar.schema import MONEY, PRIMARY_KEYS, SCHEMAS
from bursar.session import cut_lineage
from bursar.sources.snapshot import SnapshotStore
from bursar.sources.tables import Ledger

ACADEMIC_YEAR = "2026-27"
BILLS_DUE = dt.date(2027, 2, 28)


def decide_bills(students: DataFrame, fee_structure: DataFrame, dues: DataFrame,
                 academic_year: str = ACADEMIC_YEAR) -> DataFrame:
    """One row per active student: is there a bill to write, and for which price?

    The price is the fee row with the lowest id for the student's program and semester in
    ``academic_year``; text is compared ignoring case and trailing blanks. outcome:
    'already_billed' if the student has a due for any price of that program and semester,
    'no_price' if there is none or a fee of it is missing, else 'billed'. Returns student_id,
    outcome, fee_id, due_id (new ids above the highest, by student_id) and total_fee, the last two
    for billed students only.
    """
    prices = (fee_structure.where(loose(F.col("academic_year")) == academic_year.rstrip().lower())
              .select("fee_id", loose(F.col("program")).alias("study"), "semester",
                      fee_total().alias("total")))
    lowest = prices.groupBy("study", "semester").agg(
        F.min_by(F.struct("fee_id", "total"), F.col("fee_id")).alias("price"))
    billed = (dues.select("student_id", "fee_id").join(prices.drop("total"), "fee_id")
              .select("student_id", "study", "semester").distinct()
              .withColumn("billed", F.lit(True)))
    active = students.where(loose(F.col("status")) == "active").select(
        "student_id", loose(F.col("program")).alias("study"), "semester")
    outcome = (F.when(F.col("billed"), "already_billed")
               .when(F.col("price.total").isNull(), "no_price").otherwise("billed"))
    decided = cut_lineage(
        active.join(lowest, ["study", "semester"], "left")
        .join(billed, ["student_id", "study", "semester"], "left")
        .select("student_id", outcome.alias("outcome"), F.col("price.fee_id").alias("fee_id"),
                F.col("price.total").cast(MONEY).alias("total_fee")))
    start = dues.agg(F.coalesce(F.max("due_id"), F.lit(0))).first()[0] + 1
    new = dense_index(decided.where("outcome = 'billed'"), ["student_id"], "due_id", start)
    others = decided.where("outcome <> 'billed'").select(
        "student_id", "outcome", "fee_id", F.lit(None).cast("bigint").alias("due_id"),
        F.lit(None).cast(MONEY).alias("total_fee"))
    return others.unionByName(new)


def bill_students(t: Ledger, store: SnapshotStore, academic_year: str = ACADEMIC_YEAR,
                  due_date: dt.date = BILLS_DUE, now: dt.datetime | None = None) -> DataFrame:
    """Bill an academic year: append a due for every active student who has none yet.

    The dues and the outcome per student are published as one version; students without a price
    are in it for follow-up. Returns the rows of ``decide_bills``.
    """
    stamp = F.lit(now or dt.datetime.combine(DEFAULT_AS_OF, dt.time())).cast("timestamp")

    def change(version: dict | None) -> dict:
        current = newest(t, store, version)
        bills = cut_lineage(decide_bills(current.students, current.fee_structure, current.dues,
                                         academic_year))
        zero = F.lit(0).cast(MONEY)
        new = bills.where("outcome = 'billed'").select(
            "due_id", "student_id", "fee_id", "total_fee", zero.alias("amount_paid"),
            F.lit(due_date).alias("due_date"), zero.alias("late_fine"),
            F.lit("Unpaid").alias("status"), stamp.alias("last_updated"))
        if version and "dues" in version["tables"]:
            return {"tables": {"billing_outcomes": bills}, "appends": {"dues": new}}
        return {"tables": {"billing_outcomes": bills, "dues": current.dues.unionByName(new)}}

    return store.read("billing_outcomes", store.update(change, writer="bill_students"))


def _whole(table: DataFrame, key: str, changed: DataFrame) -> DataFrame:
    return table.join(changed.select(key), key, "left_anti").select(table.columns) \
        .unionByName(changed)


def close_ledger_day(t: Ledger, requests: DataFrame, award_requests: DataFrame,
                     store: SnapshotStore, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Post payment requests, fine what is still late, record awards; publish it all together.

    The version holds the new payments, dues and applications, the outcome of every request and
    the control totals, which this returns: per department of the dues' students (NULL for dues of
    unknown students) opening_balance, payments_posted, closing_balance, newly_overdue and
    fines_added. In each row the opening balance less the payments is the closing balance. Closing
    again with the same requests posts and fines nothing.
    """
    def change(version: dict | None) -> dict:
        now = newest(t, store, version)
        posted = ledger.record_payments(now.dues, now.payments, requests, as_of=as_of)
        payments = cut_lineage(posted.new_payments)
        paid = cut_lineage(posted.changed_dues)
        # Late dues after posting: among those just paid into, and among the others.
        late = cut_lineage(ledger.late_dues(paid, as_of).unionByName(
            ledger.late_dues(now.dues, as_of).join(paid.select("due_id"), "due_id", "left_anti")
            .select(paid.columns)))
        fined = ledger.apply_late_fines(late, as_of)[0]
        changed_dues = _whole(paid, "due_id", fined)
        decisions = cut_lineage(ledger.award_scholarships(now.students, now.scholarships, now.dues,
                                                          award_requests))
        updated, added = ledger.application_changes(now.scholarship_applications, decisions, as_of)
        tables = {"payment_outcomes": posted.outcomes, "award_decisions": decisions,
                  "control_totals": _control_totals(now, payments, paid, late, fined)}
        changes = {"dues": changed_dues, "scholarship_applications": updated}
        appends = {"payments": payments, "scholarship_applications": added}
        if store.has("receipts", version):
            appends["receipts"] = posted.receipts
        for name in SCHEMAS:  # tables that the store doesn't hold yet are written whole
            if not store.has(name, version) and name in {**changes, **appends}:
                whole = now.table(name)
                if name in changes:
                    whole = _whole(whole, PRIMARY_KEYS[name], changes.pop(name))
                tables[name] = whole.unionByName(appends.pop(name)) if name in appends else whole
        return {"tables": tables, "changes": changes, "appends": appends}

    return store.read("control_totals", store.update(change, writer="close_ledger_day"))


def _control_totals(before: Ledger, payments: DataFrame, paid: DataFrame, late: DataFrame,
                    fined: DataFrame) -> DataFrame:
    """Signed figures of all steps, added up per student and then per department."""
    names = ["opening_balance", "payments_posted", "closing_balance", "newly_overdue",
             "fines_added"]

    def figures(rows: DataFrame, **values) -> DataFrame:
        return rows.select("student_id", *[
            F.coalesce(values.get(name, F.lit(0)), F.lit(0)).cast(SUM_TYPE).alias(name)
            for name in names])

    old = before.dues.join(paid.select("due_id"), "due_id", "left_semi")
    steps = [figures(before.dues, opening_balance=balance(), closing_balance=balance()),
             figures(old, closing_balance=-balance()), figures(paid, closing_balance=balance()),
             figures(payments, payments_posted=F.col("amount_paid")),
             figures(late, newly_overdue=F.lit(1), fines_added=-F.col("late_fine")),
             figures(fined, fines_added=F.col("late_fine"))]
    stacked = steps[0]
    for step in steps[1:]:
        stacked = stacked.unionByName(step)
    per_student = stacked.groupBy("student_id").agg(*[F.sum(n).alias(n) for n in names])
    return (per_student.join(before.students.select("student_id", "department"), "student_id",
                             "left").groupBy("department").agg(
        F.sum("opening_balance").cast("decimal(21,2)").alias("opening_balance"),
        F.sum("payments_posted").cast(SUM_TYPE).alias("payments_posted"),
        F.sum("closing_balance").cast("decimal(21,2)").alias("closing_balance"),
        F.sum("newly_overdue").cast("bigint").alias("newly_overdue"),
        F.sum("fines_added").cast(SUM_TYPE).alias("fines_added")))
