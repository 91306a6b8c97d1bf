"""The four ledger views: financial summary, department summary, scheme funnel, overdue list."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursar.functions.money import balance, fee_total, rate
from bursar.operators.rollups import approved, dues_by_student
from bursar.sources.tables import Ledger

DEFAULT_AS_OF = dt.date(2026, 12, 31)


def student_financial_summary(t: Ledger) -> DataFrame:
    """Every student with each due, its list price and each approved award.

    One row per due x award combination (left joins throughout, so a student without dues or
    awards still appears once). ``semester_fee`` is the list price of the fee row, not the
    billed amount.
    """
    s = t.students
    d = t.dues.select("student_id", "fee_id", "amount_paid", "late_fine",
                      F.col("status").alias("payment_status"),
                      balance().alias("outstanding_balance"))
    fs = t.fee_structure.select("fee_id", fee_total().alias("semester_fee"))
    sa = approved(t.scholarship_applications).select("student_id", "scholarship_id",
                                                     "awarded_amount")
    sc = t.scholarships.select("scholarship_id", "scholarship_type")
    joined = (s.join(d, "student_id", "left")
              .join(fs, "fee_id", "left")
              .join(sa, "student_id", "left")
              .join(sc, "scholarship_id", "left"))
    return joined.select(
        "student_id", "reg_no", "full_name", "program", "department", "semester", "gpa",
        F.col("semester_fee").cast("decimal(13,2)").alias("semester_fee"),
        "amount_paid",
        F.col("outstanding_balance").cast("decimal(11,2)").alias("outstanding_balance"),
        "late_fine", "payment_status",
        F.coalesce(F.col("awarded_amount"), F.lit(0).cast("decimal(10,2)"))
        .cast("decimal(10,2)").alias("scholarship_amount"),
        "scholarship_type",
    )


def department_summary(t: Ledger) -> DataFrame:
    """Billing, collection, balance, fines and due-status counts per student department.

    Over students inner join dues. Dues are rolled up per student before the join, which gives
    the same sums as joining row by row; counts are of due rows, not students.
    """
    per_student = dues_by_student(t.dues)
    joined = t.students.select("student_id", "department").join(per_student, "student_id")
    return (joined.groupBy("department").agg(
        F.countDistinct("student_id").alias("total_students"),
        F.sum("sum_total").cast("decimal(20,2)").alias("total_expected"),
        F.sum("sum_paid").cast("decimal(20,2)").alias("total_collected"),
        F.sum("sum_balance").cast("decimal(21,2)").alias("total_outstanding"),
        F.sum("sum_fine").cast("decimal(20,2)").alias("total_fines"),
        F.sum("n_paid").alias("paid_count"),
        F.sum("n_partial").alias("partial_count"),
        F.sum("n_unpaid").alias("unpaid_count"),
    ).select(
        "department", "total_students", "total_expected", "total_collected",
        "total_outstanding",
        rate(F.col("total_collected"), F.col("total_expected"), 2).alias("collection_rate_pct"),
        "total_fines", "paid_count", "partial_count", "unpaid_count",
    ))


def scholarship_summary(t: Ledger) -> DataFrame:
    """Application funnel and total awarded per scheme; schemes without applications show 0.

    Applications are aggregated per scholarship_id first (partial aggregation absorbs a hot
    scheme), then joined to the small scheme table. ``total_awarded`` sums every status.
    """
    per_scheme = t.scholarship_applications.groupBy("scholarship_id").agg(
        F.count(F.lit(1)).alias("n_apps"),
        F.count_if(F.col("status") == "Approved").alias("n_approved"),
        F.count_if(F.col("status") == "Pending").alias("n_pending"),
        F.count_if(F.col("status") == "Rejected").alias("n_rejected"),
        F.sum("awarded_amount").alias("sum_awarded"),
    )
    zero = F.lit(0).cast("bigint")
    return (t.scholarships.join(per_scheme, "scholarship_id", "left").select(
        "scholarship_name", "scholarship_type", "coverage_percent",
        F.coalesce("n_apps", zero).alias("total_applications"),
        F.coalesce("n_approved", zero).alias("approved"),
        F.coalesce("n_pending", zero).alias("pending"),
        F.coalesce("n_rejected", zero).alias("rejected"),
        F.coalesce(F.col("sum_awarded"), F.lit(0)).cast("decimal(20,2)").alias("total_awarded"),
    ))


def overdue_students(t: Ledger, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Dues in Overdue or Partial status with contact details, payable amount and days late.

    Unpaid dues are not listed; a due not yet reached gets negative days. Largest balance first.
    """
    d = (t.dues.filter(F.col("status").isin("Overdue", "Partial"))
         .select("student_id", "due_date", "late_fine", balance().alias("amount_due")))
    s = t.students.select("student_id", "reg_no", "full_name", "program", "semester", "phone",
                          "email")
    return (s.join(d, "student_id").select(
        "student_id", "reg_no", "full_name", "program", "semester", "phone", "email",
        F.col("amount_due").cast("decimal(11,2)").alias("amount_due"),
        "late_fine",
        (F.col("amount_due") + F.col("late_fine")).cast("decimal(12,2)").alias("total_payable"),
        "due_date",
        F.datediff(F.lit(as_of), F.col("due_date")).alias("days_overdue"),
    ).orderBy(F.col("amount_due").desc(), "student_id"))
