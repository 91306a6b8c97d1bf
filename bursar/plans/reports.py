"""The fifteen analytical reports, plus fan-out-free variants of three of them.

Reports defined over fanned-out joins (a student with m dues and n approved awards yields
m x n rows) reproduce those figures by arithmetic on per-student rollups:
a due's amount counts max(n, 1) times and an award's max(m, 1) times. The product rows are never
built, so the plans stay linear in the input and skew-safe. The ``*_corrected`` variants count
each due and each award once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bursar.functions.enums import declared_order
from bursar.functions.money import balance, mean, rate
from bursar.operators.rollups import approved, at_least_one, awards_by_student, dues_by_student
from bursar.plans import views
from bursar.plans.views import DEFAULT_AS_OF
from bursar.schema import PAYMENT_METHODS, PROGRAMS
from bursar.sources.tables import Ledger

# Merit tiers offered to students who have not applied yet: (minimum GPA, label).
MERIT_TIERS = [
    ("3.80", "Eligible: VC Merit Award (100%)"),
    ("3.50", "Eligible: Dean List (75%)"),
    ("3.20", "Eligible: Academic Excellence (50%)"),
]

# GPA brackets of the coverage report: (minimum GPA, label); anything lower, or NULL, is the
# last label.
GPA_BRACKETS = [
    ("3.80", "3.80 - 4.00 (Outstanding)"),
    ("3.50", "3.50 - 3.79 (Excellent)"),
    ("3.20", "3.20 - 3.49 (Very Good)"),
    ("2.80", "2.80 - 3.19 (Good)"),
]
LOWEST_BRACKET = "Below 2.80"

def _kpi_row(df: DataFrame) -> DataFrame:
    return df.select(
        "total_students",
        F.col("expected").cast("decimal(20,2)").alias("total_fees_expected"),
        F.col("collected").cast("decimal(20,2)").alias("total_fees_collected"),
        F.col("outstanding").cast("decimal(21,2)").alias("total_outstanding"),
        F.col("fines").cast("decimal(20,2)").alias("total_fines_charged"),
        rate(F.col("collected"), F.col("expected"), 2).alias("collection_rate_pct"),
        F.coalesce(F.col("awarded"), F.lit(0)).cast("decimal(20,2)")
        .alias("total_scholarship_awarded"),
        F.coalesce(F.col("paid"), F.lit(0)).cast("bigint").alias("fully_paid_students"),
        F.coalesce(F.col("partial"), F.lit(0)).cast("bigint").alias("partial_students"),
        F.coalesce(F.col("unpaid"), F.lit(0)).cast("bigint").alias("defaulters"),
    )


def financial_kpis(t: Ledger) -> DataFrame:
    """One institution-wide row over students left join dues left join approved awards.

    The fan-out of the joins is kept: each due counts once per approved award of its student,
    each award once per due. Status counts are of joined rows, not students.
    """
    per = (t.students.select("student_id")
           .join(dues_by_student(t.dues), "student_id", "left")
           .join(awards_by_student(t.scholarship_applications), "student_id", "left"))
    n = at_least_one("n_awards")
    m = at_least_one("n_dues")
    return _kpi_row(per.agg(
        F.countDistinct("student_id").alias("total_students"),
        F.sum(F.col("sum_total") * n).alias("expected"),
        F.sum(F.col("sum_paid") * n).alias("collected"),
        F.sum(F.col("sum_balance") * n).alias("outstanding"),
        F.sum(F.col("sum_fine") * n).alias("fines"),
        F.sum(F.col("sum_award") * m).alias("awarded"),
        F.sum(F.col("n_paid") * n).alias("paid"),
        F.sum(F.col("n_partial") * n).alias("partial"),
        F.sum(F.col("n_unpaid") * n).alias("unpaid"),
    ))


def financial_kpis_corrected(t: Ledger) -> DataFrame:
    """The KPI row with each due and each approved award of a known student counted once."""
    ids = t.students.select("student_id").distinct()
    d = t.dues.join(ids, "student_id", "left_semi")
    a = approved(t.scholarship_applications).join(ids, "student_id", "left_semi")
    dues_row = d.agg(
        F.sum("total_fee").alias("expected"),
        F.sum("amount_paid").alias("collected"),
        F.sum(balance()).alias("outstanding"),
        F.sum("late_fine").alias("fines"),
        F.count_if(F.col("status") == "Paid").alias("paid"),
        F.count_if(F.col("status") == "Partial").alias("partial"),
        F.count_if(F.col("status").isin("Unpaid", "Overdue")).alias("unpaid"),
    )
    award_row = a.agg(F.sum("awarded_amount").alias("awarded"))
    student_row = ids.agg(F.count(F.lit(1)).alias("total_students"))
    return _kpi_row(_one_row(student_row, dues_row, award_row))


def _one_row(*rows: DataFrame) -> DataFrame:
    """Combine single-row aggregates into one row without a cartesian product.

    Each row is widened to the union of all columns (others NULL), the rows are stacked, and
    one global aggregate takes each column from the row that carries it.
    """
    fields = {}
    for r in rows:
        for f in r.schema.fields:
            fields[f.name] = f.dataType
    widened = [r.select(*[(F.col(c) if c in r.columns else F.lit(None).cast(tp)).alias(c)
                          for c, tp in fields.items()], F.lit(i).alias("_part"))
               for i, r in enumerate(rows)]
    stacked = widened[0]
    for w in widened[1:]:
        stacked = stacked.unionByName(w)
    owner = {c: next(i for i, r in enumerate(rows) if c in r.columns) for c in fields}
    return stacked.agg(*[F.max(F.when(F.col("_part") == owner[c], F.col(c))).alias(c)
                         for c in fields])


def department_collection_ranking(t: Ledger) -> DataFrame:
    """Departments ordered by collection rate, highest first."""
    return views.department_summary(t).orderBy(F.col("collection_rate_pct").desc_nulls_last())


def _top_balances(t: Ledger, k: int) -> DataFrame:
    """The k joined (student, due) rows with the largest positive balance; ties by lower due_id.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps k rows).
    """
    d = (t.dues.select("due_id", "student_id", "due_date", "late_fine", "status",
                       balance().alias("bal"))
         .filter(F.col("bal") > 0))
    s = t.students.select("student_id", "reg_no", "full_name", "program", "semester", "phone")
    return s.join(d, "student_id").orderBy(F.col("bal").desc(), F.col("due_id")).limit(k)


def top_defaulters(t: Ledger, as_of: dt.date = DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The k largest positive balances, ranked (equal balances share a rank).

    Ranking only the k selected rows gives the same ranks as ranking every row: any row with a
    larger balance is itself among the k.
    """
    top = _top_balances(t, k)
    w = Window.orderBy(F.col("bal").desc())
    return top.select(
        "reg_no", "full_name", "program", "semester",
        F.col("bal").cast("decimal(11,2)").alias("outstanding_balance"),
        "late_fine",
        (F.col("bal") + F.col("late_fine")).cast("decimal(12,2)").alias("total_payable"),
        "due_date",
        F.datediff(F.lit(as_of), F.col("due_date")).alias("days_overdue"),
        F.rank().over(w).cast("int").alias("defaulter_rank"),
        "due_id",
    ).orderBy(F.col("outstanding_balance").desc(), F.col("due_id")).drop("due_id")


def _tier(gpa: F.Column, tiers: list[tuple[str, str]], otherwise: str | None) -> F.Column:
    expr = F.lit(otherwise)
    for threshold, label in reversed(tiers):
        expr = F.when(gpa >= F.lit(threshold).cast("decimal(3,2)"), F.lit(label)).otherwise(expr)
    return expr


def eligible_non_applicants(t: Ledger,
                            tiers: list[tuple[str, str]] = MERIT_TIERS) -> DataFrame:
    """Students with GPA at or above the lowest tier who never applied for any scheme."""
    lowest = F.lit(tiers[-1][0]).cast("decimal(3,2)")
    applicants = t.scholarship_applications.select("student_id")
    return (t.students.filter(F.col("gpa") >= lowest)
            .join(applicants, "student_id", "left_anti")
            .select("student_id", "reg_no", "full_name", "program", "gpa",
                    _tier(F.col("gpa"), tiers, tiers[-1][1]).alias("scholarship_eligibility"))
            .orderBy(F.col("gpa").desc(), "student_id"))


def monthly_payments_by_method(t: Ledger) -> DataFrame:
    """Count, sum and mean of payments per month and method, with the method's month count."""
    grouped = (t.payments.groupBy(F.date_format("payment_date", "yyyy-MM").alias("payment_month"),
                                  "payment_method")
               .agg(F.count(F.lit(1)).alias("total_transactions"),
                    F.sum("amount_paid").cast("decimal(20,2)").alias("total_collected"),
                    F.avg("amount_paid").cast("decimal(14,6)").alias("avg_payment")))
    # The window runs over the aggregated (month, method) rows, not over payments.
    per_method = Window.partitionBy("payment_method")
    return (grouped.select("payment_month", "total_transactions", "total_collected",
                           "avg_payment", "payment_method",
                           F.count(F.lit(1)).over(per_method).alias("method_total_count"))
            .orderBy("payment_month", declared_order(F.col("payment_method"), PAYMENT_METHODS),
                     "payment_method"))


def scholarship_distribution(t: Ledger) -> DataFrame:
    """Schemes ordered by total amount awarded, largest first."""
    return views.scholarship_summary(t).orderBy(F.col("total_awarded").desc())


def awardees_with_balance(t: Ledger) -> DataFrame:
    """Approved award holders with an owing due: one row per owing due x award."""
    s = t.students.select("student_id", "reg_no", "full_name", "program")
    d = (t.dues.select("student_id", "status", balance().alias("bal"))
         .filter(F.col("bal") > 0))
    a = approved(t.scholarship_applications).select("student_id", "scholarship_id",
                                                    "awarded_amount")
    sc = t.scholarships.select("scholarship_id", "scholarship_name", "coverage_percent")
    return (s.join(d, "student_id").join(a, "student_id").join(sc, "scholarship_id")
            .select("reg_no", "full_name", "program", "scholarship_name", "coverage_percent",
                    "awarded_amount",
                    F.col("bal").cast("decimal(11,2)").alias("still_outstanding"),
                    F.col("status").alias("payment_status"))
            .orderBy(F.col("still_outstanding").desc(), "reg_no"))


def semester_collection(t: Ledger) -> DataFrame:
    """Billing and collection per (program, current semester of the student)."""
    joined = (t.students.select("student_id", "semester", "program")
              .join(dues_by_student(t.dues), "student_id"))
    return (joined.groupBy("semester", "program").agg(
        F.countDistinct("student_id").alias("students"),
        F.sum("sum_total").cast("decimal(20,2)").alias("expected"),
        F.sum("sum_paid").cast("decimal(20,2)").alias("collected"),
        F.sum("sum_balance").cast("decimal(21,2)").alias("outstanding"),
    ).select("semester", "program", "students", "expected", "collected", "outstanding",
             rate(F.col("collected"), F.col("expected"), 1).alias("collection_pct"))
        .orderBy(declared_order(F.col("program"), PROGRAMS), "program", "semester"))


def payment_method_breakdown(t: Ledger) -> DataFrame:
    """Per payment method: transactions, amount, mean, and share of the transaction count."""
    grouped = t.payments.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount_paid").alias("total_amount"),
    )
    everything = Window.partitionBy()
    return (grouped.select(
        "payment_method", "total_transactions",
        F.col("total_amount").cast("decimal(20,2)").alias("total_amount"),
        mean(F.col("total_amount"), F.col("total_transactions"), 0, 10).alias("avg_amount"),
        rate(F.col("total_transactions").cast("decimal(20,0)"),
             F.sum("total_transactions").over(everything).cast("decimal(20,0)"), 1, 5)
        .alias("pct_of_total"),
    ).orderBy(F.col("total_amount").desc()))


def _bracket(gpa: F.Column) -> F.Column:
    return _tier(gpa, GPA_BRACKETS, LOWEST_BRACKET)


def _bracket_rows(df: DataFrame) -> DataFrame:
    return df.select(
        "gpa_bracket", "total_students", "on_scholarship",
        rate(F.col("on_scholarship").cast("decimal(20,0)"),
             F.col("total_students").cast("decimal(20,0)"), 1, 5)
        .alias("scholarship_coverage_pct"),
        mean(F.col("gpa_sum"), F.col("gpa_n"), 2, 5).alias("avg_gpa"),
    ).orderBy(F.col("avg_gpa").desc())


def gpa_bracket_coverage(t: Ledger) -> DataFrame:
    """Students, awards, coverage and mean GPA per GPA bracket, over students left join awards.

    Each student stands for max(n, 1) joined rows, n being their approved awards.
    """
    per = (t.students.select("student_id", "gpa")
           .join(awards_by_student(t.scholarship_applications), "student_id", "left"))
    rows = at_least_one("n_awards")
    return _bracket_rows(per.groupBy(_bracket(F.col("gpa")).alias("gpa_bracket")).agg(
        F.sum(rows).alias("total_students"),
        F.sum(F.coalesce(F.col("n_awards"), F.lit(0))).alias("on_scholarship"),
        F.sum(F.col("gpa") * rows).alias("gpa_sum"),
        F.sum(F.when(F.col("gpa").isNotNull(), rows)).alias("gpa_n"),
    ))


def gpa_bracket_coverage_corrected(t: Ledger) -> DataFrame:
    """GPA brackets counting each student row once; covered if holding any approved award."""
    holders = approved(t.scholarship_applications).select("student_id").distinct() \
        .withColumn("holds", F.lit(1))
    per = t.students.select("student_id", "gpa").join(holders, "student_id", "left")
    return _bracket_rows(per.groupBy(_bracket(F.col("gpa")).alias("gpa_bracket")).agg(
        F.count(F.lit(1)).alias("total_students"),
        F.count("holds").alias("on_scholarship"),
        F.sum("gpa").alias("gpa_sum"),
        F.count("gpa").alias("gpa_n"),
    ))


def daily_running_total(t: Ledger) -> DataFrame:
    """Payments per day with a running total and the day's share of everything paid.

    The windows run over one row per day, so their single partition stays small.
    """
    daily = t.payments.groupBy("payment_date").agg(F.sum("amount_paid").alias("daily_total"))
    running = Window.orderBy(F.col("payment_date").asc_nulls_first()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return (daily.select(
        "payment_date",
        F.col("daily_total").cast("decimal(20,2)").alias("daily_total"),
        F.sum("daily_total").over(running).cast("decimal(30,2)").alias("running_total"),
        rate(F.col("daily_total"), F.sum("daily_total").over(everything), 2)
        .alias("pct_of_all_payments"),
    ).orderBy(F.col("payment_date").asc_nulls_first()))


def gpa_ranking(t: Ledger) -> DataFrame:
    """Students ranked by GPA within their program and overall, with the program mean.

    Ranks are computed on (program, gpa) counts, at most a few thousand rows since gpa is
    decimal(3,2), and joined back; no window ever spans the students table.
    """
    s = t.students.select("program", "full_name", "reg_no", "semester", "gpa")
    counts = s.groupBy("program", "gpa").agg(F.count(F.lit(1)).alias("n"))
    higher_in_program = Window.partitionBy("program").orderBy(F.col("gpa").desc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    program_ranks = counts.select(
        "program", "gpa",
        (F.coalesce(F.sum("n").over(higher_in_program), F.lit(0)) + 1).cast("int")
        .alias("program_rank"))
    distinct_gpa = counts.select("gpa").distinct()
    overall = distinct_gpa.select(
        "gpa",
        F.when(F.col("gpa").isNull(),
               F.count("gpa").over(Window.partitionBy()) + 1)
        .otherwise(F.dense_rank().over(Window.orderBy(F.col("gpa").desc_nulls_last())))
        .cast("int").alias("overall_rank"))
    program_avg = s.groupBy("program").agg(
        mean(F.sum("gpa"), F.count("gpa"), 2, 5).alias("program_avg_gpa"))
    # gpa may be NULL, so the join back is null-safe.
    ranked = (s.alias("s").join(program_ranks.alias("r"),
                                (F.col("s.program") == F.col("r.program"))
                                & F.col("s.gpa").eqNullSafe(F.col("r.gpa")))
              .select("s.*", "r.program_rank"))
    ranked = (ranked.alias("s").join(overall.alias("o"), F.col("s.gpa").eqNullSafe(F.col("o.gpa")))
              .select("s.*", "o.overall_rank")
              .join(program_avg, "program"))
    return (ranked.select("program", "full_name", "reg_no", "semester", "gpa", "program_rank",
                          "overall_rank", "program_avg_gpa")
            .orderBy(declared_order(F.col("program"), PROGRAMS), "program",
                     F.col("gpa").desc_nulls_last()))


def overdue_detail(t: Ledger, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The overdue view as it stands."""
    return views.overdue_students(t, as_of)


def program_net_revenue(t: Ledger) -> DataFrame:
    """Billed, collected, awarded and net revenue per program, fan-out of the joins kept.

    Over students inner join dues left join approved awards: a due counts max(n, 1) times and
    an award m times, m >= 1 being the student's dues.
    """
    per = (t.students.select("student_id", "program")
           .join(dues_by_student(t.dues), "student_id")
           .join(awards_by_student(t.scholarship_applications), "student_id", "left"))
    n = at_least_one("n_awards")
    return _revenue_rows(per.groupBy("program").agg(
        F.sum(F.col("sum_total") * n).alias("billed"),
        F.sum(F.col("sum_paid") * n).alias("collected"),
        F.sum(F.col("sum_award") * F.col("n_dues")).alias("awarded"),
    ))


def program_net_revenue_corrected(t: Ledger) -> DataFrame:
    """Per program, over students with at least one due: each due and award counted once."""
    per = (t.students.select("student_id", "program")
           .join(dues_by_student(t.dues), "student_id")
           .join(awards_by_student(t.scholarship_applications), "student_id", "left"))
    return _revenue_rows(per.groupBy("program").agg(
        F.sum("sum_total").alias("billed"),
        F.sum("sum_paid").alias("collected"),
        F.sum("sum_award").alias("awarded"),
    ))


def _revenue_rows(df: DataFrame) -> DataFrame:
    billed = F.col("billed").cast("decimal(20,2)")
    awarded = F.coalesce(F.col("awarded"), F.lit(0)).cast("decimal(20,2)")
    return df.select(
        "program",
        billed.alias("total_fee_billed"),
        F.col("collected").cast("decimal(20,2)").alias("fee_collected"),
        awarded.alias("scholarship_awarded"),
        (billed - awarded).cast("decimal(21,2)").alias("net_revenue"),
        rate(awarded, billed, 2).alias("scholarship_pct_of_fees"),
    )


def financial_summary_ranked(t: Ledger) -> DataFrame:
    """The full financial summary, largest outstanding balance first, NULLs last.

    Most bills are paid, so most balances are 0: ties are sorted by student, which lets Spark cut
    them into several tasks.
    """
    return views.student_financial_summary(t).orderBy(
        F.col("outstanding_balance").desc_nulls_last(), "student_id")


# Aging buckets of owing dues by days past the due date: (largest day count, label); a due not
# yet reached is 'not due', anything older than the last bound is the final label.
AGING_BUCKETS = [(30, "0-30 days"), (60, "31-60 days"), (90, "61-90 days"),
                 (180, "91-180 days")]
OLDEST_BUCKET = "over 180 days"
NOT_DUE = "not due"


def receivables_aging(t: Ledger, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Owing dues (positive balance) per program and age bucket of days past the due date.

    Dues are counted per (student, bucket) first, then joined to the students' programs, so
    the join carries one row per student and bucket rather than one per due.
    """
    days = F.datediff(F.lit(as_of), F.col("due_date"))
    bucket = F.when(days < 0, F.lit(NOT_DUE))
    for bound, label in AGING_BUCKETS:
        bucket = bucket.when(days <= bound, F.lit(label))
    bucket = bucket.otherwise(F.lit(OLDEST_BUCKET))
    owing = (t.dues.select("student_id", "due_date", balance().alias("bal"))
             .filter(F.col("bal") > 0)
             .groupBy("student_id", bucket.alias("age_bucket"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("bal").alias("amt")))
    order = [NOT_DUE] + [label for _, label in AGING_BUCKETS] + [OLDEST_BUCKET]
    return (t.students.select("student_id", "program").join(owing, "student_id")
            .groupBy("program", "age_bucket")
            .agg(F.sum("n").alias("dues"),
                 F.sum("amt").cast("decimal(21,2)").alias("outstanding"))
            .orderBy(declared_order(F.col("program"), PROGRAMS), "program",
                     declared_order(F.col("age_bucket"), order)))


# The fifteen reports of the analytical run, by name.
ANALYTICAL_REPORTS = {
    "financial_kpis": financial_kpis,
    "department_collection_ranking": department_collection_ranking,
    "top_defaulters": top_defaulters,
    "eligible_non_applicants": eligible_non_applicants,
    "monthly_payments_by_method": monthly_payments_by_method,
    "scholarship_distribution": scholarship_distribution,
    "awardees_with_balance": awardees_with_balance,
    "semester_collection": semester_collection,
    "payment_method_breakdown": payment_method_breakdown,
    "gpa_bracket_coverage": gpa_bracket_coverage,
    "daily_running_total": daily_running_total,
    "gpa_ranking": gpa_ranking,
    "overdue_detail": overdue_detail,
    "program_net_revenue": program_net_revenue,
    "financial_summary_ranked": financial_summary_ranked,
}
AS_OF_REPORTS = {"top_defaulters", "overdue_detail"}
