"""Finance dashboard tables: headline totals and the data behind every chart.

Each function returns the table a chart or KPI card is drawn from; drawing is left to the
caller. All of them aggregate on the executors and return small frames.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bursar.functions.money import balance, rate
from bursar.operators.rollups import approved, dues_by_student
from bursar.plans.reports import _one_row, _top_balances
from bursar.sources.tables import Ledger

# Collection-rate bands of the department chart: (minimum rounded rate, band); lower is red.
RATE_BANDS = [(80, "green"), (50, "orange")]
LOWEST_BAND = "red"


def applications_enriched(t: Ledger) -> DataFrame:
    """Applications with their scheme's type, name and coverage; unknown schemes dropped."""
    sc = t.scholarships.select("scholarship_id", "scholarship_type", "scholarship_name",
                               "coverage_percent")
    return t.scholarship_applications.join(sc, "scholarship_id").select(
        *t.scholarship_applications.columns, "scholarship_type", "scholarship_name",
        "coverage_percent")


def dashboard_kpis(t: Ledger) -> DataFrame:
    """Headline totals taken table by table, so nothing fans out."""
    students = t.students.agg(F.count(F.lit(1)).alias("total_students"))
    dues = t.dues.agg(
        F.sum("total_fee").alias("e"), F.sum("amount_paid").alias("c"),
        F.sum(balance()).alias("b"), F.sum("late_fine").alias("f"))
    awards = approved(t.scholarship_applications).agg(F.sum("awarded_amount").alias("a"))
    row = _one_row(students, dues, awards)
    return row.select(
        "total_students",
        F.col("e").cast("decimal(20,2)").alias("total_expected"),
        F.col("c").cast("decimal(20,2)").alias("total_collected"),
        F.col("b").cast("decimal(21,2)").alias("total_balance"),
        F.col("f").cast("decimal(20,2)").alias("total_fines"),
        rate(F.col("c"), F.col("e"), 1).alias("collection_rate"),
        F.coalesce(F.col("a"), F.lit(0)).cast("decimal(20,2)").alias("total_awarded"),
    )


def _department_rollup(t: Ledger) -> DataFrame:
    """students left join dues, rolled up per department via per-student dues totals."""
    return (t.students.select("student_id", "department")
            .join(dues_by_student(t.dues), "student_id", "left")
            .groupBy("department").agg(
                F.countDistinct("student_id").alias("total_students"),
                F.sum("sum_total").alias("e"), F.sum("sum_paid").alias("c"),
                F.sum("sum_balance").alias("o"),
                F.coalesce(F.sum("n_paid"), F.lit(0)).alias("paid"),
                F.coalesce(F.sum("n_partial"), F.lit(0)).alias("partial"),
                F.coalesce(F.sum("n_unpaid"), F.lit(0)).alias("unpaid")))


def department_collection_bands(t: Ledger) -> DataFrame:
    """Collection per department over all students (left join), with a band on the rate."""
    rolled = _department_rollup(t).withColumn("r", rate(F.col("c"), F.col("e"), 1))
    band = F.lit(LOWEST_BAND)
    for threshold, label in reversed(RATE_BANDS):
        band = F.when(F.col("r") >= threshold, F.lit(label)).otherwise(band)
    return rolled.select(
        "department", "total_students",
        F.col("e").cast("decimal(20,2)").alias("total_expected"),
        F.col("c").cast("decimal(20,2)").alias("total_collected"),
        F.col("o").cast("decimal(21,2)").alias("total_outstanding"),
        F.col("r").alias("collection_rate_pct"),
        F.col("paid").cast("bigint").alias("paid_count"),
        F.col("partial").cast("bigint").alias("partial_count"),
        F.col("unpaid").cast("bigint").alias("unpaid_count"),
        band.alias("band"),
    )


def department_status_mix(t: Ledger) -> DataFrame:
    """Paid, partial and unpaid due counts per department, and their total."""
    rolled = _department_rollup(t)
    return rolled.select(
        "department",
        F.col("paid").cast("bigint").alias("paid"),
        F.col("partial").cast("bigint").alias("partial"),
        F.col("unpaid").cast("bigint").alias("unpaid"),
        (F.col("paid") + F.col("partial") + F.col("unpaid")).cast("bigint").alias("total"),
    )


def awards_by_type(t: Ledger) -> DataFrame:
    """Approved amount, count and share of the amount per scholarship type.

    Approved applications are rolled up per scheme before meeting the small scheme table.
    """
    per_scheme = approved(t.scholarship_applications).groupBy("scholarship_id").agg(
        F.sum("awarded_amount").alias("amt"), F.count(F.lit(1)).alias("n"))
    per_type = (per_scheme.join(t.scholarships.select("scholarship_id", "scholarship_type"),
                                "scholarship_id")
                .groupBy("scholarship_type")
                .agg(F.coalesce(F.sum("amt"), F.lit(0)).alias("amt"),
                     F.sum("n").alias("n")))
    positive_total = F.sum(F.when(F.col("amt") > 0, F.col("amt"))).over(Window.partitionBy())
    return per_type.select(
        "scholarship_type",
        F.col("amt").cast("decimal(20,2)").alias("awarded_amount"),
        F.col("n").cast("bigint").alias("award_count"),
        F.when(F.col("amt") > 0, rate(F.col("amt"), positive_total, 1, 5)).alias("share_pct"),
    )


def monthly_payment_trend(t: Ledger) -> DataFrame:
    """Collected amount and payment count per calendar month; empty months are absent."""
    return (t.payments.filter(F.col("payment_date").isNotNull())
            .groupBy(F.date_format("payment_date", "yyyy-MM").alias("payment_month"))
            .agg(F.sum("amount_paid").cast("decimal(20,2)").alias("total_collected"),
                 F.count(F.lit(1)).alias("transactions"))
            .orderBy("payment_month"))


def gpa_box_stats(t: Ledger) -> DataFrame:
    """Box-plot statistics of GPA per program: quartiles, whiskers and outlier count.

    GPA is decimal(3,2), so a program has at most a thousand distinct values. The students are
    first counted per (program, gpa); quartiles (linear interpolation) and whiskers are then
    taken from those counts, so no task ever holds a program's raw rows.
    """
    counts = (t.students.select("program", F.col("gpa").cast("double").alias("g"))
              .groupBy("program", "g").agg(F.count(F.lit(1)).alias("w")))
    valued = counts.filter(F.col("g").isNotNull())
    quart = valued.groupBy("program").agg(
        F.sum("w").alias("n"),
        F.percentile("g", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("w")).alias("q"))
    quart = quart.select("program", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                         F.col("q")[2].alias("q3"))
    # Quartiles of two-place values have at most four places; as decimals they give exact fences.
    q1, q3 = F.col("q1").cast("decimal(8,4)"), F.col("q3").cast("decimal(8,4)")
    reach = (q3 - q1) * F.lit(Decimal("1.5"))
    fences = quart.select("program", (q1 - reach).alias("lo"), (q3 + reach).alias("hi"))
    exact = F.col("g").cast("decimal(8,4)")
    whiskers = valued.join(fences, "program").groupBy("program").agg(
        F.min(F.when(exact >= F.col("lo"), F.col("g"))).alias("whisker_low"),
        F.max(F.when(exact <= F.col("hi"), F.col("g"))).alias("whisker_high"),
        F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    outliers = (valued.join(whiskers, "program")
                .groupBy("program")
                .agg(F.sum(F.when((F.col("g") < F.col("whisker_low"))
                                  | (F.col("g") > F.col("whisker_high")), F.col("w"))
                           .otherwise(0)).alias("outliers")))
    programs = counts.select("program").distinct()
    return (programs.join(quart, "program", "left")
            .join(whiskers.select("program", "whisker_low", "whisker_high"), "program", "left")
            .join(outliers, "program", "left")
            .select("program",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                    "q1", "median", "q3", "whisker_low", "whisker_high",
                    F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint").alias("outliers")))


def gpa_vs_award(t: Ledger) -> DataFrame:
    """One point per approved award that finds its scheme: holder's GPA and program vs amount."""
    a = approved(t.scholarship_applications).select("student_id", "scholarship_id",
                                                    "awarded_amount")
    sc = t.scholarships.select("scholarship_id", "scholarship_type")
    s = t.students.select("student_id", "gpa", "program")
    return (a.join(sc, "scholarship_id").join(s, "student_id")
            .select("student_id", "gpa", "program", "awarded_amount", "scholarship_type"))


def payment_method_share(t: Ledger) -> DataFrame:
    """Amount, count and share of the amount per non-NULL payment method spelling."""
    grouped = (t.payments.filter(F.col("payment_method").isNotNull())
               .groupBy("payment_method")
               .agg(F.sum("amount_paid").alias("total"),
                    F.count(F.lit(1)).alias("transactions")))
    return grouped.select(
        "payment_method",
        F.col("total").cast("decimal(20,2)").alias("total"),
        "transactions",
        rate(F.col("total"), F.sum("total").over(Window.partitionBy()), 1, 5).alias("share_pct"),
    ).orderBy(F.col("total").desc())


def enrollment_matrix(t: Ledger) -> DataFrame:
    """Student head count per program x semester 1..8; empty cells are 0.

    Giving the pivot values explicitly avoids a job to discover them and fixes the columns.
    """
    semesters = list(range(1, 9))
    matrix = t.students.groupBy("program").pivot("semester", semesters).agg(
        F.count(F.lit(1)))
    return matrix.select("program", *[
        F.coalesce(F.col(str(i)), F.lit(0)).cast("bigint").alias(f"sem_{i}") for i in semesters])


def top_outstanding(t: Ledger, k: int = 15) -> DataFrame:
    """The k dues with the largest positive balances, with phone and due status."""
    return _top_balances(t, k).select(
        "reg_no", "full_name", "program", "semester", "phone",
        F.col("bal").cast("decimal(11,2)").alias("amount_due"),
        "late_fine",
        (F.col("bal") + F.col("late_fine")).cast("decimal(12,2)").alias("total_payable"),
        "status", "due_id",
    ).orderBy(F.col("amount_due").desc(), "due_id").drop("due_id")


def _rupees(col: F.Column) -> F.Column:
    """'Rs.' and the amount rounded half to even to whole rupees, with thousands commas."""
    return F.when(col.isNotNull(), F.concat(F.lit("Rs."), F.format_number(col, 0)))


def top_outstanding_display(t: Ledger, k: int = 15) -> DataFrame:
    """The top-outstanding list as display text for the dashboard table."""
    top = top_outstanding(t, k)
    return top.select(
        "reg_no",
        F.substring("full_name", 1, 20).alias("name"),
        F.replace(F.col("program"), F.lit("BS "), F.lit("")).alias("program"),
        "semester",
        _rupees(F.col("amount_due")).alias("due_amount"),
        _rupees(F.col("late_fine")).alias("late_fine"),
        _rupees(F.col("total_payable")).alias("total_payable"),
        "status",
    )


def due_status_distribution(t: Ledger) -> DataFrame:
    """Count and percentage of dues per status, with a text bar length; most frequent first.

    NULL-status dues count in the divisor but get no row.
    """
    grouped = t.dues.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    pct = rate(F.col("n").cast("decimal(20,0)"),
               F.sum("n").over(Window.partitionBy()).cast("decimal(20,0)"), 1, 5)
    return (grouped.select("status", "n", pct.alias("pct"))
            .filter(F.col("status").isNotNull())
            .select("status", "n", "pct", F.floor(F.col("pct") / 5).cast("int").alias("bar_length"))
            .orderBy(F.col("n").desc()))


def students_by_program(t: Ledger) -> DataFrame:
    """Head count per program spelling, most frequent first."""
    return (t.students.filter(F.col("program").isNotNull())
            .groupBy("program").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc()))


# The chart tables refreshed with the headline totals, by name.
CHART_TABLES = {
    "department_collection_bands": department_collection_bands,
    "department_status_mix": department_status_mix,
    "awards_by_type": awards_by_type,
    "monthly_payment_trend": monthly_payment_trend,
    "gpa_box_stats": gpa_box_stats,
    "gpa_vs_award": gpa_vs_award,
    "payment_method_share": payment_method_share,
    "enrollment_matrix": enrollment_matrix,
    "top_outstanding_display": top_outstanding_display,
    "due_status_distribution": due_status_distribution,
    "students_by_program": students_by_program,
}
