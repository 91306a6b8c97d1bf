"""Per-student rollups of dues and approved awards.

Reports that join students to dues and to awards fan out: m dues and n awards give m x n joined
rows. Rolling each side up per student first (a partially aggregated shuffle on student_id) lets
reports reproduce the fanned-out sums by arithmetic, without ever materialising the product rows,
and keeps a student with very many dues or awards from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursar.functions.money import balance


def approved(applications: DataFrame) -> DataFrame:
    """Applications with status exactly 'Approved' (filter pushed into the scan)."""
    return applications.filter(F.col("status") == "Approved")


def dues_by_student(dues: DataFrame) -> DataFrame:
    """One row per student_id with the sums and status counts of their dues rows."""
    return (dues.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("n_dues"),
        F.sum("total_fee").alias("sum_total"),
        F.sum("amount_paid").alias("sum_paid"),
        F.sum(balance()).alias("sum_balance"),
        F.sum("late_fine").alias("sum_fine"),
        F.count_if(F.col("status") == "Paid").alias("n_paid"),
        F.count_if(F.col("status") == "Partial").alias("n_partial"),
        F.count_if(F.col("status").isin("Unpaid", "Overdue")).alias("n_unpaid"),
    ))


def awards_by_student(applications: DataFrame) -> DataFrame:
    """One row per student_id holding approved awards: their count and summed amount."""
    return (approved(applications).groupBy("student_id").agg(
        F.count(F.lit(1)).alias("n_awards"),
        F.sum("awarded_amount").alias("sum_award"),
    ))


def at_least_one(count_col: str) -> F.Column:
    """max(count, 1): the rows a left join keeps for a key with ``count`` matches."""
    return F.greatest(F.coalesce(F.col(count_col), F.lit(0)), F.lit(1))
