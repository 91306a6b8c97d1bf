"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

These are the entry points a scheduler or the command line calls. Each one loads the tables
stored under ``path`` (``{path}/{table}.parquet``) and returns the job's result DataFrame; jobs
that publish data take an ``out`` folder as well.
"""

from __future__ import annotations

import datetime as dt
import secrets
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.operators import integrity, ledger, sequencing
from bursar.plans import accounts, closing, dashboard, jobs, reports, sharing, views
from bursar.plans.views import DEFAULT_AS_OF
from bursar.sources import snapshot
from bursar.sources.tables import (load_ledger, read_table, table_counts as _table_counts,
                                   table_scan as _scan)

Job = Callable[..., DataFrame]


def _over_ledger(report: Callable[..., DataFrame]) -> Job:
    def job(spark: SparkSession, path: str, **params) -> DataFrame:
        return report(load_ledger(spark, path), **params)
    job.__name__ = report.__name__
    job.__doc__ = report.__doc__
    return job


# Views.
student_financial_summary = _over_ledger(views.student_financial_summary)
department_summary = _over_ledger(views.department_summary)
scholarship_summary = _over_ledger(views.scholarship_summary)
overdue_students = _over_ledger(views.overdue_students)

# Analytical reports.
financial_kpis = _over_ledger(reports.financial_kpis)
financial_kpis_corrected = _over_ledger(reports.financial_kpis_corrected)
department_collection_ranking = _over_ledger(reports.department_collection_ranking)
top_defaulters = _over_ledger(reports.top_defaulters)
eligible_non_applicants = _over_ledger(reports.eligible_non_applicants)
monthly_payments_by_method = _over_ledger(reports.monthly_payments_by_method)
scholarship_distribution = _over_ledger(reports.scholarship_distribution)
awardees_with_balance = _over_ledger(reports.awardees_with_balance)
semester_collection = _over_ledger(reports.semester_collection)
payment_method_breakdown = _over_ledger(reports.payment_method_breakdown)
gpa_bracket_coverage = _over_ledger(reports.gpa_bracket_coverage)
gpa_bracket_coverage_corrected = _over_ledger(reports.gpa_bracket_coverage_corrected)
daily_running_total = _over_ledger(reports.daily_running_total)
gpa_ranking = _over_ledger(reports.gpa_ranking)
overdue_detail = _over_ledger(reports.overdue_detail)
program_net_revenue = _over_ledger(reports.program_net_revenue)
program_net_revenue_corrected = _over_ledger(reports.program_net_revenue_corrected)
financial_summary_ranked = _over_ledger(reports.financial_summary_ranked)
receivables_aging = _over_ledger(reports.receivables_aging)

# Accounts.
student_account_ledger = _over_ledger(accounts.student_account_ledger)
reconcile_payments = _over_ledger(accounts.reconcile_payments)
collection_curve = _over_ledger(accounts.collection_curve)

# Dashboard tables.
applications_enriched = _over_ledger(dashboard.applications_enriched)
dashboard_kpis = _over_ledger(dashboard.dashboard_kpis)
department_collection_bands = _over_ledger(dashboard.department_collection_bands)
department_status_mix = _over_ledger(dashboard.department_status_mix)
awards_by_type = _over_ledger(dashboard.awards_by_type)
monthly_payment_trend = _over_ledger(dashboard.monthly_payment_trend)
gpa_box_stats = _over_ledger(dashboard.gpa_box_stats)
gpa_vs_award = _over_ledger(dashboard.gpa_vs_award)
payment_method_share = _over_ledger(dashboard.payment_method_share)
enrollment_matrix = _over_ledger(dashboard.enrollment_matrix)
top_outstanding = _over_ledger(dashboard.top_outstanding)
top_outstanding_display = _over_ledger(dashboard.top_outstanding_display)
due_status_distribution = _over_ledger(dashboard.due_status_distribution)
students_by_program = _over_ledger(dashboard.students_by_program)


# Sources.
def table_scan(spark: SparkSession, path: str, name: str = "students") -> DataFrame:
    """Every stored row of one table with its declared schema."""
    return _scan(spark, path, name)


def table_counts(spark: SparkSession, path: str) -> DataFrame:
    """Row count per ledger table."""
    return _table_counts(load_ledger(spark, path))


# ---- integrity ----

AS_OF = DEFAULT_AS_OF
# The load time stamped by jobs that take one; a fixed value keeps reruns identical.
LOAD_TIME = dt.datetime(2026, 12, 31, 0, 0, 0)


def generated_columns(spark: SparkSession, path: str) -> DataFrame:
    """Each fee row's total and each due's balance."""
    return integrity.generated_columns(load_ledger(spark, path))


def check_not_null(spark: SparkSession, path: str) -> DataFrame:
    """Rows missing a required value."""
    return integrity.check_not_null(load_ledger(spark, path))


def check_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Values outside the declared ranges."""
    return integrity.check_ranges(load_ledger(spark, path))


def check_domains(spark: SparkSession, path: str) -> DataFrame:
    """Enum values outside their domains and over-long strings."""
    return integrity.check_domains(load_ledger(spark, path))


def check_unique(spark: SparkSession, path: str) -> DataFrame:
    """Rows sharing a primary or unique key value."""
    return integrity.check_unique(load_ledger(spark, path))


def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    """Rows whose referenced parent row is missing."""
    return integrity.check_foreign_keys(load_ledger(spark, path))


def validate_ledger(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Every schema violation; the violations and clean/flagged rows are published."""
    return jobs.validate_ledger_job(load_ledger(spark, path),
                                    jobs.store_for(spark, out, "validate"))


def build_ledger_database(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Validated, canonical snapshot of the six raw tables; per-table load counts."""
    return jobs.build_ledger_database(load_ledger(spark, path),
                                      jobs.store_for(spark, out, "ledger"))


def snapshot_write(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """The six tables as one new published version; row counts read back."""
    return snapshot.snapshot_write(jobs.store_for(spark, out, "snapshot"),
                                   load_ledger(spark, path))


def register_views(spark: SparkSession, path: str) -> DataFrame:
    """Tables and views registered for SQL, with their row counts."""
    return jobs.register_views(spark, load_ledger(spark, path), AS_OF)


def run_analytical_reports(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """The fifteen reports published as tables; row count per report."""
    return jobs.run_analytical_reports(load_ledger(spark, path),
                                       jobs.store_for(spark, out, "reports"), AS_OF)


def finance_dashboard_refresh(spark: SparkSession, path: str,
                              out: str | None = None) -> DataFrame:
    """Headline totals plus every chart table, published together."""
    return jobs.finance_dashboard_refresh(load_ledger(spark, path),
                                          jobs.store_for(spark, out, "dashboard"))


def cascade_delete(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Delete every Dropped student with their payments, applications and dues."""
    t = load_ledger(spark, path)
    ids = t.students.filter(F.col("status") == "Dropped").select("student_id")
    return jobs.cascade_delete_job(t, ids, jobs.store_for(spark, out, "cascade"))


def restrict_delete(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Delete the inactive schemes that no application references; report the others."""
    t = load_ledger(spark, path)
    ids = t.scholarships.filter(F.col("is_active") == F.lit(False)).select("scholarship_id")
    return jobs.restrict_delete_job(t, "scholarships", ids,
                                    jobs.store_for(spark, out, "restrict"))


def touch_updated(spark: SparkSession, path: str) -> DataFrame:
    """Stamp last_updated on the dues the late-fine run changes."""
    old = read_table(spark, path, "dues")
    new_dues, _ = ledger.apply_late_fines(old, AS_OF)
    return integrity.touch_updated(old, new_dues, LOAD_TIME)


def assign_ids(spark: SparkSession, path: str) -> DataFrame:
    """Payment ids for every payment request, above the largest existing payment id."""
    payments = read_table(spark, path, "payments")
    requests = read_table(spark, path, "payment_requests")
    start = payments.agg(F.coalesce(F.max("payment_id"), F.lit(0))).first()[0] + 1
    return sequencing.dense_index(requests, ["request_id"], name="payment_id",
                                  start=start).select("request_id", "payment_id")


# ---- ledger changes ----

def _post(spark, path, out, corrected):
    t = load_ledger(spark, path)
    requests = read_table(spark, path, "payment_requests")
    return jobs.post_payments(t, requests, jobs.store_for(spark, out, "payments"), AS_OF,
                              corrected)


def record_payments(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Post every payment request in request order; one outcome per request row."""
    return _post(spark, path, out, corrected=False)


def record_payments_corrected(spark: SparkSession, path: str,
                              out: str | None = None) -> DataFrame:
    """Post payment requests with the status rule testing the amount actually paid."""
    return _post(spark, path, out, corrected=True)


def apply_late_fines(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Overdue transition and fines as the update rule computes them (100 per day)."""
    return jobs.late_fines(load_ledger(spark, path), jobs.store_for(spark, out, "fines"),
                           AS_OF, "50.00", corrected=False)


def apply_late_fines_corrected(spark: SparkSession, path: str,
                               out: str | None = None) -> DataFrame:
    """Overdue transition with fines at the given rate of 50.00 per day."""
    return jobs.late_fines(load_ledger(spark, path), jobs.store_for(spark, out, "fines"),
                           AS_OF, "50.00", corrected=True)


def refresh_due_status(spark: SparkSession, path: str) -> DataFrame:
    """Status of dues that received payment rows, from their stored paid amount."""
    t = load_ledger(spark, path)
    return ledger.refresh_due_status(t.dues, t.payments)


def overdue_transition_fine(spark: SparkSession, path: str) -> DataFrame:
    """Every due moved into Overdue, with the fine the transition rule gives."""
    dues = read_table(spark, path, "dues")
    return ledger.overdue_transition_fine(dues, dues.withColumn("status", F.lit("Overdue")),
                                          AS_OF)


def award_scholarships(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Decide every award request; approvals are upserted and published."""
    t = load_ledger(spark, path)
    return jobs.decide_awards(t, read_table(spark, path, "award_requests"),
                              jobs.store_for(spark, out, "awards"), AS_OF)


def upsert_applications(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """The applications as published after upserting the approvals of every award request."""
    store = jobs.store_for(spark, out, "applications")
    jobs.decide_awards(load_ledger(spark, path), read_table(spark, path, "award_requests"), store,
                       AS_OF)
    return store.read("scholarship_applications", store.latest())


def bill_students(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Bill the academic year 2026-27; one outcome per active student."""
    return closing.bill_students(load_ledger(spark, path), jobs.store_for(spark, out, "bills"))


def credit_awards_to_dues(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Set approved awards against unpaid bills; publishes award_credits, which is returned, and
    unused_credit, what is left of every student's awards."""
    return jobs.credit_awards(load_ledger(spark, path), jobs.store_for(spark, out, "credits"))


def share_ledger_copy(spark: SparkSession, path: str, out: str | None = None,
                      secret: str | None = None) -> DataFrame:
    """Publish a copy of the ledger with secret student keys; one row per student with totals.

    Without a ``secret``, a random one is used for this copy and forgotten, so its keys match those
    of no other copy.
    """
    return sharing.share_ledger_copy(load_ledger(spark, path), jobs.store_for(spark, out, "copy"),
                                     secret or secrets.token_hex(32))


def close_ledger_day(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Post all payment requests, fine late dues, record awards; control totals per department."""
    return closing.close_ledger_day(
        load_ledger(spark, path), read_table(spark, path, "payment_requests"),
        read_table(spark, path, "award_requests"), jobs.store_for(spark, out, "close"), AS_OF)


def student_statement(spark: SparkSession, path: str) -> DataFrame:
    """Statement of every student: profile, dues and approved awards."""
    t = load_ledger(spark, path)
    return ledger.student_statement(t.students, t.dues, t.scholarship_applications,
                                    t.scholarships)


def student_payment_history(spark: SparkSession, path: str) -> DataFrame:
    """Payment history of every student, newest first."""
    return ledger.student_payment_history(read_table(spark, path, "payments"))
