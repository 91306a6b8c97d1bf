"""Physical plans: no Python evaluation, distributed top-k, windows only over aggregates."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from bursar import entrypoints
from bursar.plans.report_sql import REPORT_SQL
from ledger_checks import data_path


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_reports_run_without_python_evaluation(spark, name):
    text = plan_text(getattr(entrypoints, name)(spark, data_path("sf0.001")))
    assert not re.search(r"PythonUDF|EvalPython|InPandas|MapInArrow", text)


@pytest.mark.parametrize("name", ["top_defaulters", "top_outstanding",
                                  "top_outstanding_display"])
def test_top_k_reports_use_a_distributed_top_k(spark, name):
    text = plan_text(getattr(entrypoints, name)(spark, data_path("sf0.001")))
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize("name", ["gpa_ranking", "daily_running_total",
                                  "monthly_payments_by_method", "payment_method_breakdown",
                                  "due_status_distribution", "awards_by_type"])
def test_unpartitioned_windows_sit_above_an_aggregate(spark, name):
    """Every window reads rows that a grouping (or the top-k) has already reduced."""
    df = getattr(entrypoints, name)(spark, data_path("sf0.001"))
    text = plan_text(df)
    tree = text.split("\n\n")[0]
    lines = tree.splitlines()
    for i, line in enumerate(lines):
        if re.search(r"\bWindow\b", line):
            below = "\n".join(lines[i + 1:])
            assert re.search(r"HashAggregate|TakeOrderedAndProject|ObjectHashAggregate|"
                             r"SortAggregate", below), line


def test_statement_for_listed_students_pushes_the_filter_into_the_scan(spark):
    from bursar.operators import ledger
    from bursar.sources.tables import load_ledger
    t = load_ledger(spark, data_path("sf0.001"))
    df = ledger.student_payment_history(t.payments, [100001, 100002])
    assert re.search(r"PushedFilters: \[[^\]]*In\(student_id", plan_text(df))
    statement = ledger.student_statement(t.students, t.dues, t.scholarship_applications,
                                         t.scholarships, [100001])
    assert {r["student_id"] for r in statement.collect()} == {100001}
    everyone = ledger.student_statement(t.students, t.dues, t.scholarship_applications,
                                        t.scholarships)
    assert statement.count() == everyone.filter("student_id = 100001").count()
