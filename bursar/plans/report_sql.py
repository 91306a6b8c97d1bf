"""Check SQL for the views, reports and dashboard tables, written for DuckDB.

Each constant states, over the raw tables registered under their names, what the Spark job of
the same name returns. It is written from the report definitions in plain joins (fan-out and
all), independently of the Spark plans, and is used by the tests to check them.
"""

from __future__ import annotations

from bursar.functions.sqltext import mean, pct, ratio

AS_OF = "DATE '2026-12-31'"

STUDENT_FINANCIAL_SUMMARY_SQL = """
SELECT s.student_id, s.reg_no, s.full_name, s.program, s.department, s.semester, s.gpa,
       CAST(fs.tuition_fee + fs.lab_fee + fs.library_fee + fs.exam_fee AS DECIMAL(13,2))
           AS semester_fee,
       d.amount_paid,
       CAST(d.total_fee - d.amount_paid AS DECIMAL(11,2)) AS outstanding_balance,
       d.late_fine, d.status AS payment_status,
       CAST(COALESCE(sa.awarded_amount, 0) AS DECIMAL(10,2)) AS scholarship_amount,
       sc.scholarship_type
FROM students s
LEFT JOIN dues d ON d.student_id = s.student_id
LEFT JOIN fee_structure fs ON fs.fee_id = d.fee_id
LEFT JOIN scholarship_applications sa ON sa.student_id = s.student_id AND sa.status = 'Approved'
LEFT JOIN scholarships sc ON sc.scholarship_id = sa.scholarship_id
"""

DEPARTMENT_SUMMARY_SQL = f"""
SELECT department, total_students,
       CAST(e AS DECIMAL(20,2)) AS total_expected, CAST(c AS DECIMAL(20,2)) AS total_collected,
       CAST(o AS DECIMAL(21,2)) AS total_outstanding,
       {pct('c', 'e', 2)} AS collection_rate_pct,
       CAST(f AS DECIMAL(20,2)) AS total_fines, paid_count, partial_count, unpaid_count
FROM (
  SELECT s.department, COUNT(DISTINCT s.student_id) AS total_students,
         SUM(d.total_fee) AS e, SUM(d.amount_paid) AS c, SUM(d.total_fee - d.amount_paid) AS o,
         SUM(d.late_fine) AS f,
         CAST(COUNT(*) FILTER (WHERE d.status = 'Paid') AS BIGINT) AS paid_count,
         CAST(COUNT(*) FILTER (WHERE d.status = 'Partial') AS BIGINT) AS partial_count,
         CAST(COUNT(*) FILTER (WHERE d.status IN ('Unpaid', 'Overdue')) AS BIGINT) AS unpaid_count
  FROM students s JOIN dues d ON d.student_id = s.student_id
  GROUP BY s.department
)
"""

SCHOLARSHIP_SUMMARY_SQL = """
SELECT sc.scholarship_name, sc.scholarship_type, sc.coverage_percent,
       CAST(COUNT(sa.application_id) AS BIGINT) AS total_applications,
       CAST(COUNT(*) FILTER (WHERE sa.status = 'Approved') AS BIGINT) AS approved,
       CAST(COUNT(*) FILTER (WHERE sa.status = 'Pending') AS BIGINT) AS pending,
       CAST(COUNT(*) FILTER (WHERE sa.status = 'Rejected') AS BIGINT) AS rejected,
       CAST(COALESCE(SUM(sa.awarded_amount), 0) AS DECIMAL(20,2)) AS total_awarded
FROM scholarships sc
LEFT JOIN scholarship_applications sa ON sa.scholarship_id = sc.scholarship_id
GROUP BY sc.scholarship_id, sc.scholarship_name, sc.scholarship_type, sc.coverage_percent
"""

OVERDUE_STUDENTS_SQL = f"""
SELECT s.student_id, s.reg_no, s.full_name, s.program, s.semester, s.phone, s.email,
       CAST(d.total_fee - d.amount_paid AS DECIMAL(11,2)) AS amount_due, d.late_fine,
       CAST(d.total_fee - d.amount_paid + d.late_fine AS DECIMAL(12,2)) AS total_payable,
       d.due_date, CAST({AS_OF} - d.due_date AS INTEGER) AS days_overdue
FROM students s JOIN dues d ON d.student_id = s.student_id
WHERE d.status IN ('Overdue', 'Partial')
"""

_KPI_SELECT = f"""
SELECT CAST(total_students AS BIGINT) AS total_students,
       CAST(e AS DECIMAL(20,2)) AS total_fees_expected,
       CAST(c AS DECIMAL(20,2)) AS total_fees_collected,
       CAST(o AS DECIMAL(21,2)) AS total_outstanding,
       CAST(f AS DECIMAL(20,2)) AS total_fines_charged,
       {pct('c', 'e', 2)} AS collection_rate_pct,
       CAST(COALESCE(a, 0) AS DECIMAL(20,2)) AS total_scholarship_awarded,
       CAST(p AS BIGINT) AS fully_paid_students, CAST(pp AS BIGINT) AS partial_students,
       CAST(u AS BIGINT) AS defaulters
"""

FINANCIAL_KPIS_SQL = _KPI_SELECT + """
FROM (
  SELECT COUNT(DISTINCT s.student_id) AS total_students,
         SUM(d.total_fee) AS e, SUM(d.amount_paid) AS c, SUM(d.total_fee - d.amount_paid) AS o,
         SUM(d.late_fine) AS f, SUM(sa.awarded_amount) AS a,
         COUNT(*) FILTER (WHERE d.status = 'Paid') AS p,
         COUNT(*) FILTER (WHERE d.status = 'Partial') AS pp,
         COUNT(*) FILTER (WHERE d.status IN ('Unpaid', 'Overdue')) AS u
  FROM students s
  LEFT JOIN dues d ON d.student_id = s.student_id
  LEFT JOIN scholarship_applications sa ON sa.student_id = s.student_id AND sa.status = 'Approved'
)
"""

FINANCIAL_KPIS_CORRECTED_SQL = _KPI_SELECT + """
FROM (SELECT COUNT(DISTINCT student_id) AS total_students FROM students),
     (SELECT SUM(total_fee) AS e, SUM(amount_paid) AS c, SUM(total_fee - amount_paid) AS o,
             SUM(late_fine) AS f,
             COUNT(*) FILTER (WHERE status = 'Paid') AS p,
             COUNT(*) FILTER (WHERE status = 'Partial') AS pp,
             COUNT(*) FILTER (WHERE status IN ('Unpaid', 'Overdue')) AS u
      FROM dues WHERE student_id IN (SELECT student_id FROM students)),
     (SELECT SUM(awarded_amount) AS a FROM scholarship_applications
      WHERE status = 'Approved' AND student_id IN (SELECT student_id FROM students))
"""

DEPARTMENT_COLLECTION_RANKING_SQL = DEPARTMENT_SUMMARY_SQL

_TOP_BALANCES = """
  SELECT s.reg_no, s.full_name, s.program, s.semester, s.phone, d.due_id, d.due_date,
         d.late_fine, d.status, d.total_fee - d.amount_paid AS bal
  FROM students s JOIN dues d ON d.student_id = s.student_id
  WHERE d.total_fee - d.amount_paid > 0
  ORDER BY bal DESC, d.due_id
  LIMIT {k}
"""

TOP_DEFAULTERS_SQL = f"""
SELECT reg_no, full_name, program, semester, CAST(bal AS DECIMAL(11,2)) AS outstanding_balance,
       late_fine, CAST(bal + late_fine AS DECIMAL(12,2)) AS total_payable, due_date,
       CAST({AS_OF} - due_date AS INTEGER) AS days_overdue,
       CAST(RANK() OVER (ORDER BY bal DESC) AS INTEGER) AS defaulter_rank
FROM ({_TOP_BALANCES.format(k=10)})
"""

ELIGIBLE_NON_APPLICANTS_SQL = """
SELECT student_id, reg_no, full_name, program, gpa,
       CASE WHEN gpa >= 3.80 THEN 'Eligible: VC Merit Award (100%)'
            WHEN gpa >= 3.50 THEN 'Eligible: Dean List (75%)'
            ELSE 'Eligible: Academic Excellence (50%)' END AS scholarship_eligibility
FROM students
WHERE gpa >= 3.20
  AND student_id NOT IN (SELECT student_id FROM scholarship_applications)
"""

MONTHLY_PAYMENTS_BY_METHOD_SQL = """
SELECT payment_month, total_transactions, total_collected, avg_payment, payment_method,
       CAST(COUNT(*) OVER (PARTITION BY payment_method) AS BIGINT) AS method_total_count
FROM (
  SELECT strftime(payment_date, '%Y-%m') AS payment_month, payment_method,
         CAST(COUNT(*) AS BIGINT) AS total_transactions,
         CAST(SUM(amount_paid) AS DECIMAL(20,2)) AS total_collected,
         CAST(SUM(amount_paid) / COUNT(*) AS DECIMAL(14,6)) AS avg_payment
  FROM payments
  GROUP BY 1, 2
)
"""

SCHOLARSHIP_DISTRIBUTION_SQL = SCHOLARSHIP_SUMMARY_SQL

AWARDEES_WITH_BALANCE_SQL = """
SELECT s.reg_no, s.full_name, s.program, sc.scholarship_name, sc.coverage_percent,
       sa.awarded_amount, CAST(d.total_fee - d.amount_paid AS DECIMAL(11,2)) AS still_outstanding,
       d.status AS payment_status
FROM students s
JOIN dues d ON d.student_id = s.student_id
JOIN scholarship_applications sa ON sa.student_id = s.student_id AND sa.status = 'Approved'
JOIN scholarships sc ON sc.scholarship_id = sa.scholarship_id
WHERE d.total_fee - d.amount_paid > 0
"""

SEMESTER_COLLECTION_SQL = f"""
SELECT semester, program, students, CAST(e AS DECIMAL(20,2)) AS expected,
       CAST(c AS DECIMAL(20,2)) AS collected, CAST(o AS DECIMAL(21,2)) AS outstanding,
       {pct('c', 'e', 1)} AS collection_pct
FROM (
  SELECT s.semester, s.program, CAST(COUNT(DISTINCT s.student_id) AS BIGINT) AS students,
         SUM(d.total_fee) AS e, SUM(d.amount_paid) AS c, SUM(d.total_fee - d.amount_paid) AS o
  FROM students s JOIN dues d ON d.student_id = s.student_id
  GROUP BY s.semester, s.program
)
"""

PAYMENT_METHOD_BREAKDOWN_SQL = f"""
SELECT payment_method, n AS total_transactions, CAST(amt AS DECIMAL(20,2)) AS total_amount,
       {mean('amt', 'n', 0, 10)} AS avg_amount,
       {ratio('CAST(n AS HUGEINT)', '(SELECT CAST(COUNT(*) AS HUGEINT) FROM payments)', 100, 1, 5)}
           AS pct_of_total
FROM (SELECT payment_method, CAST(COUNT(*) AS BIGINT) AS n, SUM(amount_paid) AS amt
      FROM payments GROUP BY payment_method)
"""

_BRACKET = """
CASE WHEN s.gpa >= 3.80 THEN '3.80 - 4.00 (Outstanding)'
     WHEN s.gpa >= 3.50 THEN '3.50 - 3.79 (Excellent)'
     WHEN s.gpa >= 3.20 THEN '3.20 - 3.49 (Very Good)'
     WHEN s.gpa >= 2.80 THEN '2.80 - 3.19 (Good)'
     ELSE 'Below 2.80' END
"""

_BRACKET_SELECT = f"""
SELECT gpa_bracket, CAST(total_students AS BIGINT) AS total_students,
       CAST(on_scholarship AS BIGINT) AS on_scholarship,
       {ratio('CAST(on_scholarship AS HUGEINT)', 'CAST(total_students AS HUGEINT)', 100, 1, 5)}
           AS scholarship_coverage_pct,
       {mean('gpa_sum', 'gpa_n', 2, 5)} AS avg_gpa
"""

GPA_BRACKET_COVERAGE_SQL = _BRACKET_SELECT + f"""
FROM (
  SELECT {_BRACKET} AS gpa_bracket, COUNT(*) AS total_students,
         COUNT(sa.application_id) AS on_scholarship, SUM(s.gpa) AS gpa_sum, COUNT(s.gpa) AS gpa_n
  FROM students s
  LEFT JOIN scholarship_applications sa ON sa.student_id = s.student_id AND sa.status = 'Approved'
  GROUP BY 1
)
"""

GPA_BRACKET_COVERAGE_CORRECTED_SQL = _BRACKET_SELECT + f"""
FROM (
  SELECT {_BRACKET} AS gpa_bracket, COUNT(*) AS total_students,
         COUNT(*) FILTER (WHERE s.student_id IN (SELECT student_id FROM scholarship_applications
                                                 WHERE status = 'Approved')) AS on_scholarship,
         SUM(s.gpa) AS gpa_sum, COUNT(s.gpa) AS gpa_n
  FROM students s
  GROUP BY 1
)
"""

DAILY_RUNNING_TOTAL_SQL = f"""
SELECT payment_date, CAST(daily AS DECIMAL(20,2)) AS daily_total,
       CAST(SUM(daily) OVER (ORDER BY payment_date NULLS FIRST) AS DECIMAL(30,2)) AS running_total,
       {pct('daily', 'SUM(daily) OVER ()', 2)} AS pct_of_all_payments
FROM (SELECT payment_date, SUM(amount_paid) AS daily FROM payments GROUP BY payment_date)
"""

GPA_RANKING_SQL = f"""
SELECT s.program, s.full_name, s.reg_no, s.semester, s.gpa,
       CAST(CASE WHEN s.gpa IS NULL
                 THEN 1 + (SELECT COUNT(*) FROM students x WHERE x.program = s.program
                           AND x.gpa IS NOT NULL)
                 ELSE 1 + (SELECT COUNT(*) FROM students x WHERE x.program = s.program
                           AND x.gpa > s.gpa) END AS INTEGER) AS program_rank,
       CAST(CASE WHEN s.gpa IS NULL
                 THEN 1 + (SELECT COUNT(DISTINCT gpa) FROM students)
                 ELSE 1 + (SELECT COUNT(DISTINCT x.gpa) FROM students x WHERE x.gpa > s.gpa)
            END AS INTEGER) AS overall_rank,
       p.program_avg_gpa
FROM students s
JOIN (SELECT program, {mean('SUM(gpa)', 'COUNT(gpa)', 2, 5)} AS program_avg_gpa
      FROM students GROUP BY program) p ON p.program = s.program
"""

OVERDUE_DETAIL_SQL = OVERDUE_STUDENTS_SQL

PROGRAM_NET_REVENUE_SQL = f"""
SELECT program, CAST(b AS DECIMAL(20,2)) AS total_fee_billed,
       CAST(c AS DECIMAL(20,2)) AS fee_collected,
       CAST(COALESCE(a, 0) AS DECIMAL(20,2)) AS scholarship_awarded,
       CAST(b - COALESCE(a, 0) AS DECIMAL(21,2)) AS net_revenue,
       {pct('COALESCE(a, 0)', 'b', 2)} AS scholarship_pct_of_fees
FROM (
  SELECT s.program, SUM(d.total_fee) AS b, SUM(d.amount_paid) AS c, SUM(sa.awarded_amount) AS a
  FROM students s
  JOIN dues d ON d.student_id = s.student_id
  LEFT JOIN scholarship_applications sa ON sa.student_id = s.student_id AND sa.status = 'Approved'
  GROUP BY s.program
)
"""

PROGRAM_NET_REVENUE_CORRECTED_SQL = f"""
SELECT program, CAST(b AS DECIMAL(20,2)) AS total_fee_billed,
       CAST(c AS DECIMAL(20,2)) AS fee_collected,
       CAST(COALESCE(a, 0) AS DECIMAL(20,2)) AS scholarship_awarded,
       CAST(b - COALESCE(a, 0) AS DECIMAL(21,2)) AS net_revenue,
       {pct('COALESCE(a, 0)', 'b', 2)} AS scholarship_pct_of_fees
FROM (
  SELECT s.program,
         (SELECT SUM(d.total_fee) FROM dues d JOIN students x ON x.student_id = d.student_id
          WHERE x.program = s.program) AS b,
         (SELECT SUM(d.amount_paid) FROM dues d JOIN students x ON x.student_id = d.student_id
          WHERE x.program = s.program) AS c,
         (SELECT SUM(sa.awarded_amount) FROM scholarship_applications sa
          JOIN students x ON x.student_id = sa.student_id
          WHERE x.program = s.program AND sa.status = 'Approved'
            AND x.student_id IN (SELECT student_id FROM dues)) AS a
  FROM students s
  WHERE s.student_id IN (SELECT student_id FROM dues)
  GROUP BY s.program
)
"""

FINANCIAL_SUMMARY_RANKED_SQL = STUDENT_FINANCIAL_SUMMARY_SQL

# ---- dashboard tables ----

APPLICATIONS_ENRICHED_SQL = """
SELECT sa.*, sc.scholarship_type, sc.scholarship_name, sc.coverage_percent
FROM scholarship_applications sa JOIN scholarships sc ON sc.scholarship_id = sa.scholarship_id
"""

DASHBOARD_KPIS_SQL = f"""
SELECT CAST(n AS BIGINT) AS total_students, CAST(e AS DECIMAL(20,2)) AS total_expected,
       CAST(c AS DECIMAL(20,2)) AS total_collected, CAST(b AS DECIMAL(21,2)) AS total_balance,
       CAST(f AS DECIMAL(20,2)) AS total_fines, {pct('c', 'e', 1)} AS collection_rate,
       CAST(COALESCE(a, 0) AS DECIMAL(20,2)) AS total_awarded
FROM (SELECT COUNT(*) AS n FROM students),
     (SELECT SUM(total_fee) AS e, SUM(amount_paid) AS c, SUM(total_fee - amount_paid) AS b,
             SUM(late_fine) AS f FROM dues),
     (SELECT SUM(awarded_amount) AS a FROM scholarship_applications WHERE status = 'Approved')
"""

DEPARTMENT_COLLECTION_BANDS_SQL = f"""
SELECT department, total_students, CAST(e AS DECIMAL(20,2)) AS total_expected,
       CAST(c AS DECIMAL(20,2)) AS total_collected, CAST(o AS DECIMAL(21,2)) AS total_outstanding,
       {pct('c', 'e', 1)} AS collection_rate_pct, paid_count, partial_count, unpaid_count,
       CASE WHEN {pct('c', 'e', 1)} >= 80 THEN 'green'
            WHEN {pct('c', 'e', 1)} >= 50 THEN 'orange' ELSE 'red' END AS band
FROM (
  SELECT s.department, CAST(COUNT(DISTINCT s.student_id) AS BIGINT) AS total_students,
         SUM(d.total_fee) AS e, SUM(d.amount_paid) AS c, SUM(d.total_fee - d.amount_paid) AS o,
         CAST(COUNT(*) FILTER (WHERE d.status = 'Paid') AS BIGINT) AS paid_count,
         CAST(COUNT(*) FILTER (WHERE d.status = 'Partial') AS BIGINT) AS partial_count,
         CAST(COUNT(*) FILTER (WHERE d.status IN ('Unpaid', 'Overdue')) AS BIGINT) AS unpaid_count
  FROM students s LEFT JOIN dues d ON d.student_id = s.student_id
  GROUP BY s.department
)
"""

DEPARTMENT_STATUS_MIX_SQL = """
SELECT department, paid, partial, unpaid, paid + partial + unpaid AS total
FROM (
  SELECT s.department,
         CAST(COUNT(*) FILTER (WHERE d.status = 'Paid') AS BIGINT) AS paid,
         CAST(COUNT(*) FILTER (WHERE d.status = 'Partial') AS BIGINT) AS partial,
         CAST(COUNT(*) FILTER (WHERE d.status IN ('Unpaid', 'Overdue')) AS BIGINT) AS unpaid
  FROM students s LEFT JOIN dues d ON d.student_id = s.student_id
  GROUP BY s.department
)
"""

AWARDS_BY_TYPE_SQL = f"""
SELECT scholarship_type, CAST(amt AS DECIMAL(20,2)) AS awarded_amount, n AS award_count,
       CASE WHEN amt > 0 THEN {pct('amt', 'SUM(CASE WHEN amt > 0 THEN amt END) OVER ()', 1, 5)}
       END AS share_pct
FROM (
  SELECT sc.scholarship_type, COALESCE(SUM(sa.awarded_amount), 0) AS amt,
         CAST(COUNT(*) AS BIGINT) AS n
  FROM scholarship_applications sa JOIN scholarships sc ON sc.scholarship_id = sa.scholarship_id
  WHERE sa.status = 'Approved'
  GROUP BY sc.scholarship_type
)
"""

MONTHLY_PAYMENT_TREND_SQL = """
SELECT strftime(payment_date, '%Y-%m') AS payment_month,
       CAST(SUM(amount_paid) AS DECIMAL(20,2)) AS total_collected,
       CAST(COUNT(*) AS BIGINT) AS transactions
FROM payments WHERE payment_date IS NOT NULL GROUP BY 1
"""

GPA_VS_AWARD_SQL = """
SELECT s.student_id, s.gpa, s.program, sa.awarded_amount, sc.scholarship_type
FROM scholarship_applications sa
JOIN scholarships sc ON sc.scholarship_id = sa.scholarship_id
JOIN students s ON s.student_id = sa.student_id
WHERE sa.status = 'Approved'
"""

PAYMENT_METHOD_SHARE_SQL = f"""
SELECT payment_method, CAST(total AS DECIMAL(20,2)) AS total, transactions,
       {pct('total', 'SUM(total) OVER ()', 1, 5)} AS share_pct
FROM (SELECT payment_method, SUM(amount_paid) AS total, CAST(COUNT(*) AS BIGINT) AS transactions
      FROM payments WHERE payment_method IS NOT NULL GROUP BY payment_method)
"""

ENROLLMENT_MATRIX_SQL = "SELECT program, " + ", ".join(
    f"CAST(COUNT(*) FILTER (WHERE semester = {i}) AS BIGINT) AS sem_{i}" for i in range(1, 9)
) + " FROM students GROUP BY program"

TOP_OUTSTANDING_SQL = f"""
SELECT reg_no, full_name, program, semester, phone, CAST(bal AS DECIMAL(11,2)) AS amount_due,
       late_fine, CAST(bal + late_fine AS DECIMAL(12,2)) AS total_payable, status
FROM ({_TOP_BALANCES.format(k=15)})
"""

DUE_STATUS_DISTRIBUTION_SQL = f"""
SELECT status, n, {ratio('CAST(n AS HUGEINT)', 'CAST(all_n AS HUGEINT)', 100, 1, 5)} AS pct,
       CAST(FLOOR({ratio('CAST(n AS HUGEINT)', 'CAST(all_n AS HUGEINT)', 100, 1, 5)} / 5)
            AS INTEGER) AS bar_length
FROM (SELECT status, CAST(COUNT(*) AS BIGINT) AS n, SUM(COUNT(*)) OVER () AS all_n
      FROM dues GROUP BY status)
WHERE status IS NOT NULL
"""

STUDENTS_BY_PROGRAM_SQL = """
SELECT program, CAST(COUNT(*) AS BIGINT) AS n FROM students
WHERE program IS NOT NULL GROUP BY program
"""


GPA_BOX_STATS_SQL = """
WITH v AS (SELECT program, CAST(gpa AS DOUBLE) AS g FROM students),
q AS (SELECT program, COUNT(g) AS n, quantile_cont(g, 0.25) AS q1,
             quantile_cont(g, 0.5) AS median, quantile_cont(g, 0.75) AS q3
      FROM v GROUP BY program),
w AS (SELECT v.program,
             MIN(g) FILTER (WHERE CAST(g AS DECIMAL(8,4)) >= d1 - 1.5 * (d3 - d1)) AS whisker_low,
             MAX(g) FILTER (WHERE CAST(g AS DECIMAL(8,4)) <= d3 + 1.5 * (d3 - d1)) AS whisker_high
      FROM v JOIN (SELECT program, CAST(q1 AS DECIMAL(8,4)) AS d1, CAST(q3 AS DECIMAL(8,4)) AS d3
                   FROM q) q ON q.program = v.program WHERE g IS NOT NULL GROUP BY v.program)
SELECT q.program, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3, w.whisker_low,
       w.whisker_high,
       CAST((SELECT COUNT(*) FROM v x WHERE x.program = q.program
             AND (x.g < w.whisker_low OR x.g > w.whisker_high)) AS BIGINT) AS outliers
FROM q LEFT JOIN w ON w.program = q.program
"""


def _rupees_sql(x: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE 'Rs.' || format('{{:,.0f}}', CAST({x} AS DOUBLE)) END"


TOP_OUTSTANDING_DISPLAY_SQL = f"""
SELECT reg_no, substr(full_name, 1, 20) AS name, replace(program, 'BS ', '') AS program,
       semester, {_rupees_sql('bal')} AS due_amount, {_rupees_sql('late_fine')} AS late_fine,
       {_rupees_sql('bal + late_fine')} AS total_payable, status
FROM ({_TOP_BALANCES.format(k=15)})
"""

RECEIVABLES_AGING_SQL = f"""
SELECT s.program,
       CASE WHEN {AS_OF} - d.due_date < 0 THEN 'not due'
            WHEN {AS_OF} - d.due_date <= 30 THEN '0-30 days'
            WHEN {AS_OF} - d.due_date <= 60 THEN '31-60 days'
            WHEN {AS_OF} - d.due_date <= 90 THEN '61-90 days'
            WHEN {AS_OF} - d.due_date <= 180 THEN '91-180 days'
            ELSE 'over 180 days' END AS age_bucket,
       CAST(COUNT(*) AS BIGINT) AS dues,
       CAST(SUM(d.total_fee - d.amount_paid) AS DECIMAL(21,2)) AS outstanding
FROM students s JOIN dues d ON d.student_id = s.student_id
WHERE d.total_fee - d.amount_paid > 0
GROUP BY 1, 2
"""

_ANALYTICAL = ["financial_kpis", "department_collection_ranking", "top_defaulters",
               "eligible_non_applicants", "monthly_payments_by_method",
               "scholarship_distribution", "awardees_with_balance", "semester_collection",
               "payment_method_breakdown", "gpa_bracket_coverage", "daily_running_total",
               "gpa_ranking", "overdue_detail", "program_net_revenue",
               "financial_summary_ranked"]


def _count_of(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS report_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({sql})"


def _named_count(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS name, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({sql})"


# Check SQL by report name.
REPORT_SQL = {
    "student_financial_summary": STUDENT_FINANCIAL_SUMMARY_SQL,
    "department_summary": DEPARTMENT_SUMMARY_SQL,
    "scholarship_summary": SCHOLARSHIP_SUMMARY_SQL,
    "overdue_students": OVERDUE_STUDENTS_SQL,
    "financial_kpis": FINANCIAL_KPIS_SQL,
    "financial_kpis_corrected": FINANCIAL_KPIS_CORRECTED_SQL,
    "department_collection_ranking": DEPARTMENT_COLLECTION_RANKING_SQL,
    "top_defaulters": TOP_DEFAULTERS_SQL,
    "eligible_non_applicants": ELIGIBLE_NON_APPLICANTS_SQL,
    "monthly_payments_by_method": MONTHLY_PAYMENTS_BY_METHOD_SQL,
    "scholarship_distribution": SCHOLARSHIP_DISTRIBUTION_SQL,
    "awardees_with_balance": AWARDEES_WITH_BALANCE_SQL,
    "semester_collection": SEMESTER_COLLECTION_SQL,
    "payment_method_breakdown": PAYMENT_METHOD_BREAKDOWN_SQL,
    "gpa_bracket_coverage": GPA_BRACKET_COVERAGE_SQL,
    "gpa_bracket_coverage_corrected": GPA_BRACKET_COVERAGE_CORRECTED_SQL,
    "daily_running_total": DAILY_RUNNING_TOTAL_SQL,
    "gpa_ranking": GPA_RANKING_SQL,
    "overdue_detail": OVERDUE_DETAIL_SQL,
    "program_net_revenue": PROGRAM_NET_REVENUE_SQL,
    "program_net_revenue_corrected": PROGRAM_NET_REVENUE_CORRECTED_SQL,
    "financial_summary_ranked": FINANCIAL_SUMMARY_RANKED_SQL,
    "applications_enriched": APPLICATIONS_ENRICHED_SQL,
    "dashboard_kpis": DASHBOARD_KPIS_SQL,
    "department_collection_bands": DEPARTMENT_COLLECTION_BANDS_SQL,
    "department_status_mix": DEPARTMENT_STATUS_MIX_SQL,
    "awards_by_type": AWARDS_BY_TYPE_SQL,
    "monthly_payment_trend": MONTHLY_PAYMENT_TREND_SQL,
    "gpa_vs_award": GPA_VS_AWARD_SQL,
    "payment_method_share": PAYMENT_METHOD_SHARE_SQL,
    "enrollment_matrix": ENROLLMENT_MATRIX_SQL,
    "top_outstanding": TOP_OUTSTANDING_SQL,
    "top_outstanding_display": TOP_OUTSTANDING_DISPLAY_SQL,
    "gpa_box_stats": GPA_BOX_STATS_SQL,
    "due_status_distribution": DUE_STATUS_DISTRIBUTION_SQL,
    "students_by_program": STUDENTS_BY_PROGRAM_SQL,
    "receivables_aging": RECEIVABLES_AGING_SQL,
}

RUN_ANALYTICAL_REPORTS_SQL = "\nUNION ALL\n".join(
    _count_of(name, REPORT_SQL[name]) for name in _ANALYTICAL)
FINANCE_DASHBOARD_REFRESH_SQL = DASHBOARD_KPIS_SQL
REGISTER_VIEWS_SQL = "\nUNION ALL\n".join(
    [_named_count(t, f"SELECT * FROM {t}") for t in
     ["fee_structure", "scholarships", "students", "dues", "payments",
      "scholarship_applications"]]
    + [_named_count(v, REPORT_SQL[v]) for v in
       ["student_financial_summary", "department_summary", "scholarship_summary",
        "overdue_students"]])

REPORT_SQL.update({
    "run_analytical_reports": RUN_ANALYTICAL_REPORTS_SQL,
    "finance_dashboard_refresh": FINANCE_DASHBOARD_REFRESH_SQL,
    "register_views": REGISTER_VIEWS_SQL,
})

