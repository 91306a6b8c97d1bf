"""Check SQL for award decisions, the application upsert and id assignment (DuckDB).

Awards are computed in integer cents so that rounding half away from zero is exact.
"""

from __future__ import annotations

AS_OF = "DATE '2026-12-31'"

# award cents = round(total_fee_cents x coverage_hundredths / 10000), half away from zero.
_AWARD_DECISIONS = f"""
SELECT r.request_id, r.student_id, r.scholarship_id,
       CASE WHEN s.student_id IS NULL OR sc.scholarship_id IS NULL THEN 'unknown'
            WHEN s.gpa < sc.min_gpa_required THEN 'rejected'
            ELSE 'approved' END AS outcome,
       CASE WHEN s.student_id IS NOT NULL AND sc.scholarship_id IS NOT NULL
                 AND NOT COALESCE(s.gpa < sc.min_gpa_required, false)
                 AND d.first_fee IS NOT NULL
            THEN CAST(SIGN(d.first_fee) * ((2 * ABS(CAST(ROUND(d.first_fee * 100) AS HUGEINT)
                        * CAST(ROUND(sc.coverage_percent * 100) AS HUGEINT)) + 10000)
                        // 20000) / 100 AS DECIMAL(10,2))
       END AS award
FROM award_requests r
LEFT JOIN students s ON s.student_id = r.student_id
LEFT JOIN scholarships sc ON sc.scholarship_id = r.scholarship_id
LEFT JOIN (SELECT student_id, arg_min(total_fee, due_id) AS first_fee FROM dues
           GROUP BY student_id) d ON d.student_id = r.student_id
"""

AWARD_SCHOLARSHIPS_SQL = _AWARD_DECISIONS

UPSERT_APPLICATIONS_SQL = f"""
WITH decisions AS ({_AWARD_DECISIONS}),
pairs AS (SELECT student_id, scholarship_id, arg_min(award, request_id) AS award,
                 MIN(request_id) AS first_request
          FROM decisions WHERE outcome = 'approved' GROUP BY student_id, scholarship_id)
SELECT a.application_id, a.student_id, a.scholarship_id, a.applied_date,
       CASE WHEN p.first_request IS NOT NULL THEN 'Approved' ELSE a.status END AS status,
       CASE WHEN p.first_request IS NOT NULL THEN {AS_OF} ELSE a.approved_date END
           AS approved_date,
       CASE WHEN p.first_request IS NOT NULL THEN p.award ELSE a.awarded_amount END
           AS awarded_amount,
       a.reviewed_by, a.remarks
FROM scholarship_applications a
LEFT JOIN pairs p ON p.student_id = a.student_id AND p.scholarship_id = a.scholarship_id
UNION ALL
SELECT (SELECT MAX(application_id) FROM scholarship_applications)
           + ROW_NUMBER() OVER (ORDER BY first_request, student_id, scholarship_id),
       student_id, scholarship_id, {AS_OF}, 'Approved', {AS_OF}, award, NULL, NULL
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM scholarship_applications a
                  WHERE a.student_id = p.student_id AND a.scholarship_id = p.scholarship_id)
"""

ASSIGN_IDS_SQL = """
SELECT request_id,
       (SELECT COALESCE(MAX(payment_id), 0) FROM payments)
           + ROW_NUMBER() OVER (ORDER BY request_id) AS payment_id
FROM payment_requests
"""

CASCADE_DELETE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, "
    f"CAST(COUNT(*) FILTER (WHERE student_id IN (SELECT student_id FROM students "
    f"WHERE status = 'Dropped')) AS BIGINT) AS rows_removed, "
    f"CAST(COUNT(*) FILTER (WHERE student_id IS NULL OR student_id NOT IN (SELECT student_id "
    f"FROM students WHERE status = 'Dropped')) AS BIGINT) AS rows_kept FROM {t}"
    for t in ["students", "payments", "scholarship_applications", "dues"])

RESTRICT_DELETE_SQL = """
SELECT sc.scholarship_id, CAST(COUNT(a.application_id) AS BIGINT) AS reference_count,
       CASE WHEN COUNT(a.application_id) > 0 THEN 'blocked' ELSE 'deleted' END AS outcome
FROM (SELECT DISTINCT scholarship_id FROM scholarships WHERE is_active = false) sc
LEFT JOIN scholarship_applications a ON a.scholarship_id = sc.scholarship_id
GROUP BY sc.scholarship_id
"""

LEDGER_SQL = {
    "award_scholarships": AWARD_SCHOLARSHIPS_SQL,
    "upsert_applications": UPSERT_APPLICATIONS_SQL,
    "assign_ids": ASSIGN_IDS_SQL,
    "cascade_delete": CASCADE_DELETE_SQL,
    "restrict_delete": RESTRICT_DELETE_SQL,
}
