"""Check SQL for accounts, reconciliation, billing, aid and collection speed (DuckDB)."""

from __future__ import annotations

from bursar.functions.sqltext import pct

STUDENT_ACCOUNT_LEDGER_SQL = """
WITH entries AS (
    SELECT student_id, due_date AS entry_date, 'charge' AS entry_type, due_id AS source_id,
           total_fee AS amount FROM dues
    UNION ALL
    SELECT student_id, due_date, 'fine', due_id, late_fine FROM dues WHERE late_fine <> 0
    UNION ALL
    SELECT DISTINCT student_id, payment_date, 'payment', payment_id,
           CAST(-amount_paid AS DECIMAL(10,2)) FROM payments)
SELECT *, CAST(SUM(amount) OVER (PARTITION BY student_id
                                 ORDER BY entry_date NULLS LAST, entry_type, source_id)
               AS DECIMAL(20,2)) AS balance
FROM entries
"""

RECONCILE_PAYMENTS_SQL = """
WITH p AS (SELECT DISTINCT payment_id, student_id, fee_id, amount_paid,
                  LOWER(RTRIM(receipt_no, ' ')) AS receipt FROM payments),
posted AS (SELECT student_id, fee_id, SUM(amount_paid) AS posted,
                  COUNT(*) FILTER (WHERE receipt IN (SELECT receipt FROM p GROUP BY receipt
                                                     HAVING COUNT(*) > 1)) AS again
           FROM p GROUP BY student_id, fee_id),
recorded AS (SELECT student_id, fee_id, COALESCE(SUM(amount_paid), 0) AS recorded
             FROM dues GROUP BY student_id, fee_id)
SELECT student_id, fee_id, CAST(COALESCE(recorded, 0) AS DECIMAL(20,2)),
       CAST(COALESCE(posted, 0) AS DECIMAL(20,2)),
       CAST(COALESCE(recorded, 0) - COALESCE(posted, 0) AS DECIMAL(21,2)), COALESCE(again, 0),
       CASE WHEN recorded IS NULL THEN 'no_due'
            WHEN recorded = COALESCE(posted, 0) THEN 'matched'
            WHEN posted IS NULL THEN 'no_payment'
            WHEN recorded > posted THEN 'under_posted' ELSE 'over_posted' END
FROM recorded FULL JOIN posted USING (student_id, fee_id)
"""

BILL_STUDENTS_SQL = """
WITH prices AS (
    SELECT fee_id, LOWER(RTRIM(program, ' ')) AS program, semester,
           tuition_fee + lab_fee + library_fee + exam_fee AS total FROM fee_structure
    WHERE LOWER(RTRIM(academic_year, ' ')) = '2026-27'),
decided AS (
    SELECT s.student_id, f.fee_id, f.total,
           CASE WHEN EXISTS (SELECT 1 FROM dues d JOIN prices q ON q.fee_id = d.fee_id
                             WHERE d.student_id = s.student_id AND q.semester = s.semester
                               AND q.program = LOWER(RTRIM(s.program, ' ')))
                THEN 'already_billed' WHEN f.total IS NULL THEN 'no_price' ELSE 'billed' END
               AS outcome
    FROM students s LEFT JOIN prices f ON f.fee_id = (
        SELECT MIN(q.fee_id) FROM prices q
        WHERE q.program = LOWER(RTRIM(s.program, ' ')) AND q.semester = s.semester)
    WHERE LOWER(RTRIM(s.status, ' ')) = 'active')
SELECT student_id, outcome, fee_id,
       CASE WHEN outcome = 'billed' THEN (SELECT MAX(due_id) FROM dues) + ROW_NUMBER() OVER (
           PARTITION BY outcome ORDER BY student_id) END AS due_id,
       CASE WHEN outcome = 'billed' THEN CAST(total AS DECIMAL(10,2)) END AS total_fee
FROM decided
"""

CREDIT_AWARDS_TO_DUES_SQL = """
WITH awards AS (
    SELECT student_id, SUM(awarded_amount) AS credit FROM scholarship_applications
    WHERE status = 'Approved' AND awarded_amount > 0 GROUP BY student_id),
owed AS (
    SELECT due_id, student_id, total_fee - amount_paid AS balance,
           COALESCE(SUM(GREATEST(total_fee - amount_paid, 0)) OVER (
               PARTITION BY student_id ORDER BY due_date, due_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
    FROM dues),
paid AS (
    SELECT due_id, student_id, balance,
           CASE WHEN balance > 0 AND credit > earlier THEN LEAST(balance, credit - earlier)
                ELSE 0 END AS award_credit
    FROM owed LEFT JOIN awards USING (student_id))
SELECT due_id, student_id, CAST(balance AS DECIMAL(11,2)), CAST(award_credit AS DECIMAL(11,2)),
       CAST(balance - award_credit AS DECIMAL(11,2)) FROM paid
"""

COLLECTION_CURVE_SQL = f"""
WITH bills AS (
    SELECT date_trunc('month', due_date) AS due, SUM(total_fee) AS billed FROM dues
    WHERE due_date <= DATE '2026-12-31' GROUP BY 1),
received AS (
    SELECT date_trunc('month', d.due_date) AS due, p.payment_date, p.amount_paid
    FROM (SELECT DISTINCT payment_id, student_id, fee_id, payment_date, amount_paid
          FROM payments) p
    JOIN (SELECT student_id, fee_id, MIN(due_date) AS due_date FROM dues
          GROUP BY student_id, fee_id) d USING (student_id, fee_id)
    WHERE p.payment_date <= DATE '2026-12-31'),
months AS (
    SELECT *, UNNEST(range(date_diff('month', due, DATE '2026-12-31') + 1)) AS months_after
    FROM bills),
curve AS (
    SELECT m.due, m.months_after, m.billed, COALESCE(SUM(r.amount_paid), 0) AS collected
    FROM months m LEFT JOIN received r ON r.due = m.due
         AND r.payment_date < m.due + to_months(CAST(m.months_after + 1 AS INTEGER))
    GROUP BY ALL)
SELECT strftime(due, '%Y-%m'), CAST(months_after AS INTEGER), CAST(billed AS DECIMAL(20,2)),
       CAST(collected AS DECIMAL(20,2)), {pct("collected", "billed", 2)} FROM curve
"""

# The rows of share_ledger_copy without their keys.
SHARED_STUDENTS_SQL = """
WITH billed AS (SELECT student_id, SUM(total_fee) AS billed FROM dues GROUP BY student_id),
received AS (
    SELECT student_id, SUM(amount_paid) AS received
    FROM (SELECT DISTINCT payment_id, student_id, amount_paid FROM payments) GROUP BY student_id),
awarded AS (SELECT student_id, SUM(awarded_amount) AS awarded FROM scholarship_applications
            WHERE status = 'Approved' GROUP BY student_id)
SELECT program, department, semester, gpa, gender, admission_year, status,
       COALESCE(billed, 0), COALESCE(received, 0), COALESCE(awarded, 0)
FROM students LEFT JOIN billed USING (student_id) LEFT JOIN received USING (student_id)
     LEFT JOIN awarded USING (student_id)
"""

ACCOUNT_SQL = {
    "student_account_ledger": STUDENT_ACCOUNT_LEDGER_SQL,
    "reconcile_payments": RECONCILE_PAYMENTS_SQL,
    "bill_students": BILL_STUDENTS_SQL,
    "credit_awards_to_dues": CREDIT_AWARDS_TO_DUES_SQL,
    "collection_curve": COLLECTION_CURVE_SQL,
}
