"""Check SQL for the integrity checks, written for DuckDB over the raw tables.

The statements are spelled out from the declared rules (the same rule lists the checks read),
one SELECT per table and rule, so that they state each check's result independently of the
Spark plans.
"""

from __future__ import annotations

from bursar.schema import (DOMAINS, FOREIGN_KEYS, LENGTHS, POSITIVE, PRIMARY_KEYS, RANGES,
                           REQUIRED, UNIQUE_KEYS)


def _violation(table: str, rule: str, where: str) -> str:
    pk = PRIMARY_KEYS[table]
    return (f"SELECT '{table}' AS table_name, '{rule}' AS rule, CAST({pk} AS BIGINT) AS row_key "
            f"FROM {table} WHERE {where}")


def _union(parts: list[str]) -> str:
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


NOT_NULL_PARTS = [_violation(t, f"not_null:{c}", f"{c} IS NULL")
                  for t, cols in REQUIRED.items() for c in cols]
RANGE_PARTS = ([_violation(t, f"range:{c}", f"NOT ({c} BETWEEN {lo} AND {hi})")
                for t, c, lo, hi in RANGES]
               + [_violation(t, f"range:{c}", f"{c} <= 0") for t, c in POSITIVE])
DOMAIN_PARTS = (
    [_violation(t, f"domain:{c}", f"lower(rtrim({c})) NOT IN ("
                + ", ".join("'" + v.lower() + "'" for v in values) + ")")
     for (t, c), values in DOMAINS.items()]
    + [_violation(t, f"length:{c}", f"length({c}) > {n}") for (t, c), n in LENGTHS.items()])


def _text_key(column: str) -> str:
    return f"strip_accents(lower(rtrim(CAST({column} AS VARCHAR))))"


# Text columns of the unique keys; they compare ignoring case, accents and trailing blanks.
TEXT_KEY_COLUMNS = {"reg_no", "email", "receipt_no", "program", "academic_year"}


def _unique_parts() -> list[str]:
    parts = []
    for table, keys in UNIQUE_KEYS.items():
        pk = PRIMARY_KEYS[table]
        for key in keys:
            names = [f"k{i}" for i in range(len(key))]
            exprs = [_text_key(c) if c in TEXT_KEY_COLUMNS else c for c in key]
            keyed = (f"SELECT {pk} AS row_key, "
                     + ", ".join(f"{e} AS {n}" for e, n in zip(exprs, names))
                     + f" FROM (SELECT DISTINCT * FROM {table}) WHERE "
                     + " AND ".join(f"{c} IS NOT NULL" for c in key))
            on = " AND ".join(f"x.{n} = y.{n}" for n in names)
            parts.append(
                f"SELECT '{table}' AS table_name, 'unique:{'+'.join(key)}' AS rule, "
                f"CAST(x.row_key AS BIGINT) AS row_key FROM ({keyed}) x JOIN "
                f"(SELECT {', '.join(names)} FROM ({keyed}) GROUP BY {', '.join(names)} "
                f"HAVING COUNT(*) > 1) y ON {on}")
    return parts


FOREIGN_KEY_PARTS = [
    _violation(child, f"foreign_key:{col}",
               f"{col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} "
               f"WHERE {pcol} IS NOT NULL)")
    for child, col, parent, pcol in FOREIGN_KEYS]

CHECK_NOT_NULL_SQL = _union(NOT_NULL_PARTS)
CHECK_RANGES_SQL = _union(RANGE_PARTS)
CHECK_DOMAINS_SQL = _union(DOMAIN_PARTS)
CHECK_UNIQUE_SQL = _union(_unique_parts())
CHECK_FOREIGN_KEYS_SQL = _union(FOREIGN_KEY_PARTS)
VALIDATE_LEDGER_SQL = _union(NOT_NULL_PARTS + RANGE_PARTS + DOMAIN_PARTS + _unique_parts()
                             + FOREIGN_KEY_PARTS)

GENERATED_COLUMNS_SQL = """
SELECT 'fee_structure' AS table_name, fee_id AS row_key,
       CAST(tuition_fee + lab_fee + library_fee + exam_fee AS DECIMAL(13,2)) AS value
FROM fee_structure
UNION ALL
SELECT 'dues', due_id, CAST(total_fee - amount_paid AS DECIMAL(13,2)) FROM dues
"""

APPLY_LATE_FINES_SQL = """
SELECT due_id,
       CASE WHEN hit THEN 'Overdue' ELSE status END AS status,
       CASE WHEN hit AND late_fine IS NULL THEN NULL
            WHEN hit THEN CAST(greatest(late_fine, (DATE '2026-12-31' - due_date) * 100.00)
                               AS DECIMAL(10,2))
            ELSE late_fine END AS late_fine,
       hit AS changed
FROM (SELECT *, COALESCE(status IN ('Unpaid', 'Partial') AND due_date < DATE '2026-12-31',
                         false) AS hit FROM dues)
"""

APPLY_LATE_FINES_CORRECTED_SQL = APPLY_LATE_FINES_SQL.replace("100.00", "50.00")

OVERDUE_TRANSITION_FINE_SQL = """
SELECT due_id, 'Overdue' AS status,
       CASE WHEN status IS NOT NULL AND status <> 'Overdue' AND late_fine IS NULL THEN NULL
            WHEN status IS NOT NULL AND status <> 'Overdue'
            THEN CAST(greatest(late_fine, (DATE '2026-12-31' - due_date) * 100.00)
                      AS DECIMAL(10,2))
            ELSE late_fine END AS late_fine
FROM dues
"""

REFRESH_DUE_STATUS_SQL = """
SELECT due_id, amount_paid, new_status AS status, new_fine AS late_fine,
       (new_status IS DISTINCT FROM status) OR (new_fine IS DISTINCT FROM late_fine) AS changed
FROM (
  SELECT d.*,
         CASE WHEN hit AND amount_paid >= total_fee THEN 'Paid'
              WHEN hit AND amount_paid > 0 THEN 'Partial' ELSE status END AS new_status,
         CASE WHEN hit AND amount_paid >= total_fee THEN CAST(0 AS DECIMAL(10,2))
              ELSE late_fine END AS new_fine
  FROM (SELECT *, EXISTS (SELECT 1 FROM payments p WHERE p.student_id = dues.student_id
                                AND p.fee_id = dues.fee_id) AS hit
        FROM dues) d
)
"""

STUDENT_PAYMENT_HISTORY_SQL = """
SELECT student_id, payment_id, amount_paid, payment_date, payment_method, receipt_no
FROM payments
"""

STUDENT_STATEMENT_SQL = """
SELECT s.student_id, s.reg_no, s.full_name, s.program, s.semester, s.gpa, d.total_fee,
       d.amount_paid, CAST(d.total_fee - d.amount_paid AS DECIMAL(11,2)) AS balance,
       d.late_fine, d.status,
       CAST(COALESCE(sa.awarded_amount, 0) AS DECIMAL(10,2)) AS scholarship_awarded,
       sc.scholarship_name, sc.scholarship_type
FROM students s
LEFT JOIN dues d ON d.student_id = s.student_id
LEFT JOIN scholarship_applications sa ON sa.student_id = s.student_id AND sa.status = 'Approved'
LEFT JOIN scholarships sc ON sc.scholarship_id = sa.scholarship_id
"""

TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {t}"
    for t in ["fee_structure", "scholarships", "students", "dues", "payments",
              "scholarship_applications"])

TABLE_SCAN_SQL = "SELECT * FROM students"

TOUCH_UPDATED_SQL = """
SELECT due_id, hit AS changed,
       CASE WHEN hit THEN TIMESTAMP '2026-12-31 00:00:00' ELSE last_updated END AS last_updated
FROM (SELECT *, COALESCE(status IN ('Unpaid', 'Partial') AND due_date < DATE '2026-12-31',
                         false) AS hit FROM dues)
"""


def _build_counts(table: str) -> str:
    pk = PRIMARY_KEYS[table]
    flagged = f"SELECT row_key FROM ({VALIDATE_LEDGER_SQL}) WHERE table_name = '{table}'"
    return (f"SELECT '{table}' AS table_name, "
            f"(SELECT CAST(COUNT(*) AS BIGINT) FROM {table}) AS rows_read, "
            f"CAST(COUNT(*) FILTER (WHERE {pk} NOT IN ({flagged})) AS BIGINT) AS rows_published, "
            f"CAST(COUNT(*) FILTER (WHERE {pk} IN ({flagged})) AS BIGINT) AS rows_quarantined "
            f"FROM (SELECT DISTINCT * FROM {table})")


BUILD_LEDGER_DATABASE_SQL = "\nUNION ALL\n".join(
    _build_counts(t) for t in ["fee_structure", "scholarships", "students", "dues", "payments",
                               "scholarship_applications"])

CHECK_SQL = {
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_ranges": CHECK_RANGES_SQL,
    "check_domains": CHECK_DOMAINS_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "validate_ledger": VALIDATE_LEDGER_SQL,
    "generated_columns": GENERATED_COLUMNS_SQL,
    "apply_late_fines": APPLY_LATE_FINES_SQL,
    "apply_late_fines_corrected": APPLY_LATE_FINES_CORRECTED_SQL,
    "overdue_transition_fine": OVERDUE_TRANSITION_FINE_SQL,
    "refresh_due_status": REFRESH_DUE_STATUS_SQL,
    "student_payment_history": STUDENT_PAYMENT_HISTORY_SQL,
    "student_statement": STUDENT_STATEMENT_SQL,
    "table_counts": TABLE_COUNTS_SQL,
    "table_scan": TABLE_SCAN_SQL,
    "snapshot_write": TABLE_COUNTS_SQL,
    "build_ledger_database": BUILD_LEDGER_DATABASE_SQL,
    "touch_updated": TOUCH_UPDATED_SQL,
}
