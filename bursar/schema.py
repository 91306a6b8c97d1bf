"""Declared schema of the ledger: column types, enum domains, defaults and rules, kept as data.

Every other module reads its table layout and validation rules from here, so a rule is stated
once. Money is ``decimal(10,2)`` and is never converted to floating point.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

# Canonical enum values, in declaration order. The order matters: sorting by an enum column
# sorts by the position in this list, not alphabetically.
PROGRAMS = ["BS Data Science", "BS Computer Science", "BS Software Engineering", "BS IT"]
DEPARTMENTS = ["Data Science", "Computer Science", "Software Engineering", "Information Technology"]
GENDERS = ["Male", "Female"]
STUDENT_STATUSES = ["Active", "Graduated", "Suspended", "Dropped"]
PAYMENT_METHODS = ["Cash", "Bank Transfer", "Online", "Cheque"]
SCHOLARSHIP_TYPES = ["Merit", "Need-Based", "Sports", "Hafiz-e-Quran", "Disability", "Government"]
APPLICATION_STATUSES = ["Pending", "Approved", "Rejected"]
DUE_STATUSES = ["Paid", "Partial", "Unpaid", "Overdue"]


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


SCHEMAS: dict[str, T.StructType] = {
    "fee_structure": T.StructType([
        _f("fee_id", T.LongType()),
        _f("program", T.StringType()),
        _f("semester", T.IntegerType()),
        _f("tuition_fee", MONEY),
        _f("lab_fee", MONEY),
        _f("library_fee", MONEY),
        _f("exam_fee", MONEY),
        _f("academic_year", T.StringType()),
    ]),
    "scholarships": T.StructType([
        _f("scholarship_id", T.LongType()),
        _f("scholarship_name", T.StringType()),
        _f("scholarship_type", T.StringType()),
        _f("coverage_percent", T.DecimalType(5, 2)),
        _f("min_gpa_required", T.DecimalType(3, 2)),
        _f("max_family_income", T.DecimalType(12, 2)),
        _f("description", T.StringType()),
        _f("is_active", T.BooleanType()),
    ]),
    "students": T.StructType([
        _f("student_id", T.LongType()),
        _f("reg_no", T.StringType()),
        _f("full_name", T.StringType()),
        _f("email", T.StringType()),
        _f("phone", T.StringType()),
        _f("program", T.StringType()),
        _f("department", T.StringType()),
        _f("semester", T.IntegerType()),
        _f("gpa", T.DecimalType(3, 2)),
        _f("gender", T.StringType()),
        _f("admission_year", T.IntegerType()),
        _f("status", T.StringType()),
        _f("created_at", T.TimestampType()),
    ]),
    "dues": T.StructType([
        _f("due_id", T.LongType()),
        _f("student_id", T.LongType()),
        _f("fee_id", T.LongType()),
        _f("total_fee", MONEY),
        _f("amount_paid", MONEY),
        _f("due_date", T.DateType()),
        _f("late_fine", MONEY),
        _f("status", T.StringType()),
        _f("last_updated", T.TimestampType()),
    ]),
    "payments": T.StructType([
        _f("payment_id", T.LongType()),
        _f("student_id", T.LongType()),
        _f("fee_id", T.LongType()),
        _f("amount_paid", MONEY),
        _f("payment_date", T.DateType()),
        _f("payment_method", T.StringType()),
        _f("receipt_no", T.StringType()),
        _f("remarks", T.StringType()),
        _f("created_at", T.TimestampType()),
    ]),
    "scholarship_applications": T.StructType([
        _f("application_id", T.LongType()),
        _f("student_id", T.LongType()),
        _f("scholarship_id", T.LongType()),
        _f("applied_date", T.DateType()),
        _f("status", T.StringType()),
        _f("approved_date", T.DateType()),
        _f("awarded_amount", MONEY),
        _f("reviewed_by", T.StringType()),
        _f("remarks", T.StringType()),
    ]),
}

# Request feeds consumed by the posting and award jobs.
REQUEST_SCHEMAS: dict[str, T.StructType] = {
    "payment_requests": T.StructType([
        _f("request_id", T.LongType()),
        _f("student_id", T.LongType()),
        _f("fee_id", T.LongType()),
        _f("amount", MONEY),
        _f("method", T.StringType()),
        _f("receipt_no", T.StringType()),
        _f("received_at", T.TimestampType()),
    ]),
    "award_requests": T.StructType([
        _f("request_id", T.LongType()),
        _f("student_id", T.LongType()),
        _f("scholarship_id", T.LongType()),
        _f("requested_at", T.TimestampType()),
    ]),
}

LEDGER_TABLES = list(SCHEMAS)

# Primary key of each table: always its first column.
PRIMARY_KEYS = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Columns a load must supply.
REQUIRED = {
    "students": ["reg_no", "full_name", "email", "program", "department", "semester", "gender",
                 "admission_year"],
    "fee_structure": ["program", "semester", "tuition_fee", "academic_year"],
    "payments": ["student_id", "fee_id", "amount_paid", "payment_date", "payment_method",
                 "receipt_no"],
    "scholarships": ["scholarship_name", "scholarship_type", "coverage_percent"],
    "scholarship_applications": ["student_id", "scholarship_id", "applied_date"],
    "dues": ["student_id", "fee_id", "total_fee", "due_date"],
}

# Inclusive numeric ranges: (table, column, low, high). None means unbounded on that side;
# the payment amount must be strictly positive, written as an open lower bound.
RANGES = [
    ("students", "semester", 1, 8),
    ("fee_structure", "semester", 1, 8),
    ("students", "gpa", 0, 4),
    ("scholarships", "coverage_percent", 1, 100),
]
POSITIVE = [("payments", "amount_paid")]

# Enum columns and their domains.
DOMAINS = {
    ("students", "program"): PROGRAMS,
    ("students", "department"): DEPARTMENTS,
    ("students", "gender"): GENDERS,
    ("students", "status"): STUDENT_STATUSES,
    ("fee_structure", "program"): PROGRAMS,
    ("payments", "payment_method"): PAYMENT_METHODS,
    ("scholarships", "scholarship_type"): SCHOLARSHIP_TYPES,
    ("scholarship_applications", "status"): APPLICATION_STATUSES,
    ("dues", "status"): DUE_STATUSES,
}

# Declared maximum lengths, in characters.
LENGTHS = {
    ("students", "reg_no"): 20,
    ("students", "full_name"): 100,
    ("students", "email"): 100,
    ("students", "phone"): 15,
    ("fee_structure", "academic_year"): 10,
    ("payments", "receipt_no"): 30,
    ("payments", "remarks"): 200,
    ("scholarships", "scholarship_name"): 100,
    ("scholarships", "description"): 300,
    ("scholarship_applications", "reviewed_by"): 100,
    ("scholarship_applications", "remarks"): 300,
}

# Primary and unique keys; each is a tuple of columns.
UNIQUE_KEYS = {
    "students": [("student_id",), ("reg_no",), ("email",)],
    "fee_structure": [("fee_id",), ("program", "semester", "academic_year")],
    "payments": [("payment_id",), ("receipt_no",)],
    "scholarships": [("scholarship_id",)],
    "scholarship_applications": [("application_id",), ("student_id", "scholarship_id")],
    "dues": [("due_id",)],
}

# Foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS = [
    ("payments", "student_id", "students", "student_id"),
    ("payments", "fee_id", "fee_structure", "fee_id"),
    ("dues", "student_id", "students", "student_id"),
    ("dues", "fee_id", "fee_structure", "fee_id"),
    ("scholarship_applications", "student_id", "students", "student_id"),
    ("scholarship_applications", "scholarship_id", "scholarships", "scholarship_id"),
]

# Defaults for omitted columns. "now" stands for the load timestamp given by the caller.
NOW = object()
DEFAULTS = {
    "students": {"gpa": "0.00", "status": "Active", "created_at": NOW},
    "fee_structure": {"lab_fee": "0.00", "library_fee": "500.00", "exam_fee": "1500.00"},
    "payments": {"created_at": NOW},
    "scholarships": {"min_gpa_required": "0.00", "is_active": True},
    "scholarship_applications": {"status": "Pending", "awarded_amount": "0.00"},
    "dues": {"amount_paid": "0.00", "late_fine": "0.00", "status": "Unpaid", "last_updated": NOW},
}


def schema_of(name: str) -> T.StructType:
    """Declared schema of a ledger table or request feed."""
    if name in SCHEMAS:
        return SCHEMAS[name]
    return REQUEST_SCHEMAS[name]
