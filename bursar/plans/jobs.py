"""Publishing jobs: each reads one ledger version, computes, and publishes its tables.

Every job writes under an output root it is given (a ``SnapshotStore``); without one, it works
in a fresh folder under the cluster's shared checkpoint folder. All outputs of one job are
computed from the same table versions.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.functions.enums import canonical
from bursar.operators import integrity, ledger
from bursar.plans import accounts, dashboard, reports, views
from bursar.plans.views import DEFAULT_AS_OF
from bursar.schema import DOMAINS, LEDGER_TABLES, PRIMARY_KEYS
from bursar.session import checkpoint_dir, cut_lineage
from bursar.sources.bulk import bulk_load
from bursar.sources.snapshot import SnapshotStore
from bursar.sources.tables import Ledger


def workspace(spark: SparkSession, name: str) -> str:
    """A new folder for one job run under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/bursar-{name}-{uuid.uuid4().hex[:12]}"


def store_for(spark: SparkSession, out: str | None, name: str) -> SnapshotStore:
    return SnapshotStore(spark, out or workspace(spark, name))


def _counts(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# ---- load and validate ----

def canonicalize(table: str, df: DataFrame) -> DataFrame:
    """Rewrite enum values to the canonical spelling they match (case, trailing blanks)."""
    for (t, column), domain in DOMAINS.items():
        if t == table:
            df = df.withColumn(column, F.coalesce(canonical(F.col(column), domain),
                                                  F.col(column)))
    return df


def validate_ledger_job(t: Ledger, store: SnapshotStore) -> DataFrame:
    """Write the violations table and the clean and flagged rows of every table apart.

    Rows are kept as stored (repeats included); a row is flagged when its key is listed.
    """
    # Materialised once: every output below is cut from the same violations.
    violations = cut_lineage(integrity.validate_ledger(t))
    tables = {"violations": violations}
    partitioned = {}
    for name, df in t.items():
        pk = PRIMARY_KEYS[name]
        flagged = (violations.filter(F.col("table_name") == name)
                   .select(F.col("row_key").alias(pk)).distinct()
                   .withColumn("flagged", F.lit(True)))
        # One write per table; flagged and clean rows land in separate partition folders.
        partitioned[name] = (df.join(flagged, pk, "left")
                             .withColumn("flagged", F.coalesce("flagged", F.lit(False))))
    entry = store.publish(tables, writer="validate_ledger",
                          partitioned={n: (d, "flagged") for n, d in partitioned.items()})
    return store.read("violations", entry)


def build_ledger_database(t: Ledger, store: SnapshotStore) -> DataFrame:
    """Load the six raw tables into one published, validated snapshot.

    Exact repeats collapse to one distinct row; rows listed by ``validate_ledger`` go to a
    quarantine table with their rules; the rest are published with canonical enum spellings
    and the derived ``total_fee`` / ``balance``. Returns rows read, published and quarantined
    per table. The same input always publishes the same rows.
    """
    violations = cut_lineage(integrity.validate_ledger(t))
    tables = {}
    for name, df in t.items():
        pk = PRIMARY_KEYS[name]
        rules = (violations.filter(F.col("table_name") == name)
                 .groupBy("row_key").agg(F.array_sort(F.collect_set("rule")).alias("rules"))
                 .withColumnRenamed("row_key", pk))
        rows = df.distinct()
        published = integrity.with_generated(
            name, canonicalize(name, rows.join(rules, pk, "left_anti")))
        if "student_id" in published.columns:
            # Files sorted by student keep narrow row-group ranges for per-student reads.
            published = published.sortWithinPartitions("student_id")
        tables[name] = published
        tables[f"quarantine_{name}"] = rows.join(rules, pk)
    entry = store.publish(tables, writer="build_ledger_database")
    read_counts = {name: df.count() for name, df in t.items()}
    counts = entry["row_counts"]
    return _counts(store.spark, [(name, read_counts[name], counts[name],
                                  counts[f"quarantine_{name}"]) for name in LEDGER_TABLES],
                   "table_name string, rows_read bigint, rows_published bigint, "
                   "rows_quarantined bigint")


# ---- reports and dashboard ----

def run_analytical_reports(t: Ledger, store: SnapshotStore,
                           as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run the fifteen reports over one ledger version and publish each as its own table.

    The tables are written first and published together by one log entry, so a failed report
    leaves no partial result visible. Returns the row count of every report.
    """
    out = {}
    for name, report in reports.ANALYTICAL_REPORTS.items():
        out[name] = report(t, as_of) if name in reports.AS_OF_REPORTS else report(t)
    entry = store.publish(out, writer="run_analytical_reports")
    return _counts(store.spark, [(name, entry["row_counts"][name]) for name in out],
                   "report_name string, row_count bigint")


def finance_dashboard_refresh(t: Ledger, store: SnapshotStore) -> DataFrame:
    """Publish the headline totals and the table behind every chart from one ledger version.

    Returns the headline row, read back from the published version.
    """
    out = {"dashboard_kpis": dashboard.dashboard_kpis(t)}
    for name, chart in dashboard.CHART_TABLES.items():
        out[name] = chart(t)
    entry = store.publish(out, writer="finance_dashboard_refresh")
    return store.read("dashboard_kpis", entry)


def register_views(spark: SparkSession, t: Ledger, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Register the six tables and four views as temporary views for ``spark.sql``.

    Returns each registered name with the row count a full read of it gives.
    """
    named = dict(t.items())
    named["student_financial_summary"] = views.student_financial_summary(t)
    named["department_summary"] = views.department_summary(t)
    named["scholarship_summary"] = views.scholarship_summary(t)
    named["overdue_students"] = views.overdue_students(t, as_of)
    parts = []
    for name, df in named.items():
        df.createOrReplaceTempView(name)
        parts.append(spark.sql(f"SELECT '{name}' AS name, COUNT(*) AS row_count FROM {name}"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_rows(store: SnapshotStore, table: str, text: DataFrame, columns: list[str],
              now: dt.datetime) -> dict:
    """Append text rows to a ledger table and publish those that don't convert beside it.

    Accepted rows are appended to ``table`` and rejected ones to ``{table}_rejects`` (values by
    column, failed_columns, loaded_at), in one version. Returns its log entry.
    """
    accepted, rejected = bulk_load(table, text, columns, now)
    values = F.map_from_arrays(F.array(*[F.lit(c) for c in columns]),
                               F.array(*[F.col(c) for c in columns]))
    rejected = rejected.select(values.alias("values"), "failed_columns",
                               F.lit(now).cast("timestamp").alias("loaded_at"))
    return store.update(lambda version: {"appends": {table: accepted,
                                                     f"{table}_rejects": rejected}},
                        writer="bulk_load")


# ---- ledger changes ----

def newest(t: Ledger, store: SnapshotStore, version: dict | None) -> Ledger:
    """The ledger as published in ``version``; ``t`` only gives tables it doesn't hold yet."""
    return t.replace(**{name: store.read(name, version) for name, _ in t.items()
                        if store.has(name, version)})


def post_payments(t: Ledger, requests: DataFrame, store: SnapshotStore,
                  as_of: dt.date = DEFAULT_AS_OF, corrected: bool = False,
                  fold_width: int = ledger.FOLD_WIDTH) -> DataFrame:
    """Post a batch of payment requests and publish payments and dues as one snapshot.

    Only new payments and changed dues are written where the store holds the ledger. Returns one
    outcome row per request row.
    """
    def change(version: dict | None) -> dict:
        now = newest(t, store, version)
        seen = store.read("receipts", version) if store.has("receipts", version) else None
        result = ledger.record_payments(now.dues, now.payments, requests, as_of=as_of,
                                        corrected=corrected, seen_receipts=seen,
                                        fold_width=fold_width)
        held = version and {"dues", "payments"} <= set(version["tables"])
        tables = {"payment_outcomes": result.outcomes}
        if not held:
            return {"tables": {**tables, "dues": result.dues, "payments": result.payments}}
        appends = {"payments": result.new_payments}
        if seen is not None:
            appends["receipts"] = result.receipts
        return {"tables": tables, "appends": appends, "changes": {"dues": result.changed_dues}}

    entry = store.update(change, writer="record_payments")
    return store.read("payment_outcomes", entry).select(*ledger.OUTCOME_COLUMNS)


def late_fines(t: Ledger, store: SnapshotStore, as_of: dt.date = DEFAULT_AS_OF,
               fine_per_day: str = "50.00", corrected: bool = False) -> DataFrame:
    """Apply late fines, stamp changed dues and publish them.

    Returns one row per due (due_id, status, late_fine, changed); the number of changed dues is
    the row count of ``changed_dues`` in the publish log. Dues that stay as they are are not
    written where the store holds them.
    """
    before = {}

    def change(version: dict | None) -> dict:
        before["dues"] = dues = newest(t, store, version).dues
        fined, outcome = ledger.apply_late_fines(ledger.late_dues(dues, as_of), as_of,
                                                 fine_per_day, corrected)
        changed = {"changed_dues": outcome.drop("changed")}
        if version and "dues" in version["tables"]:
            return {"tables": changed, "changes": {"dues": fined}}
        return {"tables": {**changed, "dues": ledger.apply_late_fines(
            dues, as_of, fine_per_day, corrected)[0]}}

    store.update(change, writer="apply_late_fines")
    return ledger.apply_late_fines(before["dues"], as_of, fine_per_day, corrected)[1]


def decide_awards(t: Ledger, requests: DataFrame, store: SnapshotStore,
                  as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Decide award requests, upsert approvals and publish the new applications."""
    name = "scholarship_applications"

    def change(version: dict | None) -> dict:
        now = newest(t, store, version)
        decisions = ledger.award_scholarships(now.students, now.scholarships, now.dues, requests)
        held = version and name in version["tables"]
        updated, added = ledger.application_changes(now.table(name), decisions, as_of,
                                                    keep_others=not held)
        decided = {"award_decisions": decisions}
        if held:
            return {"tables": decided, "changes": {name: updated}, "appends": {name: added}}
        return {"tables": {**decided, name: updated.unionByName(added)}}

    entry = store.update(change, writer="award_scholarships")
    return store.read("award_decisions", entry).orderBy("request_id")


def credit_awards(t: Ledger, store: SnapshotStore) -> DataFrame:
    """Publish what approved awards pay of each due, and each student's unused credit."""
    dues, students = accounts.credit_awards_to_dues(t)
    version = store.publish({"award_credits": dues, "unused_credit": students},
                            writer="credit_awards_to_dues")
    return store.read("award_credits", version)


def cascade_delete_job(t: Ledger, student_ids: DataFrame, store: SnapshotStore) -> DataFrame:
    """Delete students with everything that cascades from them; publish the four tables."""
    counts = {}

    def change(version: dict | None) -> dict:
        reduced, counts["deleted"] = integrity.cascade_delete(newest(t, store, version),
                                                              student_ids)
        return {"tables": {name: reduced.table(name) for name in
                           ["students", "payments", "scholarship_applications", "dues"]}}

    store.update(change, writer="cascade_delete")
    return counts["deleted"]


def restrict_delete_job(t: Ledger, table: str, ids: DataFrame,
                        store: SnapshotStore) -> DataFrame:
    """Delete unreferenced rows of ``table``; publish it; report blocked and deleted ids."""
    def change(version: dict | None) -> dict:
        reduced, outcomes = integrity.restrict_delete(newest(t, store, version), table, ids)
        return {"tables": {table: reduced.table(table), f"{table}_delete_outcomes": outcomes}}

    entry = store.update(change, writer="restrict_delete")
    return store.read(f"{table}_delete_outcomes", entry)
