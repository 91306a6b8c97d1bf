"""Publishing jobs, snapshots, text loads and the payment stream."""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from bursar import entrypoints
from bursar.operators import ledger
from bursar.plans import jobs
from bursar.plans.reports import ANALYTICAL_REPORTS
from bursar.schema import LEDGER_TABLES, SCHEMAS
from bursar.sources.bulk import bulk_load, render_as_text
from bursar.sources.snapshot import SnapshotStore, VersionConflict, snapshot_write
from bursar.sources.tables import load_ledger, read_table
from bursar.streaming import payments as stream
from ledger_checks import data_path


def _fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_snapshot_round_trip_and_versions(spark, scratch):
    t = load_ledger(spark, data_path("sf0.001"))
    store = SnapshotStore(spark, _fresh(scratch, "snap"))
    counts = {r["table_name"]: r["row_count"] for r in snapshot_write(store, t).collect()}
    first = store.latest()
    for name in LEDGER_TABLES:
        assert counts[name] == t.table(name).count()
        back = store.read(name)
        assert back.schema == SCHEMAS[name]
        assert _multiset(back) == _multiset(t.table(name))
    # A second version changes dues only; the first stays readable and unchanged.
    store.publish({"dues": t.dues.limit(3)}, writer="test")
    assert store.latest()["version"] == first["version"] + 1
    assert store.read("dues").count() == 3
    assert store.read("dues", first).count() == t.dues.count()
    assert store.latest()["tables"]["students"] == first["tables"]["students"]


def test_run_analytical_reports_counts_match_reports(spark, scratch):
    t = load_ledger(spark, data_path("sf0.001"))
    store = SnapshotStore(spark, _fresh(scratch, "reports"))
    counts = {r["report_name"]: r["row_count"] for r in
              jobs.run_analytical_reports(t, store).collect()}
    assert set(counts) == set(ANALYTICAL_REPORTS)
    assert counts["financial_kpis"] == 1
    assert counts["top_defaulters"] == 10
    assert counts["gpa_ranking"] == t.students.count()
    assert store.read("gpa_ranking").count() == counts["gpa_ranking"]


def test_bulk_load_round_trips_and_rejects_bad_text(spark):
    payments = read_table(spark, data_path("sf0.01"), "payments")
    columns = [c for c in SCHEMAS["payments"].names if c != "created_at"]
    now = dt.datetime(2026, 12, 31, 9, 30)
    loaded, rejected = bulk_load("payments", render_as_text(payments, columns), columns, now)
    assert rejected.count() == 0
    assert _multiset(loaded.drop("created_at")) == _multiset(payments.drop("created_at"))
    assert loaded.filter(F.col("created_at") != F.lit(now)).count() == 0
    # Made-up text rows: an amount and a date that do not convert.
    bad = spark.createDataFrame(
        [("1", "2", "3", "abc", "2026-01-01", "Cash", "R1", None),
         ("2", "2", "3", "10.00", "not a date", "Cash", "R2", None),
         ("3", "2", "3", "10.00", "2026-01-01", "Cash", "R3", None)],
        ", ".join(f"{c} string" for c in columns))
    loaded, rejected = bulk_load("payments", bad, columns, now)
    assert [r["payment_id"] for r in loaded.collect()] == [3]
    assert sorted(r["failed_columns"][0] for r in rejected.collect()) == \
        ["amount_paid", "payment_date"]


def test_text_load_publishes_accepted_and_rejected_rows_together(spark, scratch):
    columns = [c for c in SCHEMAS["payments"].names if c != "created_at"]
    payments = read_table(spark, data_path("sf0.001"), "payments")
    store = SnapshotStore(spark, _fresh(scratch, "load"))
    store.publish({"payments": payments})
    # Made-up text rows: the second holds an amount that is no number.
    text = spark.createDataFrame(
        [("-1", "2", "3", "10.00", "2026-01-01", "Cash", "R1", None),
         ("-2", "2", "3", "ten", "2026-01-01", "Cash", "R2", None)],
        ", ".join(f"{c} string" for c in columns))
    entry = jobs.load_rows(store, "payments", text, columns, dt.datetime(2026, 12, 31))
    assert store.read("payments", entry).count() == payments.count() + 1
    assert store.read("payments", entry).where("payment_id < 0").first()["receipt_no"] == "R1"
    rejects = store.read("payments_rejects", entry).collect()
    assert [(r["failed_columns"], r["values"]["amount_paid"], r["values"]["remarks"])
            for r in rejects] == [(["amount_paid"], "ten", None)]


def _write_arrivals(spark, path, folder):
    requests = read_table(spark, path, "payment_requests")
    months = sorted(r[0] for r in requests.select(
        F.date_format("received_at", "yyyy-MM")).distinct().collect())
    for i, month in enumerate(months):
        (requests.filter(F.date_format("received_at", "yyyy-MM") == month).coalesce(1)
         .write.parquet(f"{folder}/part-{i:04d}"))


@pytest.mark.parametrize("scale, bucket_rows", [("sf0.001", stream.BUCKET_ROWS),
                                                ("sf0.001", 150)])
def test_stream_with_restart_equals_batch_in_arrival_order(spark, scratch, scale, bucket_rows):
    path = data_path(scale)
    root = _fresh(scratch, "stream")
    _write_arrivals(spark, path, f"{root}/arrivals")
    t = load_ledger(spark, path)
    store = SnapshotStore(spark, f"{root}/ledger")
    stream.seed_store(store, t, bucket_rows)
    checkpoint = f"{root}/checkpoint"
    first = stream.start_payment_stream(spark, f"{root}/arrivals", store, checkpoint,
                                        files_per_batch=1, available_now=False)
    deadline = time.monotonic() + 300
    while (first.isActive and (store.latest()["batch_id"] or -1) < 1
           and time.monotonic() < deadline):
        time.sleep(0.5)
    first.stop()
    # Replaying a published batch is a no-op.
    assert not stream.post_batch(store, spark.createDataFrame([], t.payments.schema), 0,
                                 stream=checkpoint)
    again = stream.start_payment_stream(spark, f"{root}/arrivals", store, checkpoint,
                                        files_per_batch=4)
    again.awaitTermination()
    got = _multiset(stream.stream_outcomes(store))
    batch = ledger.record_payments(t.dues, t.payments, read_table(spark, path,
                                                                    "payment_requests"),
                                   order=stream.ARRIVAL_ORDER)
    assert got == _multiset(batch.outcomes.select(*ledger.OUTCOME_COLUMNS))
    assert _multiset(store.read("dues")) == _multiset(batch.dues)


def test_of_two_writers_at_once_none_is_lost(spark, scratch):
    store = SnapshotStore(spark, _fresh(scratch, "writers"))
    store.publish({"counter": spark.range(1)})

    def count_up(version):
        return {"tables": {"counter": spark.range(store.read("counter", version).count() + 1)}}

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: SnapshotStore(spark, store.root).update(
            count_up, f"writer {i}", attempts=50), range(6)))
    assert store.latest()["version"] == 7
    assert store.read("counter").count() == 7
    with pytest.raises(VersionConflict):
        store.publish({"counter": spark.range(1)}, based_on=6)


def test_changed_rows_are_written_alone_and_merged(spark, scratch):
    t = load_ledger(spark, data_path("sf0.01"))
    store = SnapshotStore(spark, _fresh(scratch, "changes"))
    first = store.publish({"dues": t.dues})
    wanted = {r["due_id"]: tuple(r) for r in t.dues.collect()}
    for i in range(5):
        rows = t.dues.where(F.col("due_id") % 97 < i).withColumn("status", F.lit(f"changed {i}"))
        entry = store.publish(changes={"dues": rows})
        wanted |= {r["due_id"]: tuple(r) for r in rows.collect()}
        assert _multiset(store.read("dues")) == sorted(wanted.values(), key=repr)
        assert entry["row_counts"]["dues"] == len(wanted)
    assert entry["tables"]["dues"]["parts"] == first["tables"]["dues"]["parts"]
    written = entry["tables"]["dues"]["changes"]
    assert len(written) <= 2 and sum(p["rows"] for p in written) < len(wanted) / 10
    # Once a quarter of the rows has changed, the table is written anew.
    entry = store.publish(changes={"dues": t.dues.where("due_id % 3 = 0")})
    assert not entry["tables"]["dues"]["changes"]
    assert store.read("dues").count() == len(wanted)


def test_lookups_read_only_buckets_of_the_keys(spark, scratch):
    t = load_ledger(spark, data_path("sf0.01"))
    store = SnapshotStore(spark, _fresh(scratch, "buckets"))
    store.publish({"dues": t.dues}, buckets={"dues": 64})
    keys = t.dues.orderBy("due_id").limit(2).select("student_id")
    found = store.read("dues", keys=keys)
    assert found.count() < t.dues.count() / 10
    assert _multiset(found.join(keys.distinct(), "student_id", "left_semi")) == \
        _multiset(t.dues.join(keys.distinct(), "student_id", "left_semi"))
    assert _multiset(store.read("dues")) == _multiset(t.dues)


def test_posting_job_appends_payments_to_a_stored_ledger(spark, scratch):
    path = data_path("sf0.001")
    t = load_ledger(spark, path)
    store = SnapshotStore(spark, _fresh(scratch, "post"))
    snapshot_write(store, t)
    requests = read_table(spark, path, "payment_requests")
    outcomes = jobs.post_payments(store.read_ledger(), requests, store)
    accepted = outcomes.filter("outcome = 'accepted'").count()
    assert store.read("payments").count() == t.payments.count() + accepted
    assert len(store.latest()["tables"]["payments"]["parts"]) == 2
    changed = jobs.late_fines(store.read_ledger(), store)
    assert store.latest()["row_counts"]["changed_dues"] == changed.filter("changed").count()



@pytest.mark.parametrize("name", ["run_analytical_reports", "finance_dashboard_refresh",
                                  "register_views", "build_ledger_database", "snapshot_write"])
def test_publishing_jobs_match_check_sql(spark, name):
    from bursar import entrypoints
    from bursar.operators.integrity_sql import CHECK_SQL
    from bursar.plans.report_sql import REPORT_SQL
    from ledger_checks import duck_for, duck_rows, spark_rows
    sql = {**REPORT_SQL, **CHECK_SQL}[name]
    path = data_path("sf0.01")
    assert spark_rows(getattr(entrypoints, name)(spark, path)) == duck_rows(duck_for(path), sql)


def test_second_run_into_a_folder_posts_nothing_twice(spark, scratch):
    out, path = _fresh(scratch, "twice"), data_path("sf0.001")
    store = SnapshotStore(spark, out)
    entrypoints.record_payments(spark, path, out)
    posted = store.read("payments").count()
    paid = store.read("dues").agg(F.sum("amount_paid")).first()[0]
    entrypoints.record_payments(spark, path, out)
    assert store.read("payments").count() == posted
    entrypoints.apply_late_fines(spark, path, out)
    assert store.read("dues").agg(F.sum("amount_paid")).first()[0] == paid
