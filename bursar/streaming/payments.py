"""Posting payment requests as they arrive, with Structured Streaming.

Requests land as Parquet files in a folder. Each micro-batch is posted with the same rules as
the batch job (``record_payments``), against the ledger version the previous batch published,
and the batch's changes are published together as the next version:

* dues are looked up by student and used receipts by receipt, each in the buckets of the batch's
  own keys; changed dues, accepted payments, outcomes and receipts are written alone. So the work
  for a batch follows the batch, not the ledger;
* the version records the micro-batch id, so a batch that Spark replays after a restart (same id,
  same files) is recognised and skipped instead of posted twice;
* receipts of every earlier request are kept, so a replayed receipt is rejected as used;
* there is no watermark: a request that arrives late is still posted, in arrival order.

Progress (which files are done) lives in the query's checkpoint; ledger state lives in the
snapshot store. Together they make a restart resume without loss or double posting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bursar.functions.enums import loose
from bursar.operators import ledger
from bursar.plans.jobs import newest
from bursar.schema import REQUEST_SCHEMAS, SCHEMAS
from bursar.sources.snapshot import SnapshotStore
from bursar.sources.tables import Ledger

WRITER = "stream_payments"
ARRIVAL_ORDER = ["received_at", "request_id"]
# Rows of a lookup bucket, and how many buckets a table has at most.
BUCKET_ROWS = 1_000_000
MAX_BUCKETS = 4096


def seed_store(store: SnapshotStore, t: Ledger, bucket_rows: int = BUCKET_ROWS) -> dict:
    """Publish the starting ledger, with its receipts, into a store without any.

    Dues and receipts are cut into buckets of about ``bucket_rows`` rows for lookups.
    """
    def change(version: dict | None) -> dict:
        now = newest(t, store, version)
        receipts = now.payments.select(loose(F.col("receipt_no")).alias("rnorm")).distinct()
        buckets = {name: min(MAX_BUCKETS, df.count() // bucket_rows + 1)
                   for name, df in (("dues", now.dues), ("receipts", now.payments))}
        return {"tables": {**dict(now.items()), "receipts": receipts}, "buckets": buckets}

    current = store.latest()
    return current if store.has("receipts", current) else store.update(change, writer="seed")


def post_batch(store: SnapshotStore, batch: DataFrame, batch_id: int,
               as_of: dt.date = ledger.DEFAULT_AS_OF, corrected: bool = False,
               stream: str = "") -> bool:
    """Post one micro-batch and publish the result; False if it was already published.

    Batch ids count within one ``stream``: another one, or one with a new checkpoint, starts at
    0 again and must not be taken for a repetition.
    """
    writer = f"{WRITER}:{stream}" if stream else WRITER
    last = store.last_batch(writer)
    if last is not None and batch_id <= last:
        return False

    def change(version: dict | None) -> dict:
        dues = store.read("dues", version, batch.select("student_id"))
        seen = store.read("receipts", version, batch.select(loose(F.col("receipt_no"))))
        # Receipts of all payments are among those seen, so no payment has to be read.
        none = store.spark.createDataFrame([], SCHEMAS["payments"])
        result = ledger.record_payments(
            dues, none, batch, as_of=as_of, corrected=corrected, order=ARRIVAL_ORDER,
            seen_receipts=seen,
            first_payment_id=(version["tables"]["payments"]["last_id"] or 0) + 1)
        outcomes = result.outcomes.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        return {"batch_id": batch_id, "changes": {"dues": result.changed_dues},
                "appends": {"payments": result.new_payments, "payment_stream_outcomes": outcomes,
                            "receipts": result.receipts}}

    store.update(change, writer=writer)
    return True


def start_payment_stream(spark: SparkSession, source: str, store: SnapshotStore,
                         checkpoint: str, as_of: dt.date = ledger.DEFAULT_AS_OF,
                         corrected: bool = False, files_per_batch: int = 1,
                         available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start posting the request files under ``source``; returns the running query.

    ``store`` must hold the starting ledger (see ``seed_store``). With ``available_now`` the
    query processes every file present and stops. ``name`` tells this stream's batches from those
    of others in the publish log; it must stay the same across restarts and belong to one
    checkpoint, whose path it is by default.
    """
    requests = (spark.readStream.schema(REQUEST_SCHEMAS["payment_requests"])
                .option("maxFilesPerTrigger", files_per_batch)
                .option("recursiveFileLookup", "true").parquet(source))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        post_batch(store, batch, batch_id, as_of, corrected, name or checkpoint)

    writer = (requests.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_outcomes(store: SnapshotStore) -> DataFrame:
    """Every posted request's outcome, from the newest published version."""
    return store.read("payment_stream_outcomes").select(*ledger.OUTCOME_COLUMNS)
