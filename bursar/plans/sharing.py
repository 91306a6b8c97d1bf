"""A copy of the ledger for analysts, in which students appear under secret keys."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.functions.money import SUM_TYPE
from bursar.plans.accounts import posted_once
from bursar.sources.snapshot import SnapshotStore
from bursar.sources.tables import Ledger

# Columns that name a student, say how to reach one, or hold free text about one.
PRIVATE_COLUMNS = {
    "students": ["reg_no", "full_name", "email", "phone"],
    "payments": ["receipt_no", "remarks"],
    "scholarship_applications": ["reviewed_by", "remarks"],
}


def student_key(spark: SparkSession, secret: str, student_id: str = "student_id") -> Column:
    """HMAC-SHA256 of the id's digits under ``secret``, in lower-case hex; NULL for a NULL id.

    The padded secret is looked up in a one-row table while the query runs, so that it doesn't
    appear in query plans or event logs, as a literal would.
    """
    if not secret:
        raise ValueError("a copy of the ledger needs a secret that isn't empty")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    pads = spark.createDataFrame([(bytearray(b ^ 0x36 for b in key),
                                   bytearray(b ^ 0x5C for b in key))],
                                 "inner_pad binary, outer_pad binary")
    digits = F.col(student_id).cast("string").cast("binary")
    inner = F.sha2(F.concat(pads.select("inner_pad").scalar(), digits), 256)
    return F.sha2(F.concat(pads.select("outer_pad").scalar(), F.unhex(inner)), 256)


def share_ledger_copy(t: Ledger, store: SnapshotStore, secret: str) -> DataFrame:
    """Publish the six tables without ``PRIVATE_COLUMNS`` and with student_key for student_id.

    All rows are kept as stored, repeats included. The same secret gives the same keys, so copies
    made with it can be joined. Students are stored in the order of their keys, because their old
    order would tell who is who. Returns, read back from the copy, each students row with what was
    billed, received and awarded.
    """
    def shared(name: str, df: DataFrame) -> DataFrame:
        if "student_id" not in df.columns:
            return df
        kept = [c for c in df.columns if c not in ["student_id", *PRIVATE_COLUMNS.get(name, [])]]
        out = df.select(student_key(store.spark, secret).alias("student_key"), *kept)
        return out.repartition("student_key").sortWithinPartitions("student_key") \
            if name == "students" else out

    version = store.publish({name: shared(name, df) for name, df in t.items()},
                            writer="share_ledger_copy")
    copy = {name: store.read(name, version, as_written=True) for name, _ in t.items()}

    def total(rows: DataFrame, amount: str, name: str) -> DataFrame:
        return rows.groupBy("student_key").agg(F.sum(amount).cast(SUM_TYPE).alias(name))

    out = copy["students"].drop("created_at")
    for sums in (total(copy["dues"], "total_fee", "billed"),
                 total(posted_once(copy["payments"], "student_key", "amount_paid"),
                       "amount_paid", "received"),
                 total(copy["scholarship_applications"].where("status = 'Approved'"),
                       "awarded_amount", "awarded")):
        out = out.join(sums, "student_key", "left")
    return out.fillna(0, ["billed", "received", "awarded"])
