"""Versioned snapshots of the ledger on plain Parquet.

Parquet has no UPDATE, so every change is published as a new version. A version lists, for each
table, the folders it is read from; unchanged tables keep theirs, so nothing is rewritten for them:

* a replaced table is written into a fresh folder;
* appended rows go into a folder of their own, and the table is the union of its folders;
* changed rows go into a folder of their own too, and take the place of the rows with the same
  primary key when the table is read.

Small folders are merged as they pile up: each new one takes in those before it that are no larger,
so a table of n rows has about log n folders. Changes are written into the table once they reach a
quarter of its rows.

The publish log (``{root}/_log``) has one file per version. It is written last and only if no other
writer has taken that version number, so readers see whole versions and no writer's version is
lost. Nothing is overwritten or removed, so readers of earlier versions are never disturbed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bursar.schema import LEDGER_TABLES, PRIMARY_KEYS, SCHEMAS
from bursar.sources.shared_files import SharedFolder
from bursar.sources.tables import Ledger

# Tables of one version written at the same time (each is its own Spark job).
WRITE_THREADS = 4
# Changed rows are written into their table when they reach this share of it.
CHANGED_SHARE = 0.25
# Tables that jobs look up by key, with that key. They can be cut into buckets by its hash.
LOOKUP_KEYS = {"dues": "student_id", "receipts": "rnorm"}


class VersionConflict(RuntimeError):
    """Another writer published a version first."""


def _bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


class SnapshotStore:
    """A folder of published ledger versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log = SharedFolder(spark, f"{self.root}/_log")

    def latest(self) -> dict | None:
        """The newest published log entry, or None for an empty store."""
        names = self._log.names()
        return json.loads(self._log.read(names[-1])) if names else None

    def last_batch(self, writer: str) -> int | None:
        """The highest micro-batch id published by ``writer``, or None."""
        return (self.latest() or {"batches": {}})["batches"].get(writer)

    # ---- reading ----

    def read(self, name: str, version: dict | None = None,
             keys: DataFrame | None = None, as_written: bool = False) -> DataFrame:
        """One table of a published version (the newest by default), with declared types, or
        ``as_written`` with the columns it was published with.

        ``keys`` (one column) limits the read to buckets that hold some of these lookup keys; other
        rows of these buckets are returned too.
        """
        entry = version or self.latest()
        if entry is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        table = entry["tables"][name]
        wanted = None
        if keys is not None and table["buckets"] > 1:
            # At most one row per bucket comes to the driver.
            found = keys.select(_bucket(F.col(keys.columns[0]), table["buckets"]).alias("b"))
            wanted = [row["b"] for row in found.distinct().collect()]
        rows = self._folders(table["parts"], wanted)
        if table["changes"]:
            rows = self._with_changes(name, rows, self._folders(table["changes"], wanted))
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields]) \
            if name in SCHEMAS and not as_written else rows

    def _folders(self, parts: list[dict], buckets: list[int] | None = None) -> DataFrame:
        # Folders that are split into buckets can't be read in one go.
        whole = None
        for part in parts:
            rows = self.spark.read.parquet(part["path"])
            if "_bucket" in rows.columns:
                rows = (rows if buckets is None else rows.where(F.col("_bucket").isin(buckets))) \
                    .drop("_bucket")
            whole = rows if whole is None else whole.unionByName(rows, allowMissingColumns=True)
        return whole

    @staticmethod
    def _newest_changes(name: str, changes: DataFrame) -> DataFrame:
        newest = F.max("_version").over(Window.partitionBy(PRIMARY_KEYS[name]))
        return changes.withColumn("_newest", newest).where("_version = _newest").drop("_newest")

    def _with_changes(self, name: str, rows: DataFrame, changes: DataFrame) -> DataFrame:
        key = PRIMARY_KEYS[name]
        changes = self._newest_changes(name, changes).drop("_version")
        return rows.select(*changes.columns).join(changes.select(key), key, "left_anti") \
            .unionByName(changes)

    def has(self, name: str, version: dict | None = None) -> bool:
        entry = version or self.latest()
        return entry is not None and name in entry["tables"]

    def read_ledger(self, version: dict | None = None) -> Ledger:
        entry = version or self.latest()
        return Ledger(**{name: self.read(name, entry) for name in LEDGER_TABLES})

    # ---- writing ----

    def _write(self, folder: str, name: str, df: DataFrame, buckets: int = 1,
               column: str | None = None) -> dict:
        """Write one folder of a table; its path, rows and highest id, read back from it."""
        path = f"{folder}/{name}-{uuid.uuid4().hex[:8]}.parquet"
        plain = df
        if buckets > 1:
            column = "_bucket"
            df = df.withColumn(column, _bucket(F.col(LOOKUP_KEYS[name]), buckets)) \
                .repartition(column)
        out = df.write.mode("errorifexists").option("compression", "zstd")
        (out.partitionBy(column) if column else out).parquet(path)
        written = self.spark.read.schema(df.schema).parquet(path)
        key = PRIMARY_KEYS.get(name)
        last = F.max(key) if key in written.columns else F.lit(None).cast("long")
        rows, last_id = written.agg(F.count(F.lit(1)), last).first()
        if not rows and column:  # split into folders, an empty table leaves no file at all
            return self._write(folder, name, plain.limit(0))
        return {"path": path, "rows": rows, "last_id": last_id}

    def _merged(self, folder: str, name: str, parts: list[dict], buckets: int,
                changes: bool = False) -> list[dict]:
        """``parts`` with the last one merged with those before it that are no larger."""
        first = len(parts) - 1
        while first and parts[first - 1]["rows"] <= sum(p["rows"] for p in parts[first:]):
            first -= 1
        if first == len(parts) - 1:
            return parts
        rows = self._folders(parts[first:])
        if changes:
            rows = self._newest_changes(name, rows)
        return [*parts[:first], self._write(folder, name, rows, buckets)]

    def publish(self, tables: dict[str, DataFrame] | None = None, writer: str = "job",
                batch_id: int | None = None, appends: dict[str, DataFrame] | None = None,
                changes: dict[str, DataFrame] | None = None,
                partitioned: dict[str, tuple[DataFrame, str]] | None = None,
                buckets: dict[str, int] | None = None, based_on: int | None = None) -> dict:
        """Write tables as a new version on top of the newest one and publish it.

        ``tables`` are replaced and ``partitioned`` ones written split into folders by a column;
        ``appends`` are new rows, and ``changes`` rows that replace those with the same primary
        key, one for one. All others are carried over. ``buckets`` cuts tables of ``LOOKUP_KEYS``
        that are written anew into so many buckets.

        ``based_on`` is the version number the new rows were computed from (0: an empty store).
        If another version was published since, ``VersionConflict`` is raised. Without it, tables
        that don't depend on earlier versions go on top of whatever is newest. Returns the
        published log entry.
        """
        tables, appends, changes = tables or {}, appends or {}, changes or {}
        previous = self.latest() or {"version": 0, "tables": {}, "row_counts": {}, "batches": {}}
        if based_on is None and (appends or changes):
            based_on = previous["version"]
        folder = f"{self.root}/versions/{previous['version'] + 1:08d}-{uuid.uuid4().hex[:12]}"
        known = previous["tables"]

        def replaced(name: str, df: DataFrame, column: str | None = None) -> dict:
            count = (buckets or {}).get(name, known.get(name, {}).get("buckets", 1))
            part = self._write(folder, name, df, count, column)
            return {"parts": [part], "changes": [], "buckets": count if part["rows"] else 1,
                    "last_id": part["last_id"]}

        def appended(name: str, old: dict | None, df: DataFrame) -> dict:
            if old is None:
                return replaced(name, df)
            new = self._write(folder, name, df, old["buckets"])
            if not new["rows"]:
                return old
            ids = [i for i in (old["last_id"], new["last_id"]) if i is not None]
            return {**old, "last_id": max(ids, default=None),
                    "parts": self._merged(folder, name, [*old["parts"], new], old["buckets"])}

        def changed(name: str, old: dict, df: DataFrame) -> dict:
            new = self._write(folder, name, df.withColumn(
                "_version", F.lit(previous["version"] + 1).cast("long")), old["buckets"])
            if not new["rows"]:
                return old
            parts = self._merged(folder, name, [*old["changes"], new], old["buckets"], True)
            table = {**old, "changes": parts}
            rows = sum(part["rows"] for part in old["parts"])
            if sum(part["rows"] for part in parts) < CHANGED_SHARE * rows:
                return table
            return replaced(name, self.read(name, {"tables": {name: table}}))

        def table(name: str) -> dict:
            if name in tables:
                return replaced(name, tables[name])
            if partitioned and name in partitioned:
                return replaced(name, *partitioned[name])
            out = known.get(name)
            if name in changes:
                out = changed(name, out, changes[name])
            return appended(name, out, appends[name]) if name in appends else out

        # Independent tables are written as concurrent Spark jobs; any failure propagates
        # before the log entry exists, so nothing partial is ever published.
        names = list({**tables, **(partitioned or {}), **changes, **appends})
        with ThreadPoolExecutor(max_workers=max(1, min(WRITE_THREADS, len(names)))) as pool:
            written = dict(zip(names, pool.map(table, names)))
        counts = {name: sum(part["rows"] for part in t["parts"]) for name, t in written.items()}
        while True:
            if based_on is not None and previous["version"] != based_on:
                raise VersionConflict(f"version {previous['version']} of {self.root} was published "
                                      f"while a change to version {based_on} was computed")
            version = previous["version"] + 1
            batches = {**previous["batches"], **({writer: batch_id} if batch_id is not None
                                                 else {})}
            entry = {"version": version, "tables": {**previous["tables"], **written},
                     "row_counts": {**previous["row_counts"], **counts}, "writer": writer,
                     "batch_id": batch_id, "batches": batches,
                     "published_at": dt.datetime.now(dt.timezone.utc).isoformat()}
            # The log entry is the publish marker, and it is written last.
            if self._log.create(f"{version:012d}.json", json.dumps(entry)):
                return entry
            previous = self.latest()

    def update(self, change: Callable[[dict | None], dict], writer: str,
               attempts: int = 5) -> dict:
        """Publish what ``change`` makes of the newest version, however many writers there are.

        ``change`` takes the newest log entry (None for an empty store) and returns arguments of
        ``publish``. When another version comes in between, it is called again with that one.
        """
        for attempt in range(attempts):
            current = self.latest()
            try:
                return self.publish(**change(current), writer=writer,
                                    based_on=current["version"] if current else 0)
            except VersionConflict:
                if attempt == attempts - 1:
                    raise


def snapshot_write(store: SnapshotStore, t: Ledger, writer: str = "snapshot_write") -> DataFrame:
    """Write all six tables as one new version; row counts read back from it."""
    entry = store.publish(dict(t.items()), writer=writer)
    spark = store.spark
    return spark.createDataFrame(
        [(name, int(entry["row_counts"][name])) for name in LEDGER_TABLES],
        "table_name string, row_count bigint")
