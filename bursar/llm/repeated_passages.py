"""Removal of passages that occur more than once anywhere in a collection of texts.

A passage is any string of ``WINDOW`` bytes. Suffixes are compared bucket by bucket, as in
blockwise suffix-array construction, without ever sorting all of them: a cover sample of
positions is chosen so that equal windows always contain a sample position at the same place,
and windows between two sample positions form a run that is compared as a whole.

1. Each run's anchor (its sample position) puts it in the bucket of the ``GRAM`` bytes there;
   buckets are sorted by the rank (hash) of the run's full bytes. Equal neighbours are repeated
   throughout.
2. Runs that share a bucket but differ, which happens where a repeated passage begins or ends,
   are compared window by window.

A task holds one chunk of a sorted bucket at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.llm.textio import (SubstringHash, column_bytes, keyed_text, mix, pieces, read_table,
                               stored)

WINDOW = 200
GRAM = 100
_POSITION_BITS = 24
_SPAN = (1 << _POSITION_BITS) - (1 << 12)
_CHUNK = 1 << 18


def _window_minima(order: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by doubling."""
    span = 1
    while 2 * span <= width:
        order = np.minimum(order[:-span], order[span:])
        span *= 2
    rest = width - span
    return np.minimum(order[:len(order) - rest], order[rest:]) if rest else order


def anchored_runs(grams: np.ndarray, bounds: np.ndarray) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window start of each run, and its anchor.

    ``grams`` are the hashes of all ``GRAM``-byte substrings of a piece, ``bounds`` its rows'
    offsets. A window is anchored at its substring of smallest hash, the first of equals, so
    equal windows have their anchors at the same place.
    """
    width = WINDOW - GRAM + 1
    inside = np.ones(max(0, len(grams) - width + 1), dtype=bool)
    for end in bounds[1:-1].tolist():
        inside[max(0, end - WINDOW + 1):end] = False
    found = [np.zeros((3, 0), dtype=np.int64)]
    for low in range(0, len(inside), _SPAN):
        order = grams[low:low + _SPAN + width - 1]
        order = order >> np.uint64(_POSITION_BITS) << np.uint64(_POSITION_BITS)
        order |= np.arange(len(order), dtype=np.uint64)
        least = _window_minima(order, width) & np.uint64((1 << _POSITION_BITS) - 1)
        starts = np.flatnonzero(inside[low:low + _SPAN])
        if len(starts):
            anchor = least[starts].astype(np.int64)
            new = np.concatenate(([True], (anchor[1:] != anchor[:-1])
                                  | (starts[1:] != starts[:-1] + 1)))
            last = np.append(np.flatnonzero(new)[1:], len(starts)) - 1
            found.append(low + np.stack((starts[new], starts[last], anchor[new])))
    first, last, anchor = np.concatenate(found, axis=1)
    return first, last, anchor


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run. A run seen before in the batch is known to be repeated; it needs no
    comparison, so it gets a bucket of its own and can't crowd that of a common passage."""
    for batch in batches:
        ids = batch["text_id"].to_numpy()
        parts = [np.zeros((4, 0), dtype=np.int64)]
        for start, end, bounds, data in pieces(batch["text"]):
            if len(data) < WINDOW:
                continue
            hashes = SubstringHash(data)
            grams = hashes.rolling(GRAM)
            first, last, anchor = anchored_runs(grams, bounds)
            row = np.searchsorted(bounds, first, side="right") - 1
            parts.append(np.stack((
                grams[anchor].view(np.int64), hashes(first, last + WINDOW).view(np.int64),
                ids[start:end][row], ((first - bounds[row]) << 8) | (last - first))))
        bucket, rank, text_id, at = np.concatenate(parts, axis=1)
        _, first_of, of, counts = np.unique(rank, return_index=True, return_inverse=True,
                                            return_counts=True)
        known = counts[of] > 1
        again = known.copy()
        again[first_of] = False
        bucket[again] = mix((text_id[again] + at[again]).view(np.uint64)).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(bucket), pa.array(rank), pa.array(text_id), pa.array(at), pa.array(known)],
            ["bucket", "rank", "text_id", "at", "known"])


def _chunks(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[dict[str, np.ndarray]]:
    """Sorted rows in chunks that end with a key; of a key that overfills a chunk, the last row
    is repeated at the start of the next one."""
    rest: dict[str, np.ndarray] = {}
    for batch in batches:
        rows = {n: batch[n].to_numpy(zero_copy_only=False) for n in batch.schema.names}
        rest = {n: np.concatenate((rest[n], v)) for n, v in rows.items()} if rest else rows
        size = len(rest[key])
        if size >= _CHUNK:
            cut = int(np.searchsorted(rest[key], rest[key][-1]))
            if cut:
                yield {n: v[:cut] for n, v in rest.items()}
            elif size >= 4 * _CHUNK:
                yield rest
                cut = size - 1
            rest = {n: v[cut:] for n, v in rest.items()}
    if rest and len(rest[key]):
        yield rest


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before in any of the columns."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _chunks(batches, "bucket"):
        new_bucket, new_run = _changes(rows["bucket"]), _changes(rows["bucket"], rows["rank"])
        run = np.cumsum(new_run) - 1
        repeated = rows["known"] | (np.bincount(run)[run] > 1)
        bucket = np.cumsum(new_bucket) - 1
        unlike = new_run & (np.bincount(bucket[new_run], minlength=bucket[-1] + 1)[bucket] > 1)
        take = np.concatenate((np.flatnonzero(repeated), np.flatnonzero(unlike)))
        open_ = np.arange(len(take)) >= np.count_nonzero(repeated)
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows["text_id"][take]), pa.array(rows["at"][take]), pa.array(open_)],
            ["text_id", "at", "open"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the runs in ``runs``: its hash, and run number and offset in one long."""
    for batch in batches:
        seen: set[int] = set()
        hashes, refs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for text_id, text, runs in zip(batch["text_id"].to_pylist(), batch["text"],
                                       batch["runs"]):
            if text_id in seen:  # copies of a text have the same runs
                continue
            seen.add(text_id)
            number, at = (c.to_numpy() for c in runs.values.flatten())
            windows = SubstringHash(np.frombuffer(text.as_buffer(), np.uint8)).rolling(WINDOW)
            sizes = (at & 255) + 1
            offset = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            hashes.append(windows[np.repeat(at >> 8, sizes) + offset].view(np.int64))
            refs.append((np.repeat(number, sizes) << 8) | offset)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(hashes)), pa.array(np.concatenate(refs))], ["window", "ref"])


def _repeated_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _chunks(batches, "window"):
        # Copies of a text in different batches send the same window of the same run twice.
        once = _changes(rows["window"], rows["ref"])
        window, ref = rows["window"][once], rows["ref"][once]
        group = np.cumsum(_changes(window)) - 1
        ref = ref[np.bincount(group)[group] > 1]
        yield pa.RecordBatch.from_arrays([pa.array(ref >> 8), pa.array(ref & 255)],
                                         ["number", "offset"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bounds, data = column_bytes(batch["text"])
        out = []
        for row, runs in enumerate(batch["runs"]):
            text = data[bounds[row]:bounds[row + 1]]
            removed = np.zeros(len(text) + 1, dtype=np.int64)
            for run in runs.as_py() or ():
                first = run["at"] >> 8
                if run["offsets"] is None:
                    removed[first] += 1
                    removed[first + (run["at"] & 255) + WINDOW] -= 1
                else:
                    starts = first + np.array(run["offsets"])
                    np.add.at(removed, starts, 1)
                    np.add.at(removed, starts + WINDOW, -1)
            gone = np.cumsum(removed[:-1]) > 0
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].any())
            kept = text[~gone].tobytes()
            out.append((len(text), int(gone.sum()), spans, kept))
        columns = list(zip(*out)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns[:3]),
             pa.array(columns[3], pa.binary()),
             pa.array([hashlib.sha256(k).hexdigest() for k in columns[3]], pa.string())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut every byte covered by a 200-byte string that also starts elsewhere in ``docs``.

    Returns one row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans (maximal removed
    runs), kept (the remaining bytes, which may begin or end inside a character) and
    kept_sha256. Strings are judged on the texts as given and never cross texts; repeated rows
    count as different places, so their texts go if they are long enough. Null texts are
    empty. Substrings are compared by 64-bit hashes.
    """
    text = keyed_text(docs, "doc_id").withColumn("text_id", F.xxhash64("text"))
    runs = text.where(F.octet_length("text") >= WINDOW).select("text_id", "text").mapInArrow(
        _runs, "bucket long, rank long, text_id long, at long, known boolean")
    found = stored(runs.repartition("bucket").sortWithinPartitions("bucket", "rank")
                   .mapInArrow(_compare_runs, "text_id long, at long, open boolean"))
    unlike = stored(found.where("open").select("text_id", "at").distinct()
                    .withColumn("number", F.monotonically_increasing_id()))
    lists = unlike.groupBy("text_id").agg(F.collect_list(F.struct("number", "at")).alias("runs"))
    offsets = (text.join(lists, "text_id").mapInArrow(_windows, "window long, ref long")
               .repartition("window").sortWithinPartitions("window", "ref")
               .mapInArrow(_repeated_windows, "number long, offset long")
               .groupBy("number").agg(F.collect_list("offset").alias("offsets")))
    whole = found.where("NOT open").select(
        "text_id", "at", F.lit(None).cast("array<long>").alias("offsets")).distinct()
    cover = whole.union(unlike.join(offsets, "number").select("text_id", "at", "offsets"))
    by_text = cover.groupBy("text_id").agg(
        F.collect_list(F.struct("at", "offsets")).alias("runs"))
    return text.join(by_text, "text_id", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, "
              "kept_sha256 string")


def repeated_passages(spark: SparkSession, path: str) -> DataFrame:
    """What the ``documents`` table keeps once repeated passages are cut."""
    return remove_repeated_passages(read_table(spark, path, "documents")).drop("kept")
