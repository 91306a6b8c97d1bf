"""Periodic runs of words: stretches that repeat a block of words at least twice in a row.

A run of period q is searched in the octave of q, periods P to 2P - 1. It spans a boundary (a
multiple of P) and the word q further on, so a window around each boundary is enough to find it.
A task first screens all boundaries of its texts with rolling hashes, which equal stretches always
pass. Only texts with a boundary that passes go on: their windows are exploded into tiles, dealt
out over the cluster and solved one by one, whatever text they belong to. A run longer than a
tile comes out in pieces; the pieces of one text and period are stitched where they overlap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bursar.llm.textio import keyed_text, mix, stored

MIN_WORDS = 12
_DIRECT = 8  # shorter periods are compared directly, longer ones by octave
PIECE_WORDS = 1 << 17  # words screened at a time; a longer text is a piece of its own
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# One row per text (tile and period null), one per tile, one per run found without a tile.
_SCREENED = ("key long, doc_id long, n_words long, words_sha256 string, words string, "
             "period long, start long, stop long, boundary long, tile binary")


def _z(sequence: list[int]) -> list[int]:
    """Length of the longest common prefix of ``sequence`` and each of its suffixes."""
    size = len(sequence)
    z = [size] + [0] * (size - 1)
    left = right = 0
    for i in range(1, size):
        length = min(z[i - left], right - i) if i < right else 0
        while i + length < size and sequence[length] == sequence[i + length]:
            length += 1
        z[i] = length
        if i + length > right:
            left, right = i, i + length
    return z


def _is_power(z: list[int], period: int) -> bool:
    """Whether the first ``period`` words repeat a shorter block; ``z`` is their Z-function."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            shorter = period // factor
            if z[shorter] >= period - shorter:
                return True
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return False


def solve_tile(words: list[int], boundary: int, octave: int) -> list[tuple[int, int, int]]:
    """(period, start, stop) of runs over ``boundary`` with a period from ``octave`` up to its
    double, as far as the tile shows them; a run is given with its smallest period only."""
    right = words[boundary:]
    forward = [*_z(right), 0]
    before = words[:boundary][::-1]
    backward = _z([*before, -1, *words[:boundary + 2 * octave][::-1]])
    last = len(backward) - len(before)  # where the words before the boundary start in it
    found = []
    for period in range(octave, min(2 * octave, len(right) + 1)):
        at = last - period
        back = backward[at]
        if forward[period] + back >= period and not _is_power(forward, period):
            found.append((period, boundary - back, boundary + period + forward[period]))
    return found


def _short_periods(codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(period, start, stop) of runs with periods under ``_DIRECT``."""
    for period in range(1, _DIRECT):
        differs = np.flatnonzero(codes[period:] != codes[:-period])
        edges = np.concatenate(([-1], differs, [max(len(codes) - period, 0)]))
        equal = np.diff(edges) - 1
        for i in np.flatnonzero(equal >= max(MIN_WORDS, 2 * period) - period).tolist():
            start = int(edges[i]) + 1
            block = codes[start:start + period]
            if not any(period % d == 0 and (block[d:] == block[:-d]).all()
                       for d in range(1, period)):
                yield period, start, start + int(equal[i]) + period


def _repeats(grams: np.ndarray, octave: int) -> np.ndarray:
    """Multiples of ``octave``, by their number, whose gram comes again after one to two octaves."""
    rows = -(-len(grams) // octave) + 1
    table = np.zeros(rows * octave, dtype=np.uint64)
    table[:len(grams)] = grams
    table = table.reshape(rows, octave)
    return np.flatnonzero((table[1:] == table[:-1, :1]).any(axis=1))


def _boundaries(codes: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Octaves with the boundaries that a run of such a period may span.

    Of the words that equal those a period further on, at least half an octave lie on one side of
    the boundary. Grams of that size are compared by their hashes, first those that start at a
    boundary and then those that end at one.
    """
    grams, size = mix(codes.astype(np.uint64) * _MULTIPLIER), 1
    octave = _DIRECT
    while 2 * octave <= longest:
        while size < octave // 2:
            grams = mix(grams[:-size] * _MULTIPLIER + grams[size:])
            size *= 2
        yield octave, octave * np.union1d(_repeats(grams, octave),
                                          _repeats(grams[octave - size:], octave) + 1)
        octave *= 2


def _screen_piece(texts: list[tuple[int, int | None, list[bytes]]]) -> Iterator[dict]:
    """Rows of ``_SCREENED`` for texts given as (key, doc_id, words)."""
    numbers: dict[bytes, int] = {}
    bounds = [0, *accumulate(len(words) + 1 for _, _, words in texts)]
    codes = np.empty(bounds[-1], dtype=np.int64)
    for at, (_, _, words) in zip(bounds, texts):
        codes[at:at + len(words)] = [numbers.setdefault(w, len(numbers)) for w in words]
    # Texts are kept apart by a number of its own after each.
    codes[np.array(bounds[1:], dtype=np.int64) - 1] = -2 - np.arange(len(texts))
    starts, concerned = np.array(bounds), set()

    for period, start, stop in _short_periods(codes):
        i = int(np.searchsorted(starts, start, side="right")) - 1
        concerned.add(i)
        yield {"key": texts[i][0], "period": period, "start": start - bounds[i],
               "stop": stop - bounds[i]}
    lengths = np.diff(starts) - 1
    for octave, found in _boundaries(codes, int(lengths.max())):
        owners = np.searchsorted(starts, found, side="right") - 1
        inside = (owners < len(texts)) & (lengths[np.minimum(owners, len(texts) - 1)]
                                          >= 2 * octave)
        for boundary, i in zip(found[inside].tolist(), owners[inside].tolist()):
            first = max(bounds[i], boundary - 2 * octave)
            last = min(bounds[i + 1] - 1, boundary + 4 * octave)
            if last - first < 2 * octave:
                continue
            concerned.add(i)
            yield {"key": texts[i][0], "period": octave, "start": first - bounds[i],
                   "boundary": boundary - first, "tile": codes[first:last].astype("<i4").tobytes()}
    for i, (key, doc_id, words) in enumerate(texts):
        joined = b" ".join(words)
        yield {"key": key, "doc_id": doc_id, "n_words": len(words),
               "words_sha256": hashlib.sha256(joined).hexdigest(),
               "words": joined.decode() if i in concerned else None}


def _screen(piece_words: int):
    names = [column.split() for column in _SCREENED.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, types[kind]) for name, kind in names])

    def rows(texts: list[tuple[int, int | None, list[bytes]]]) -> Iterator[pa.RecordBatch]:
        held = []
        for row in _screen_piece(texts):
            held.append(row)
            if len(held) == 4096:
                yield pa.RecordBatch.from_pylist(held, schema=schema)
                held = []
        yield pa.RecordBatch.from_pylist(held, schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = TaskContext.get().partitionId() << 33
        texts, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = text.as_py().encode().split()
                if texts and size + len(words) > piece_words:
                    yield from rows(texts)
                    texts, size = [], 0
                texts.append((key, doc_id, words))
                size += len(words)
                key += 1
        if texts:
            yield from rows(texts)
    return run


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for key, octave, first, boundary, tile in zip(*(batch[c].to_pylist() for c in (
                "key", "period", "start", "boundary", "tile"))):
            words = np.frombuffer(tile, "<i4").tolist()
            rows += [(key, period, first + start, first + stop)
                     for period, start, stop in solve_tile(words, boundary, octave)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[c] for r in rows], pa.int64()) for c in range(4)],
            ["key", "period", "start", "stop"])


def _stitch(pieces: DataFrame) -> DataFrame:
    """Whole runs from pieces: two pieces of one text and period belong to the same run when they
    share at least a period's worth of words, and never otherwise."""
    order = Window.partitionBy("key", "period").orderBy("start", "stop")
    seen = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > seen - F.col("period"), F.lit(True))
    return (pieces.withColumn("opens", opens.cast("int"))
            .withColumn("run", F.sum("opens").over(order))
            .groupBy("key", "period", "run")
            .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
            .where(F.col("stop") - F.col("start") >= MIN_WORDS)
            .select("key", "start", (F.col("stop") - F.col("start")).alias("length"), "period"))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the words without those that a run repeats after its first period."""
    for batch in batches:
        out = []
        for text, runs in zip(batch["words"].to_pylist(), batch["runs"].to_pylist()):
            words = text.split(" ")
            repeated = np.zeros(len(words) + 1, dtype=np.int64)
            for run in runs or []:
                repeated[run["start"] + run["period"]] += 1
                repeated[run["start"] + run["length"]] -= 1
            drop = np.cumsum(repeated)
            out.append(" ".join(w for w, d in zip(words, drop.tolist()) if not d))
        yield batch.append_column("collapsed", pa.array(out, pa.string()))


def periodic_runs(docs: DataFrame, piece_words: int = PIECE_WORDS) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its periodic runs.

    Words are separated by ASCII white space. A run is a stretch of at least ``MIN_WORDS`` words,
    and of two of its smallest period, in which words a period apart are equal and which can't be
    extended. Returns doc_id, n_words, runs (start in words, length and period; by start, then
    period), collapsed (the words left, joined by blanks, when each run keeps its first period
    only; null if there is nothing to collapse) and words_sha256 (of all words joined by blanks).

    Null and empty texts have no words and no runs. Repeated rows, null and shared doc_ids are
    kept as they are, one result per row; other columns are left out.
    """
    screened = stored(keyed_text(docs, "doc_id").mapInArrow(_screen(piece_words), _SCREENED))
    texts = screened.where("n_words IS NOT NULL").select(
        "key", "doc_id", "n_words", "words_sha256", "words")
    tiles = (screened.where("tile IS NOT NULL")
             .select("key", "period", "start", "boundary", "tile")
             .repartition("key", "period", "start"))
    pieces = tiles.mapInArrow(_solve, "key long, period long, start long, stop long").unionByName(
        screened.where("tile IS NULL AND period IS NOT NULL")
        .select("key", "period", "start", "stop"))
    runs = _stitch(pieces).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("found"))
    runs = runs.select("key", F.transform("found", lambda r: F.struct(
        r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period")))
        .alias("runs"))
    kind = runs.schema["runs"].dataType.simpleString()
    plain = texts.where("words IS NULL").select(
        "doc_id", "n_words", F.array().cast(kind).alias("runs"),
        F.lit(None).cast("string").alias("collapsed"), "words_sha256")
    found = (texts.where("words IS NOT NULL").join(runs, "key", "left")
             .select("doc_id", "n_words", "words_sha256", "words",
                     F.coalesce("runs", F.array().cast(kind)).alias("runs"))
             .mapInArrow(_collapse, f"doc_id long, n_words long, words_sha256 string, "
                                    f"words string, runs {kind}, collapsed string")
             .select("doc_id", "n_words", "runs",
                     F.when(F.size("runs") > 0, F.col("collapsed")).alias("collapsed"),
                     "words_sha256"))
    return plain.unionByName(found)


def run_summary(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: the number of its runs, its longest run (of equal ones the first, then
    the shortest period; nulls without a run) and digests of all runs and the collapsed text."""
    longest = F.try_element_at(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shortness"), r["start"].alias("start"),
        r["period"].alias("period")))), F.lit(1))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(
        ",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"), (-F.col("longest.shortness")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("-longest.shortness * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.coalesce(F.sha2("collapsed", 256), "words_sha256").alias("collapsed_sha256"))
