"""Scoring texts by online logistic mixing of hashed-context bit predictors.

A text is its words, each ended by a blank, and a last empty word. Bytes are coded by a fixed
binary code, and every bit is predicted from several contexts: the last bytes of the word and
the whole word so far, each with and without the text's theme. The theme is given by the text's
most frequent short word, in effect its language; its own probability is part of the score. A
context's prediction comes from a hashed table of bit counts gathered
from all training texts. The predictions are mixed in the logistic domain by weights that are
gated by how much the longer contexts know and refined every few words along the text being scored.

Contexts don't reach across words, so what the tables say about a word is worked out once per
block of texts; only the mixing follows each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from bursar.llm.textio import (SubstringHash, column_bytes, gather, keyed_text, lower_ascii, mix,
                               pieces, read_table, stored, word_spans)
from bursar.llm.toxicity import held_out

BLOCK_BYTES = 16 << 20  # texts scored together
# Contexts: length in bytes (0 is the whole word so far), and whether the theme is part of it.
CONTEXTS = ((3, False), (0, False), (3, True), (0, True))
THEMES = 64
SLOT_BITS = 22  # slots per context: with one byte each, this fixes the size of the broadcast
PARTS = 256  # in which tables travel
GATES = 8  # weight sets, by how much the longer contexts know
STEP_WORDS = 32  # words between two refinements of the weights
RATE, CAUTION = 0.4, 50  # of a refinement: share of a full step, and evidence for the old weights
TOGETHER = 256  # texts scored side by side
NEWTON_STEPS = 20  # at most, to fit the weights that texts start with
_SCALE = 16.0
# Where levels of similar predictions end, up to the largest; the gates' bounds are among them.
_BOUNDS = np.array([0, 4, 8, 16, 24, 40, 64, 96, 127])
_LEVELS = 2 * len(_BOUNDS) - 1
_SUMS = ["n", *(f"sum_{number}" for number in range(len(CONTEXTS)))]
_SPACE = 0x20


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Texts in blocks of about ``BLOCK_BYTES``, with an id that depends on what they hold."""
    task, number = TaskContext.get().partitionId(), 0
    held: list[pa.RecordBatch] = []
    size = check = 0
    for batch in batches:
        for start, end, _, data in pieces(batch["text"]):
            held.append(batch.slice(start, end - start))
            size, check = size + len(data), crc32(data, check)
            if size >= BLOCK_BYTES:
                yield ((task << 44) + (number << 32) + check), pa.Table.from_batches(held)
                held, size, check, number = [], 0, 0, number + 1
    if held:
        yield ((task << 44) + (number << 32) + check), pa.Table.from_batches(held)


def _theme(hashes: np.ndarray) -> int:
    if not len(hashes):
        return 0
    words, counts = np.unique(hashes, return_counts=True)
    return int(words[np.argmax(counts)] % np.uint64(THEMES))


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray,
                                               np.ndarray, np.ndarray]]:
    """By piece: lower-cased bytes, word starts and ends, word hashes, rows' bounds in words and
    rows' themes."""
    for _, _, bounds, data in pieces(texts):
        data = lower_ascii(data)
        starts, ends = word_spans(bounds, data)
        hashes, rows = SubstringHash(data)(starts, ends), np.searchsorted(starts, bounds)
        short = np.flatnonzero((ends - starts <= 4) & (data[starts] >= 97))
        themes = [_theme(hashes[part]) for part in
                  np.split(short, np.searchsorted(short, rows[1:-1]))]
        yield data, starts, ends, hashes, rows, np.array(themes)


def _with_theme(hashes: np.ndarray, themes: np.ndarray) -> np.ndarray:
    return mix(hashes + (themes.astype(np.uint64) << np.uint64(40)))


def _add_equal(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key is first, and its sum of counts."""
    _, first, number = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    return first, np.bincount(number, np.concatenate(counts), len(first)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's distinct words by theme, with their number in its training texts."""
    for block, table in _blocks(batches):
        learn = ~table["held_out"].to_numpy()
        row = 0
        found = []
        for data, starts, ends, hashes, rows, themes in _tokens(table["text"].combine_chunks()):
            own, sizes = learn[row:row + len(themes)], np.diff(rows)
            row += len(themes)
            nothing = np.zeros(len(themes), np.int64)  # the texts' ends, which are empty words
            theme = np.concatenate((np.repeat(themes, sizes), themes))
            keys = _with_theme(np.concatenate((hashes, nothing.astype(np.uint64))), theme)
            first, counts = _add_equal([keys], [np.repeat(own, sizes), own])
            starts, ends = np.concatenate((starts, nothing)), np.concatenate((ends, nothing))
            sizes = (ends - starts)[first]
            found.append((keys[first], counts, theme[first], pa.Array.from_buffers(
                pa.large_binary(), len(first),
                [None, pa.py_buffer(np.concatenate(([0], np.cumsum(sizes)))),
                 pa.py_buffer(data[gather_places(starts, first, sizes)])])))
        keys, counts, themes, words = zip(*found)
        first, counts = _add_equal(keys, counts)
        themes, words = np.concatenate(themes)[first], pa.concat_arrays(words)
        for at in range(0, len(first), 100_000):
            part = slice(at, at + 100_000)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(first[part]), block)),
                 words.take(pa.array(first[part])).cast(pa.binary()),
                 pa.array(themes[part], pa.int32()), pa.array(counts[part])],
                ["block", "word", "theme", "n"])


class ByteCode:
    """A binary prefix code for bytes, short for frequent ones; ``nodes`` are the inner nodes
    passed and ``bits`` the turns taken, byte after byte, from ``bounds`` on."""

    def __init__(self, frequency: np.ndarray):
        heap = [(int(n) + 1, i, (i,)) for i, n in enumerate(frequency)]
        heapify(heap)
        paths: list[list[tuple[int, int]]] = [[] for _ in heap]
        for node in range(len(heap) - 1):
            (n, _, zero), (m, _, one) = heappop(heap), heappop(heap)
            for bit, members in enumerate((zero, one)):
                for byte in members:
                    paths[byte].append((node, bit))
            heappush(heap, (n + m, len(paths) + node, zero + one))
        flat = np.array([step for path in paths for step in reversed(path)], dtype=np.int64)
        self.nodes, self.bits = flat[:, 0].copy(), flat[:, 1].astype(np.int8)
        self.bounds = np.concatenate(([0], np.cumsum([len(p) for p in paths])))


def _word_bits(words: pa.Array, themes: np.ndarray, code: ByteCode) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bits of the words, each ended by a blank: table slots by context, bits, and the words'
    bounds in bits."""
    bounds, data = column_bytes(pa.array(words.cast(pa.large_binary())))
    data = data[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    count = len(bounds) - 1
    ends = bounds[1:] + np.arange(count)  # where the blanks go
    coded = np.full(len(data) + count, _SPACE, dtype=np.uint8)
    letter = np.ones(len(coded), dtype=bool)
    letter[ends] = False
    coded[letter] = data
    start = np.repeat(bounds[:-1] + np.arange(count), np.diff(bounds) + 1)
    place = np.arange(len(coded))
    sizes = np.diff(code.bounds)[coded]
    node = gather(code.nodes, code.bounds, coded.astype(np.int64)).astype(np.uint64)
    hashes = SubstringHash(coded)
    slots = []
    theme = np.repeat(themes, np.diff(bounds) + 1)
    for number, (order, themed) in enumerate(CONTEXTS):
        context = hashes(np.maximum(start, place - order) if order else start, place)
        if themed:
            context = _with_theme(context, theme)
        slot = (np.repeat(context, sizes) + node * np.uint64(0x9E3779B97F4A7C15)) \
            * np.uint64(0xD6E8FEB86659FD93)
        slots.append((slot >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
                     + (number << SLOT_BITS))
    total = np.concatenate(([0], np.cumsum(sizes)))
    return (np.stack(slots), gather(code.bits, code.bounds, coded.astype(np.int64)),
            total[np.append(bounds[:-1] + np.arange(count), len(coded))])


def _byte_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(256)
    for batch in batches:
        bounds, data = column_bytes(batch["word"].cast(pa.large_binary()))
        n = batch["count"].to_numpy()
        counts += np.bincount(data[bounds[0]:bounds[-1]], np.repeat(n, np.diff(bounds)), 256)
        counts[_SPACE] += n.sum()
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(counts)], ["byte", "n"])


def _bit_counts(code: ByteCode):
    """A task's tables of bit counts over its words, in ``PARTS`` parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(CONTEXTS) << SLOT_BITS
        counts = np.zeros(2 * width, dtype=np.float32)
        for batch in batches:
            slots, bits, bounds = _word_bits(batch["word"], batch["theme"].to_numpy(), code)
            n = np.repeat(batch["count"].to_numpy().astype(np.float32), np.diff(bounds))
            for slot in slots:
                np.add.at(counts, slot + bits * np.int64(width), n)
        if counts.any():
            parts = counts.reshape(2, PARTS, -1)
            for part in range(PARTS):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part]), pa.array([parts[:, part].tobytes()], pa.binary())],
                    ["part", "counts"])
    return run


def _predictions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each part, which arrive sorted, and turn them into logits."""
    def close() -> pa.RecordBatch:
        zeros, ones = total.reshape(2, -1)
        logits = np.clip(np.log((ones + 0.4) / (zeros + 0.4)) * _SCALE, -127, 127)
        return pa.RecordBatch.from_arrays(
            [pa.array([part]), pa.array([np.rint(logits).astype(np.int8).tobytes()],
                                        pa.binary())], ["part", "logits"])

    part, total = None, np.zeros(0)
    for batch in batches:
        for number, counts in zip(batch["part"].to_pylist(), batch["counts"]):
            values = np.frombuffer(counts.as_buffer(), np.float32)
            if number == part:
                total = total + values
            else:
                if part is not None:
                    yield close()
                part, total = number, values.astype(np.float64)
    if part is not None:
        yield close()


def _evidence(words: pa.Array, themes: np.ndarray, code: ByteCode, table: np.ndarray) \
        -> tuple[np.ndarray, np.ndarray]:
    """Predictions for the bits of words, positive where they favour the bit that comes, and the
    number of bits of each word."""
    inputs, sizes = [np.zeros((0, len(CONTEXTS)), np.int8)], [np.zeros(0, np.int64)]
    for start in range(0, len(words), 20_000):
        part = slice(start, start + 20_000)
        slots, bits, bounds = _word_bits(words[part], themes[part], code)
        inputs.append(np.stack([table[s] for s in slots], axis=1) * (2 * bits - 1)[:, None])
        sizes.append(np.diff(bounds))
    return np.concatenate(inputs), np.concatenate(sizes)


def _gates(inputs: np.ndarray) -> np.ndarray:
    """Whether nothing, little or much is known after the word so far in the theme; and outside it."""
    word, outside = np.abs(inputs[:, 3]), inputs[:, 1] != 0
    return ((word > 0).astype(np.int8) + (word > 1.5 * _SCALE) + (word > 4 * _SCALE)
            + 4 * outside).astype(np.int8)


def _count_evidence(code: ByteCode, table):
    """A task's training words by cells of similar predictions: how often each cell occurs, and
    the sums of its predictions. There are few cells however many words there are."""
    values = np.arange(256).astype(np.uint8).view(np.int8).astype(np.int64)
    level = (np.sign(values) * np.searchsorted(_BOUNDS, np.abs(values)) + len(_BOUNDS) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((1 + len(CONTEXTS), _LEVELS ** len(CONTEXTS)))
        for batch in batches:
            inputs, sizes = _evidence(batch["word"], batch["theme"].to_numpy(), code, table.value)
            n = np.repeat(batch["count"].to_numpy().astype(float), sizes)
            cells = np.zeros(len(inputs), np.int64)
            for column in inputs.view(np.uint8).T:
                cells = cells * _LEVELS + level[column]
            np.add.at(sums[0], cells, n)
            for own, column in zip(sums[1:], inputs.T):
                np.add.at(own, cells, n * column)
        cells = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(cells), *map(pa.array, sums[:, cells])],
                                         ["cell", *_SUMS])
    return run


def _slopes(weights: np.ndarray, inputs: np.ndarray, gates: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Loss, gradient and curvature of the training texts' log probability, by gate."""
    size = len(CONTEXTS)
    sums = np.zeros((GATES, 1 + size + size * size))
    for gate in range(GATES):
        own = gates == gate
        x, times = inputs[own], n[own]
        surprise = np.exp(-np.clip(x @ weights[gate], -15, 15))
        error = surprise / (1 + surprise)
        sums[gate, 0] += np.log1p(surprise) @ times
        sums[gate, 1:1 + size] += (error * times) @ x
        sums[gate, 1 + size:] += (x.T @ (x * (error * (1 - error) * times)[:, None])).ravel()
    return sums


def _first_weights(evidence: np.ndarray) -> np.ndarray:
    """Weights that every text starts with: those that suit all training texts best.

    ``evidence`` has the sums of each cell, which counts as its mean prediction. Newton's method;
    a gate whose loss grew goes back half of its way.
    """
    size = len(CONTEXTS)
    n = evidence[:, 0]
    raw = evidence[:, 1:] / n[:, None]
    gates = _gates(raw)
    weights = np.full((GATES, size), 1.2 / size)
    best, least = weights, np.full(GATES, np.inf)
    start = weights
    for _ in range(NEWTON_STEPS):
        sums = _slopes(weights, raw / _SCALE, gates, n)
        away = weights - start
        loss = sums[:, 0] + CAUTION / 2 * (away ** 2).sum(axis=1)
        better = loss <= least
        curve = sums[:, 1 + size:].reshape(GATES, size, size) + CAUTION * np.eye(size)
        step = np.linalg.solve(curve, (sums[:, 1:1 + size] - CAUTION * away)[:, :, None])[:, :, 0]
        best = np.where(better[:, None], weights, best)
        least = np.minimum(loss, least)
        after = np.where(better[:, None], weights + step, (weights + best) / 2)
        if np.abs(after - weights).max() < 0.01:
            break
        weights = after
    return best.astype(np.float32)


class Mixer:
    """Mixes the predictions for the bits of a block's words, starting each text with ``weights``."""

    def __init__(self, words: pa.Array, themes: np.ndarray, code: ByteCode, table: np.ndarray,
                 weights: np.ndarray):
        inputs, sizes = _evidence(words, themes, code, table)
        self.bounds = np.concatenate(([0], np.cumsum(sizes)))
        self.gates, self.weights = _gates(inputs), weights
        self.inputs = inputs.view(f"V{len(CONTEXTS)}").ravel()

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log probabilities of texts, given as numbers of their words."""
        sizes = np.array([len(t) for t in texts])
        order, scores = np.argsort(sizes, kind="stable"), np.zeros(len(texts))
        for start in range(0, len(order), TOGETHER):
            part = order[start:start + TOGETHER]
            scores[part] = self._follow([texts[i] for i in part], sizes[part])
        return scores

    def _follow(self, texts: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
        """Score texts, shortest first, side by side; each refines weights of its own."""
        weights = np.tile(self.weights, (len(texts), 1))
        scores = np.zeros(len(texts))
        for start in range(0, int(sizes[-1]), STEP_WORDS):
            first = int(np.searchsorted(sizes, start, side="right"))  # shorter texts have ended
            parts = [t[start:start + STEP_WORDS] for t in texts[first:]]
            words = np.concatenate(parts)
            bits = self.bounds[words + 1] - self.bounds[words]
            at = gather_places(self.bounds, words, bits)
            begins = np.cumsum([0] + [len(p) for p in parts[:-1]])
            bits = np.add.reduceat(bits, begins)
            own = np.repeat(np.arange(first, len(texts)) * GATES, bits) + self.gates[at]
            inputs = self.inputs[at].view(np.int8).reshape(-1, len(CONTEXTS)).T.astype(
                np.float32, order="C")
            inputs *= np.float32(1 / _SCALE)
            margin = sum(x * w[own] for x, w in zip(inputs, weights.T.copy()))
            surprise = np.exp(-np.clip(margin, -15, 15))  # the odds against the bit that comes
            scores[first:] -= np.add.reduceat(np.log1p(surprise), np.cumsum(bits) - bits,
                                              dtype=np.float64)
            if start + STEP_WORDS < sizes[-1]:
                error = surprise / (1 + surprise)
                curve = np.bincount(own, error * (1 - error) * sum(x * x for x in inputs),
                                    len(weights))
                for number, column in enumerate(inputs):
                    weights[:, number] += RATE * np.bincount(own, error * column, len(weights)) / (
                        curve + CAUTION)
        return scores


def gather_places(bounds: np.ndarray, numbers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places of the slices ``numbers``, one slice after the other."""
    ends = np.cumsum(sizes)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(
        bounds[numbers] - (ends - sizes), sizes)


def _score_block(code: ByteCode, table, weights: np.ndarray, theme_logs: np.ndarray):
    """Scores of one block's texts from its words and their counts."""
    def run(texts: pa.Table, words: pa.Table) -> pa.Table:
        if not len(texts):
            return pa.table({n: pa.array([], t) for n, t in _OUTPUT})
        if not len(words):
            raise RuntimeError("the input's rows came in another order when they were read again; "
                               "write them to a table first")
        known = words["word"].combine_chunks()
        bounds, data = column_bytes(pa.array(known.cast(pa.large_binary())))
        hashes = SubstringHash(data[bounds[0]:bounds[-1]])(bounds[:-1] - bounds[0],
                                                           bounds[1:] - bounds[0])
        themes = words["theme"].to_numpy()
        hashes = _with_theme(hashes, themes)
        order = np.argsort(hashes)
        known, hashes = known.take(pa.array(order)), hashes[order]
        counts = words["count"].to_numpy()[order]
        logs = np.log10(counts + 0.1)
        mixer = Mixer(known, themes[order], code, table.value, weights)
        lists, chances = [], []
        for _, _, _, found, rows, own in _tokens(texts["text"].combine_chunks()):
            numbers = np.searchsorted(hashes, _with_theme(found, np.repeat(own, np.diff(rows))))
            ends = np.searchsorted(hashes, _with_theme(np.zeros(len(own), np.uint64), own))
            lists += [np.append(numbers[a:b], end) for a, b, end in zip(
                rows[:-1].tolist(), rows[1:].tolist(), ends.tolist())]
            chances.append(theme_logs[own])
        scores = np.concatenate(chances) + mixer.score(lists) / np.log(10)
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": texts["held_out"],
            "n_tokens": pa.array([len(n) for n in lists], pa.int64()),
            "n_known": pa.array([int((counts[n] > 0).sum()) for n in lists], pa.int64()),
            "logs": pa.array([float(logs[n].sum()) for n in lists], pa.float64()),
            "score": pa.array(scores, pa.float64()),
            "n_bytes": pa.array(np.diff(column_bytes(texts["text"].combine_chunks())[0]),
                                pa.int64())})
    return run


_OUTPUT = [("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
           ("n_known", pa.int64()), ("logs", pa.float64()), ("score", pa.float64()),
           ("n_bytes", pa.int64())]


def _as_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, table in _blocks(batches):
        for batch in table.to_batches():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(batch), block)), *batch.columns],
                ["text_block", *batch.schema.names])


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` by a model learned from the rows that aren't held out.

    A tenth of the rows, by crc32(doc_id), is held out. Returns doc_id, held_out, n_tokens (words
    and the end), n_known (tokens met in training), train_tokens, base_score (log10 probability
    by smoothed token frequencies), score (log10 probability by the mixed model) and
    bits_per_byte (of the score). A null or empty text is its end alone; repeated rows count and
    are scored each. ``docs`` is read twice and must give its rows in the same order both times,
    as a stored table does; otherwise the job fails.
    """
    spark = docs.sparkSession
    text = keyed_text(docs, "doc_id").select("doc_id", held_out(10).alias("held_out"), "text")
    same = Window.partitionBy("word").orderBy("theme", "block")
    every = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    words = stored(
        text.mapInArrow(_count_words, "block long, word binary, theme int, n long")
        .select("*", F.sum("n").over(every).alias("count"), F.lag("theme").over(same).alias("before"))
        .select("block", "word", "theme", "n", "count", F.col("before").isNull().alias("first"),
                F.sum("n").over(Window.partitionBy("word", "theme")).alias("own"),
                (~F.col("before").eqNullSafe(F.col("theme"))).alias("first_in_theme")))
    seen = words.where("first AND count > 0").agg(F.sum("count").alias("n"),
                                                  F.count("*").alias("v")).first()
    learned = words.where("first_in_theme AND own > 0").select(
        "word", "theme", F.col("own").alias("count"))
    texts_by_theme = np.full(THEMES, 0.5)
    for row in learned.where(F.octet_length("word") == 0).collect():  # one end per text
        texts_by_theme[row["theme"]] += row["count"]
    frequency = np.zeros(256)
    for row in learned.mapInArrow(_byte_counts, "byte long, n double").groupBy("byte").agg(
            F.sum("n").alias("n")).collect():
        frequency[row["byte"]] = row["n"]
    code = ByteCode(frequency)
    table = np.zeros((PARTS, (len(CONTEXTS) << SLOT_BITS) // PARTS), dtype=np.int8)
    for row in (learned.mapInArrow(_bit_counts(code), "part long, counts binary")
                .repartition("part").sortWithinPartitions("part")
                .mapInArrow(_predictions, "part long, logits binary").collect()):
        table[row["part"]] = np.frombuffer(row["logits"], np.int8)
    shared = spark.sparkContext.broadcast(table.ravel())
    evidence = learned.mapInArrow(
        _count_evidence(code, shared), "cell long, " + ", ".join(f"{c} double" for c in _SUMS)
    ).groupBy("cell").agg(*[F.sum(c).alias(c) for c in _SUMS]).drop("cell").collect()
    weights = _first_weights(np.array(evidence, float).reshape(-1, len(_SUMS)))
    total, distinct = seen["n"] or 0, seen["v"]
    scored = text.mapInArrow(_as_blocks, "text_block long, doc_id long, held_out boolean, "
                                         "text string").groupBy("text_block").cogroup(
        words.select("block", "word", "theme", "count").groupBy("block")).applyInArrow(
        _score_block(code, shared, weights,
                     np.log10(texts_by_theme / texts_by_theme.sum())),
        "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, score double, "
        "n_bytes long")
    base = F.col("logs") - F.col("n_tokens") * F.lit(float(np.log10(total + 0.1 * (distinct + 1))))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"), "score",
        (-F.col("score") / F.lit(float(np.log10(2))) / F.greatest("n_bytes", F.lit(1)))
        .alias("bits_per_byte"))


def text_scores(spark: SparkSession, path: str) -> DataFrame:
    """Score the ``documents`` table."""
    return score_texts(read_table(spark, path, "documents"))
