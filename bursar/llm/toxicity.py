"""Toxic passages by a linear-chain conditional random field, and document scores from them.

Labels are given per document. The field is fitted on tokens labelled from them: a token of a
toxic document counts as toxic if its word, or the word's beginning, occurs in toxic documents
far more often than in clean ones. Forward-backward marginals give each token's probability;
a logistic function of their sum and maximum, fitted on the document labels, is the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.llm.textio import SubstringHash, pieces, read_table, word_spans

FIT_PER_LABEL = 3000  # documents of each label that the model is fitted on
FEATURE_BITS = 20
PREFIX_BYTES = (5, 7)  # beginnings of a word that are features beside the word itself
# When a feature marks a token of a toxic document: how much more often, as a rate and in standard
# deviations above chance, it must occur in toxic documents than in clean ones.
MIN_RATIO, MIN_DEVIATIONS = 8.0, 4.0
SPAN_PROBABILITY = 0.5

_NO_LETTER = np.ones(256, dtype=bool)
_NO_LETTER[65:91] = _NO_LETTER[97:123] = _NO_LETTER[128:] = False


def _fold_case(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and the accented capitals of Latin-1, byte by byte."""
    upper = (data >= 65) & (data <= 90)
    upper[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    return data + (upper * np.uint8(32))


@dataclass
class Tokens:
    """Tokens of a piece of rows: feature numbers, rows' bounds, and byte spans."""

    features: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def tokens_of(bounds: np.ndarray, data: np.ndarray) -> Tokens:
    data = _fold_case(data)
    starts, ends = word_spans(bounds, data, _NO_LETTER)
    hashes = SubstringHash(data)
    shift = np.uint64(64 - FEATURE_BITS)
    features = [hashes(starts, ends)]
    features += [hashes(starts, np.minimum(starts + n, ends)) + np.uint64(n << 48)
                 for n in PREFIX_BYTES]
    return Tokens(np.stack([f >> shift for f in features]).astype(np.int64),
                  np.searchsorted(starts, bounds), starts, ends)


@dataclass
class Field:
    """Weights of features, transitions (to toxic, staying toxic, leaving) and the document
    score's weights."""

    weights: np.ndarray
    moves: np.ndarray
    document: np.ndarray

    def marginals(self, features: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Probability of being toxic for each token, by forward and backward passes that take
        the same position of all rows at once."""
        emit = self.weights[features].sum(axis=0)
        enter, stay, leave = np.exp(np.clip(self.moves, -30, 30))
        sizes = np.diff(rows)
        order = np.argsort(-sizes, kind="stable")
        first, sizes = rows[:-1][order], sizes[order]
        longest = int(sizes[0]) if len(sizes) else 0
        active = np.searchsorted(-sizes, -np.arange(longest), side="left")
        emit = np.clip(emit, -30, 30)
        odds = np.exp(emit)
        forward, backward = np.empty_like(odds), np.ones_like(odds)
        before = np.zeros(len(first))
        for t in range(longest):
            at = first[:active[t]] + t
            before = before[:active[t]]
            before = odds[at] * ((enter + stay * before) / (1 + leave * before))
            forward[at] = before
        for t in range(longest - 2, -1, -1):
            at = first[:active[t + 1]] + t
            after = odds[at + 1] * backward[at + 1]
            backward[at] = (leave + stay * after) / (1 + enter * after)
        both = forward * backward
        return both / (1 + both)

    def scores(self, chance: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Each row's probability of being toxic, from its tokens' probabilities."""
        return 1 / (1 + np.exp(-(document_features(chance, rows) @ self.document)))


def document_features(chance: np.ndarray, rows: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0.0], np.cumsum(chance)))
    amount = total[rows[1:]] - total[rows[:-1]]
    most = np.zeros(len(rows) - 1)
    filled = rows[1:] > rows[:-1]
    if filled.any():
        most[filled] = np.maximum.reduceat(chance, rows[:-1][filled])
    share = amount / np.maximum(1, np.diff(rows))
    return np.stack((np.ones(len(most)), most, np.log1p(amount), np.sqrt(share)), axis=1)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton steps, lightly regularised."""
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ beta))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1.0 * np.eye(len(beta))
        beta += np.linalg.solve(curve, x.T @ (weight * (y - p)) - 1.0 * beta)
    return beta


def _token_labels(tokens: list[Tokens], toxic: list[np.ndarray]) -> list[np.ndarray]:
    size = 1 << FEATURE_BITS
    seen = np.zeros((2, size))
    for part, labels in zip(tokens, toxic):
        row = np.repeat(np.arange(len(labels)), np.diff(part.rows))
        for feature in part.features:
            pairs = np.unique(row * size + feature)
            for label in (0, 1):
                seen[label] += np.bincount(pairs[labels[pairs // size] == label] % size,
                                           minlength=size)
    totals = np.array([sum((t == label).sum() for t in toxic) for label in (0, 1)])
    ratio = ((seen[1] + 0.5) / (totals[1] + 1)) / ((seen[0] + 0.5) / (totals[0] + 1))
    chance, found = totals[1] / totals.sum(), seen.sum(axis=0)
    excess = seen[1] - chance * found
    telling = (ratio >= MIN_RATIO) & (
        excess >= MIN_DEVIATIONS * np.sqrt(found * chance * (1 - chance)) + 1e-9)
    return [telling[p.features].any(axis=0) & (np.repeat(t, np.diff(p.rows)) == 1)
            for p, t in zip(tokens, toxic)]


def fit_field(texts: pa.Array, toxic: np.ndarray, share: float, epochs: int = 12) -> Field:
    """Fit the field to labelled texts; ``share`` is the part of toxic ones among all labels."""
    tokens, labels = [], []
    for start, end, bounds, data in pieces(texts):
        tokens.append(tokens_of(bounds, data))
        labels.append(toxic[start:end])
    targets = _token_labels(tokens, labels)
    field = Field(np.zeros(1 << FEATURE_BITS), np.array([-4.0, 0.0, 0.0]), np.zeros(4))
    squares, move_squares = np.full(1 << FEATURE_BITS, 1e-6), np.full(3, 1e-6)
    for _ in range(epochs):
        for part, target in zip(tokens, targets):
            chance = field.marginals(part.features, part.rows)
            error = target - chance
            gradient = np.zeros(1 << FEATURE_BITS)
            for feature in part.features:
                gradient += np.bincount(feature, error, minlength=len(gradient))
            squares += gradient ** 2
            field.weights += 0.5 * gradient / np.sqrt(squares)
            linked = np.ones(len(chance), dtype=bool)
            linked[part.rows[:-1][part.rows[:-1] < len(chance)]] = False
            now, then = np.flatnonzero(linked), np.flatnonzero(linked) - 1
            moves = np.array([
                (target[now] * ~target[then]).sum() - (chance[now] * (1 - chance[then])).sum(),
                (target[now] * target[then]).sum() - (chance[now] * chance[then]).sum(),
                (~target[now] * target[then]).sum() - ((1 - chance[now]) * chance[then]).sum()])
            move_squares += moves ** 2
            field.moves += 0.2 * moves / np.sqrt(move_squares)
    x = np.concatenate([document_features(field.marginals(p.features, p.rows), p.rows)
                        for p in tokens])
    weight = np.where(toxic == 1, share / max(toxic.mean(), 1e-9),
                      (1 - share) / max(1 - toxic.mean(), 1e-9))
    field.document = _logistic(x, toxic, weight)
    return field


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> Field | None:
    """Fit on at most ``FIT_PER_LABEL`` documents of each label whose crc32(doc_id) modulo 5 is
    not 0, picked by hash; None if one label is missing.

    One Spark task fits the field, and only its weights come to the driver.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").where(~held_out(5)).select(
        "doc_id", "toxic").dropDuplicates(["doc_id"])
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    share = counts[1] / (counts[0] + counts[1])
    picked = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(FIT_PER_LABEL) for label in (0, 1)]
    # Of documents that share an id one is taken, so the sample stays within its bound.
    sample = (docs.where("text IS NOT NULL").select("doc_id", "text")
              .join(F.broadcast(picked[0].union(picked[1])), "doc_id")
              .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        toxic = np.concatenate([b["toxic"].to_numpy() for b in rows] or [np.zeros(0)])
        if len(np.unique(toxic)) == 2:
            field = fit_field(pa.concat_arrays([b["text"].cast(pa.large_string()) for b in rows]),
                              toxic, share)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.tobytes()], pa.binary())
                 for part in (field.weights, field.moves, field.document)],
                ["weights", "moves", "document"])

    fitted = (sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
              .mapInArrow(run, "weights binary, moves binary, document binary").collect())
    return Field(*[np.frombuffer(part) for part in fitted[0]]) if fitted else None


def held_out(parts: int):
    """Whether a row's crc32 of its doc_id as text is divisible by ``parts``."""
    digits = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
    return F.crc32(digits) % parts == 0


def score_texts(field: Field | None, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
    """Scores and toxic spans (start, end in code points, and probability) of each text."""
    scores, spans = [np.zeros(0)], []
    texts = texts.fill_null("")
    for start, end, bounds, data in pieces(texts):
        if field is None:
            scores.append(np.zeros(end - start))
            spans += [[] for _ in range(end - start)]
            continue
        tokens = tokens_of(bounds, data)
        chance = field.marginals(tokens.features, tokens.rows)
        scores.append(field.scores(chance, tokens.rows))
        own: list[list[dict]] = [[] for _ in range(end - start)]
        found = np.flatnonzero(chance >= SPAN_PROBABILITY)
        if len(found):
            place = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            row = np.searchsorted(bounds, tokens.starts[found], side="right") - 1
            for r, a, b, p in zip(row.tolist(), place[tokens.starts[found]] - place[bounds[row]],
                                  place[tokens.ends[found]] - place[bounds[row]], chance[found]):
                own[r].append({"start": int(a), "end": int(b), "probability": float(p)})
        spans += own
    return np.concatenate(scores), spans


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs`` by its text alone.

    Returns doc_id, held_out (its label was not learned from), score (0 to 1), predicted (1 from
    0.5 on) and spans, the toxic passages found. Null and empty texts are scored like a text
    without toxic words; without labels of both kinds every score is 0.
    """
    field = fit_on_labels(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, spans = score_texts(field, batch["text"])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()),
                                       ("probability", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(scores),
                 pa.array((scores >= 0.5).astype(np.int32)), pa.array(spans, kind)],
                ["doc_id", "held_out", "score", "predicted", "spans"])

    return docs.select("doc_id", held_out(5).alias("held_out"), "text").mapInArrow(
        run, "doc_id long, held_out boolean, score double, predicted int, "
             "spans array<struct<start: long, end: long, probability: double>>")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not predicted toxic, with all their columns.

    Null and empty texts are judged like a text without toxic words, repeated rows each by itself;
    without labels of both kinds all rows stay.
    """
    field = fit_on_labels(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score_texts(field, batch["text"])[0] < 0.5))

    return docs.mapInArrow(run, docs.schema)


def toxicity(spark: SparkSession, path: str) -> DataFrame:
    """Score the ``documents`` table, learning from ``labels``."""
    return score_toxicity(read_table(spark, path, "documents"),
                          read_table(spark, path, "labels")).drop("spans")
