"""Alignment of two tokenizers over the same texts: which tokens of one cover tokens of the other.

The first tokenizer is a byte-level one of the ``tokenizers`` library, the second a
``sentencepiece`` model with byte fallback. Each gives the place of its tokens in the text: one in
characters, the other as spans of bytes. These places are coarse where a character is cut
into several tokens; there the tokens' own bytes tell how far each reaches. Where tokens of both
end at the same byte, the text is cut into groups.

Both tokenizers treat what follows a blank on its own, so a task aligns distinct words, many at a
time; their tokens' bytes alone tell where they end. Only texts that can't be taken word by word
are aligned by the places that the tokenizers give.
Counts over the whole collection go by blocks of texts: a block has each of its pairs once, with a
number, and its texts as sequences of these numbers.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bursar.llm.textio import keyed_text, read_table, stored, tokenizer_path

BLOCK_LINKS = 3_000_000  # links of the texts whose pairs are numbered together
KEPT_WORDS = 50_000  # after these a task forgets the words it hasn't met since the last time
_ROWS = 256  # texts returned at a time
LOT = 1000  # stretches tokenized at once: their tokens take many times the memory of the result
_ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, groups string, links binary")
_CUTS = re.compile(r"(?<=\S)(?= )").split  # before a blank that ends a word


class Aligned(NamedTuple):
    """Tokens of one stretch of text."""

    sizes: int  # tokens of both tokenizers, a << 32 | b
    groups: str  # a1,a2|b1;a3|b2,b3
    links: bytes  # per group its last tokens, which end together: a << 32 | b as 64-bit integers


Kept = tuple[int, str, bytes]  # the same for a word, as a plain tuple, which takes less memory
NOTHING = Aligned(0, "", b"")


def _byte_level_characters() -> dict[str, int]:
    """The characters that byte-level vocabularies write bytes with: printable Latin-1 characters
    stand for themselves, other bytes for the characters from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def refined_ends(coarse: list[int], tokens: list[bytes]) -> list[int]:
    """Where each token ends, in bytes. ``coarse`` has the ends of the characters that tokens
    belong to; tokens that share a character with the next one end after their own bytes."""
    ends, at = [], 0
    for i, (end, token) in enumerate(zip(coarse, tokens)):
        shared = i + 1 < len(coarse) and coarse[i + 1] == end or end <= at
        at = at + len(token) if shared else end
        ends.append(at)
    return ends


def _spelled(tokens: dict[int, bytes] | list[bytes], ids: np.ndarray, sizes: np.ndarray) \
        -> Iterator[bytes]:
    """The bytes of words with ``sizes`` tokens each."""
    parts = map(tokens.__getitem__, ids.tolist())
    return (b"".join(islice(parts, size)) for size in sizes.tolist())


class Aligner(dict):
    """Alignments of stretches of text, each with a blank in front, kept by stretch; None where
    the tokens' bytes are not those of the text."""

    def __init__(self, byte_level: str, pieces: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(byte_level)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._b = SentencePieceProcessor(model_file=pieces)
        spelled, names = _byte_level_characters(), self._a.get_vocab()
        self._a_bytes = {i: bytes(spelled[c] for c in name) if all(c in spelled for c in name)
                         else name.encode() for name, i in names.items()}
        self._b_bytes = [bytes([int(piece[3:5], 16)]) if self._b.is_byte(i)
                         else piece.replace("▁", " ").encode()
                         for i, piece in enumerate(map(self._b.id_to_piece,
                                                       range(self._b.vocab_size())))]
        self._names = list(map(str, range(max(*self._a_bytes, len(self._b_bytes)) + 1)))
        self._a_sizes = np.zeros(len(self._names), np.int64)
        self._a_sizes[list(self._a_bytes)] = list(map(len, self._a_bytes.values()))
        self._b_sizes = np.array(list(map(len, self._b_bytes)))
        self._listed = np.array([[f"{name}{mark}".encode() for name in self._names]
                                 for mark in ",|;\n"])  # ids with what may follow them
        self._older: dict[str, Kept | None] = {}
        # Words can be taken one by one only if no piece goes on after a blank.
        self._by_word = not any(b" " in piece.lstrip(b" ") for piece in self._b_bytes)

    def _align(self, words: list[str]) -> Iterator[Kept | None]:
        for start in range(0, len(words), LOT):
            lot = words[start:start + LOT]
            a = self._a.encode(lot, is_pretokenized=True, add_special_tokens=False)
            a_ids, a_sizes = np.array(a.ids), np.bincount(a.word_ids, minlength=len(lot))
            # The model puts a blank in front by itself.
            b = self._b.encode([w[1:] for w in lot], num_threads=1)
            b_sizes = np.array(list(map(len, b)))
            b_ids = np.fromiter(chain.from_iterable(b), np.int64, b_sizes.sum())
            same = np.array([x == y == word.encode() for word, x, y in zip(
                lot, _spelled(self._a_bytes, a_ids, a_sizes),
                _spelled(self._b_bytes, b_ids, b_sizes))])
            found = self._cut(a_ids[np.repeat(same, a_sizes)], a_sizes[same],
                              b_ids[np.repeat(same, b_sizes)], b_sizes[same])
            yield from (next(found) if equal else None for equal in same.tolist())

    def _cut(self, a_ids: np.ndarray, a_sizes: np.ndarray, b_ids: np.ndarray,
             b_sizes: np.ndarray) -> Iterator[Kept]:
        """Groups of words whose tokens by both tokenizers have the same bytes; sizes are the
        words' numbers of tokens."""
        _, a_last, b_last = np.intersect1d(
            np.cumsum(self._a_sizes[a_ids]), np.cumsum(self._b_sizes[b_ids]), assume_unique=True,
            return_indices=True)  # the last tokens of each group
        links = (a_ids[a_last] << 32 | b_ids[b_last]).tobytes()
        words = np.cumsum(b_sizes) - 1  # the last tokens of each word
        a_marks, b_marks = np.zeros(len(a_ids), int), np.zeros(len(b_ids), int)
        a_marks[a_last], b_marks[b_last], b_marks[words] = 1, 2, 3
        # A group's tokens by the first tokenizer come before those by the second.
        a_place, b_place = np.arange(len(a_ids)), np.arange(len(b_ids))
        a_place += np.append(0, b_last + 1)[np.searchsorted(a_last, a_place)]
        b_place += a_last[np.searchsorted(b_last, b_place)] + 1
        listed = np.empty(len(a_ids) + len(b_ids), self._listed.dtype)
        listed[a_place], listed[b_place] = self._listed[a_marks, a_ids], self._listed[b_marks, b_ids]
        ends = 8 * (np.searchsorted(b_last, words) + 1)
        return zip((a_sizes << 32 | b_sizes).tolist(),
                   listed.tobytes().translate(None, b"\0").decode().split("\n"),
                   map(links.__getitem__, map(slice, [0, *ends[:-1].tolist()], ends.tolist())))

    def _align_whole(self, text: str) -> Aligned | None:
        a = self._a.encode(text, add_special_tokens=False)
        b = self._b.encode(text[1:], return_type="offset_mapping", return_bytes=True)
        return self._groups(text, a.ids, [end for _, end in a.offsets],
                            b["ids"], [end + 1 for _, end in b["offsets"]])

    def _groups(self, text: str, a_ids: list[int], a_ends: list[int], b_ids: list[int],
                b_ends: list[int]) -> Aligned | None:
        data = text.encode()
        a_bytes = [self._a_bytes[i] for i in a_ids]
        b_bytes = [self._b_bytes[i] for i in b_ids]
        if b"".join(a_bytes) != data or b"".join(b_bytes) != data:
            return None
        if len(data) != len(text):  # some characters have several bytes, and may be cut
            size = [0, *accumulate(len(c.encode()) for c in text)]
            a_ends = refined_ends([size[end] for end in a_ends], a_bytes)
            b_ends = refined_ends(b_ends, b_bytes)
        a_names, b_names = [self._names[i] for i in a_ids], [self._names[i] for i in b_ids]
        groups, links = [], []
        from_a = from_b = 0
        places = dict(zip(b_ends, range(1, len(b_ends) + 1)))
        for to_a, end in enumerate(a_ends, 1):
            if end in places:
                to_b = places[end]
                groups.append(",".join(a_names[from_a:to_a]) + "|" + ",".join(b_names[from_b:to_b]))
                links.append(a_ids[to_a - 1] << 32 | b_ids[to_b - 1])
                from_a, from_b = to_a, to_b
        return Aligned(len(a_ids) << 32 | len(b_ids), ";".join(groups),
                       array("q", links).tobytes())

    def align(self, texts: list[str]) -> list[Aligned]:
        """The alignments of whole texts; without tokens where a text is empty or bytes differ."""
        cut = [_CUTS(f" {t}") if t and self._by_word else [] for t in texts]
        if len(self) > KEPT_WORDS:
            self._older = dict(self)
            self.clear()
        new = set(chain.from_iterable(cut)).difference(self)
        self.update((word, self._older[word]) for word in new.intersection(self._older))
        new = list(new.difference(self._older))
        self.update(zip(new, self._align(new)))
        return [self._whole(text, list(map(self.__getitem__, words))) if text else NOTHING
                for text, words in zip(texts, cut)]

    def _whole(self, text: str, parts: list[Kept | None]) -> Aligned:
        if not parts or None in parts:
            return self._align_whole(f" {text}") or NOTHING
        sizes, groups, links = zip(*parts)
        return Aligned(sum(sizes), ";".join(groups), b"".join(links))


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(byte_level, pieces)


def align_texts(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its tokens by both tokenizers, in groups.

    Each text is taken with a blank in front, and strings of special tokens as plain text. Returns
    doc_id, n_a and n_b (tokens by either), n_groups, groups (``a1,a2|b1;a3|b2,b3``, ids in
    order) and links (per group its last two ids, which end together, as ``a << 32 | b`` in
    little-endian 64-bit integers). Null and empty texts, and those that a tokenizer doesn't give
    back byte for byte, have no tokens. Repeated rows are returned each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                part = batch.slice(start, _ROWS)
                found = aligner.align(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([f.sizes >> 32 for f in found], pa.int64()),
                     pa.array([f.sizes & 0xFFFFFFFF for f in found], pa.int64()),
                     pa.array([len(f.links) // 8 for f in found], pa.int64()),
                     pa.array([f.groups for f in found], pa.string()),
                     pa.array([f.links for f in found], pa.binary())],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return keyed_text(docs, "doc_id").mapInArrow(run, _ALIGNED)


_BLOCKS = ("block long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
           "numbers binary, pairs array<long>, uses array<long>")


def _number_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with their links as numbers within a block, and then the pairs of the block."""
    columns = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
    block = TaskContext.get().partitionId() << 33
    schema = pa.schema([
        ("block", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
        ("n_groups", pa.int64()), ("groups_sha256", pa.string()), ("numbers", pa.binary()),
        ("pairs", pa.list_(pa.int64())), ("uses", pa.list_(pa.int64()))])

    def close() -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        links = table["links"].to_pylist()
        pairs, uses = np.unique(np.frombuffer(b"".join(links), "<i8"), return_counts=True)
        # Text by text, so that no second array as long as the block is needed.
        packed = [np.searchsorted(pairs, np.frombuffer(own, "<i8")).astype("<u4").tobytes()
                  for own in links]
        rows, nothing = len(table), pa.nulls
        yield from pa.Table.from_arrays(
            [pa.array(np.full(rows, block)), *[table[c] for c in columns],
             pa.array(packed, pa.binary()), nothing(rows, schema.field("pairs").type),
             nothing(rows, schema.field("uses").type)], schema=schema).to_batches()
        yield pa.RecordBatch.from_pylist(
            [{"block": block, "pairs": pairs, "uses": uses}], schema=schema)

    held, size = [], 0
    for batch in batches:
        for start in range(0, len(batch), _ROWS):
            held.append(batch.slice(start, _ROWS))
            size += pc.sum(held[-1]["n_groups"]).as_py()
            if size >= BLOCK_LINKS:
                yield from close()
                held, size, block = [], 0, block + 1
    if held:
        yield from close()


def _add_up(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Per text of a block the sum of its links' counts, and how many of them are their best."""
    order = np.argsort(pairs["number"].to_numpy())
    counts = pairs["count"].to_numpy()[order]
    best = pairs["best"].to_numpy()[order]
    numbers = [np.frombuffer(n, "<u4") for n in texts["numbers"].to_pylist()]
    return texts.drop_columns(["block", "numbers"]).append_column(
        "n_best", pa.array([int(best[n].sum()) for n in numbers], pa.int64())).append_column(
        "count_sum", pa.array([int(counts[n].sum()) for n in numbers], pa.int64()))


def link_counts(aligned: DataFrame) -> DataFrame:
    """How well each text's links agree with the whole collection.

    ``aligned`` comes from ``align_texts``. The count of a pair of ids is the number of links that
    hold it in all texts. Returns doc_id, n_a, n_b, n_groups, groups_sha256 (of ``groups``; empty
    without tokens), n_best (links whose pair is the most frequent of its second id, ties
    included) and count_sum (counts summed over the text's links).
    """
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise(F.lit(""))
    blocks = stored(aligned.select("doc_id", "n_a", "n_b", "n_groups",
                                   digest.alias("groups_sha256"), "links")
                    .mapInArrow(_number_links, _BLOCKS))
    numbered = (blocks.where("pairs IS NOT NULL")
                .select("block", F.posexplode(F.arrays_zip("pairs", "uses")).alias("number", "p"))
                .select(F.col("block").alias("in_block"), "number", F.col("p.pairs").alias("pair"),
                        F.col("p.uses").alias("uses")))
    second = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    # At most one row for each id of the first tokenizer meets in a group of this window.
    counts = (numbered.groupBy("pair").agg(F.sum("uses").alias("count"))
              .withColumn("best", F.col("count") == F.max("count").over(
                  Window.partitionBy(second))))
    known = numbered.join(counts, "pair").select("in_block", "number", "count",
                                                 F.col("best").cast("long").alias("best"))
    texts = blocks.where("pairs IS NULL").drop("pairs", "uses")
    return texts.groupBy("block").cogroup(known.groupBy("in_block")).applyInArrow(
        _add_up, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
                 "n_best long, count_sum long")


def aligned_documents(spark: SparkSession, path: str) -> DataFrame:
    """Alignment figures of the ``documents`` table for a byte-level and a piece vocabulary."""
    aligned = align_texts(read_table(spark, path, "documents"),
                          tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    return link_counts(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best",
        "count_sum", "groups_sha256")
