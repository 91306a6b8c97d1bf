"""Packing documents into training sequences of a fixed number of tokens.

Full sequences are cut off long documents; what is left of each goes online to the fill level
that keeps the sum of squared counts of partly filled sequences smallest (the sum-of-squares
rule), tracked in an array with one count per level. What is still open when a task ends is cut
to fill sequences up, the last of them at powers of two.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from bursar.llm.textio import keyed_text, read_table, tokenizer_path
from bursar.llm.word_tokens import word_encoder

SEQUENCE_TOKENS = 2048
END_ID = 1
_ROWS = 512  # documents encoded at a time

Piece = tuple[int | None, int, bytes, int]  # doc_id, start, ids, tokens of the document


class SumOfSquaresPacker:
    """Places pieces online; ``rows`` collects (piece, sequence number, offset) once settled."""

    def __init__(self, capacity: int, first_sequence: int):
        self._capacity = capacity
        self._next = first_sequence
        self._counts = np.zeros(capacity + 1, dtype=np.int64)
        self._open: dict[int, list[list[Piece]]] = {}
        self.rows: list[tuple[Piece, int, int]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Cut the document's ids into full sequences and place the rest."""
        total, full = len(ids) // 4, 4 * self._capacity
        for start in range(0, len(ids) - full + 1, full):
            self._close([(doc_id, start // 4, ids[start:start + full], total)])
        if rest := len(ids) % full:
            self._place((doc_id, total - rest // 4, ids[-rest:], total))

    def _place(self, piece: Piece) -> None:
        size = len(piece[2]) // 4
        counts = self._counts
        # Moving a sequence from level h to h + size changes the sum of squares by twice
        # counts[h + size] - counts[h] + 1; a full sequence no longer counts.
        change = 2 * (counts[size:] - counts[:len(counts) - size] + 1)
        change[-1] = 1 - 2 * counts[self._capacity - size]
        change[counts[:len(counts) - size] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * counts[size] + 1  # a new sequence
        level = int(np.argmin(change))
        held = []
        if level:
            held = self._open[level].pop()
            counts[level] -= 1
        held.append(piece)
        if level + size == self._capacity:
            self._close(held)
        else:
            self._open.setdefault(level + size, []).append(held)
            counts[level + size] += 1

    def _close(self, held: list[Piece]) -> None:
        offset = 0
        for piece in held:
            self.rows.append((piece, self._next, offset))
            offset += len(piece[2]) // 4
        self._next += 1

    def finish(self) -> None:
        """Cut what open sequences hold into full ones, and the rest at powers of two."""
        left = [p for level in sorted(self._open) for held in self._open[level] for p in held]
        tokens = sum(len(p[2]) for p in left) // 4
        held, room = [], 0
        for doc_id, start, ids, total in left:
            while ids:
                if not room:
                    room = min(self._capacity, 1 << (tokens.bit_length() - 1))
                    tokens -= room
                part, ids = ids[:4 * room], ids[4 * room:]
                held.append((doc_id, start, part, total))
                start += len(part) // 4
                room -= len(part) // 4
                if not room:
                    self._close(held)
                    held = []
        self._open.clear()
        self._counts[:] = 0


def _pack(tokenizer: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        packer = SumOfSquaresPacker(capacity, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                part = batch.slice(start, _ROWS)
                for doc_id, ids in zip(part["doc_id"].to_pylist(),
                                       encoder.encode(part["text"].to_pylist())):
                    packer.add(doc_id, ids + END_ID.to_bytes(4, "little"))
                yield _rows(packer)
        packer.finish()
        yield _rows(packer)
    return run


def _rows(packer: SumOfSquaresPacker) -> pa.RecordBatch:
    rows, packer.rows = packer.rows, []
    columns = [[p[0] for p, _, _ in rows], [p[1] for p, _, _ in rows],
               [len(p[2]) // 4 for p, _, _ in rows], [crc32(p[2]) for p, _, _ in rows],
               [p[3] for p, _, _ in rows], [s for _, s, _ in rows], [o for _, _, o in rows]]
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.int64()) for c in columns]
        + [pa.array([p[2] for p, _, _ in rows], pa.binary())], [*names, "ids"])


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every document, an end id after each, into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, start (the document's tokens before it), length,
    ids_crc32, doc_tokens, sequence_id, offset and ids (little-endian 32-bit). A null or empty
    text is its end id alone; repeated rows are packed each. Sequences are filled within a task,
    so nothing is shuffled; a sequence is full or its length is a power of two.
    """
    return keyed_text(docs, "doc_id").mapInArrow(
        _pack(tokenizer, capacity),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
        "sequence_id long, offset long, ids binary")


def packed_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Where each piece of the ``documents`` table goes when packed to 2048 tokens."""
    return pack_documents(read_table(spark, path, "documents"),
                          tokenizer_path("word_bpe_49k.json")).drop("ids")
