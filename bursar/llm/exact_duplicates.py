"""Groups of documents with exactly the same text, each with the one that stays.

Texts are dealt by length and content hash and inserted whole into compressed radix tries whose
terminal nodes hold the owner, so equality never rests on a hash. Copies met by one task are
merged before the shuffle; after it, texts arrive sorted, and a trie is spilled, that is its
owners are passed on and it is dropped, as soon as its subtree of one length and hash is full.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.llm.textio import keyed_text, read_table

TRIE_BYTES = 32 << 20  # texts one task holds before it passes them on


class _Node:
    __slots__ = ("label", "children", "owner", "size")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, _Node] = {}
        self.owner: int | None = None
        self.size = 0


class RadixTrie:
    """A compressed trie of byte strings; terminal nodes keep an owner and a row count."""

    def __init__(self) -> None:
        self._root = _Node(b"")
        self.held = 0

    def insert(self, key: bytes, owner: int | None, rows: int = 1) -> None:
        """Add ``rows`` rows of the string ``key``; its largest ``owner`` stays, null below all."""
        node, at = self._root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = _Node(key[at:])
                self.held += len(child.label)
            elif not key.startswith(child.label, at):
                child = self._split(node, child, key, at)
            node, at = child, at + len(child.label)
        node.size += rows
        if owner is not None and (node.owner is None or owner > node.owner):
            node.owner = owner

    @staticmethod
    def _split(parent: _Node, child: _Node, key: bytes, at: int) -> _Node:
        """Part ``child`` where ``key`` leaves its label; returns the node of the common part."""
        shared = len(os.path.commonprefix((child.label, key[at:at + len(child.label)])))
        upper = parent.children[key[at]] = _Node(child.label[:shared])
        child.label = child.label[shared:]
        upper.children[child.label[0]] = child
        return upper

    def owners(self) -> Iterator[tuple[bytes, int | None, int]]:
        """Every string with its owner and row count."""
        stack = [(self._root, b"")]
        while stack:
            node, prefix = stack.pop()
            text = prefix + node.label
            if node.size:
                yield text, node.owner, node.size
            stack.extend((child, text) for child in node.children.values())


def _merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct texts of a task, by tries of at most about ``TRIE_BYTES``."""
    def spill(tries: dict[tuple[int, int], RadixTrie]) -> pa.RecordBatch:
        rows = [(*key, *found) for key, trie in tries.items() for found in trie.owners()]
        columns = list(zip(*rows)) or [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)],
            ["n_bytes", "content_hash", "content", "owner", "size"])

    tries: dict[tuple[int, int], RadixTrie] = {}
    held = 0
    for batch in batches:
        for n_bytes, content_hash, content, owner in zip(
                batch["n_bytes"].to_pylist(), batch["content_hash"].to_pylist(),
                batch["content"], batch["doc_id"].to_pylist()):
            trie = tries.setdefault((n_bytes, content_hash), RadixTrie())
            held -= trie.held
            trie.insert(content.as_buffer().to_pybytes(), owner)
            held += trie.held
            if held > TRIE_BYTES:
                yield spill(tries)
                tries, held = {}, 0
    yield spill(tries)


def _merge_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge sorted rows of ``_merge_copies``, one length and hash at a time."""
    trie, key = RadixTrie(), None
    for batch in batches:
        out = []
        for n_bytes, content_hash, content, owner, size in zip(
                batch["n_bytes"].to_pylist(), batch["content_hash"].to_pylist(),
                batch["content"], batch["owner"].to_pylist(), batch["size"].to_pylist()):
            if (n_bytes, content_hash) != key:
                out.extend(trie.owners())
                trie, key = RadixTrie(), (n_bytes, content_hash)
            trie.insert(content.as_buffer().to_pybytes(), owner, size)
        yield _owner_rows(out)
    yield _owner_rows(list(trie.owners()))


def _owner_rows(found: list[tuple[bytes, int | None, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([hashlib.sha256(text).hexdigest() for text, _, _ in found], pa.string()),
         pa.array([owner for _, owner, _ in found], pa.int64()),
         pa.array([size for _, _, size in found], pa.int64())],
        ["text_sha256", "keep_id", "group_size"])


def text_owners(docs: DataFrame) -> DataFrame:
    """One row per distinct text: text_sha256, keep_id (its largest doc_id) and group_size."""
    content = keyed_text(docs, "doc_id").select(
        "doc_id", F.col("text").cast("binary").alias("content"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.xxhash64("text").alias("content_hash"))
    return (content.mapInArrow(_merge_copies, "n_bytes long, content_hash long, content binary, "
                                              "owner long, size long")
            .repartition("n_bytes", "content_hash")
            .sortWithinPartitions("n_bytes", "content_hash")
            .mapInArrow(_merge_tasks, "text_sha256 string, keep_id long, group_size long"))


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with the row of its text that stays.

    Returns doc_id, keep_id (the largest doc_id with that text), group_size (rows with it), kept
    and text_sha256. Null texts count as empty. A null doc_id stays only if all of its text's
    are null; of rows that repeat the kept doc_id and its text, one stays.
    """
    rows = keyed_text(docs, "doc_id").groupBy(
        "doc_id", F.sha2("text", 256).alias("text_sha256")).agg(F.count("*").alias("rows"))
    return (rows.join(text_owners(docs), "text_sha256")
            .withColumn("nth", F.explode(F.sequence(F.lit(1), "rows")))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1))
                    .alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when each text is kept once, with all their columns."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    owners = text_owners(docs).select(F.col("text_sha256").alias("__digest"),
                                      F.col("keep_id").alias("__keep"))
    kept = docs.withColumn("__digest", digest).alias("d").join(
        owners.alias("o"), (F.col("d.__digest") == F.col("o.__digest"))
        & F.col("d.doc_id").eqNullSafe(F.col("o.__keep")), "left_semi")
    return kept.dropDuplicates(["__digest"]).drop("__digest")


def exact_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Group the exact duplicates of the ``documents`` table."""
    return exact_duplicate_groups(read_table(spark, path, "documents"))
