"""Token ids on disk as small grammars, readable from any position.

Documents are written in ascending order of doc_id. Consecutive ones make up a shard, and each
shard is compressed by Re-Pair: frequent pairs of neighbouring symbols are replaced by new
symbols, again and again, and the rules are stored with what is left. Each symbol's expansion
length is stored too, so a reader finds the symbols that cover a range of tokens and expands only
those. Pairs never cross documents.

The files are a Parquet table with one row per shard, so that shards are found and read by Spark
on any storage; ``rules``, ``lengths`` and ``symbols`` are little-endian 32-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bursar.llm.textio import keyed_text, read_table, tokenizer_path
from bursar.llm.word_tokens import word_encoder
from bursar.session import checkpoint_dir

END_ID = 2
SHARD_TOKENS = 1 << 20
LEAST_USES = 4  # a rule takes as much room as it saves when it is used three times
_ROWS = 512  # documents encoded at a time
_HASH_BITS = 20
_SCHEMA = ("part int, shard int, n_tokens long, first_symbol long, doc_ids array<long>, "
           "doc_tokens array<long>, rules binary, lengths binary, symbols binary")


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair over ``ids``; ``ends`` tells where documents end.

    Each round replaces every pair that is more frequent than the pairs it overlaps. Counts for
    that choice are kept by hash; a pair becomes a rule by its exact number of uses. Returns the
    first new symbol, the pairs behind the new symbols, their expansion lengths, and the symbols
    left.
    """
    first = int(ids.max()) + 1 if len(ids) else 0
    symbols, rules = ids.astype(np.uint32), []
    lengths = np.ones(first, dtype=np.uint32)
    while len(symbols) > 1:
        hashed = (symbols[:-1] * np.uint32(0x9E3779B1) ^ symbols[1:] * np.uint32(0x85EBCA77))
        hashed >>= np.uint32(32 - _HASH_BITS)
        uses = np.bincount(hashed, minlength=1 << _HASH_BITS)[hashed]
        uses[ends[:-1]] = 0
        around = np.concatenate(([0], uses, [0]))
        chosen = np.flatnonzero((uses >= LEAST_USES) & (uses > around[:-2]) & (uses >= around[2:]))
        pairs = symbols[chosen].astype(np.uint64) << np.uint64(32) | symbols[chosen + 1]
        rule, place, count = np.unique(pairs, return_inverse=True, return_counts=True)
        frequent = count >= LEAST_USES
        if not frequent.any():
            break
        number = (len(lengths) + np.cumsum(frequent) - 1).astype(np.uint32)
        rule = np.stack([rule >> np.uint64(32), rule & np.uint64(0xFFFFFFFF)], axis=1)[frequent]
        rules.append(rule.astype(np.uint32))
        lengths = np.concatenate([lengths, lengths[rules[-1]].sum(axis=1, dtype=np.uint32)])
        used = frequent[place]
        chosen, before = chosen[used], len(symbols)
        symbols[chosen] = number[place[used]]
        ends = ends.copy()
        ends[chosen] = ends[chosen + 1]
        keep = np.ones(before, dtype=bool)
        keep[chosen + 1] = False
        symbols, ends = symbols[keep], ends[keep]
        if len(chosen) * 200 < before:  # what is left would hardly shrink
            break
    return (first, np.concatenate([np.zeros((0, 2), np.uint32), *rules]), lengths[first:], symbols)


def expand(symbols: np.ndarray, first: int, rules: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for; symbols from ``first`` on are replaced by ``rules``."""
    while len(new := np.flatnonzero(symbols >= first)):
        sizes = np.ones(len(symbols), dtype=np.int64)
        sizes[new] = 2
        at = (np.cumsum(sizes) - sizes)[new]
        pairs = rules[symbols[new] - first]
        symbols = np.repeat(symbols, sizes)
        symbols[at], symbols[at + 1] = pairs[:, 0], pairs[:, 1]
    return symbols


def expand_range(symbols: np.ndarray, first: int, rules: np.ndarray, lengths: np.ndarray,
                 start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a shard, expanding only the symbols that cover them."""
    sizes = np.ones(len(symbols), dtype=np.int64)
    new = symbols >= first
    sizes[new] = lengths[symbols[new] - first]
    ends = np.cumsum(sizes)
    low, high = np.searchsorted(ends, [start, stop - 1], side="right") if stop > start else (0, -1)
    skipped = start - int(ends[low] - sizes[low]) if stop > start else 0
    return expand(symbols[low:high + 1], first, rules)[skipped:skipped + stop - start]


def _write(tokenizer: str, end_id: int, shard_tokens: int):
    end = end_id.to_bytes(4, "little")

    def shard(number: int, doc_ids: list[int | None], texts: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(texts), "<u4")
        sizes = [len(t) // 4 for t in texts]
        ends = np.zeros(len(ids), dtype=bool)
        ends[np.cumsum(sizes) - 1] = True
        first, rules, lengths, symbols = compress(ids, ends)
        row = {"part": TaskContext.get().partitionId(), "shard": number, "n_tokens": len(ids),
               "first_symbol": first, "doc_ids": doc_ids, "doc_tokens": sizes,
               "rules": rules.astype("<u4").tobytes(), "lengths": lengths.astype("<u4").tobytes(),
               "symbols": symbols.astype("<u4").tobytes()}
        return pa.RecordBatch.from_pylist([row], schema=pa.schema([
            ("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()),
            ("first_symbol", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
            ("doc_tokens", pa.list_(pa.int64())), ("rules", pa.binary()),
            ("lengths", pa.binary()), ("symbols", pa.binary())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        doc_ids, texts, held, number = [], [], 0, 0
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                part = batch.slice(start, _ROWS)
                for doc_id, ids in zip(part["doc_id"].to_pylist(),
                                       encoder.encode(part["text"].to_pylist())):
                    doc_ids.append(doc_id)
                    texts.append(ids + end)
                    held += len(texts[-1]) // 4
                    if held >= shard_tokens:
                        yield shard(number, doc_ids, texts)
                        doc_ids, texts, held, number = [], [], 0, number + 1
        if texts:
            yield shard(number, doc_ids, texts)
    return run


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID,
                      shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the ids of every text of ``docs`` (doc_id, text), and ``end_id`` after each, to the
    new folder ``folder``, in ascending order of doc_id.

    Null and empty texts are their end id alone. Null doc_ids come first; rows that share a doc_id
    are all written, in an order that depends on their texts only. A shard takes documents until
    it has ``shard_tokens`` ids; a document is never cut, so a long one makes a long shard.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (keyed_text(docs, "doc_id").withColumn("tie", F.xxhash64("text"))
     .repartitionByRange(parts, "doc_id", "tie").sortWithinPartitions("doc_id", "tie")
     .mapInArrow(_write(tokenizer, end_id, shard_tokens), _SCHEMA)
     .write.parquet(folder))


def shard_starts(spark: SparkSession, folder: str) -> DataFrame:
    """The shards of ``folder`` and ``first``, the number of ids in all shards before each.

    Only the counts are read. They are added up within each part and then over the parts, so no
    task sees a row of every shard.
    """
    shards = spark.read.schema(_SCHEMA).parquet(folder)
    order = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    return (shards.select("part", "shard", "n_tokens",
                          F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("inner"))
            .join(F.broadcast(parts), "part")  # one row for each part of the written files
            .select("part", "shard", "n_tokens", (F.col("base") + F.col("inner")).alias("first")))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            rules, symbols = (np.frombuffer(batch[c][row].as_py(), "<u4")
                              for c in ("rules", "symbols"))
            ids = expand(symbols, batch["first_symbol"][row].as_py(), rules.reshape(-1, 2))
            sizes = batch["doc_tokens"][row].values.to_numpy()
            bounds = np.concatenate(([0], np.cumsum(sizes)))
            data, cuts = ids.astype("<u4").tobytes(), (4 * bounds).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_ids"][row].values,
                 pa.array(bounds[:-1] + batch["first"][row].as_py(), pa.int64()),
                 pa.array(sizes, pa.int64()),
                 pa.array([crc32(data[a:b]) for a, b in zip(cuts, cuts[1:])], pa.int64()),
                 pa.array([data[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())],
                ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder``: doc_id, start (ids of all documents before it), n_tokens (its
    end id included), ids_crc32 and ids (little-endian 32-bit)."""
    shards = spark.read.schema(_SCHEMA).parquet(folder)
    return (shards.join(shard_starts(spark, folder).select("part", "shard", "first"),
                        ["part", "shard"])
            .select("first", "first_symbol", "doc_ids", "doc_tokens", "rules", "symbols")
            .mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"))


def read_token_range(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Ids ``start`` to ``stop`` of all ids of ``folder`` in a row, in pieces: (start, ids).

    Only shards that hold some of them are read, and of these only the symbols that cover them are
    expanded. Positions past the end give nothing.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules, lengths, symbols = (np.frombuffer(row[c], "<u4")
                                           for c in ("rules", "lengths", "symbols"))
                low, high = max(start - row["first"], 0), min(stop - row["first"], row["n_tokens"])
                ids = expand_range(symbols, row["first_symbol"], rules.reshape(-1, 2), lengths,
                                   low, high)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["first"] + low], pa.int64()),
                     pa.array([ids.astype("<u4").tobytes()], pa.binary())], ["start", "ids"])

    wanted = shard_starts(spark, folder).where(
        (F.col("first") < stop) & (F.col("first") + F.col("n_tokens") > start))
    return (spark.read.schema(_SCHEMA).parquet(folder)
            .join(wanted.select("part", "shard", "first"), ["part", "shard"])
            .select("first", "n_tokens", "first_symbol", "rules", "lengths", "symbols")
            .mapInArrow(run, "start long, ids binary"))


def stored_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The ``documents`` table written as token files and read back: where each document starts,
    how many ids it has, and their checksum."""
    folder = f"{checkpoint_dir(spark)}/tokens-{uuid4().hex}"
    write_token_files(read_table(spark, path, "documents"), tokenizer_path("word_bpe_49k.json"),
                      folder)
    return read_token_files(spark, folder).drop("ids")
