"""Token counts of texts, with a stored cache keyed by content and tokenizer version."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.llm.textio import keyed_text, read_table, tokenizer_path
from bursar.llm.word_tokens import word_encoder
from bursar.session import checkpoint_dir

TOKEN_LIMIT = 1024
_CACHE_SCHEMA = "digest string, n_tokens long, version string"
_ROWS = 512  # texts encoded at a time


def _first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each digest's first row in the task."""
    seen: set[str] = set()
    for batch in batches:
        keep = []
        for digest in batch["digest"].to_pylist():
            keep.append(digest not in seen)
            seen.add(digest)
        yield batch.filter(pa.array(keep, pa.bool_()))


def _count(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        last = None
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                part = batch.slice(start, _ROWS)
                digests = part["digest"].to_pylist()
                new = [d != p for d, p in zip(digests, [last, *digests])]  # sorted by digest
                last = digests[-1]
                part = part.filter(pa.array(new))
                counts = [len(ids) // 4 for ids in encoder.encode(part["text"].to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part["digest"], pa.array(counts, pa.int64())], ["digest", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """Tokens of every row of ``docs``, encoding only texts that ``cache`` doesn't know.

    ``cache`` is a folder on shared storage, made if missing; counts of new texts are appended
    to it under a digest of the tokenizer file, so another version never reuses them. Returns
    doc_id, n_bytes, n_tokens and over_limit (more than ``TOKEN_LIMIT`` tokens). Null texts are
    empty and have no tokens; repeated rows are returned each.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    spark.createDataFrame([], _CACHE_SCHEMA).write.mode("append").parquet(cache)

    def known() -> DataFrame:
        return (spark.read.schema(_CACHE_SCHEMA).parquet(cache)
                .where(F.col("version") == version)
                .groupBy("digest").agg(F.min("n_tokens").alias("n_tokens")))

    text = keyed_text(docs, "doc_id").withColumn("digest", F.sha2("text", 256))
    (text.select("digest", "text").mapInArrow(_first_copies, "digest string, text string")
     .repartition("digest").join(known(), "digest", "left_anti")
     .sortWithinPartitions("digest")
     .mapInArrow(_count(tokenizer), "digest string, n_tokens long")
     .withColumn("version", F.lit(version)).write.mode("append").parquet(cache))
    return (text.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest")
            .join(known(), "digest")
            .select("doc_id", "n_bytes", "n_tokens",
                    (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")))


def token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Token counts of the ``documents`` table, with a new cache in the checkpoint folder."""
    return count_tokens(read_table(spark, path, "documents"), tokenizer_path("byte_bpe_50k.json"),
                        f"{checkpoint_dir(spark)}/token-counts-{uuid4().hex}")
