"""Byte-level BPE encoding of whole collections, each distinct word once, and decoding.

A task cuts its texts into pre-tokens and groups texts into blocks. A block has each of its
words once, with a number, and its texts as sequences of these numbers. The words of all blocks
meet in one shuffle, where each distinct word is encoded once; the ids return to their blocks,
where texts are put together by position.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from bursar.llm.textio import gather, keyed_text, read_table, tokenizer_path
from bursar.llm.word_tokens import CHUNKS

# How texts are split before merging; the pattern belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_CHARACTERS = 16 << 20
KEPT_WORDS = 400_000


def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@lru_cache(maxsize=1)
def _encoding(path: str):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=r"[\s\S]+", mergeable_ranks=_ranks(path),
                             special_tokens={})


@lru_cache(maxsize=1)
def _token_bytes(path: str) -> tuple[np.ndarray, np.ndarray]:
    """The token-byte table: all tokens' bytes in a row, and where each token starts."""
    tokens = {rank: token for token, rank in _ranks(path).items()}
    ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    return (np.frombuffer(b"".join(ordered), np.uint8),
            np.concatenate(([0], np.cumsum([len(t) for t in ordered]))))


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers compressed, low and high bytes apart."""
    return zlib.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


class _WhiteSpaceRun(Exception):
    """A blank is followed by more white space, which pre-tokens may span."""


def _blocks(batches: Iterator[pa.RecordBatch]) \
        -> Iterator[tuple[int, list[str], list[tuple[int | None, np.ndarray]]]]:
    """Blocks of texts: an id, the distinct pre-tokens, and (doc_id, their numbers) per text.

    Ids depend on the words, so a block that came out differently in a repeated task can't be
    taken for another.
    """
    import regex

    split, chunks = regex.compile(PATTERN).findall, CHUNKS.findall
    task = TaskContext.get().partitionId()

    def close() -> tuple[int, list[str], list[tuple[int | None, np.ndarray]]]:
        # Frequent words get small numbers, which pack well.
        words = list(numbers)
        used = np.zeros(len(words), dtype=np.int64)
        for _, found in texts:
            np.add.at(used, found, 1)
        order = np.argsort(-used, kind="stable")
        rank = np.empty(len(words), dtype="<u4")
        rank[order] = np.arange(len(words))
        words = [words[i] for i in order.tolist()]
        digest = hashlib.blake2b(f"{task} {count}".encode(), digest_size=8)
        digest.update("\0".join(words).encode())
        return (int.from_bytes(digest.digest(), "little", signed=True), words,
                [(doc_id, rank[found]) for doc_id, found in texts])

    class Chunks(dict):
        """The numbers of each chunk's pre-tokens; no pre-token crosses chunks."""

        def __missing__(self, chunk: str) -> tuple[int, ...]:
            found = self[chunk] = tuple(numbers[w] for w in split(chunk))
            return found

    class AfterBlank(dict):
        """The same for what follows a blank up to the next one."""

        def __missing__(self, word: str) -> tuple[int, ...]:
            if word.isalpha():
                found = (numbers[f" {word}"],)
            elif word[:-1].isalpha() and word[-1] in ".,;:!?":
                found = (numbers[f" {word[:-1]}"], numbers[word[-1]])
            elif not word or word[0].isspace():
                raise _WhiteSpaceRun
            else:
                found = tuple(numbers[w] for w in split(f" {word}"))
            self[word] = found
            return found

    def numbered(text: str) -> np.ndarray:
        first, *others = text.split(" ")
        try:
            found = [parts[first], *map(after_blank.__getitem__, others)]
        except _WhiteSpaceRun:
            found = map(parts.__getitem__, chunks(text))
        return np.fromiter(chain.from_iterable(found), dtype="<u4")

    numbers: defaultdict[str, int] = defaultdict(lambda: len(numbers))
    parts, after_blank = Chunks(), AfterBlank()
    texts, held, count = [], 0, 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            text = text.as_py()
            texts.append((doc_id, numbered(text)))
            held += len(text)
            if held >= BLOCK_CHARACTERS:
                yield close()
                numbers.clear()
                parts.clear()
                after_blank.clear()
                texts, held, count = [], 0, count + 1
    if texts:
        yield close()


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, words, _ in _blocks(batches):
        for start in range(0, len(words), 50_000):
            part = words[start:start + 50_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(part), block)), pa.array(part, pa.string()),
                 pa.array(np.arange(start, start + len(part), dtype=np.int32))],
                ["word_block", "word", "number"])


def _positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, _, texts in _blocks(batches):
        packed = [_packed(n) for _, n in texts]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(texts), block)), pa.array([d for d, _ in texts], pa.int64()),
             pa.array(packed, pa.binary())], ["block", "doc_id", "positions"])


def _encode(ranks: str):
    """Encode words, and give the ids of a batch back in one row for each block: the words'
    numbers, how many ids each has, and the ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(ranks).encode_ordinary
        known: dict[str, list[int]] = {}
        for batch in batches:
            if len(known) > KEPT_WORDS:
                known.clear()
            found = []
            for word in batch["word"].to_pylist():
                ids = known.get(word)
                if ids is None:
                    ids = known[word] = encode(word)
                found.append(ids)
            blocks, numbers = batch["word_block"].to_numpy(), batch["number"].to_numpy()
            order = np.argsort(blocks, kind="stable")
            own, first = np.unique(blocks[order], return_index=True)
            rows = []
            for part in np.split(order, first[1:]) if len(own) else []:
                ids = [found[i] for i in part.tolist()]
                rows.append([_packed(np.array(column, dtype="<u4")) for column in (
                    numbers[part], [len(i) for i in ids], list(chain.from_iterable(ids)))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, pa.int64()),
                 *[pa.array([row[c] for row in rows], pa.binary()) for c in range(3)]],
                ["word_block", "numbers", "sizes", "ids"])
    return run


def _assemble(texts: pa.Table, words: pa.Table) -> pa.Table:
    numbers, sizes, values = (
        np.concatenate([np.zeros(0, "<u4"), *map(_unpacked, words[c].to_pylist())])
        for c in ("numbers", "sizes", "ids"))
    order = np.argsort(numbers)
    values = gather(values, np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))), order)
    bounds = np.concatenate(([0], np.cumsum(sizes[order], dtype=np.int64)))
    out = []
    for packed in texts["positions"].to_pylist():
        places = _unpacked(packed).astype(np.int64)
        if len(places) and places.max() >= len(order):
            raise RuntimeError("the input's rows came in another order when they were read again; "
                               "write them to a table first")
        out.append(gather(values, bounds, places).tobytes())
    return pa.table({"doc_id": texts["doc_id"], "ids": pa.array(out, pa.binary())})


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """Ids of every row's text by the rank file ``ranks``: (doc_id, ids as little-endian 32-bit).

    Null and empty texts have no ids; strings that look like special tokens are plain text.
    Repeated rows are encoded each. ``docs`` is read twice and must give its rows in the same
    order both times, as a stored table does; otherwise the job fails rather than mix texts up.
    """
    text = keyed_text(docs, "doc_id")
    words = (text.mapInArrow(_words, "word_block long, word string, number int")
             .repartition("word")
             .mapInArrow(_encode(ranks), "word_block long, numbers binary, sizes binary, "
                                  "ids binary"))
    positions = text.mapInArrow(_positions, "block long, doc_id long, positions binary")
    return positions.groupBy("block").cogroup(words.groupBy("word_block")).applyInArrow(
        lambda texts, found: _assemble(texts, found) if len(texts) else
        pa.table({"doc_id": pa.array([], pa.int64()), "ids": pa.array([], pa.binary())}),
        "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``decoded``, the bytes of the ids by the token-byte table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, bounds = _token_bytes(ranks)
        for batch in batches:
            decoded = [gather(values, bounds, np.frombuffer(ids, "<u4").astype(np.int64))
                       .tobytes() for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["ids"], pa.array(decoded, pa.binary())],
                ["doc_id", "ids", "decoded"])

    return encoded.mapInArrow(run, "doc_id long, ids binary, decoded binary")


def encoded_documents(spark: SparkSession, path: str) -> DataFrame:
    """Encode and decode the ``documents`` table; token counts and digests of both results."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    return decode_ids(encode_texts(read_table(spark, path, "documents"), ranks), ranks).selectExpr(
        "doc_id", "cast(octet_length(ids) / 4 as long) AS n_tokens",
        "sha2(ids, 256) AS ids_sha256", "sha2(decoded, 256) AS decoded_sha256")
