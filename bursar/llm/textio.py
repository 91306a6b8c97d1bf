"""Reading text columns in Spark tasks as byte arrays, and hashing their words and substrings.

Texts are handled as UTF-8 bytes in numpy arrays. Documents are taken in pieces of about
``PIECE_BYTES`` (one longer document is a piece of its own), so a task needs memory for one
piece, not for its partition.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.session import checkpoint_dir

PIECE_BYTES = 1 << 20

# Odd multiplier of the substring hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to a new folder under the shared checkpoint folder, and reread."""
    folder = f"{checkpoint_dir(df.sparkSession)}/{uuid4().hex}"
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def keyed_text(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and ``text`` with null texts as empty; other columns are left out."""
    return docs.select(*[F.col(c) for c in keep], F.coalesce("text", F.lit("")).alias("text"))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out, out=out)


@lru_cache(maxsize=1)
def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, size), _powers(_BASE_INVERSE, size)


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))


class SubstringHash:
    """64-bit hashes of any substring of one byte array, from a prefix sum."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(20, int(len(data) + 1).bit_length())
        powers, self._inverse = _tables(size)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[data] * powers[:len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the substrings [start, end); equal substrings have equal hashes."""
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def rolling(self, width: int) -> np.ndarray:
        """Hashes of all substrings of ``width`` bytes, by their start."""
        sums = self._sums
        return mix((sums[width:] - sums[:-width]) * self._inverse[:len(sums) - width])


def gather(values: np.ndarray, bounds: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The slices ``numbers`` of ``values``, one after the other."""
    sizes = bounds[numbers + 1] - bounds[numbers]
    shift = bounds[numbers] - np.concatenate(([0], np.cumsum(sizes)[:-1])).astype(np.int64)
    return values[np.arange(int(sizes.sum())) + np.repeat(shift, sizes)]


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column as its row offsets and its bytes."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return bounds, np.frombuffer(data, np.uint8) if data is not None and data.size else \
        np.zeros(0, np.uint8)


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) \
        -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows of at most ``limit`` bytes together: (first row, end row, bounds, bytes).

    ``bounds`` are the rows' offsets in ``bytes``; a longer text is a piece of its own.
    """
    bounds, data = column_bytes(texts)
    first = 0
    while first < len(texts):
        end = max(first + 1,
                  int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        yield first, end, bounds[first:end + 1] - bounds[first], data[bounds[first]:bounds[end]]
        first = end


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def word_spans(bounds: np.ndarray, data: np.ndarray, gaps: np.ndarray = _IS_SPACE) \
        -> tuple[np.ndarray, np.ndarray]:
    """Byte starts and ends of the words of a piece; ``gaps`` tells the bytes between words."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(gaps[data], out=inside[:-1])
    starts_here = inside.copy()
    starts_here[1:] &= ~inside[:-1]
    row_starts = bounds[:-1][bounds[:-1] < len(data)]
    starts_here[row_starts] = inside[row_starts]
    starts = np.flatnonzero(starts_here)
    # A word ends at the next blank or at the start of the next row.
    stops = ~inside
    stops[row_starts] = True
    stop_at = np.flatnonzero(stops)
    return starts, stop_at[np.searchsorted(stop_at, starts, side="right")]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def words(bounds: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of a piece: the hash of each with A-Z lower-cased, and the rows' bounds in words.

    A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and
    carriage return; it never crosses rows.
    """
    data = lower_ascii(data)
    starts, ends = word_spans(bounds, data)
    return SubstringHash(data)(starts, ends), np.searchsorted(starts, bounds)
