"""Sets of word shingles of documents, as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from bursar.llm.textio import mix, pieces, words

_POSITION_FACTORS = [0x8CB92BA72F3D8DD7, 0xA24BAED4963EE407, 0x9FB21C651E98DF25,
                     0xD6E8FEB86659FD93, 0xE7037ED1A0B428DB]


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each text its distinct ``width``-word shingles, ascending.

    A text of fewer words has its whole word sequence as its one shingle; a text without words
    has none.
    """
    for _, _, bounds, data in pieces(texts):
        hashes, rows = words(bounds, data)
        rolled = np.zeros(len(hashes), dtype=np.uint64)
        for k in range(width):
            factor = np.uint64(_POSITION_FACTORS[k % 5] + 2 * (k // 5))
            rolled[:len(hashes) - k] += hashes[k:] * factor
        rolled = mix(rolled)
        for start, end in zip(rows[:-1].tolist(), rows[1:].tolist()):
            if end - start >= width:
                found = np.sort(rolled[start:end - width + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif end > start:
                factors = np.array(_POSITION_FACTORS * (width // 5 + 1), dtype=np.uint64)
                own = hashes[start:end] * factors[:end - start]
                yield mix(own.sum(dtype=np.uint64, keepdims=True) + np.uint64(end - start))
            else:
                yield np.zeros(0, dtype=np.uint64)
