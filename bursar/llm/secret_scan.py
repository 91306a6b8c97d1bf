"""Secrets in texts: a keyword automaton finds where to look, anchored patterns read what is
there, and checksums inside some kinds of secrets are validated."""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import product
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bursar.llm.textio import keyed_text, read_table

# Kinds in the order of their spans at one place; the first three need no checksum.
KINDS = ["assign", "access", "hex", "token", "card"]
_PATTERNS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                         r"([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
    "token": re.compile(r"(?:gh[oprsu]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
    "card": re.compile(r"[0-9]{13,19}(?![0-9])"),
}
_KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "api_key", "apikey"],
    "access": ["akia"],
    "token": ["gho_", "ghp_", "ghr_", "ghs_", "ghu_", "npm_"],
}
_DIGITS62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
MASK = "[secret]"


def _luhn(digits: str) -> bool:
    """Whether a card number's last digit fits the others."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _token_checksum(body: str, check: str) -> bool:
    """Whether the last six characters are the CRC-32 of the others in base 62."""
    value = 0
    for c in check:
        value = 62 * value + _DIGITS62.index(c)
    return value == crc32(body.encode())


def _valid(kind: str, found: re.Match) -> bool:
    if kind == "assign":
        return len(found[2]) >= 12
    if kind == "access":
        return len(found[0]) >= 18
    if kind == "hex":
        return len(found[0]) >= 16
    if kind == "token":
        return _token_checksum(found[1], found[2])
    return _luhn(found[0]) and len(set(found[0])) > 1


@lru_cache(maxsize=1)
def _automaton():
    """Keywords of all kinds; runs of hexadecimal digits are noticed by any four of them."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for digits in product("0123456789abcdef", repeat=4):
        found.add_word("".join(digits), ("hex", 4))
    for kind, keywords in _KEYWORDS.items():
        for word in keywords:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def find_secrets(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret in ``text``, in code points, by start and kind.

    Matches of one kind don't overlap, the leftmost first, and one that fails its length or
    checksum still uses up its characters.
    """
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    free = dict.fromkeys(KINDS, 0)
    found = []
    for last, (kind, length) in _automaton().iter(lowered):
        start = last + 1 - length
        if kind == "hex":
            if start < free["hex"] and start < free["card"]:
                continue
            kinds = ["hex", "card"]
        else:
            kinds = [kind]
        for each in kinds:
            at = start
            if at < free[each]:
                continue
            if each == "hex":  # a run shorter than four digits can't matter; find its start
                while at > free[each] and text[at - 1] in "0123456789abcdef":
                    at -= 1
            elif each == "card" and at and text[at - 1].isdigit():
                continue
            match = _PATTERNS[each].match(text, at)
            if match:
                free[each] = match.end()
                if _valid(each, match):
                    found.append((match.start(), each, match.end()))
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[1])))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            found = find_secrets(text.as_py())
            spans = [f"{kind}:{start}:{end}" for start, kind, end in found]
            base = [s for s, f in zip(spans, found) if f[1] in KINDS[:3]]
            counts = [sum(f[1] == kind for f in found) for kind in KINDS[:3]]
            rows.append((*counts, hashlib.sha256(",".join(base).encode()).hexdigest(),
                         ",".join(spans)))
        columns = list(zip(*rows)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns[:3]),
             *(pa.array(c, pa.string()) for c in columns[3:])],
            ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every row of ``docs``.

    Returns doc_id, the numbers n_assign, n_access and n_hex, base_sha256 (digest of these three
    kinds' spans) and spans: ``kind:start:end`` in code points, comma-joined, including
    checksummed access tokens and card numbers. Null and empty texts have none; repeated rows
    are scanned each.
    """
    return keyed_text(docs, "doc_id").mapInArrow(
        _scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, "
               "spans string")


def mask_text(text: str) -> str:
    """``text`` with each secret, or run of overlapping ones, replaced by ``MASK``."""
    out, at = [], 0
    covered = 0
    for start, _, end in find_secrets(text):
        if start >= covered:
            out += [text[at:start], MASK]
        covered = at = max(covered, end)
    return "".join(out) + text[at:] if out else text


def _mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t if t is None else mask_text(t) for t in batch["text"].to_pylist()]
        names = batch.schema.names
        columns = [pa.array(texts, pa.string()) if n == "text" else batch[n] for n in names]
        yield pa.RecordBatch.from_arrays(columns, names)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with the secrets in ``text`` masked."""
    return docs.mapInArrow(_mask, docs.schema)


def secrets_in_documents(spark: SparkSession, path: str) -> DataFrame:
    """Secrets in the ``documents`` table."""
    return scan_secrets(read_table(spark, path, "documents"))
