"""Token files: exact round trips through the grammar, whole and from any position."""

from __future__ import annotations

import random
from uuid import uuid4
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from bursar.llm.textio import tokenizer_path
from bursar.llm.token_files import (compress, expand, expand_range, read_token_files,
                                    read_token_range, write_token_files)

SCHEMA = "doc_id long, text string, part string, first int"  # the last two clash on purpose
TOKENIZER = tokenizer_path("word_bpe_49k.json")


@pytest.mark.parametrize("ids", [
    [], [7], [5] * 1000, [1, 2] * 300 + [2], list(range(50)) * 20,
    random.Random(3).choices(range(6), k=5000)])
def test_grammar_gives_the_ids_back(ids):
    ids = np.array(ids, dtype=np.uint32)
    ends = np.zeros(len(ids), dtype=bool)
    ends[49::50] = True
    first, rules, lengths, symbols = compress(ids, ends)
    assert (expand(symbols, first, rules) == ids).all()
    assert [len(expand(np.array([first + i]), first, rules)) for i in range(len(rules))] \
        == lengths.tolist()
    if len(ids) >= 600:
        assert len(symbols) + 3 * len(rules) < len(ids) / 1.5
    for start in range(0, len(ids), 37):
        for stop in (start, start + 1, start + 90, len(ids)):
            part = expand_range(symbols, first, rules, lengths, start, min(stop, len(ids)))
            assert (part == ids[start:stop]).all()


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(4)
    words = "the cat sat on a mat <|endoftext|> İß naïve 12,5 don't 　 😀".split(" ")
    rows = [(i * 7 % 101, " ".join(pick.choices(words, k=pick.randint(0, 60)))) for i in range(80)]
    return rows + [(200, None), (201, ""), (202, "same"), (202, "same"), (202, "other"),
                   (None, "no id"), (203, "on a mat " * 3000)]


def _wanted(rows):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return [(doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
            for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))]


def test_files_hold_all_documents_in_order(spark, rows, scratch):
    folder = f"{scratch}/tokens-{uuid4().hex}"
    docs = spark.createDataFrame([(*r, "p", 1) for r in rows], SCHEMA).repartition(5)
    write_token_files(docs, TOKENIZER, folder, shard_tokens=300)
    found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    wanted = _wanted(rows)
    assert [r["doc_id"] for r in found] == [doc_id for doc_id, _ in wanted]
    stream, at = [], 0
    for row in found:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert (row["start"], row["n_tokens"]) == (at, len(ids))
        assert row["ids_crc32"] == crc32(row["ids"])
        stream += ids
        at += len(ids)
    key = str  # rows that share a doc_id may stand in any order
    assert sorted(((r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in found),
                  key=key) == sorted(wanted, key=key)

    for start, stop in [(0, 1), (250, 1500), (len(stream) - 3, len(stream) + 9), (5, 5)]:
        pieces = sorted(read_token_range(spark, folder, start, stop).collect())
        assert np.frombuffer(b"".join(p["ids"] for p in pieces), "<u4").tolist() \
            == stream[start:stop]


def test_empty_table(spark, scratch):
    folder = f"{scratch}/tokens-{uuid4().hex}"
    write_token_files(spark.createDataFrame([], SCHEMA), TOKENIZER, folder)
    assert read_token_files(spark, folder).count() == 0
