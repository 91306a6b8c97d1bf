"""Token alignment against whole texts encoded at once and cut by the tokens' bytes alone."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter
from hashlib import sha256
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from bursar.llm.textio import tokenizer_path
from bursar.llm.token_alignment import (LOT, Aligner, _number_links, align_texts, link_counts,
                                         refined_ends)

SCHEMA = "doc_id long, text string, block string, n_a int"  # the last two clash on purpose
PATHS = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(9)
    words = ["the", "house,", "naïve", "😀", "日本語", "①②", "don't", "", "", "\n", "\t x", "12.50",
             "<|endoftext|>", "</s>", "<0x41>", "　", "a\x00b", "\n\n", "é", "𝔘𝔫𝔦", "\x1c"]
    rows = [(i, " ".join(pick.choices(words, k=pick.randint(1, 40)))) for i in range(150)]
    return rows + [(200, None), (201, ""), (202, " "), (203, "a▁b and more"), (204, "twice"),
                   (204, "twice"), (None, "no id"), (205, "\n"), (206, "long words " * 4000)]


def _ends(tokens):
    ends, at = {}, 0
    for i, token in enumerate(tokens, 1):
        at += len(token)
        ends[at] = i
    return ends


@pytest.fixture(scope="module")
def wanted(rows):
    a, b = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    out = []
    for doc_id, text in rows:
        data = f" {text}".encode()
        ids_a = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        tokens_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                    for i, p in zip(ids_b, map(b.id_to_piece, ids_b))]
        tokens_a = [_byte_level(a.id_to_token(i)) for i in ids_a]
        groups, links = [], []
        if text and b"".join(tokens_a) == data == b"".join(tokens_b):
            ends_a, ends_b = _ends(tokens_a), _ends(tokens_b)
            x = y = 0
            for end in sorted(ends_a.keys() & ends_b.keys()):
                groups.append((ids_a[x:ends_a[end]], ids_b[y:ends_b[end]]))
                x, y = ends_a[end], ends_b[end]
                links.append((ids_a[x - 1], ids_b[y - 1]))
        out.append((doc_id, len(ids_a) if groups else 0, len(ids_b) if groups else 0, links,
                    ";".join(f"{','.join(map(str, p))}|{','.join(map(str, q))}"
                             for p, q in groups)))
    return out


def _byte_level(token):
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    table = {chr(b if b in plain else next(rest)): b for b in range(256)}
    return bytes(table[c] for c in token)


def test_groups_equal_cuts_by_bytes(spark, rows, wanted):
    docs = spark.createDataFrame([(*r, "b", 1) for r in rows], SCHEMA)
    found = align_texts(docs, *PATHS).collect()
    assert [(r["doc_id"], r["n_a"], r["n_b"], r["n_groups"], r["groups"]) for r in found] \
        == [(doc_id, n_a, n_b, len(links), groups) for doc_id, n_a, n_b, links, groups in wanted]


def test_counts_cover_all_texts(spark, rows, wanted):
    docs = spark.createDataFrame([(*r, "b", 1) for r in rows], SCHEMA).repartition(5)
    found = link_counts(align_texts(docs, *PATHS)).collect()
    counts = Counter(link for *_, links, _ in wanted for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    expected = [(doc_id, len(links), sha256(groups.encode()).hexdigest() if groups else "",
                 sum(counts[link] == best[link[1]] for link in links),
                 sum(counts[link] for link in links)) for doc_id, _, _, links, groups in wanted]
    assert sorted(((r["doc_id"], r["n_groups"], r["groups_sha256"], r["n_best"], r["count_sum"])
                   for r in found), key=repr) == sorted(expected, key=repr)


def test_tokens_inside_a_character_end_after_their_bytes():
    assert refined_ends([1, 5, 5, 5, 6], [b" ", b"\xf0\x9f", b"\x98", b"\x80", b"!"]) \
        == [1, 3, 4, 5, 6]
    assert refined_ends([1, 1, 1, 4], [b" ", b"\xe2", b"\x91", b"\xa0"]) == [1, 2, 3, 4]


def test_empty_table(spark):
    assert link_counts(align_texts(spark.createDataFrame([], SCHEMA), *PATHS)).count() == 0


def test_numbering_links_takes_little_memory_beside_them(monkeypatch):
    monkeypatch.setattr(TaskContext, "get", lambda: Mock(partitionId=lambda: 0))
    links = np.random.default_rng(1).integers(1000, size=(400, 2500)).astype("<i8")
    batch = pa.RecordBatch.from_pydict({
        "doc_id": range(400), "n_a": [2500] * 400, "n_b": [2500] * 400, "n_groups": [2500] * 400,
        "groups_sha256": [""] * 400, "links": [row.tobytes() for row in links]})
    tracemalloc.start()
    *texts, block = _number_links(iter([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    numbers = [np.frombuffer(n, "<u4") for b in texts for n in b["numbers"].to_pylist()]
    assert (np.array(block["pairs"][0].as_py())[np.stack(numbers)] == links).all()
    assert peak < 4.5 * links.nbytes


def test_words_are_tokenized_in_lots():
    aligner = Aligner(*PATHS)
    aligner._b = Mock(wraps=aligner._b)
    found, = aligner.align([" ".join(f"w{i}" for i in range(2 * LOT + 1))])
    assert found.links
    assert [len(call.args[0]) for call in aligner._b.encode.call_args_list] == [LOT, LOT, 1]


def test_words_share_the_calls_of_both_tokenizers():
    aligner = Aligner(*PATHS)
    aligner._a, aligner._b = Mock(wraps=aligner._a), Mock(wraps=aligner._b)
    aligner.align([" ".join(f"é{i}" for i in range(LOT))])
    aligner._groups = Mock(side_effect=AssertionError("words are cut one by one"))
    aligner.align(["some more words", "and others"])
    assert len(aligner._a.method_calls) == len(aligner._b.method_calls) == 2


def test_words_met_again_are_not_tokenized_again(monkeypatch):
    monkeypatch.setattr("bursar.llm.token_alignment.KEPT_WORDS", 10)
    aligner = Aligner(*PATHS)
    first = aligner.align([" ".join(f"w{i}" for i in range(12))])
    aligner.align(["others"])
    aligner._b = Mock(wraps=aligner._b)
    assert aligner.align([" ".join(f"w{i}" for i in range(12))]) == first
    assert not aligner._b.method_calls
