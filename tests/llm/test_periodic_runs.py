"""Periodic runs against a search of every period, over small made-up texts."""

from __future__ import annotations

import random

import pytest

from bursar.llm.periodic_runs import PIECE_WORDS, periodic_runs, run_summary

SCHEMA = "doc_id long, text string, key string, period int"  # the last two clash on purpose


def _runs(words):
    """Every maximal stretch with a period of its own, by trying all periods, shortest first."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            start = stop + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def _collapsed(words, runs):
    gone = {i for start, period, length in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _texts():
    pick = random.Random(11)
    yield from [None, "", " \n\t", "one", "a " * 40, "a b " * 30 + "a", "x" * 400]
    for _ in range(60):
        words = []
        for _ in range(pick.randint(1, 6)):
            block = pick.choices("abc" if pick.random() < 0.5 else "abcdefghijklmnop",
                                 k=pick.choice([1, 2, 3, 5, 7, 8, 9, 15, 16, 17, 31, 40, 90]))
            words += (block * pick.choice([1, 1, 2, 3, 6]))[:pick.randint(1, 400)]
        yield " ".join(words)
    yield " ".join(pick.choices("ab", k=2000))
    yield " ".join(pick.choices("abcdefgh", k=700) * 3)


@pytest.mark.parametrize("piece", [PIECE_WORDS, 50])
def test_runs_equal_a_search_of_all_periods(spark, piece):
    rows = [(i if i % 9 else None, text, "k", 1) for i, text in enumerate(_texts())]
    rows += [(3, "one", "k", 1), (70, "a\x0bb c " * 20, "k", 1)]
    found = periodic_runs(spark.createDataFrame(rows, SCHEMA), piece).collect()
    wanted = []
    for doc_id, text, _, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = _runs(words)
        wanted.append((doc_id, len(words), runs, _collapsed(words, runs) if runs else None))
    got = [(r["doc_id"], r["n_words"], [(x["start"], x["period"], x["length"]) for x in r["runs"]],
            r["collapsed"]) for r in found]
    assert sorted(got, key=repr) == sorted(wanted, key=repr)


def test_summary_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b " * 6 + "c " * 12), (2, "plain")],
                                 "doc_id long, text string")
    rows = {r["doc_id"]: r for r in run_summary(docs).collect()}
    assert tuple(rows[1])[1:6] == (2, 0, 12, 2, 6000)
    assert tuple(rows[2])[1:6] == (0, None, None, None, None)


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0
