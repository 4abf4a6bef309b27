"""Runs of repeated words against a direct search."""

import random

import numpy as np
import pytest

from civicledger.llm.repetition import find_runs, repetition_report, with_runs


def direct(words, periods=2, least=0):
    """Every longest stretch that stays equal when moved by a period, told by its smallest one."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - p + 1):
            if i + p == len(words) or words[i] != words[i + p]:
                if i + p - start >= max(periods * p, least):
                    found.setdefault((start, i + p), p)
                start = i + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def test_all_runs_of_random_sequences():
    rng = random.Random(3)
    for _ in range(1500):
        kinds = rng.choice([1, 2, 3, 6])
        words = [rng.randrange(kinds) for _ in range(rng.randint(0, 45))]
        if words and rng.random() < 0.5:
            words += words[-rng.randint(1, len(words)) :] * rng.randint(1, 4)
        got = [tuple(map(int, run)) for run in zip(*find_runs(np.array(words, np.uint64)), strict=True)]
        assert got == direct(words)


# Texts made up for the test; the last ones are longer than a block.
TEXTS = [
    None, "", " \n ", "one", "la la la la la la", "la la la la la", "x \x0b ab cd ab\tcd ab cd ab\ncd ab y", "a a a a b a a a a b a a a a b a a a a b a",
    "é " * 50, "word " * 500_000, " ".join(str(i) for i in range(400_000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i // 2, text, "clash", i) for i, text in enumerate(TEXTS + TEXTS[:8] + [TEXTS[4]] * 30)]
    return spark.createDataFrame(rows, "doc_id long, text string, runs string, extra long").repartition(3).checkpoint()


def test_runs_and_collapsed_text(docs):
    got = {r.extra: r for r in with_runs(docs).collect()}
    assert len(got) == docs.count()
    for r in got.values():
        words = (r.text or "").split()
        if len(words) < 100:
            runs = direct(words, 4, 6)
            gone = {i for s, n, p in runs for i in range(s + p, s + n)}
            assert [tuple(x) for x in r.runs] == runs
            assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert [tuple(x) for x in got[9].runs] == [(0, 500_000, 1)] and got[9].collapsed == "word"
    assert not got[10].runs and got[10].collapsed == TEXTS[10]


def test_report_without_runs_or_rows(docs):
    row = repetition_report(docs.where("extra = 0")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (0, None, None, None, None)
    assert row.runs_sha256 == row.collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert repetition_report(docs.limit(0)).isEmpty()
