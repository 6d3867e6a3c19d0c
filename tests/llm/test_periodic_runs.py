"""Runs equal those that trying every period and place finds."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tessera.llm.periodic_runs import agreement, compress, find_runs, mirrored
from tests.llm.rows import ODD_TEXTS, prose


def plain(text, repeats=4, least=6):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n, found = len(words), {}
    for p in range(1, n // repeats + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(least, repeats * p):
                found.setdefault((i, j + p), p)
            i = j + 1
    runs = sorted((i, e - i, p) for (i, e), p in found.items())
    gone = {k for i, n, p in runs for k in range(i + p, i + n)}
    return runs, " ".join(w for k, w in enumerate(words) if k not in gone)


def periodic(rng):
    """Words in which stretches repeat, some within others, some next to each other."""
    out = []
    for _ in range(rng.randrange(1, 5)):
        unit = [rng.choice("abc") for _ in range(rng.randrange(1, 7))]
        if rng.random() < 0.4:
            unit = unit * rng.randrange(2, 7) + [rng.choice("abc")]
        out += (unit * rng.randrange(1, 9))[:rng.randrange(1, 90)] + [rng.choice("abcde") for _ in range(rng.randrange(4))]
    return " ".join(out)


@pytest.mark.parametrize("repeats", [3, 4])
def test_equals_trying_all_periods(spark, repeats):
    rng = random.Random(11)
    texts = ODD_TEXTS + ["a b " * 4, "a b " * 3 + "a", "x " * 5, "x " * 6, "x " * 7 + "y " * 6, "é É " * 5] + [periodic(rng) for _ in range(400)] + [prose(rng, 300, 3)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id bigint, text string, runs int")
    found = find_runs(docs, keep=["doc_id", "runs"], least_repeats=repeats)
    assert found.columns == ["doc_id", "runs", "collapsed"]
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in found.collect()}
    assert got == {i: plain(t, repeats) for i, t in enumerate(texts)}


def test_agreement_equals_comparison():
    rng = np.random.default_rng(12)
    for size in (2, 3, 50):
        symbols = np.concatenate(([90], rng.integers(0, size, 400), np.tile(rng.integers(0, size, 7), 30), np.zeros(50, int), [91]))
        levels = compress(symbols)
        x = rng.integers(1, len(symbols) - 1, 3000)
        y = np.where(rng.random(3000) < 0.5, x + 7, rng.integers(1, len(symbols), 3000)).clip(max=len(symbols) - 1)
        x, y = x[x != y], y[x != y]
        for way, read in ((symbols, levels), (symbols[::-1], mirrored(levels))):
            want = [next(k for k in range(len(way)) if way[a + k] != way[b + k]) for a, b in zip(x, y)]
            assert agreement(read, x, y).tolist() == want


def test_long_text_of_one_word(spark):
    row = find_runs(spark.createDataFrame([(1, "la " * 300000)], "doc_id bigint, text string")).first()
    assert [tuple(r) for r in row.runs] == [(0, 300000, 1)] and row.collapsed == "la"


def test_empty_table_and_too_few_repeats(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert find_runs(docs).count() == 0
    with pytest.raises(ValueError):
        find_runs(docs, least_repeats=2)
