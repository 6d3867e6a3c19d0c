"""Groups equal those of a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tessera.llm import jaccard_join
from tests.llm.rows import ODD_TEXTS, prose


def brute(rows, width, percent):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group[top(i)] = top(j)
    smallest = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            smallest[top(i)] = min(doc, smallest.get(top(i), doc))
    return sorted(((doc, len(s), smallest[top(i)] if s and doc is not None else doc) for i, ((doc, _), s) in enumerate(zip(rows, sets))),
                  key=str)


@pytest.mark.parametrize("width,percent,block", [(4, 85, 500), (5, 80, 3)])
def test_equals_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    rng = random.Random(percent)
    texts = list(ODD_TEXTS)
    for _ in range(12):  # chains of edits, so that ends of a group are far apart
        words = prose(rng, rng.randrange(8, 260), 500).split()
        shared = prose(rng, 60, 500).split()
        for _ in range(9):
            texts.append(" ".join(words))
            texts.append(" ".join(shared + prose(rng, rng.choice([3, 12, 60]), 500).split()))
            for _ in range(max(1, len(words) // rng.choice([30, 60, 120]))):
                words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    rows = [(i * 3 % 1000, t) for i, t in enumerate(texts)] + [(None, texts[-1]), (None, "no id"), (0, "0 repeated id"), (9, texts[3])]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id bigint, text string, component_id int")
    got = jaccard_join.similar_groups(docs, width=width, percent=percent).collect()
    assert sorted((tuple(r) for r in got), key=str) == brute(rows, width, percent)


def test_empty_table(spark):
    assert jaccard_join.similar_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_only_similar_sets_meet():
    """Each set shares shingles with others by chance, as texts with common phrases do, and has one similar set."""
    rng, none = np.random.default_rng(7), {"shingle": np.zeros(0, np.uint64), "n": np.zeros(0, np.int64)}
    phrases, owners, met = rng.integers(1 << 63, size=20_000, dtype=np.uint64), {}, set()
    for i in range(600):
        n = int(rng.integers(1, 700))
        own = np.unique(np.concatenate((rng.choice(phrases, n // 5), rng.integers(1 << 63, size=n - n // 5, dtype=np.uint64))))
        # As different as 85 % allow: shingles are left out, replaced, or both.
        gone = int(rng.integers(0, len(own) * 15 // 100 + 1))
        new = max(0, (100 * (len(own) - gone) - 85 * len(own)) // 85)
        other = np.unique(np.concatenate((rng.permutation(own)[gone:], rng.integers(1 << 63, size=new, dtype=np.uint64))))
        found = [set(jaccard_join.marks(s, none, 85).tolist()) for s in (own, other)]
        assert found[0] & found[1]
        for mark in found[0]:
            met |= {(i, j) for j in owners.get(mark, ())}
            owners.setdefault(mark, []).append(i)
    assert len(met) < 60


def test_marks_are_sorted_once(spark, monkeypatch):
    plans, with_matching_size = [], jaccard_join.with_matching_size

    def looked_at(regions, percent):
        plans.append(regions._jdf.queryExecution().optimizedPlan().toString())
        return with_matching_size(regions, percent)

    monkeypatch.setattr(jaccard_join, "with_matching_size", looked_at)
    text = prose(random.Random(3), 60)
    docs = spark.createDataFrame([(1, text), (2, text + " more"), (3, None), (None, text), (2, text + " more")], "doc_id bigint, text string")
    found = {(r.doc_id, r.component_id) for r in jaccard_join.similar_groups(docs).collect()}
    assert found == {(1, 1), (2, 1), (3, 3), (None, None)}
    # Regions are used several times, so the window over all marks must not be part of them any more.
    assert len(plans) == 1 and "Window" not in plans[0]
