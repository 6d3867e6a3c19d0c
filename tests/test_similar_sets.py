"""The best partners of every set equal those of comparing all pairs."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tessera.operators.similar_sets import most_similar_sets


def all_pairs(members, k):
    sets = defaultdict(set)
    for s, m in members:
        if s is not None and m is not None:
            sets[s].add(m)
    out = []
    for a, x in sets.items():
        near = sorted((-len(x & y) / len(x | y), b, len(x & y)) for b, y in sets.items() if a != b and x & y)
        out += [(a, rank, b, n, -s) for rank, (s, b, n) in enumerate(near[:k], 1)]
    return sorted(out)


def crowd(rng, sets=40, busy=15, people=600):
    """Busy members belong to nearly all sets, others to one or a few neighbouring ones."""
    rows = [(s, m) for s in range(sets) for m in range(busy) if rng.random() < 0.9]
    for m in range(busy, people):
        home = rng.randrange(sets)
        rows += [((home + step) % sets, m) for step in range(rng.choice((1, 1, 2, 3, 9)))]
    return rows + rows[:50]


@pytest.mark.parametrize("case", ["crowd", "ties", "odd"])
def test_equals_all_pairs(spark, case):
    rng = random.Random(21)
    rows = {"crowd": lambda: crowd(rng),
            "ties": lambda: [(s, m) for s in range(12) for m in range(4)] + [(20, 0), (21, 99)],
            "odd": lambda: [(1, 1), (2, 1), (3, 2), (None, 1), (4, None), (5, 7), (6, 7), (6, 8)] + [(9, m) for m in range(300)] + [(8, 299), (7, 5)]}[case]()
    got = most_similar_sets(spark.createDataFrame(rows, "topic_id bigint, user_id bigint"), "topic_id", "user_id").collect()
    assert sorted(map(tuple, got)) == all_pairs(rows, 5)


def test_no_members(spark):
    assert most_similar_sets(spark.createDataFrame([], "topic_id bigint, user_id bigint"), "topic_id", "user_id").count() == 0
