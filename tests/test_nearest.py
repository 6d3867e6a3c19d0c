"""Nearest points equal those of comparing all pairs."""

from __future__ import annotations

import math
import random

import pytest

from tessera.operators.nearest import nearest_points

SCHEMA = "key string, x double, y double"


def all_pairs(points, others):
    def known(rows):
        return [r for r in rows if all(v is not None and math.isfinite(v) for v in r[1:])]

    best = {k: min((math.sqrt((x - u) ** 2 + (y - v) ** 2), o) for o, u, v in known(others)) for k, x, y in known(points)} if known(others) else {}
    return sorted((k, o, d) for k, (d, o) in best.items())


def rows(rng, name, n, spread):
    return [(f"{name}{i:04}", rng.gauss(0, spread), rng.choice((0.0, rng.gauss(5, 1)))) for i in range(n)]


@pytest.mark.parametrize("case", ["spread", "far", "ties", "one_place", "odd", "none"])
def test_equals_all_pairs(spark, case):
    rng = random.Random(5)
    points, others = {
        "spread": lambda: (rows(rng, "p", 300, 4), rows(rng, "o", 200, 4)),
        "far": lambda: (rows(rng, "p", 50, 1) + [("p", 1e6, -1e6)], [(k, x + 1000, y) for k, x, y in rows(rng, "o", 80, 0.01)]),
        "ties": lambda: ([(f"p{i}", float(i % 5), float(i // 5)) for i in range(25)], [(f"o{i}", i % 6 - 0.5, i // 6 - 0.5) for i in range(36)]),
        "one_place": lambda: ([("a", 1.0, 1.0), ("b", 1.0, 1.0)], [("d", 1.0, 1.0), ("c", 1.0, 1.0)]),
        "odd": lambda: ([("a", None, 1.0), ("b", math.inf, 0.0), ("c", 0.0, 0.0)], [("d", math.nan, 0.0), ("e", 3.0, 4.0)]),
        "none": lambda: ([("a", 0.0, 0.0)], []),
    }[case]()
    got = nearest_points(spark.createDataFrame(points, SCHEMA), spark.createDataFrame(others, SCHEMA)).collect()
    assert [(r.key, r.other_key, pytest.approx(r.distance)) for r in sorted(got)] == all_pairs(points, others)
