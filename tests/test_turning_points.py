"""The chosen pieces equal those that trying all splits finds."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from tessera.operators.turning_points import straight_pieces, turning_points


def all_splits(x, y, least=5, penalty=5.0):
    n, floor = len(x), 1e-12 * (1 + float(np.sum(y * y)))

    def error(a, b):
        dx, dy = x[a:b] - x[a:b].mean(), y[a:b] - y[a:b].mean()
        return float(np.sum((dy - dx * np.sum(dx * dy) / np.sum(dx * dx)) ** 2)) if b - a > 1 else 0.0

    best = None
    for m in range(1, max(2, n // least + 1)):
        for cuts in itertools.combinations(range(1, n), m - 1):
            edges = [0, *cuts, n]
            if m > 1 and min(b - a for a, b in zip(edges, edges[1:])) < least:
                continue
            score = n * math.log(max(sum(error(a, b) for a, b in zip(edges, edges[1:])), floor)) + penalty * m * math.log(n)
            if best is None or score < best[0] - 1e-9:
                best = score, edges[:-1]
    return best[1]


def test_equals_trying_all_splits():
    rng = np.random.default_rng(41)
    for n in (1, 2, 9, 10, 14, 20, 27):
        for _ in range(12):
            x = np.sort(rng.choice(np.arange(1990, 1990 + 2 * n), n, replace=False)).astype(float)
            bends = np.cumsum(np.where(rng.random(n) < 0.15, rng.normal(0, 300, n), 0))
            y = 50000 + np.cumsum(bends) + rng.normal(0, rng.choice([0.1, 50, 2000]), n)
            assert straight_pieces(x, y, 5, 5.0) == all_splits(x, y)


def test_exact_lines_are_one_piece_and_ties_cut_early():
    x = np.arange(1990.0, 2017.0)
    assert straight_pieces(x, 3 * x + 7, 5, 5.0) == [0] and straight_pieces(x, np.zeros(27), 5, 5.0) == [0]
    # The point at the bend lies on both lines; it goes to the later one.
    assert straight_pieces(x, np.abs(x - 2002) * 1000.0, 5, 5.0) == [0, 12]


def test_pieces_of_series(spark):
    rows = [("A", 1990 + i, 100.0 + (i if i < 12 else 24 - i) * 10) for i in range(27)] + [("B", 2000, 5.0), ("C", 2000, 5.0), ("C", 2004, 13.0)]
    got = turning_points(spark.createDataFrame(rows, "code string, year int, area double"), "code", "year", "area")
    assert got.columns == ["code", "piece", "from_year", "to_year", "slope"]
    assert [tuple(r) for r in got.orderBy("code", "piece").collect()] == [
        ("A", 1, 1990, 2001, pytest.approx(10)), ("A", 2, 2002, 2016, pytest.approx(-10)), ("B", 1, 2000, 2000, None), ("C", 1, 2000, 2004, 2.0)]
