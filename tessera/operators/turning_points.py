"""Split time series into straight pieces, to find when their trends changed."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def line_errors(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The squared residuals of the best line through points i to j - 1, for all i < j."""
    n = len(x)
    errors = np.full((n + 1, n + 1), np.inf)
    for i in range(n):
        dx, dy, count = x[i:] - x[i], y[i:] - y[i], np.arange(1, n - i + 1)
        sx, sy = np.cumsum(dx), np.cumsum(dy)
        xx, xy, yy = np.cumsum(dx * dx) - sx * sx / count, np.cumsum(dx * dy) - sx * sy / count, np.cumsum(dy * dy) - sy * sy / count
        errors[i, i + 1:] = np.maximum(yy - np.where(xx > 0, xy * xy / np.where(xx > 0, xx, 1), 0), 0)
    return errors


def straight_pieces(x: np.ndarray, y: np.ndarray, least: int, penalty: float) -> list[int]:
    """Where the pieces of the best split begin.

    The best split has the smallest ``n * ln(E) + penalty * pieces * ln(n)``, where E is the sum of
    all squared residuals. Sums below a tiny share of the squared values count as equal. Ties go to
    fewer pieces, then to earlier cuts.
    """
    n, floor = len(x), 1e-12 * (1 + float(np.sum(y * y)))
    errors = line_errors(x, y)
    errors[np.subtract.outer(np.arange(n + 1), np.arange(n + 1)) > -least] = np.inf
    if n < 2 * least:
        return [0]
    # rest[m][i]: the smallest error of the points from i on in m pieces.
    rest = [np.append(np.full(n, np.inf), 0.0)]
    for _ in range(n // least):
        rest.append((errors + rest[-1]).min(axis=1))
    scores = [n * math.log(max(rest[m][0], floor)) + penalty * m * math.log(n) for m in range(1, len(rest))]
    pieces = 1 + int(np.argmin(scores))
    starts, allowed, exact = [0], max(rest[pieces][0], floor), rest[pieces][0] > floor
    for m in range(pieces - 1, 0, -1):
        row = errors[starts[-1]]
        cut = int(np.flatnonzero(row + rest[m] <= allowed)[0])
        allowed = rest[m][cut] if exact else max(allowed - row[cut], rest[m][cut])
        starts.append(cut)
    return starts


def turning_points(points: DataFrame, key: str, time: str, value: str, least: int = 5, penalty: float = 5.0) -> DataFrame:
    """(key, piece, from, to, slope) for every series; ``points`` has one row per key and time.

    Pieces have at least ``least`` points, and the slope of a single point is NULL. A series must
    fit in memory; the work grows with the square of its length.
    """
    @F.pandas_udf("array<struct<piece: int, start: int, end: int, slope: double>>")
    def split(times: pd.Series, values: pd.Series) -> pd.Series:
        def pieces(t, v):
            x, y = np.array(t, float), np.array(v, float)
            starts = straight_pieces(x, y, least, penalty)
            out = []
            for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(x)]), 1):
                dx = x[a:b] - x[a:b].mean()
                slope = float(np.sum(dx * (y[a:b] - y[a:b].mean())) / np.sum(dx * dx)) if b - a > 1 else None
                out.append({"piece": k, "start": int(t[a]), "end": int(t[b - 1]), "slope": slope})
            return out

        return pd.Series([pieces(t, v) for t, v in zip(times, values)])

    series = points.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(F.col(time).alias("t"), F.col(value).alias("v")))).alias("points"))
    return series.select(key, F.inline(split("points.t", "points.v"))).withColumnsRenamed({"start": f"from_{time}", "end": f"to_{time}"})
