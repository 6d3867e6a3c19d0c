"""Column expressions against plain-Python versions."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions import round2, share_band, split_tokens


def _py_round2(x: float) -> float:
    return float(Decimal(format(x, ".14e")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_round2_matches_decimal_arithmetic(spark):
    values = [a / b * 100 for a in range(1, 201) for b in range(1, 101)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.r for r in df.select(round2(F.col("x")).alias("r")).collect()]
    mismatches = [(v, g) for v, g in zip(values, got) if g != _py_round2(v)]
    assert not mismatches, mismatches[:5]


def test_round2_edges(spark):
    df = spark.createDataFrame([(23 / 160 * 100,), (float("nan"),), (float("inf"),), (1e21,), (None,), (-0.005,)], "x double")
    assert [r.r for r in df.select(round2(F.col("x")).alias("r")).collect()] == [14.38, None, None, 1e21, None, -0.01]


def test_bands_are_right_closed(spark):
    df = spark.createDataFrame([(0.0,), (25.0,), (25.01,), (50.0,), (75.0,), (75.01,), (100.0,), (130.0,), (None,)], "s double")
    got = [r.b for r in df.select(share_band(F.col("s")).alias("b")).collect()]
    assert got == ["0-25%", "0-25%", "25-50%", "25-50%", "50-75%", "75-100%", "75-100%", "75-100%", None]


_lists = st.lists(st.text(alphabet=st.sampled_from(list("ab ,\tX")), max_size=6), max_size=6).map(",".join)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), _lists), min_size=1, max_size=8))
def test_split_tokens_matches_python(spark, lists):
    df = spark.createDataFrame([(s,) for s in lists], "s string")
    got = [r.t for r in df.select(split_tokens(F.col("s")).alias("t")).collect()]
    expected = [[t.strip(" ") for t in (s or "").split(",") if t.strip(" ")] for s in lists]
    assert got == expected
