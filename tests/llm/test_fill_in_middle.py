"""Rearranged texts equal a plain version over Python strings, and are restored exactly."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.fill_in_middle import RankIndex, rearrange, restored
from tests.llm.rows import ODD_TEXTS, prose


def plain(key, text):
    text = text or ""
    h = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return "plain", n, None, None, text
    if h4 % 100 < 20:
        return "spm", n, a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return "psm", n, a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_equals_plain_version(spark):
    rng = random.Random(4)
    texts = ODD_TEXTS + ["has <P> inside", "<M>", "<<S", "x<P", "S>y", "\U0001f600é" * 5000 + "a" * 9000 + "漢字" * 4000]
    texts += ["".join(rng.choice("aé漢\U0001f600 <PSM>") for _ in range(rng.randrange(40))) for _ in range(300)]
    rows = [(i, t, "old") for i, t in enumerate(texts)] + [(None, "no id", "old"), (3, "again", "old"), (3, "again", "old")]
    found = rearrange(spark.createDataFrame(rows, "doc_id bigint, text string, form string"))
    assert found.columns == ["doc_id", "text", "form", "n_units", "prefix_units", "middle_units", "output"]
    got = found.withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    assert sorted(map(str, got)) and {r.form for r in got} == {"plain", "psm", "spm"}
    want = sorted(((i, t, *plain(i, t)) for i, t, _ in rows), key=str)
    assert sorted((tuple(r)[:-1] for r in got), key=str) == want
    assert all(r.restored == (r.text or "") for r in got)


def test_words_stay_whole(spark):
    rng = random.Random(5)
    texts = [prose(rng, n) for n in range(60)] + ["  leading and trailing  ", " "]
    rows = rearrange(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), unit="word", plain_percent=0)
    for r in rows.withColumn("restored", restored(F.col("output"), F.col("form"))).collect():
        assert r.restored == r.text and r.n_units == len(r.text.split())
        if r.form == "psm" and r.prefix_units:
            assert len(r.output[3:r.output.index("<S>")].split()) == r.prefix_units


def test_unknown_unit(spark):
    with pytest.raises(Exception, match="unit must be"):
        rearrange(spark.createDataFrame([(1, "a")], "doc_id bigint, text string"), unit="line").collect()


def test_empty_table(spark):
    assert rearrange(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_index_is_exact_for_any_rising_offsets():
    rng = np.random.default_rng(6)
    for steps in (rng.integers(0, 5, 20000), rng.integers(0, 10**6, 3000), np.zeros(100, int), np.repeat([1, 4, 1], 7000), np.array([9]), np.zeros(0, int)):
        offsets = np.cumsum(steps)
        index = RankIndex(offsets)
        assert (index.offsets(np.arange(len(offsets))) == offsets).all()
    assert len(RankIndex(np.arange(100000)).starts) < 30
