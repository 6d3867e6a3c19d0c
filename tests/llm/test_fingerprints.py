"""Sketches estimate what a count of all shingles gives, and merge to the sketch of the whole."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tessera.llm import fingerprints as fp
from tests.llm.rows import ODD_TEXTS, documents, prose


def shingles(text):
    w = text.split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}


def test_estimates_follow_exact_counts():
    rng = random.Random(1)
    for keep in (1.0, 0.9, 0.6, 0.2, 0.0):
        a = prose(rng, 3000, 5000)
        b = a[:int(len(a) * keep)] + " " + prose(rng, int(3000 * (1.2 - keep)), 5000)
        x, y = fp.sketches(pa.array([a, b]))
        s, t = shingles(a), shingles(b)
        assert abs(fp.resemblance(x, y) - len(s & t) / len(s | t)) < 0.15
        assert abs(fp.containment(x, y) - len(s & t) / len(s)) < 0.25
        assert abs(fp.distinct_shingles(x) / len(s) - 1) < 0.3


def test_odd_texts_and_merging(spark):
    rows = fp.fingerprint(documents(spark, ODD_TEXTS)).collect()
    by = {r.doc_id: r.fingerprint for r in rows}
    assert by[0] == by[1] == by[2] == "" and by[15] == by[16] != "" and len(rows) == len(ODD_TEXTS)
    assert fp.resemblance(fp.from_text(""), fp.from_text("")) == 1.0
    assert fp.resemblance(fp.from_text(by[4]), fp.from_text("")) == 0.0
    rng = random.Random(2)
    texts = [prose(rng, 400) for _ in range(6)]
    prints = fp.fingerprint(documents(spark, texts)).selectExpr("doc_id % 2 as part", "fingerprint")
    merged = {r.part: r.fingerprint for r in fp.merge_fingerprints(prints, ["part"]).collect()}
    for part in (0, 1):
        want = fp.smallest(np.concatenate([fp.sketches(pa.array([t]))[0] for t in texts[part::2]]), fp.K)
        assert merged[part] == fp.to_text(want)
