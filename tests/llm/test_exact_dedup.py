"""Marked copies equal those of a plain dictionary, with keys that tell texts apart and keys that don't."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.exact_dedup import directory, mark_copies
from tests.llm.rows import ODD_TEXTS, prose


def plain(rows, best=max):
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    out = []
    for i, t in rows:
        ids = groups[t or ""]
        stays = best((x for x in ids if x is not None), default=None)
        out.append((i, stays, len(ids), i == stays, hashlib.sha256((t or "").encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("key_of", [F.xxhash64, lambda text: F.length(text) % 3, lambda text: F.lit(-1).cast("bigint")])
def test_equals_plain_version(spark, key_of):
    rng = random.Random(13)
    texts = ODD_TEXTS + [prose(rng, 5, 3) for _ in range(300)] + ["hot"] * 200 + ["word", "word ", "Word", "é", "é"]
    rows = list(enumerate(texts)) + [(None, "hot"), (None, "no id"), (None, "no id"), (3, texts[3]), (3, "hot")]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "old", 5) for i, t in rows], "doc_id bigint, text string, kept string, `link key` int")
    found = mark_copies(docs, keep=["doc_id"], key_of=lambda text: key_of(text).cast("bigint"), bucket_bytes=500)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == plain(rows)


def test_keeps_smallest_name(spark):
    rows = [("b", "same"), ("a", "same"), ("c", "other"), (None, "same")]
    found = mark_copies(spark.createDataFrame(rows, "name string, body string"), "name", "body", larger=False)
    assert found.columns == ["name", "body", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted((tuple(r.asDict()[c] for c in ("name", "keep_id", "group_size", "kept", "text_sha256")) for r in found.collect()), key=str) == plain(rows, min)


def test_empty_table(spark):
    assert mark_copies(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_directory_splits_only_overfull_buckets():
    rng = np.random.default_rng(14)
    for weights in (np.zeros(64, np.int64), rng.integers(0, 50, 64), np.where(np.arange(64) == 37, 10**6, 1), np.repeat([0, 90, 0, 1], 16)):
        slots = directory(weights, 100)
        spread = np.repeat(slots, 64 // len(slots))
        sums = np.bincount(spread, weights)
        assert (np.diff(slots) >= 0).all() and slots[0] == 0 and len(sums) == slots[-1] + 1
        assert all(s <= 100 or np.count_nonzero(spread == b) == 1 for b, s in enumerate(sums))
    assert directory(np.ones(64, np.int64), 100).tolist() == [0]
