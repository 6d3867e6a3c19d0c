"""Benchmark windows are found exactly where a plain search finds them."""

from __future__ import annotations

import random
import re

import pytest

from tessera.llm.decontaminate import benchmark_overlap
from tests.llm.rows import ODD_TEXTS, documents, prose


def words(text):
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        w = words(item)
        n = min(10, len(w))
        windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found |= {name} - {None}
    return len(own), len(hit), sorted(map(str, found))


@pytest.mark.parametrize("block", [1 << 20, 200])
def test_equals_plain_search(spark, block):
    rng = random.Random(3)
    items = [(i, prose(rng, n)) for i, n in enumerate((30, 14, 10, 9, 4, 2, 1, 12))]
    items += [(20, None), (21, ""), (None, prose(rng, 11)), (3, "repeated id w1 w2"), (5, items[0][1]), (6, "w1 " * 15)]
    texts = [*ODD_TEXTS, *(prose(rng, 40) + " " + " ".join(words(t)[k:]).upper() + "! " + prose(rng, 9) for k in (0, 3, 7) for _, t in items)]
    got = benchmark_overlap(documents(spark, texts), spark.createDataFrame(items, "item_id bigint, text string"), block_bytes=block)
    rows = got.collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_hit, r["items"]) == plain(texts[r.doc_id], items), texts[r.doc_id]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id bigint, text string")
    rows = benchmark_overlap(documents(spark, ["a b", None]), none).collect()
    assert sorted((r.n_words, r.n_hit, r["items"]) for r in rows) == [(0, 0, []), (2, 0, [])]
    assert benchmark_overlap(documents(spark, ["a"]).limit(0), none).count() == 0
