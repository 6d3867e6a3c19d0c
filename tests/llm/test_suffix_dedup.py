"""Removed bytes equal those of a plain count of all stretches."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from tessera.llm.suffix_dedup import Run, front_code, merge_runs, remove_repeats
from tests.llm.rows import ODD_TEXTS, prose


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if counts[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), sum(gone), sum(g and not p for g, p in zip(gone, [False, *gone])), hashlib.sha256(kept).hexdigest()))
    return out


def test_equals_plain_count(spark):
    rng = random.Random(8)
    passages = [prose(rng, n, 3000) for n in (20, 25, 30, 40, 90)]
    texts = [t for t in ODD_TEXTS if len(t or "") < 9000] + [passages[0][:200], passages[0][:199], "x" * 450, "xy" * 210]
    for _ in range(60):
        texts.append(" ".join(rng.choice([prose(rng, rng.randrange(40), 3000), rng.choice(passages), rng.choice(passages)[7:]]) for _ in range(rng.randrange(5))))
    texts += texts[-6:]
    rows = [(i // 2, t, 5) for i, t in enumerate(texts)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string, n_spans int"), keep=["doc_id"]).collect()
    want = [(i, *x) for (i, _, _), x in zip(rows, plain(texts, 200))]
    assert sorted(map(tuple, got)) == sorted(want)


def test_merge_keeps_order_and_shared_lengths():
    rng = random.Random(9)
    runs = [{(bytes(rng.choice(b"ab") for _ in range(rng.randrange(9))), b""): [(i, k)] for k in range(rng.randrange(1, 30))} for i in range(7)]
    out = list(merge_runs([Run(front_code(r)) for r in runs]))
    assert [o[1] for o in out] == sorted(k for r in runs for k, _ in r)
    for (_, a, _, _), (shared, b, _, _) in zip(out, out[1:]):
        assert a[:shared] == b[:shared] and (a[shared:shared + 1] != b[shared:shared + 1] or shared == len(a) == len(b))


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
