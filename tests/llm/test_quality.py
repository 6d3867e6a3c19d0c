"""The classifier separates held-out documents and copes with odd texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tessera.llm.quality import held_out, score_quality, train_quality
from tests.llm.rows import ODD_TEXTS, prose


def test_held_out_accuracy(spark):
    rng = random.Random(4)
    rows = []
    for i in range(500):
        text = prose(rng, rng.randrange(20, 600), 900)
        if i % 4 == 0:  # made up: one junk passage among ordinary ones
            text += rng.choice([" BUY!! NOW!! ", " x | y | ", " again again"]) * 60 + prose(rng, 100, 900)
        rows.append((i, text, int(i % 4 > 0)))
    docs = spark.createDataFrame([(i, t, 9.9) for i, t, _ in rows] + [(1000 + i, t, None) for i, t in enumerate(ODD_TEXTS)],
                                 "doc_id bigint, text string, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1), (3, None), (3, 1)], "doc_id bigint, quality int")
    scored = score_quality(docs, train_quality(docs, labels)).select("*", held_out(F.col("doc_id")).alias("held")).collect()
    assert len(scored) == len(rows) + len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in scored)
    test = [r for r in scored if r.held and r.doc_id < 500]
    right = sum((r.score >= 0.5) == (r.doc_id % 4 > 0) for r in test)
    assert len(test) > 50 and right / len(test) > 0.95


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id bigint, text string")
    model = train_quality(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert score_quality(docs, model).count() == 2 and score_quality(docs.limit(0), model).count() == 0
