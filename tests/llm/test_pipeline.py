"""Each stage's decisions take effect on small made-up documents, and clean ones pass."""

from __future__ import annotations

import os
import random

import pytest

from tests.llm.rows import ODD_TEXTS, prose


def test_stages(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    import corpus_pipeline

    rng = random.Random(6)
    item = prose(rng, 30, 900)
    texts = [prose(rng, 120, 900) for _ in range(80)] + [prose(rng, 20, 900) + " BUY!! NOW!!" * 60 for _ in range(40)]
    labels = [(i, int(i < 80)) for i in range(120)]
    texts += [texts[0], texts[1] + " more", prose(rng, 50, 900) + " " + item, prose(rng, 90, 900) + ' token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"']
    rows = [(i, t, "en", len(t or "")) for i, t in enumerate(texts)] + [(200 + i, t, None, None) for i, t in enumerate(ODD_TEXTS)] + [(5, texts[5], "en", 1), (None, None, None, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        before, docs = docs, spark.read.parquet(f"{tmp_path}/{i}")
        assert i == 4 or docs.columns == before.columns
        left.append([r.doc_id for r in docs.collect()])
        if i == 3:
            assert "<SECRET>" in docs.where("doc_id = 123").first().text
    assert set(range(80)) <= set(left[0]) and not set(range(80, 120)) & set(left[0])
    assert set(range(80)) <= set(left[1]) and not {120, 121} & set(left[1]) and left[1].count(5) == 1
    assert 122 in left[1] and 122 not in left[2] and set(range(80)) <= set(left[2])
    assert sorted(left[4], key=str) == sorted(left[2], key=str) and docs.where("n_tokens > 0").count() > 80


def test_one_of_each_group_where_ids_repeat(spark):
    import corpus_pipeline

    rng = random.Random(7)
    a, b, c, d = (prose(rng, 120, 900) for _ in range(4))
    rows = [(1, a), (2, a + " more"), (2, b), (2, b), (3, c), (3, c + " more"), (None, d), (None, d + " more"), (None, d), (None, b + " more"),
            (None, None), (None, None), (None, " "), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    one_of = [{(1, a)}, {(2, b)}, {(3, c), (3, c + " more")}, {(None, d), (None, d + " more")}]
    assert all(len([r for r in left if r in group]) == 1 for group in one_of)
    assert sorted((r for r in left if not (r[1] or "").strip()), key=str) == sorted(rows[10:], key=str)
    assert len(left) == len(one_of) + 5


def test_other_columns_come_through(spark, tmp_path):
    """Columns that stages use for themselves, of any type, and an empty table."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    import corpus_pipeline

    rng = random.Random(8)
    names = ["score", "items", "n_words", "n_hit", "secrets", "repeated", "others", "n_shingles", "component_id"]
    # A made-up secret.
    texts = [prose(rng, 80, 900) for _ in range(60)] + [prose(rng, 20, 900) + " BUY!! NOW!!" * 60 for _ in range(30)]
    texts[3] += ' token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"'
    rows = [(f"s{i}", i, t, *(f"{n} {i}" for n in names)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "source string, doc_id bigint, text string, " + ", ".join(f"{n} string" for n in names))
    spark.createDataFrame([(i, int(i < 60)) for i in range(90)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(rng, 30, 900))], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for given, count in ((docs, 60), (docs.limit(0), 0)):
        left = given
        for _, stage in corpus_pipeline.STAGES:
            before, left = left.columns, stage(spark, left, str(tmp_path)).checkpoint()
            assert "token_ids" in left.columns or left.columns == before
        assert left.count() == count
        for row in left.collect():
            assert row.source == f"s{row.doc_id}" and all(row[n] == f"{n} {row.doc_id}" for n in names)
