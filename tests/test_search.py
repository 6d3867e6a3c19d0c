"""Searches answered from a stored index equal scoring every document in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from tessera.operators import search as search_module
from tessera.operators.search import search, search_index
from tessera.sources.sinks import clustered_write

# Made-up documents: final sigma, a combining accent, digits, repeats, no words, NULL.
TEXTS = {("post", 1): "Red fox, red FOX; blue", ("post", 2): "ΟΔΟΣ 42 été", ("comment", 1): "fox42 blue-fox", ("comment", 2): "... !",
         ("comment", 3): None, ("comment", 4): "", ("comment", 5): "οδος blue " * 30}


def expected(texts, wanted):
    words = {key: re.findall(r"[^\W_]+(?:́[^\W_]*)*", text or "") for key, text in texts.items()}
    counts = {key: Counter(w.lower() for w in found) for key, found in words.items() if found}
    mean = sum(sum(c.values()) for c in counts.values()) / len(counts)
    scores = {}
    for word in wanted:
        n = sum(word in c for c in counts.values())
        for key, c in counts.items():
            if c[word]:
                rarity = math.log(1 + (len(counts) - n + 0.5) / (n + 0.5))
                scores[key] = scores.get(key, 0) + rarity * c[word] * 2.2 / (c[word] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean))
    return sorted(scores.items(), key=lambda item: (-item[1], item[0]))


def test_search_from_stored_index(spark, tmp_path):
    documents = spark.createDataFrame([(*key, text) for key, text in TEXTS.items()], "kind string, item_id bigint, text string")
    index = clustered_write(search_index(documents), str(tmp_path / "index"), ["word"], [F.col("weight").desc(), F.col("kind"), F.col("item_id")])
    for text, words in (("Blue fox fox", ["blue", "fox"]), ("ΟΔΟΣ", ["οδος"]), ("ÉTÉ 42", ["été", "42"]), ("nothing", ["nothing"]), ("?", [])):
        found, best = search(index, text).collect(), expected(TEXTS, words)
        assert [(r.kind, r.item_id) for r in found] == [key for key, _ in best], text
        assert all(abs(r.score - score) < 1e-9 for r, (_, score) in zip(found, best))
    assert len(search(index, "blue", k=2).collect()) == 2


def test_a_search_reads_the_files_of_its_words(spark, tmp_path):
    documents = spark.range(2000).select(F.lit("post").alias("kind"), F.col("id").alias("item_id"), F.concat_ws(" ", F.hex("id"), F.lit("all")).alias("text"))
    joined = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(joined, "false")  # so small an index would otherwise be one file
    try:
        index = clustered_write(search_index(documents), str(tmp_path / "index"), ["word"], [F.col("weight").desc(), F.col("item_id")])
    finally:
        spark.conf.set(joined, "true")
    bounds = index.groupBy(F.input_file_name()).agg(F.min("word").alias("low"), F.max("word").alias("high")).collect()
    assert len(bounds) > 2 and sum(r.low <= "7a" <= r.high for r in bounds) <= 2
    assert "PushedFilters: [IsNotNull(word), EqualTo(word,7a)" in index.where("word = '7a'")._jdf.queryExecution().toString()


def test_common_and_rare_words_weigh_the_same_way(spark, monkeypatch):
    # Made-up documents, one of them twice and one without an id.
    texts = [*TEXTS.items(), (("post", 1), TEXTS["post", 1]), (("post", None), "blue sky")]
    documents = spark.createDataFrame([(*key, text) for key, text in texts], "kind string, item_id bigint, text string")
    found = {}
    for most in (1, 4, 100_000):  # all words rare, some of them, none
        monkeypatch.setattr(search_module, "COMMON", most)
        found[most] = Counter((r.word, r.kind, r.item_id, r.occurrences, round(r.weight, 9)) for r in search_index(documents).collect())
    assert found[1] == found[4] == found[100_000]
    assert Counter((word, *rest) for word, *rest, _, _ in found[1].elements() if word in ("blue", "fox")) == {
        ("blue", "post", 1): 2, ("fox", "post", 1): 2, ("fox", "comment", 1): 1, ("blue", "comment", 1): 1, ("blue", "comment", 5): 1, ("blue", "post", None): 1}


def test_entries_of_common_words_are_not_moved_for_their_weights(spark):
    documents = spark.range(500).select(F.lit("post").alias("kind"), F.col("id").alias("item_id"), F.lit("red blue").alias("text"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the vocabulary were large
    try:
        index = search_index(documents)
        assert len(index.collect()) == 1000
        final = index._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in final and "SortMergeJoin" not in final


def test_no_documents(spark):
    assert search_index(spark.createDataFrame([], "kind string, item_id bigint, text string")).count() == 0
