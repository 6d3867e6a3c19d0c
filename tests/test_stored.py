"""Stored tables change as a whole, and merges leave alone what they don't concern."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tessera.operators.forum import merge_latest_votes
from tessera.plans import forum_migration
from tessera.sources.schemas import SCHEMAS
from tessera.sources.stored import StoredTables


def files_of(store, name):
    return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns for folder in store.files(name) for f in os.listdir(folder)}


def latest(df):
    return df.groupBy("k").agg(F.max_by("v", "t").alias("v"), F.max("t").alias("t"))


def test_merge_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    store = StoredTables(spark, str(tmp_path))
    first = spark.range(500).select(F.col("id").alias("k"), F.lit("old").alias("v"), F.lit(1).alias("t"))
    assert store.merge("items", first, ["k"], latest, buckets=16) == 16
    before, whole = files_of(store, "items"), store.read("items")
    new = spark.createDataFrame([(3, "new", 2), (900, "new", 2), (4, "late", 0)], "k bigint, v string, t int")
    assert store.merge("items", new, ["k"], latest, batch=0) <= 3
    after = files_of(store, "items")
    assert len(set(after) & set(before)) >= 13 and all(after[f] == before[f] for f in set(after) & set(before))
    want = {**{k: "old" for k in range(500)}, 3: "new", 900: "new"}
    assert {r.k: r.v for r in store.read("items").collect()} == want
    # A batch that comes again changes nothing, and a reader keeps the version it began with.
    assert store.merge("items", new, ["k"], latest, batch=0) == 0 and files_of(store, "items") == after
    assert {r.v for r in whole.collect()} == {r.v for r in store.read("items", version=1).collect()} == {"old"}


def test_replaced_tables_appear_together(spark, tmp_path):
    store = StoredTables(spark, str(tmp_path))
    one, two = (spark.createDataFrame([(x,)], "x int") for x in (1, 2))
    store.replace({"a": one, "b": one})
    broken = two.select(F.raise_error(F.lit("stopped")).cast("int").alias("x"))
    with pytest.raises(Exception, match="stopped"):
        store.replace({"a": two, "b": broken})
    assert store.read("a").first().x == store.read("b").first().x == 1
    store.replace({"a": two, "b": two})
    assert store.read("a").first().x == store.read("b").first().x == 2 and store.names() == ["a", "b"]


def test_second_writer_fails(spark, tmp_path):
    store = StoredTables(spark, str(tmp_path))
    store.replace({"a": spark.range(1)})
    with pytest.raises(RuntimeError, match="another job"):
        store._commit(0, {})
    assert store.version() == 1 and store.read("a").count() == 1


def test_votes_merge_one_by_one_like_all_at_once(spark, tmp_path):
    at = datetime.datetime(2024, 1, 1)
    rows = [(1, 7, 5, 1, at), (2, 7, 5, -1, at), (3, 7, None, 1, at), (4, 8, 5, 1, None), (5, 8, 5, -1, at), (6, 8, 6, 1, at), (3, 7, None, 1, at)]
    votes, store = spark.createDataFrame(rows, SCHEMAS["votes"]), StoredTables(spark, str(tmp_path))
    for batch in ([5, 1, 3], [2, 3, 4], [6]):
        store.merge("votes", votes.where(F.col("id").isin(batch)), ["post_id"], merge_latest_votes, buckets=4)
    assert sorted(map(tuple, store.read("votes").collect())) == sorted(map(tuple, merge_latest_votes(votes).collect()))


def test_stopped_migration_starts_again_from_key_one(spark, sf0001, tmp_path, monkeypatch):
    out, store = str(tmp_path), StoredTables(spark, str(tmp_path))
    counts = forum_migration.forum_migration(spark, sf0001, out_dir=out).collect()
    before = {r.id: r.username for r in store.read("users").collect()}

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(StoredTables, "_commit", stopped)
        with pytest.raises(KeyboardInterrupt):
            forum_migration.forum_migration(spark, sf0001, out_dir=out)
    assert store.version() == 1
    assert forum_migration.forum_migration(spark, sf0001, out_dir=out).collect() == counts and store.version() == 2
    assert {r.id: r.username for r in store.read("users").collect()} == before and min(before) == 1
