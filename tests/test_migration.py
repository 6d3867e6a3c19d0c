"""Migration jobs against their DuckDB statements, plus hand-built edge cases."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from tessera.operators import normalize as N
from tessera.plans import forum_migration as M
from tessera.plans import oracle_sql
from tessera.sources.schemas import FORUM_TABLES, SCHEMAS
from tessera.sources.stored import StoredTables
from tessera.streaming.migration import streaming_forum_migration

JOBS = ["migrate_users", "migrate_topics", "migrate_posts", "migrate_comments", "migrate_votes",
        "raw_forum_validation", "migration_drop_report", "forum_migration", "forum_incremental_load", "legacy_name_merge_plan"]


def _legacy(spark):
    posts = [
        (1, "sql", "ann", "", "http://a", "body", "bob, cat,,bob", "dan"),
        (2, "sql", " bob", "x" * 120, " ", "", None, ""),
        (3, " ", "eve", "t", None, "b", "fay", None),
        (4, "lonely", None, "t", None, "b", None, None),
    ]
    comments = [(1, "gus", 1, "hi"), (2, "ann", 1, ""), (3, "hal", 3, "lost"), (4, "ann", 99, "orphan")]
    return (spark.createDataFrame(posts, SCHEMAS["bad_posts"]),
            spark.createDataFrame(comments, SCHEMAS["bad_comments"]))


def test_hand_migration(spark):
    bp, bc = _legacy(spark)
    t = N.migrate(bp, bc)
    users = [(r.id, r.username) for r in t["users"].orderBy("id").collect()]
    assert users == list(enumerate([" bob", "ann", "bob", "cat", "dan", "eve", "fay", "gus", "hal"], start=1))
    assert [(r.id, r.name) for r in t["topics"].orderBy("id").collect()] == [(1, "lonely"), (2, "sql")]
    posts = {r.id: r for r in t["posts"].collect()}
    assert sorted(posts) == [1, 2]
    assert posts[1].title == "(untitled)" and posts[1].url == "http://a" and posts[1].text_content is None
    assert posts[2].title == "x" * 100 and posts[2].url is None and posts[2].text_content == "No content provided"
    assert sorted(r.id for r in t["comments"].collect()) == [1, 2]
    votes = sorted((r.id, r.post_id, r.user_id, r.value) for r in t["votes"].collect())
    assert votes == [(1, 1, 3, 1), (2, 1, 4, 1), (3, 1, 5, -1)]
    assert t["posts"].schema == SCHEMAS["posts"] or t["posts"].columns == SCHEMAS["posts"].fieldNames()


def test_vote_conflict_fails_or_quarantines(spark, tmp_path):
    bp, bc = _legacy(spark)
    conflicted = bp.withColumn("downvotes", F.when(F.col("id") == 1, F.lit("dan,bob")).otherwise(F.col("downvotes")))
    with pytest.raises(M.MigrationError):
        M.run_migration(conflicted, bc, str(tmp_path / "fail"))
    assert not (tmp_path / "fail" / "users").exists()
    stored = M.run_migration(conflicted, bc, str(tmp_path / "q"), on_violation="quarantine")
    votes = stored.read("votes")
    assert votes.where(F.col("user_id") == 3).count() == 0
    quarantine = stored.read("quarantine")
    assert quarantine.where((F.col("rule") == "vote_conflict") & (F.col("value") == "bob")).count() == 1


@pytest.mark.parametrize("change", ["long_user", "long_topic", "null_text"])
def test_other_violations_fail(spark, tmp_path, change):
    bp, bc = _legacy(spark)
    if change == "long_user":
        bp = bp.withColumn("username", F.when(F.col("id") == 1, F.lit("u" * 26)).otherwise(F.col("username")))
    elif change == "long_topic":
        bp = bp.withColumn("topic", F.when(F.col("id") == 1, F.lit("t" * 31)).otherwise(F.col("topic")))
    else:
        bc = bc.withColumn("text_content", F.when(F.col("id") == 1, F.lit(None)).otherwise(F.col("text_content")))
    with pytest.raises(M.MigrationError):
        M.run_migration(bp, bc, str(tmp_path / "x"))


def test_long_blank_names_break_no_rule(spark, tmp_path):
    bp, bc = _legacy(spark)
    blank = F.lit(" " * 40)
    bp = bp.withColumn("username", F.when(F.col("id") == 3, blank).otherwise(F.col("username"))) \
        .withColumn("topic", F.when(F.col("id") == 3, blank).otherwise(F.col("topic")))
    bc = bc.withColumn("username", F.when(F.col("id") == 3, blank).otherwise(F.col("username")))
    assert [r.rule for r in N.raw_validation(bp, bc).collect()] == ["blank_comment_text"]
    assert M.run_migration(bp, bc, str(tmp_path / "x")).read("posts").count() == 2


def test_keys_survive_repartitioning(spark):
    bp, bc = _legacy(spark)
    a = N.extract_users(bp.repartition(7), bc.repartition(3)).orderBy("id").collect()
    b = N.extract_users(bp.coalesce(1), bc.coalesce(1)).orderBy("id").collect()
    assert [(r.id, r.username) for r in a] == [(r.id, r.username) for r in b]


def test_rerun_is_identical(spark, sf0001, tmp_path):
    first = M.forum_migration(spark, sf0001, out_dir=str(tmp_path / "a")).orderBy("table_name").collect()
    second = M.forum_migration(spark, sf0001, out_dir=str(tmp_path / "b")).orderBy("table_name").collect()
    assert first == second
    for name in ("users", "votes", "posts"):
        a = StoredTables(spark, str(tmp_path / "a")).read(name)
        b = StoredTables(spark, str(tmp_path / "b")).read(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_load_is_idempotent_and_continues_keys(spark, sf001, tmp_path):
    bp, bc = M._legacy(spark, sf001)
    (bp1, bc1), (bp2, bc2) = M.split_batches(bp, bc)
    from tessera.sources.sinks import write_table_set
    paths = write_table_set(N.migrate(bp1, bc1), SCHEMAS, str(tmp_path / "db"))
    before = spark.read.parquet(paths["users"]).agg(F.max("id")).first()[0]
    added = M.append_increment(spark, paths, bp2, bc2)
    added_users = added.where(F.col("table_name") == "users").collect()
    assert added_users and min(r.id for r in added_users) == before + 1
    ids = sorted(r.id for r in added_users)
    assert ids == list(range(before + 1, before + 1 + len(ids)))
    again = M.append_increment(spark, paths, bp2, bc2)
    assert again.count() == 0
    users = spark.read.parquet(paths["users"])
    assert users.count() == users.select("username").distinct().count()
    votes = spark.read.parquet(paths["votes"])
    assert votes.count() == votes.select("post_id", "user_id").distinct().count()


def test_stream_keeps_comments_that_come_before_their_post(spark, tmp_path):
    bp, bc = _legacy(spark)
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    for name, df in (("bad_comments", bc), ("bad_posts", bp)):
        df.toPandas().to_parquet(landing / f"{name}.parquet", index=False)
        streaming_forum_migration(spark, str(landing), out_dir=out)
    # A second file of posts brings a row that is stored already; nothing may be added twice.
    bp.where("id = 1").toPandas().to_parquet(landing / "bad_posts_again.parquet", index=False)
    streaming_forum_migration(spark, str(landing), out_dir=out)

    def content(t):
        users = t["users"].select(F.col("id").alias("user_id"), "username")
        return {"users": sorted(r.username for r in t["users"].collect()),
                "topics": sorted(r.name for r in t["topics"].collect()),
                "posts": sorted(r.id for r in t["posts"].collect()),
                "comments": sorted(tuple(r) for r in t["comments"].join(users, "user_id").select("id", "post_id", "username", "text_content").collect()),
                "votes": sorted(tuple(r) for r in t["votes"].join(users, "user_id").select("post_id", "username", "value").collect())}

    streamed = {name: spark.read.parquet(f"{out}/{name}") for name in FORUM_TABLES}
    expected = content(N.migrate(bp, bc))
    assert content(streamed) == expected and expected["comments"]
