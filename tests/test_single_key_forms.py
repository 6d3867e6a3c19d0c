"""Per-key forms agree with the all-keys forms; the streaming migration agrees with the batch one."""

from __future__ import annotations

import shutil
import tempfile

from pyspark.sql import functions as F

from tessera.operators import normalize as N
from tessera.plans import forum_queries as Q
from tessera.plans.forum_migration import _legacy
from tessera.streaming.migration import streaming_forum_migration


def _rows(df, drop=()):
    return sorted(tuple(r) for r in df.drop(*drop).collect())


def test_topic_feed_single_and_all(spark, sf001):
    topics = spark.read.parquet(f"{sf001}/topics.parquet")
    name, topic_id = topics.where(F.col("id") == 1).select("name", "id").first()
    one = Q.latest_posts_by_topic(spark, sf001, name=name)
    every = Q.latest_posts_by_topic(spark, sf001).where(F.col("topic_id") == topic_id)
    assert one.count() > 0 and _rows(one) == _rows(every)


def test_user_feed_single_and_all(spark, sf001):
    users = spark.read.parquet(f"{sf001}/users.parquet")
    ids = [r.id for r in users.where(F.col("username") == "amber_owl0").collect()]
    one = Q.latest_posts_by_user(spark, sf001, username="amber_owl0")
    every = Q.latest_posts_by_user(spark, sf001).where(F.col("user_id").isin(ids))
    assert _rows(one) == _rows(every)


def test_comment_lists_single_and_all(spark, sf001):
    one = Q.top_level_comments(spark, sf001, post_id=1)
    every = Q.top_level_comments(spark, sf001).where(F.col("post_id") == 1)
    assert one.count() > 0 and _rows(one) == _rows(every)
    one = Q.comment_children(spark, sf001, comment_id=1)
    every = Q.comment_children(spark, sf001).where(F.col("parent_comment_id") == 1)
    assert _rows(one) == _rows(every)


def test_score_and_tree_single_and_all(spark, sf001):
    assert _rows(Q.post_scores(spark, sf001, post_id=1)) == _rows(Q.post_scores(spark, sf001).where(F.col("id") == 1))
    one = Q.comment_tree_json(spark, sf001, post_id=1)
    every = Q.comment_tree_json(spark, sf001).where(F.col("post_id") == 1)
    assert _rows(one) == _rows(every)
    one = Q.comment_thread_depth3(spark, sf001, post_id=1)
    every = Q.comment_thread_depth3(spark, sf001).where(F.col("root_post_id") == 1)
    assert _rows(one) == _rows(every)


def test_streaming_migration_equals_batch_and_reruns_as_no_op(spark, sf001):
    landing = tempfile.mkdtemp(prefix="legacy-landing-")
    for name in ("bad_posts", "bad_comments"):
        shutil.copy(f"{sf001}/{name}.parquet", f"{landing}/{name}.parquet")
    out = tempfile.mkdtemp(prefix="stream-migration-")
    counts = {r.table_name: r.rows for r in streaming_forum_migration(spark, landing, out_dir=out).collect()}
    bp, bc = _legacy(spark, sf001)
    batch = N.migrate(bp, bc)
    assert counts == {name: df.count() for name, df in batch.items()}
    users = spark.read.parquet(f"{out}/users")
    assert _rows(users.drop("id")) == _rows(batch["users"].drop("id")) and users.select("id").distinct().count() == users.count()
    again = {r.table_name: r.rows for r in streaming_forum_migration(spark, landing, out_dir=out).collect()}
    assert again == counts
