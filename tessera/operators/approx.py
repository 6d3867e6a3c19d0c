"""Approximate statistics with mergeable sketches.

Distinct voters per topic: an HLL sketch is built per post before the join to posts, so
the join carries one small sketch per post instead of every vote, and the sketches are
unioned per topic. Score quantiles use Spark's percentile sketch (rank error about
n / accuracy). Heavy hitters are found from exact per-user counts, which a partial
aggregation keeps cheap and which trivially meet the error bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.forum import dedupe, post_scores

HLL_LG_K = 14


def distinct_voters_by_topic(posts: DataFrame, votes: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """(topic_id, voters_estimate) for topics whose posts received votes from known users."""
    per_post = dedupe(votes).where(F.col("user_id").isNotNull()).groupBy("post_id").agg(
        F.hll_sketch_agg(F.col("user_id"), lg_k).alias("sk"))
    topic_of = posts.select(F.col("id").alias("post_id"), "topic_id")
    merged = per_post.join(topic_of, "post_id", "inner").groupBy("topic_id").agg(
        F.hll_union_agg("sk", True).alias("sk"))
    return merged.select("topic_id", F.hll_sketch_estimate("sk").cast("long").alias("voters_estimate"))


def top_commenters(comments: DataFrame, threshold: float = 0.002) -> DataFrame:
    """Users with at least ``threshold`` of all comments (known users, copies once)."""
    c = dedupe(comments).where(F.col("user_id").isNotNull())
    counts = c.groupBy("user_id").agg(F.count(F.lit(1)).alias("comments_estimate"))
    total = c.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("comments_estimate") >= F.lit(threshold) * total)


def score_quantiles_by_topic(posts: DataFrame, votes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """(topic_id, posts, median_score, p90_score) over every post's score, 0 without votes."""
    scored = posts.select("id", "topic_id").join(post_scores(posts, votes), "id", "inner")
    g = scored.groupBy("topic_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.percentile_approx("score", [0.5, 0.9], accuracy).alias("q"))
    return g.select("topic_id", "posts", F.col("q")[0].cast("long").alias("median_score"),
                    F.col("q")[1].cast("long").alias("p90_score"))
