"""Every user's home page: the newest posts still open to them, from the topics they take part in.

Pairing each user with all posts of their topics would grow with the square of a busy topic. Posts
have places in their topic, so the places that a user has dealt with tell where the newest ``k`` open
ones are, and only those are looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.forum import newest_first
from tessera.operators.ranking import position_within, top_k_per_group
from tessera.session import shared_dir


def _places(low: Column, high: Column) -> Column:
    """The whole numbers from ``low`` to ``high``; none if ``high`` is smaller or NULL."""
    return F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<int>"))


def user_home_feed(users: DataFrame, topics: DataFrame, posts: DataFrame, comments: DataFrame, votes: DataFrame, k: int = 20) -> DataFrame:
    """(user_id, rank, post_id, topic_id, created_at): the ``k`` newest open posts of every user.

    Writing a post, commenting on it or voting on it deals with it, and makes its topic one the user
    takes part in. Posts without a date come first, as in the other feeds.
    """
    shared_dir(posts.sparkSession)
    here = posts.join(topics.select(F.col("id").alias("topic_id")), "topic_id", "left_semi").select("id", "topic_id", "created_at")
    placed = position_within(here, ["topic_id"], newest_first(), name="place").withColumnRenamed("id", "post_id").checkpoint()

    acts = posts.select("user_id", F.col("id").alias("post_id")).unionByName(comments.select("user_id", "post_id")) \
        .unionByName(votes.select("user_id", "post_id")).distinct()
    known = acts.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    dealt = known.join(placed.select("post_id", "topic_id", "place"), "post_id").checkpoint()

    # Between two posts of a topic that a user has dealt with, all are open. Those after the i-th one are the user's ``k``
    # newest open ones as far as place i + k.
    sizes = placed.groupBy("topic_id").agg(F.max("place").alias("size"))
    own = Window.partitionBy("user_id", "topic_id").orderBy("place")
    gaps = dealt.join(sizes, "topic_id").withColumns({"i": F.row_number().over(own), "next": F.coalesce(F.lead("place").over(own), F.col("size") + 1)})
    first = _places(F.lit(1), F.when(F.col("i") == 1, F.least(F.col("place") - 1, F.lit(k))))
    after = _places(F.col("place") + 1, F.least(F.col("next") - 1, F.col("i") + k))
    still_open = gaps.select("user_id", "topic_id", F.explode(F.concat(first, after)).alias("place")).join(placed.hint("shuffle_hash"), ["topic_id", "place"])
    best = top_k_per_group(still_open, ["user_id"], [F.col("created_at").desc_nulls_first(), F.col("post_id").desc()], k)
    return best.select("user_id", "rank", "post_id", "topic_id", "created_at")
