"""The way back from the normalised forum to the flat legacy tables.

Legacy posts carry names instead of keys and their voters as two comma-separated lists. A vote can
be listed only if its voter's name survives being read back from such a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.forum import dedupe, latest_votes

#: Longest names, titles and urls of the legacy tables, in characters.
NAME_LIMIT, TITLE_LIMIT, URL_LIMIT = 50, 150, 4000


def _names(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("user_id"), F.left("username", F.lit(NAME_LIMIT)).alias("username"))


def voter_names(users: DataFrame, posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Current votes on existing posts with their voter's name and why they can't be listed.

    (id, post_id, user_id, value, created_at, username, reason); ``reason`` is NULL for votes that can.
    Votes without a user are all kept, as no later one replaces them.
    """
    columns = ["id", "post_id", "user_id", "value", "created_at"]
    current = latest_votes(votes).withColumnRenamed("vote_id", "id").select(columns) \
        .unionByName(dedupe(votes.where("user_id is null")).select(columns))
    name = F.col("username")
    reason = (F.when(F.col("user_id").isNull(), "no_user")
              .when(name.isNull(), "missing_user")
              .when(F.coalesce(~F.col("value").isin(1, -1), F.lit(True)), "other_value")
              .when((name == "") | name.contains(",") | name.startswith(" ") | name.endswith(" "), "unlistable_name"))
    return current.join(posts.select(F.col("id").alias("post_id")), "post_id", "left_semi") \
        .join(_names(users), "user_id", "left").select(*columns, "username", reason.alias("reason"))


def legacy_posts(users: DataFrame, topics: DataFrame, posts: DataFrame, voters: DataFrame) -> DataFrame:
    """One legacy post per post, with the listable ones of ``voters`` (see :func:`voter_names`).

    All voters of a post end up in one value, which is what the legacy table asks for.
    """
    def listed(value):
        names = F.sort_array(F.collect_set(F.when(F.col("value") == value, F.col("username"))))
        return F.when(F.size(names) > 0, F.array_join(names, ","))

    lists = voters.where("reason is null").groupBy(F.col("post_id").alias("id")).agg(listed(1).alias("upvotes"), listed(-1).alias("downvotes"))
    named = topics.select(F.col("id").alias("topic_id"), F.left("name", F.lit(NAME_LIMIT)).alias("topic"))
    return posts.join(named, "topic_id", "left").join(_names(users), "user_id", "left").join(lists, "id", "left").select(
        "id", "topic", "username", F.left("title", F.lit(TITLE_LIMIT)).alias("title"), F.left("url", F.lit(URL_LIMIT)).alias("url"),
        "text_content", "upvotes", "downvotes")


def legacy_comments(users: DataFrame, comments: DataFrame) -> DataFrame:
    """One legacy comment per distinct comment; replies lose what they reply to."""
    return dedupe(comments).join(_names(users), "user_id", "left").select("id", "username", "post_id", "text_content")
