"""Repair of a forum export: five tables that break no rule of the schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import is_blank, non_blank
from tessera.operators.forum import dedupe, merge_latest_votes
from tessera.operators.graph import FOUND, climb
from tessera.operators.normalize import AS_OF, MAX_TITLE, UNTITLED, clean_post_content
from tessera.sources.schemas import MAX_LENGTH


def merged_names(df: DataFrame, name: str, longest: int) -> DataFrame:
    """(id, kept_id) of rows with a usable name; rows with equal names share the smallest id."""
    usable = df.where(non_blank(F.col(name)) & (F.length(name) <= longest)).select("id", name)
    return usable.join(usable.groupBy(name).agg(F.min("id").alias("kept_id")), name).select("id", "kept_id")


def with_owner(df: DataFrame, column: str, users: DataFrame) -> DataFrame:
    """Replace a user's id by the one it was merged into; NULL if there is no such user."""
    known = users.select(F.col("id").alias(column), F.col("kept_id").alias("owner"))
    return df.join(known, column, "left").withColumn(column, F.col("owner")).drop("owner")


def connected_comments(comments: DataFrame) -> DataFrame:
    """The comments whose chain of parents ends at a top-level comment among them."""
    nodes = comments.select("id", F.col("parent_comment_id").alias("parent"), F.col("parent_comment_id").isNull().alias("marked"))
    return comments.join(climb(nodes).where(F.col("status") == FOUND).select("id"), "id", "left_semi")


def repair_forum(db: dict[str, DataFrame], created=AS_OF) -> dict[str, DataFrame]:
    """Merge equal names, mend titles and bodies, and drop what no rule of the schema allows.

    References to users that are missing or dropped become NULL; posts, comments and votes go with
    their topic, post or parent comment. Of several votes of a merged user on a post the latest
    stays. An unknown ``created_at`` becomes ``created``, last of all.
    """
    users = merged_names(db["users"], "username", MAX_LENGTH["users", "username"]).checkpoint()
    topics = merged_names(db["topics"], "name", MAX_LENGTH["topics", "name"]).checkpoint()

    posts = clean_post_content(with_owner(dedupe(db["posts"]), "user_id", users))
    posts = posts.withColumn("title", F.when(is_blank(F.col("title")), UNTITLED).otherwise(F.substring("title", 1, MAX_TITLE)))
    posts = posts.join(topics.select(F.col("id").alias("topic_id"), "kept_id"), "topic_id").withColumn("topic_id", F.col("kept_id")).drop("kept_id")
    on_post = posts.select(F.col("id").alias("post_id"))

    comments = dedupe(db["comments"]).where(non_blank(F.col("text_content"))).join(on_post, "post_id", "left_semi")
    votes = dedupe(db["votes"]).where(F.col("value").isin(-1, 1)).join(on_post, "post_id", "left_semi")
    tables = {
        "users": dedupe(db["users"]).join(users.where("id = kept_id"), "id", "left_semi"),
        "topics": with_owner(dedupe(db["topics"]).join(topics.where("id = kept_id"), "id", "left_semi"), "created_by", users)
        .withColumn("description", F.substring("description", 1, MAX_LENGTH["topics", "description"])),
        "posts": posts,
        "comments": with_owner(connected_comments(comments), "user_id", users),
        "votes": merge_latest_votes(with_owner(votes, "user_id", users)),
    }
    return {name: df.withColumn("created_at", F.coalesce("created_at", F.lit(created).cast("timestamp"))) for name, df in tables.items()}
