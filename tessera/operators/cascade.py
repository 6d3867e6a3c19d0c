"""Cascading deletes and owner clearing over the five forum tables.

The delete rules of the schema: removing a topic removes its posts; removing a post
removes its votes and comments; removing a comment removes every reply below it at any
depth, across posts; removing a user keeps everything the user made, with the owner
cleared. Each operation returns the affected (table_name, id, action) rows and the new
table contents; nothing is changed in place, so the caller writes a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.forum import dedupe
from tessera.operators.graph import descendants


def _ids(df: DataFrame, col: str = "id") -> DataFrame:
    return df.select(F.col(col).alias("id")).distinct()


def _report(parts: dict[str, DataFrame], action: str) -> DataFrame:
    out = None
    for name, ids in parts.items():
        part = ids.select(F.lit(name).alias("table_name"), F.col("id"), F.lit(action).alias("action"))
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def comment_subtrees(comments: DataFrame, seeds: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Seed comments and all replies below them: (id, seed_id), nearest seed first."""
    c = dedupe(comments).select("id", F.col("parent_comment_id").alias("parent"))
    return descendants(c, seeds, max_rounds=max_rounds)


def delete_posts(db: dict[str, DataFrame], post_ids: DataFrame, max_rounds: int = 64):
    """Remove posts, their votes, their comments and every reply below those comments."""
    doomed_posts = db["posts"].join(post_ids.select("id").distinct(), "id", "left_semi").select("id")
    targets = post_ids.select(F.col("id").alias("post_id")).distinct()
    doomed_votes = dedupe(db["votes"]).join(targets, "post_id", "left_semi").select("id")
    seeds = dedupe(db["comments"]).join(targets, "post_id", "left_semi").select("id")
    doomed_comments = comment_subtrees(db["comments"], seeds, max_rounds).select("id")
    removed = {"posts": _ids(doomed_posts), "comments": _ids(doomed_comments), "votes": _ids(doomed_votes)}
    new_db = dict(db)
    for name, ids in removed.items():
        new_db[name] = db[name].join(ids, "id", "left_anti")
    return _report(removed, "deleted"), new_db


def delete_topics(db: dict[str, DataFrame], topic_ids: DataFrame, max_rounds: int = 64):
    """Remove topics and, through their posts, everything below them. Users stay."""
    ids = topic_ids.select("id").distinct()
    doomed_topics = db["topics"].join(ids, "id", "left_semi").select("id")
    posts_in = db["posts"].join(ids.select(F.col("id").alias("topic_id")), "topic_id", "left_semi").select("id")
    report, new_db = delete_posts(db, posts_in, max_rounds)
    new_db["topics"] = db["topics"].join(doomed_topics, "id", "left_anti")
    return report.unionByName(_report({"topics": _ids(doomed_topics)}, "deleted")), new_db


def delete_comments(db: dict[str, DataFrame], comment_ids: DataFrame, max_rounds: int = 64):
    """Remove comments and all their descendants, at any depth."""
    doomed = comment_subtrees(db["comments"], comment_ids.select("id"), max_rounds).select("id")
    new_db = dict(db)
    new_db["comments"] = db["comments"].join(doomed, "id", "left_anti")
    return _report({"comments": _ids(doomed)}, "deleted"), new_db


def delete_users(db: dict[str, DataFrame], user_ids: DataFrame):
    """Remove users; their topics, posts, comments and votes stay with a NULL owner."""
    gone = db["users"].join(user_ids.select("id").distinct(), "id", "left_semi").select("id")
    gone_ids = _ids(gone)
    owner_col = {"topics": "created_by", "posts": "user_id", "comments": "user_id", "votes": "user_id"}
    cleared, new_db = {}, dict(db)
    new_db["users"] = db["users"].join(gone_ids, "id", "left_anti")
    for name, col in owner_col.items():
        hit = gone_ids.select(F.col("id").alias("__owner"), F.lit(True).alias("__hit"))
        joined = db[name].join(hit, db[name][col] == hit["__owner"], "left")
        cleared[name] = joined.where(F.col("__hit")).select("id")
        new_db[name] = joined.withColumn(col, F.when(F.col("__hit"), F.lit(None).cast("long")).otherwise(F.col(col))) \
                             .drop("__owner", "__hit").select(db[name].columns)
    report = _report({"users": gone_ids}, "deleted").unionByName(_report(cleared, "owner_cleared"))
    return report, new_db
