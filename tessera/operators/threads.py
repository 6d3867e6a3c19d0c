"""Comment threads: bounded-depth levels, nested JSON trees, full-depth walks, anomalies.

A thread starts at a parentless comment (depth 1) and follows replies by
``parent_comment_id`` only; a reply may sit on another post than its parent, so the
thread's post is the root's post, carried down as the grouping key. Bounded walks
(three levels for the feed and its JSON document) are unrolled joins; unbounded walks use
the pointer-jumping climb of :mod:`tessera.operators.graph`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import utc_iso
from tessera.operators.forum import dedupe, oldest_first
from tessera.operators.graph import FOUND, climb, connected_components, cycle_members
from tessera.operators.ranking import position_within


def thread_levels(comments: DataFrame, max_depth: int = 3, post_id: int | None = None) -> DataFrame:
    """Comments reachable from each post's roots within ``max_depth`` levels.

    Returns (root_post_id, id, parent_comment_id, depth, text_content, created_at).
    Each level is one join of the replies with the level above; cycles and replies below
    missing parents are never reached.
    """
    c = dedupe(comments).select("id", "post_id", "parent_comment_id", "text_content", "created_at")
    level = c.where(F.col("parent_comment_id").isNull())
    if post_id is not None:
        level = level.where(F.col("post_id") == F.lit(post_id))
    level = level.select(F.col("post_id").alias("root_post_id"), "id", "parent_comment_id",
                         F.lit(1).alias("depth"), "text_content", "created_at")
    out = level
    replies = c.where(F.col("parent_comment_id").isNotNull())
    for depth in range(2, max_depth + 1):
        parents = level.select(F.col("id").alias("parent_comment_id"), "root_post_id")
        level = replies.join(parents, "parent_comment_id", "inner").select(
            "root_post_id", "id", "parent_comment_id", F.lit(depth).alias("depth"), "text_content", "created_at")
        out = out.unionByName(level)
    return out.withColumn("depth", F.col("depth").cast("int"))


def _sorted_nodes(df: DataFrame, group_col: str, payload) -> DataFrame:
    """Group ``df`` by ``group_col`` into an array of payload structs, oldest first."""
    key = F.struct(F.col("created_at").isNull().alias("late"), F.col("created_at").alias("ts"), F.col("id").alias("k"))
    grouped = df.groupBy(group_col).agg(F.sort_array(F.collect_list(F.struct(key.alias("key"), payload.alias("node"))))
                                        .alias("items"))
    return grouped.select(group_col, F.transform("items", lambda x: x["node"]).alias("nodes"))


def comment_tree_json(posts: DataFrame, comments: DataFrame, max_depth: int = 3, post_id: int | None = None) -> DataFrame:
    """One JSON document per post: its comment tree to ``max_depth`` levels.

    Built bottom-up: each level's nodes are grouped under their parent (sorted by
    created_at, NULL last, then id) and joined onto the level above, and ``to_json`` runs
    once at the top. Nodes above the last level carry ``children`` (null when empty); the
    last level has no such key. A post without root comments has a NULL tree.
    """
    levels = thread_levels(comments, max_depth, post_id)
    child = None
    for depth in range(max_depth, 0, -1):
        nodes = levels.where(F.col("depth") == depth)
        fields = [F.col("id"), F.col("text_content"), utc_iso(F.col("created_at")).alias("created_at")]
        if child is not None:
            below = child.select(F.col("parent_comment_id").alias("id"), F.col("nodes").alias("children"))
            nodes = nodes.join(below, "id", "left")
            fields.append(F.col("children"))
        group = "root_post_id" if depth == 1 else "parent_comment_id"
        child = _sorted_nodes(nodes, group, F.struct(*fields))
    trees = child.select(F.col("root_post_id").alias("post_id"),
                         F.to_json("nodes", {"ignoreNullFields": "false"}).alias("tree"))
    p = posts.select(F.col("id").alias("post_id"))
    if post_id is not None:
        p = p.where(F.col("post_id") == F.lit(post_id))
    return p.join(trees, "post_id", "left")


def full_threads(comments: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Every comment reachable from a root at any depth: (id, root_comment_id, root_post_id, depth)."""
    c = dedupe(comments).select("id", "post_id", "parent_comment_id")
    nodes = c.select("id", F.col("parent_comment_id").alias("parent"), F.col("parent_comment_id").isNull().alias("marked"))
    walked = climb(nodes, max_rounds=max_rounds).where(F.col("status") == FOUND)
    roots = c.where(F.col("parent_comment_id").isNull()).select(F.col("id").alias("found"), F.col("post_id").alias("root_post_id"))
    return walked.join(roots, "found", "inner").select(
        "id", F.col("found").alias("root_comment_id"), "root_post_id", (F.col("dist") + 1).cast("int").alias("depth"))


def thread_sizes(comments: DataFrame) -> DataFrame:
    """Per root comment: its post, the comments in its thread (itself included), max depth."""
    t = full_threads(comments)
    return t.groupBy("root_comment_id").agg(
        F.first("root_post_id").alias("post_id"), F.count(F.lit(1)).alias("comments"),
        F.max("depth").cast("int").alias("max_depth"))


def comment_cycles(comments: DataFrame) -> DataFrame:
    """Comments whose parent chain loops back to themselves, with the loop's size."""
    c = dedupe(comments).select("id", F.col("parent_comment_id").alias("parent"))
    return cycle_members(c).select(F.col("id").alias("comment_id"), "cycle_length")


def cross_post_replies(comments: DataFrame) -> DataFrame:
    """Replies whose parent comment is on another post."""
    c = dedupe(comments)
    parents = c.select(F.col("id").alias("parent_comment_id"), F.col("post_id").alias("parent_post_id"))
    return c.join(parents, "parent_comment_id", "inner").where(F.col("post_id") != F.col("parent_post_id")) \
            .select("id", "post_id", "parent_comment_id", "parent_post_id")


def user_reply_components(comments: DataFrame) -> DataFrame:
    """Clusters of users linked by replying to each other: (user_id, component_id)."""
    c = dedupe(comments).where(F.col("user_id").isNotNull())
    parents = c.select(F.col("id").alias("parent_comment_id"), F.col("user_id").alias("parent_user"))
    edges = c.join(parents, "parent_comment_id", "inner").where(F.col("user_id") != F.col("parent_user")) \
             .select(F.col("user_id").alias("src"), F.col("parent_user").alias("dst")).distinct()
    labels = connected_components(edges)
    return labels.select(F.col("vertex").alias("user_id"), F.col("component").alias("component_id"))


def thread_participants(comments: DataFrame) -> DataFrame:
    """Per root comment: comments in the thread, distinct known participants, and the share
    of the thread written by its most active participant (NULL when no author is known).

    Counts are taken per (thread, user) first, a partial aggregation, so a huge thread is
    reduced to one row per participant before the per-thread step.
    """
    threads = full_threads(comments)
    authors = dedupe(comments).select("id", "user_id")
    per_user = threads.join(authors, "id", "inner").groupBy("root_comment_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"))
    per_root = per_user.groupBy("root_comment_id").agg(
        F.sum("n").alias("comments"),
        F.count("user_id").alias("participants"),
        F.max(F.when(F.col("user_id").isNotNull(), F.col("n"))).alias("top"))
    return per_root.select("root_comment_id", F.col("comments").cast("long").alias("comments"), "participants",
                           F.round(F.col("top") / F.col("comments"), 6).alias("top_participant_share"))


def comment_intervals(comments: DataFrame) -> DataFrame:
    """Comments numbered in reading order: (id, root_post_id, depth, position, last_position).

    Each comment is followed by its replies, oldest first, each with all beneath it. What lies
    beneath a comment is then the range of positions after its own up to ``last_position`` on the
    same page. The comment to read next is the first reply or, beneath which there is none, what
    follows the nearest comment above (or the comment itself) that has a younger sibling. Both that
    comment and the distance to the end of the page are found by doubling steps, so neither deep
    chains nor long pages take more than about log2 of their length in rounds.
    """
    times = dedupe(comments).select("id", F.col("parent_comment_id").alias("parent"), "created_at")
    reached = full_threads(comments).select("id", "root_post_id", "depth").join(times, "id")
    family = [F.col("parent").isNull().alias("top"), F.coalesce("parent", "root_post_id").alias("above")]
    placed = position_within(reached.select("*", *family), ["top", "above"], oldest_first(), "place").checkpoint()
    younger = placed.select("top", "above", (F.col("place") - 1).alias("place"), F.col("id").alias("sibling"))
    replies = placed.where("not top and place = 1").select(F.col("above").alias("id"), F.col("id").alias("reply"))
    tree = placed.join(younger, ["top", "above", "place"], "left").join(replies, "id", "left") \
        .select("id", "root_post_id", "depth", "parent", "sibling", "reply").checkpoint()

    left = climb(tree.select("id", "parent", F.col("sibling").isNotNull().alias("marked"))).where(F.col("status") == FOUND)
    after = left.select("id", "found").join(tree.select(F.col("id").alias("found"), F.col("sibling").alias("after")), "found").drop("found")
    listed = tree.join(after, "id", "left").select("id", "root_post_id", "depth", "after", F.coalesce("reply", "after").alias("next")).checkpoint()
    to_go = climb(listed.select("id", F.col("next").alias("parent"), F.col("next").isNull().alias("marked"))).select("id", "dist")
    sizes = listed.groupBy("root_post_id").agg(F.count("*").alias("n"))
    numbered = listed.join(to_go, "id").join(sizes, "root_post_id").withColumn("position", F.col("n") - F.col("dist")).checkpoint()
    ends = numbered.select(F.col("id").alias("after"), (F.col("position") - 1).alias("last_position"))
    return numbered.join(ends, "after", "left").select("id", "root_post_id", "depth", "position", F.coalesce("last_position", "n").alias("last_position"))
