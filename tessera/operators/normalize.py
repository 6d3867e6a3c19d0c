"""Normalisation of the legacy forum dump into users, topics, posts, comments and votes.

The dump has two flat tables: posts carrying their topic and author names and two
comma-separated voter lists, and comments carrying the commenter's name. The rules:

* names are compared exactly and case-sensitively; author, commenter and topic names
  are stored untrimmed, voter tokens are trimmed of spaces (not tabs);
* blank names (NULL, empty, only spaces) are dropped; names too long for the target
  columns (25 for users, 30 for topics) are quarantined and left out, and so are the
  posts, comments and votes that refer to them;
* a voter in both lists of one post is a conflict: both votes are quarantined;
* users, topics and votes get dense keys in binary name order (votes in
  (post_id, user_id) order); posts and comments keep their source ids;
* every timestamp is the run's ``as_of``, so a rerun yields identical tables.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import is_blank, non_blank, split_tokens
from tessera.operators.keys import assign_dense_keys, continue_keys

AS_OF = datetime.datetime(2024, 2, 1, tzinfo=datetime.timezone.utc)
MAX_USERNAME = 25
MAX_TOPIC = 30
MAX_TITLE = 100
UNTITLED = "(untitled)"
NO_CONTENT = "No content provided"


def _ts(as_of) -> F.Column:
    return F.lit(as_of).cast("timestamp")


def unnest_list(df: DataFrame, column: str, out: str = "token", keep=()) -> DataFrame:
    """One row per space-trimmed, non-empty token of a comma-separated list column."""
    return df.select(*keep, F.explode(split_tokens(F.col(column))).alias(out))


def _voters(bad_posts: DataFrame, make) -> DataFrame:
    """(post_id, username, value) from each post's two voter lists, without a shuffle.

    ``make`` takes the distinct upvoters and downvoters of a row and returns those to keep
    from each. Post ids are unique, so all that votes of one post share lies in one row.
    """
    up, down = make(F.array_distinct(split_tokens(F.col("upvotes"))), F.array_distinct(split_tokens(F.col("downvotes"))))

    def with_value(names, value):
        return F.transform(names, lambda n: F.struct(n.alias("username"), F.lit(value).cast("smallint").alias("value")))

    return bad_posts.select(F.col("id").alias("post_id"), F.inline(F.concat(with_value(up, 1), with_value(down, -1))))


def voter_triples(bad_posts: DataFrame) -> DataFrame:
    """Distinct (post_id, username, value): upvoters with 1 and downvoters with -1."""
    return _voters(bad_posts, lambda up, down: (up, down))


def resolved_votes(bad_posts: DataFrame) -> DataFrame:
    """Voter triples without conflicts: (post_id, username, value) with one value per voter."""
    return _voters(bad_posts, lambda up, down: (F.array_except(up, down), F.array_except(down, up)))


def vote_conflicts(bad_posts: DataFrame) -> DataFrame:
    """(post_id, username) of voters named in both lists of one post."""
    both = F.array_intersect(split_tokens(F.col("upvotes")), split_tokens(F.col("downvotes")))
    return bad_posts.select(F.col("id").alias("post_id"), F.explode(both).alias("username"))


def user_candidates(bad_posts: DataFrame, bad_comments: DataFrame) -> DataFrame:
    """Distinct non-blank names of authors, commenters and voters (any length)."""
    authors = bad_posts.select(F.col("username"))
    commenters = bad_comments.select(F.col("username"))
    voters = unnest_list(bad_posts, "upvotes", "username").unionByName(unnest_list(bad_posts, "downvotes", "username"))
    return authors.unionByName(commenters).unionByName(voters).where(non_blank(F.col("username"))).distinct()


def topic_candidates(bad_posts: DataFrame) -> DataFrame:
    """Distinct non-blank topic names (any length)."""
    return bad_posts.select(F.col("topic").alias("name")).where(non_blank(F.col("name"))).distinct()


def extract_users(bad_posts: DataFrame, bad_comments: DataFrame, as_of=AS_OF, max_len: int = MAX_USERNAME) -> DataFrame:
    """The users table: every usable name, keyed 1..n in binary name order."""
    names = user_candidates(bad_posts, bad_comments).where(F.length("username") <= max_len)
    keyed = assign_dense_keys(names, ["username"], key="id")
    return keyed.select("id", "username", _ts(as_of).alias("last_login_at"), _ts(as_of).alias("created_at"))


def extract_topics(bad_posts: DataFrame, as_of=AS_OF, max_len: int = MAX_TOPIC) -> DataFrame:
    """The topics table: every usable topic name, keyed 1..n in binary name order."""
    names = topic_candidates(bad_posts).where(F.length("name") <= max_len)
    keyed = assign_dense_keys(names, ["name"], key="id")
    return keyed.select("id", "name", F.lit("").alias("description"), F.lit(None).cast("long").alias("created_by"),
                        _ts(as_of).alias("created_at"))


def clean_post_content(bad_posts: DataFrame, max_title: int = MAX_TITLE) -> DataFrame:
    """Title defaulting and cutting; URL-or-text exclusivity.

    A NULL or empty title becomes ``(untitled)``; titles keep their first ``max_title``
    characters (a title of spaces stays). A non-blank URL is kept and clears the text;
    otherwise the URL is NULL and a NULL or empty text becomes ``No content provided``.
    """
    title = F.coalesce(F.nullif(F.col("title"), F.lit("")), F.lit(UNTITLED))
    has_url = non_blank(F.col("url"))
    return (bad_posts
            .withColumn("title", F.substring(title, 1, max_title))
            .withColumn("text_content", F.when(has_url, F.lit(None).cast("string"))
                        .otherwise(F.coalesce(F.nullif(F.col("text_content"), F.lit("")), F.lit(NO_CONTENT))))
            .withColumn("url", F.when(has_url, F.col("url"))))


def migrate_posts(bad_posts: DataFrame, topics: DataFrame, users: DataFrame, as_of=AS_OF) -> DataFrame:
    """Posts whose topic and author are known, with names swapped for keys."""
    t = topics.select(F.col("name").alias("topic"), F.col("id").alias("topic_id"))
    u = users.select(F.col("username"), F.col("id").alias("user_id"))
    joined = clean_post_content(bad_posts).join(t, "topic", "inner").join(u, "username", "inner")
    return joined.select("id", "topic_id", "user_id", "title", "url", "text_content", _ts(as_of).alias("created_at"))


def migrate_comments(bad_comments: DataFrame, posts: DataFrame, users: DataFrame, as_of=AS_OF) -> DataFrame:
    """Comments on migrated posts by known authors with non-NULL text, all top-level."""
    u = users.select(F.col("username"), F.col("id").alias("user_id"))
    kept = (bad_comments.where(F.col("text_content").isNotNull())
            .join(posts.select(F.col("id").alias("post_id")), "post_id", "left_semi")
            .join(u, "username", "inner"))
    return kept.select("id", "post_id", "user_id", F.lit(None).cast("long").alias("parent_comment_id"),
                       "text_content", _ts(as_of).alias("created_at"))


def vote_rows(bad_posts: DataFrame, posts: DataFrame, users: DataFrame) -> DataFrame:
    """Resolved votes on migrated posts by known users: (post_id, user_id, value)."""
    u = users.select(F.col("username"), F.col("id").alias("user_id"))
    return (resolved_votes(bad_posts)
            .join(posts.select(F.col("id").alias("post_id")), "post_id", "left_semi")
            .join(u, "username", "inner")
            .select("post_id", "user_id", "value"))


def migrate_votes(bad_posts: DataFrame, posts: DataFrame, users: DataFrame, as_of=AS_OF) -> DataFrame:
    """The votes table: resolved votes keyed 1..n in (post_id, user_id) order."""
    keyed = assign_dense_keys(vote_rows(bad_posts, posts, users), ["post_id", "user_id"], key="id")
    return keyed.select("id", "post_id", "user_id", F.col("value").cast("smallint"), _ts(as_of).alias("created_at"))


def raw_validation(bad_posts: DataFrame, bad_comments: DataFrame,
                   max_user: int = MAX_USERNAME, max_topic: int = MAX_TOPIC) -> DataFrame:
    """Legacy rows that would break the normalised schema: (table_name, rule, row_id, value).

    Blank names break no length rule, as the migration drops them.
    """
    null_s = F.lit(None).cast("string")
    parts = [
        bad_posts.where(non_blank(F.col("username")) & (F.length("username") > max_user)).select(
            F.lit("bad_posts").alias("table_name"), F.lit("username_too_long").alias("rule"),
            F.col("id").alias("row_id"), F.col("username").alias("value")),
        bad_comments.where(non_blank(F.col("username")) & (F.length("username") > max_user)).select(
            F.lit("bad_comments"), F.lit("username_too_long"), F.col("id"), F.col("username")),
        voter_triples(bad_posts).where(F.length("username") > max_user).select(
            F.lit("bad_posts"), F.lit("username_too_long"), F.col("post_id"), F.col("username")),
        bad_posts.where(non_blank(F.col("topic")) & (F.length("topic") > max_topic)).select(
            F.lit("bad_posts"), F.lit("topic_too_long"), F.col("id"), F.col("topic")),
        vote_conflicts(bad_posts).select(F.lit("bad_posts"), F.lit("vote_conflict"), F.col("post_id"), F.col("username")),
        bad_comments.where(F.col("text_content").isNull()).select(
            F.lit("bad_comments"), F.lit("null_comment_text"), F.col("id"), null_s),
        bad_comments.where(F.col("text_content").isNotNull() & (F.trim("text_content") == F.lit(""))).select(
            F.lit("bad_comments"), F.lit("blank_comment_text"), F.col("id"), null_s),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out.distinct()


BLOCKING_RULES = ("username_too_long", "topic_too_long", "vote_conflict", "null_comment_text")


def drop_report(bad_posts: DataFrame, bad_comments: DataFrame, posts: DataFrame, comments: DataFrame,
                max_user: int = MAX_USERNAME, max_topic: int = MAX_TOPIC) -> DataFrame:
    """Every legacy post and comment the migration left out, with the first reason that applies."""
    lost_posts = bad_posts.join(posts.select("id"), "id", "left_anti")
    post_reason = (F.when(is_blank(F.col("topic")), "blank_topic")
                   .when(is_blank(F.col("username")), "blank_author")
                   .when(F.length("topic") > max_topic, "quarantined_topic")
                   .when(F.length("username") > max_user, "quarantined_author")
                   .otherwise("unknown_reference"))
    migrated = posts.select(F.col("id").alias("post_id"), F.lit(True).alias("post_ok"))
    lost_comments = bad_comments.join(comments.select("id"), "id", "left_anti").join(migrated, "post_id", "left")
    comment_reason = (F.when(F.col("post_ok").isNull(), "missing_post")
                      .when(is_blank(F.col("username")), "blank_author")
                      .when(F.length("username") > max_user, "quarantined_author")
                      .when(F.col("text_content").isNull(), "null_text")
                      .otherwise("unknown_reference"))
    return lost_posts.select(F.lit("bad_posts").alias("table_name"), F.col("id").alias("row_id"),
                             post_reason.alias("reason")).unionByName(
        lost_comments.select(F.lit("bad_comments").alias("table_name"), F.col("id").alias("row_id"),
                             comment_reason.alias("reason")))


def migrate(bad_posts: DataFrame, bad_comments: DataFrame, as_of=AS_OF, tables=None) -> dict[str, DataFrame]:
    """The normalised tables, built in dependency order.

    ``tables`` limits the result to the named tables and what they depend on (votes and
    comments need posts, posts need users and topics), so a job that needs only comments
    does not assign vote keys.
    """
    wanted = set(tables or ("users", "topics", "posts", "comments", "votes"))
    out: dict[str, DataFrame] = {}
    users = extract_users(bad_posts, bad_comments, as_of)
    out["users"] = users
    if wanted & {"topics", "posts", "comments", "votes"}:
        out["topics"] = extract_topics(bad_posts, as_of)
    if wanted & {"posts", "comments", "votes"}:
        out["posts"] = migrate_posts(bad_posts, out["topics"], users, as_of)
    if "comments" in wanted:
        out["comments"] = migrate_comments(bad_comments, out["posts"], users, as_of)
    if "votes" in wanted:
        out["votes"] = migrate_votes(bad_posts, out["posts"], users, as_of)
    return {name: df for name, df in out.items() if tables is None or name in wanted}


def load_increment(state: dict[str, DataFrame], bad_posts: DataFrame, bad_comments: DataFrame,
                   as_of=AS_OF) -> dict[str, DataFrame]:
    """Rows that a further batch of legacy rows adds to already migrated tables.

    Known user and topic names are reused; new names get keys after the largest existing
    key, in binary name order. Posts and comments keep their source ids and are skipped
    when already present, and votes are skipped when the (post, user) pair is present, so
    loading the same batch twice adds nothing the second time.
    """
    new_names = (user_candidates(bad_posts, bad_comments).where(F.length("username") <= MAX_USERNAME)
                 .join(state["users"].select("username"), "username", "left_anti"))
    new_users = continue_keys(state["users"], new_names, ["username"]).select(
        "id", "username", _ts(as_of).alias("last_login_at"), _ts(as_of).alias("created_at"))
    new_topic_names = (topic_candidates(bad_posts).where(F.length("name") <= MAX_TOPIC)
                       .join(state["topics"].select("name"), "name", "left_anti"))
    new_topics = continue_keys(state["topics"], new_topic_names, ["name"]).select(
        "id", "name", F.lit("").alias("description"), F.lit(None).cast("long").alias("created_by"),
        _ts(as_of).alias("created_at"))
    users = state["users"].unionByName(new_users)
    topics = state["topics"].unionByName(new_topics)
    new_posts = migrate_posts(bad_posts, topics, users, as_of).join(state["posts"].select("id"), "id", "left_anti")
    posts = state["posts"].select("id").unionByName(new_posts.select("id"))
    new_comments = migrate_comments(bad_comments, posts, users, as_of) \
        .join(state["comments"].select("id"), "id", "left_anti")
    fresh_votes = vote_rows(bad_posts, posts, users).join(
        state["votes"].select("post_id", "user_id"), ["post_id", "user_id"], "left_anti")
    new_votes = continue_keys(state["votes"], fresh_votes, ["post_id", "user_id"]).select(
        "id", "post_id", "user_id", F.col("value").cast("smallint"), _ts(as_of).alias("created_at"))
    return {"users": new_users, "topics": new_topics, "posts": new_posts, "comments": new_comments, "votes": new_votes}


def name_variants(bad_posts: DataFrame, bad_comments: DataFrame) -> DataFrame:
    """Names that differ only in case or outer spaces: (kind, name, uses, merged_name).

    ``uses`` counts the rows that hold a name. Variants merge into the most used one, or the
    first in binary order. Names are counted before variants are compared.
    """
    voters = F.array_distinct(F.concat(F.array("username"), split_tokens(F.col("upvotes")), split_tokens(F.col("downvotes"))))
    user, topic = F.lit("username").alias("kind"), F.lit("topic").alias("kind")
    names = (bad_posts.select(user, F.explode(voters).alias("name")).unionByName(bad_comments.select(user, F.col("username").alias("name")))
             .unionByName(bad_posts.select(topic, F.col("topic").alias("name"))))
    used = names.where(non_blank(F.col("name"))).groupBy("kind", "name").agg(F.count("*").alias("uses")) \
        .withColumn("alike", F.lower(F.trim("name")))
    merged = (used.groupBy("kind", "alike").agg(F.count("*").alias("n"), F.min(F.struct(-F.col("uses"), "name")).alias("best"))
              .where("n > 1").select("kind", "alike", F.col("best.name").alias("merged_name")))
    return used.join(merged, ["kind", "alike"]).select("kind", "name", "uses", "merged_name")
