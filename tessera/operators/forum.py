"""Forum queries over the normalised tables: feeds, lookups, scores and activity.

The export may repeat comment and vote rows as exact copies (rows equal in id are
copies), so those tables are deduplicated on ``id``, which hashes one column instead of
the whole row. Users, topics and posts are unique by id and are read as they are.

Queries that the forum answers per key (one topic's feed, one post's score) take that
key as an optional argument; without it they answer every key in one job, which is the
form that scales: top-k feeds use ``row_number() <= k`` so each task keeps k rows per key
before the shuffle, and totals are aggregated per key before any join.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import utc_day
from tessera.operators.ranking import position_within, top_k_per_group

POST_COLUMNS = ["id", "topic_id", "user_id", "title", "url", "text_content", "created_at"]
COMMENT_COLUMNS = ["id", "post_id", "user_id", "parent_comment_id", "text_content", "created_at"]


def dedupe(df: DataFrame) -> DataFrame:
    """Drop repeated export rows (rows with the same id are exact copies)."""
    return df.dropDuplicates(["id"])


def newest_first():
    return [F.col("created_at").desc_nulls_first(), F.col("id").desc()]


def oldest_first():
    return [F.col("created_at").asc_nulls_last(), F.col("id").asc()]


def users_without_posts(users: DataFrame, posts: DataFrame) -> DataFrame:
    authors = posts.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id"))
    return users.join(authors, "id", "left_anti").select("id", "username")


def topics_without_posts(topics: DataFrame, posts: DataFrame) -> DataFrame:
    return topics.join(posts.select(F.col("topic_id").alias("id")), "id", "left_anti").select("id", "name")


def latest_posts_by_topic(topics: DataFrame, posts: DataFrame, name: str | None = None, k: int = 20) -> DataFrame:
    """The k newest posts of every topic (or of the topics called ``name``)."""
    chosen = topics if name is None else topics.where(F.col("name") == F.lit(name))
    keyed = posts.join(chosen.select(F.col("id").alias("topic_id")), "topic_id", "left_semi")
    ranked = top_k_per_group(keyed, ["topic_id"], newest_first(), k)
    return ranked.select("topic_id", "rank", "id", "user_id", "title", "url", "text_content", "created_at")


def latest_posts_by_user(users: DataFrame, posts: DataFrame, username: str | None = None, k: int = 20) -> DataFrame:
    """The k newest posts of every user (or of the users called ``username``)."""
    chosen = users if username is None else users.where(F.col("username") == F.lit(username))
    keyed = posts.where(F.col("user_id").isNotNull()).join(
        chosen.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    ranked = top_k_per_group(keyed, ["user_id"], newest_first(), k)
    return ranked.select("user_id", "rank", "id", "topic_id", "title", "url", "text_content", "created_at")


def posts_by_url(posts: DataFrame, url: str) -> DataFrame:
    """Posts whose URL equals ``url`` exactly (no trimming or normalisation)."""
    return posts.where(F.col("url") == F.lit(url)).select(POST_COLUMNS)


def top_level_comments(comments: DataFrame, post_id: int | None = None) -> DataFrame:
    """Every post's parentless comments with their position, oldest first."""
    roots = dedupe(comments).where(F.col("parent_comment_id").isNull())
    if post_id is not None:
        roots = roots.where(F.col("post_id") == F.lit(post_id))
    ranked = position_within(roots, ["post_id"], oldest_first())
    return ranked.select("post_id", "position", "id", "user_id", "text_content", "created_at")


def comment_children(comments: DataFrame, comment_id: int | None = None) -> DataFrame:
    """Every comment's direct replies with their position, oldest first."""
    replies = dedupe(comments).where(F.col("parent_comment_id").isNotNull())
    if comment_id is not None:
        replies = replies.where(F.col("parent_comment_id") == F.lit(comment_id))
    ranked = position_within(replies, ["parent_comment_id"], oldest_first())
    return ranked.select("parent_comment_id", "position", "id", "post_id", "user_id", "text_content", "created_at")


def latest_comments_by_user(users: DataFrame, comments: DataFrame, username: str | None = None, k: int = 20) -> DataFrame:
    chosen = users if username is None else users.where(F.col("username") == F.lit(username))
    keyed = dedupe(comments).where(F.col("user_id").isNotNull()).join(
        chosen.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    ranked = top_k_per_group(keyed, ["user_id"], newest_first(), k)
    return ranked.select("user_id", "rank", "id", "post_id", "parent_comment_id", "text_content", "created_at")


def vote_totals(votes: DataFrame) -> DataFrame:
    """Per post: score (sum of values as stored), up, down and other votes, vote count."""
    v = dedupe(votes)
    return v.groupBy("post_id").agg(
        F.sum(F.col("value").cast("long")).alias("score"),
        F.count_if(F.col("value") == 1).alias("upvotes"),
        F.count_if(F.col("value") == -1).alias("downvotes"),
        F.count_if(~F.col("value").isin(1, -1)).alias("other_votes"),
        F.count(F.lit(1)).alias("votes"))


def post_scores(posts: DataFrame, votes: DataFrame, post_id: int | None = None) -> DataFrame:
    """(id, score) for every post; 0 without votes, no row for an unknown post."""
    p = posts.select("id")
    v = votes
    if post_id is not None:
        p, v = p.where(F.col("id") == F.lit(post_id)), votes.where(F.col("post_id") == F.lit(post_id))
    totals = vote_totals(v).select(F.col("post_id").alias("id"), "score")
    return p.join(totals, "id", "left").select("id", F.coalesce("score", F.lit(0)).cast("long").alias("score"))


def inactive_users(users: DataFrame, as_of: datetime.datetime, years: int = 1) -> DataFrame:
    """Users with no login since ``as_of`` minus ``years`` (never logged in counts)."""
    try:
        cutoff = as_of.replace(year=as_of.year - years)
    except ValueError:
        cutoff = as_of.replace(year=as_of.year - years, day=28)
    login = F.col("last_login_at")
    return users.where(login.isNull() | (login < F.lit(cutoff).cast("timestamp"))).select("id", "username", "last_login_at")


def find_user(users: DataFrame, username: str) -> DataFrame:
    return users.where(F.col("username") == F.lit(username))


def find_topic(topics: DataFrame, name) -> DataFrame:
    target = name if isinstance(name, F.Column) else F.lit(name)
    return topics.where(F.col("name") == target)


def top_posts_by_topic(topics: DataFrame, posts: DataFrame, votes: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-scoring posts of every existing topic (ties: smaller post id)."""
    scored = posts.select("id", "topic_id").join(post_scores(posts, votes), "id", "inner") \
        .join(topics.select(F.col("id").alias("topic_id")), "topic_id", "left_semi")
    ranked = top_k_per_group(scored, ["topic_id"], [F.col("score").desc(), F.col("id").asc()], k)
    return ranked.select("topic_id", "rank", F.col("id").alias("post_id"), "score")


def daily_activity(posts: DataFrame, comments: DataFrame, votes: DataFrame) -> DataFrame:
    """Per UTC day: posts, comments and votes created, and distinct active users."""
    def events(df, kind):
        return df.where(F.col("created_at").isNotNull()).select(
            utc_day(F.col("created_at")).alias("day"), F.lit(kind).alias("kind"), "user_id")
    ev = events(posts, "p").unionByName(events(dedupe(comments), "c")).unionByName(events(dedupe(votes), "v"))
    return ev.groupBy("day").agg(
        F.count_if(F.col("kind") == "p").alias("posts"),
        F.count_if(F.col("kind") == "c").alias("comments"),
        F.count_if(F.col("kind") == "v").alias("votes"),
        F.countDistinct("user_id").alias("active_users"))


def duplicate_urls(posts: DataFrame) -> DataFrame:
    """URLs posted more than once: count, distinct posters and the first post."""
    first = F.struct(F.col("created_at").isNull().alias("late"), F.col("created_at"), F.col("id"))
    g = posts.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.count(F.lit(1)).alias("posts"), F.countDistinct("user_id").alias("users"),
        F.min_by("id", first).alias("first_post_id"))
    return g.where(F.col("posts") >= 2)


def user_activity(users: DataFrame, posts: DataFrame, comments: DataFrame, votes: DataFrame) -> DataFrame:
    """Per user: posts, comments, votes cast, karma on own posts, last activity."""
    c, v = dedupe(comments), dedupe(votes)
    p_agg = posts.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("id")).agg(
        F.count(F.lit(1)).alias("posts"), F.max("created_at").alias("p_last"))
    c_agg = c.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("id")).agg(
        F.count(F.lit(1)).alias("comments"), F.max("created_at").alias("c_last"))
    v_agg = v.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("id")).agg(
        F.count(F.lit(1)).alias("votes_cast"), F.max("created_at").alias("v_last"))
    per_post = vote_totals(v).select(F.col("post_id").alias("pid"), "score")
    karma = posts.where(F.col("user_id").isNotNull()).select(F.col("id").alias("pid"), F.col("user_id").alias("id")) \
        .join(per_post, "pid", "inner").groupBy("id").agg(F.sum("score").alias("karma"))
    out = users.select("id").join(p_agg, "id", "left").join(c_agg, "id", "left").join(v_agg, "id", "left") \
        .join(karma, "id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "id", F.coalesce("posts", zero).alias("posts"), F.coalesce("comments", zero).alias("comments"),
        F.coalesce("votes_cast", zero).alias("votes_cast"), F.coalesce("karma", zero).cast("long").alias("karma"),
        F.greatest("p_last", "c_last", "v_last").alias("last_activity"))


def topic_activity(topics: DataFrame, posts: DataFrame, comments: DataFrame, votes: DataFrame) -> DataFrame:
    """Per topic: posts, comments and votes on them, total score, newest post time."""
    post_topic = posts.select(F.col("id").alias("post_id"), "topic_id")
    c_per_post = dedupe(comments).groupBy("post_id").agg(F.count(F.lit(1)).alias("n"))
    v_per_post = vote_totals(votes).select("post_id", "votes", "score")
    p_agg = posts.groupBy("topic_id").agg(F.count(F.lit(1)).alias("posts"), F.max("created_at").alias("last_post_at"))
    c_agg = post_topic.join(c_per_post, "post_id").groupBy("topic_id").agg(F.sum("n").alias("comments"))
    v_agg = post_topic.join(v_per_post, "post_id").groupBy("topic_id").agg(
        F.sum("votes").alias("votes"), F.sum("score").alias("score"))
    out = topics.select(F.col("id").alias("topic_id")).join(p_agg, "topic_id", "left") \
        .join(c_agg, "topic_id", "left").join(v_agg, "topic_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(F.col("topic_id").alias("id"), F.coalesce("posts", zero).alias("posts"),
                      F.coalesce("comments", zero).cast("long").alias("comments"),
                      F.coalesce("votes", zero).cast("long").alias("votes"),
                      F.coalesce("score", zero).cast("long").alias("score"), "last_post_at")


def topic_members(topics: DataFrame, posts: DataFrame, comments: DataFrame, votes: DataFrame) -> DataFrame:
    """(topic_id, user_id): who posted in a known topic, or commented or voted on one of its posts."""
    here = posts.join(topics.select(F.col("id").alias("topic_id")), "topic_id", "left_semi")
    # One row per post and user reaches the join, however often a user comes back to a post.
    guests = comments.select("post_id", "user_id").unionByName(votes.select("post_id", "user_id")).where("user_id is not null").distinct()
    return (here.where("user_id is not null").select("topic_id", "user_id")
            .unionByName(guests.join(here.select(F.col("id").alias("post_id"), "topic_id"), "post_id").select("topic_id", "user_id")).distinct())


def post_engagement(posts: DataFrame, comments: DataFrame, votes: DataFrame) -> DataFrame:
    """Per post: up, down and other votes, score, comments and distinct commenters."""
    v = vote_totals(votes).withColumnRenamed("post_id", "id")
    c = dedupe(comments).groupBy(F.col("post_id").alias("id")).agg(
        F.count(F.lit(1)).alias("comments"), F.countDistinct("user_id").alias("commenters"))
    out = posts.select("id").join(v, "id", "left").join(c, "id", "left")
    zero = F.lit(0).cast("long")
    return out.select("id", *[F.coalesce(name, zero).cast("long").alias(name) for name in
                              ("upvotes", "downvotes", "other_votes", "score", "comments", "commenters")])


def table_counts(tables: dict[str, DataFrame], names=("users", "topics", "posts", "comments", "votes")) -> DataFrame:
    """Per table: rows, distinct whole rows (NULLs equal) and distinct ids.

    Grouping on every column gives one row per distinct row with its multiplicity; the
    totals of that are the three counts, so each table is aggregated in one chain.
    """
    parts = []
    for name in names:
        df = tables[name]
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(per_row.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
            F.countDistinct("id").alias("distinct_ids")).select(
            F.lit(name).alias("table_name"), "rows", "distinct_rows", "distinct_ids"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_votes(votes: DataFrame) -> DataFrame:
    """One current vote per (user, post): latest created_at wins, NULL oldest, ties larger id."""
    v = dedupe(votes).where(F.col("user_id").isNotNull())
    key = F.struct(F.col("created_at").isNotNull().alias("known"), F.col("created_at"), F.col("id"))
    g = v.groupBy("user_id", "post_id").agg(F.max(F.struct(key.alias("k"), F.col("id"), F.col("value"),
                                                            F.col("created_at"))).alias("w"))
    return g.select("user_id", "post_id", F.col("w.id").alias("vote_id"), F.col("w.value").alias("value"),
                    F.col("w.created_at").alias("created_at"))


def merge_latest_votes(votes: DataFrame) -> DataFrame:
    """The votes table after the upsert: winners per (user, post), plus NULL-user votes as they are."""
    winners = latest_votes(votes).select(F.col("vote_id").alias("id"), "post_id", "user_id", "value", "created_at")
    anonymous = dedupe(votes).where(F.col("user_id").isNull()).select("id", "post_id", "user_id", "value", "created_at")
    return winners.unionByName(anonymous)


def post_vote_timeline(votes: DataFrame) -> DataFrame:
    """Per post and UTC day with votes: votes, the day's score and the running score.

    Votes are first reduced to one row per (post, day), so the running sum's window holds
    at most one row per day of a post's life, however many votes the post has.
    """
    from pyspark.sql import Window
    daily = dedupe(votes).where(F.col("created_at").isNotNull()).groupBy(
        "post_id", utc_day(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("votes"), F.sum(F.col("value").cast("long")).alias("day_score"))
    w = Window.partitionBy("post_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_score", F.sum("day_score").over(w))


def topic_growth(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per topic and UTC month: new posts, comments on the topic's posts, first-time posters.

    A first-time poster is a known user whose earliest post in the topic falls in that
    month. Rows with a NULL created_at have no month and are left out.
    """
    month = F.date_trunc("month", F.convert_timezone(None, F.lit("UTC"), F.col("created_at"))).cast("date")
    p = posts.where(F.col("created_at").isNotNull()).select("id", "topic_id", "user_id", month.alias("month"))
    post_counts = p.groupBy("topic_id", "month").agg(F.count(F.lit(1)).alias("posts"))
    firsts = p.where(F.col("user_id").isNotNull()).groupBy("topic_id", "user_id").agg(F.min("month").alias("month")) \
        .groupBy("topic_id", "month").agg(F.count(F.lit(1)).alias("first_time_posters"))
    topic_of = posts.select(F.col("id").alias("post_id"), "topic_id")
    c = dedupe(comments).where(F.col("created_at").isNotNull()).select("post_id", month.alias("month"))
    comment_counts = c.groupBy("post_id", "month").agg(F.count(F.lit(1)).alias("n")).join(topic_of, "post_id") \
        .groupBy("topic_id", "month").agg(F.sum("n").alias("comments"))
    out = post_counts.join(comment_counts, ["topic_id", "month"], "full").join(firsts, ["topic_id", "month"], "left")
    zero = F.lit(0).cast("long")
    return out.select("topic_id", "month", F.coalesce("posts", zero).alias("posts"),
                      F.coalesce("comments", zero).cast("long").alias("comments"),
                      F.coalesce("first_time_posters", zero).alias("first_time_posters"))


def user_retention(users: DataFrame, posts: DataFrame, comments: DataFrame, votes: DataFrame,
                   offsets=(1, 3, 12)) -> DataFrame:
    """Per UTC sign-up month: cohort size and users active ``k`` months later, for each offset.

    Activity is any post, comment or vote; each (user, month) counts once, so the join to
    the cohort carries at most one row per user and active month.
    """
    def month(col):
        return F.date_trunc("month", F.convert_timezone(None, F.lit("UTC"), F.col(col))).cast("date")
    cohort = users.where(F.col("created_at").isNotNull()).select(F.col("id").alias("user_id"),
                                                                  month("created_at").alias("cohort_month"))
    events = (posts.select("user_id", "created_at")
              .unionByName(dedupe(comments).select("user_id", "created_at"))
              .unionByName(dedupe(votes).select("user_id", "created_at"))
              .where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
              .select("user_id", month("created_at").alias("active_month")).distinct())
    lag = F.months_between(F.col("active_month"), F.col("cohort_month")).cast("int")
    active = events.join(cohort, "user_id", "inner").where(lag.isin(*offsets)).select(
        "cohort_month", "user_id", lag.alias("lag"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("users"))
    counts = active.groupBy("cohort_month").agg(
        *[F.count_if(F.col("lag") == k).alias(f"active_after_{k}") for k in offsets])
    zero = F.lit(0).cast("long")
    return sizes.join(counts, "cohort_month", "left").select(
        "cohort_month", "users", *[F.coalesce(f"active_after_{k}", zero).alias(f"active_after_{k}") for k in offsets])


def vote_velocity(posts: DataFrame, votes: DataFrame, marks=(10, 100, 1000)) -> DataFrame:
    """Per post: hours from posting to its n-th vote for each mark (NULL if it never got n).

    Only the earliest ``max(marks)`` votes of a post matter, so votes are ranked with a
    top-k window that each task limits before the shuffle; a post with millions of votes
    sends at most that many rows per task. Votes are ordered by time, then id. Spark plans
    that per-task limit while ``max(marks)`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    k = max(marks)
    v = dedupe(votes).where(F.col("created_at").isNotNull()).select("post_id", "id", "created_at")
    first = top_k_per_group(v, ["post_id"], [F.col("created_at").asc(), F.col("id").asc()], k, rank_col="n")
    at_marks = first.where(F.col("n").isin(*marks)).groupBy("post_id").agg(
        *[F.max(F.when(F.col("n") == m, F.col("created_at"))).alias(f"t{m}") for m in marks])
    p = posts.where(F.col("created_at").isNotNull()).select(F.col("id").alias("post_id"), F.col("created_at").alias("t0"))
    out = p.join(at_marks, "post_id", "left")

    def hours(col):
        return ((F.unix_micros(F.col(col)) - F.unix_micros(F.col("t0"))) / F.lit(3.6e9)).alias(f"hours_to_{col[1:]}")
    return out.select("post_id", *[hours(f"t{m}") for m in marks])


def user_content(users: DataFrame, posts: DataFrame, comments: DataFrame, votes: DataFrame) -> DataFrame:
    """Every known user's posts, comments and votes with their position, newest first. No comment or vote may be repeated."""
    def items(df, kind, post, content):
        return df.select("user_id", F.lit(kind).alias("kind"), F.col("id").alias("item_id"), F.col(post).alias("post_id"),
                         F.col(content).cast("string").alias("content"), "created_at")

    owned = items(posts, "post", "id", "title").unionByName(items(comments, "comment", "post_id", "text_content")) \
        .unionByName(items(votes, "vote", "post_id", "value"))
    counted = owned.select("user_id", F.lit(1).alias("n"), F.lit(False).alias("known")) \
        .unionByName(users.select(F.col("id").alias("user_id"), F.lit(0).alias("n"), F.lit(True).alias("known")))
    sizes = counted.groupBy("user_id").agg(F.sum("n").alias("n"), F.bool_or("known").alias("known")).where("known and n > 0").drop("known")
    placed = position_within(owned, ["user_id"], [F.col("created_at").desc_nulls_last(), F.col("kind").asc(), F.col("item_id").desc()], sizes=sizes)
    return placed.select("user_id", F.col("position").cast("long"), "kind", "item_id", "post_id", "content", "created_at")
