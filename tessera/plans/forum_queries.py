"""Forum query jobs over the live five-table export in a data folder.

Each job takes ``(spark, data_dir)`` and keyword parameters; per-key lookups default to
keys that exist in the export, and feeds answer every key at once.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import approx as A
from tessera.operators import forum as Q
from tessera.operators import influence as I
from tessera.operators import threads as T
from tessera.operators.home_feed import user_home_feed as home_feed
from tessera.operators.similar_sets import most_similar_sets
from tessera.sources.schemas import FORUM_TABLES
from tessera.sources.tables import load_tables

AS_OF = datetime.datetime(2024, 2, 1, tzinfo=datetime.timezone.utc)
DEFAULT_URL = "https://amberowl.example/story/0"
DEFAULT_USER = "amber_owl0"


def load_forum(spark: SparkSession, data_dir: str, names=FORUM_TABLES) -> dict[str, DataFrame]:
    return load_tables(spark, data_dir, names)


def users_without_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    db = load_forum(spark, data_dir, ["users", "posts"])
    return Q.users_without_posts(db["users"], db["posts"])


def topics_without_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    db = load_forum(spark, data_dir, ["topics", "posts"])
    return Q.topics_without_posts(db["topics"], db["posts"])


def latest_posts_by_topic(spark: SparkSession, data_dir: str, name: str | None = None, k: int = 20) -> DataFrame:
    db = load_forum(spark, data_dir, ["topics", "posts"])
    return Q.latest_posts_by_topic(db["topics"], db["posts"], name, k)


def latest_posts_by_user(spark: SparkSession, data_dir: str, username: str | None = None, k: int = 20) -> DataFrame:
    db = load_forum(spark, data_dir, ["users", "posts"])
    return Q.latest_posts_by_user(db["users"], db["posts"], username, k)


def posts_by_url(spark: SparkSession, data_dir: str, url: str = DEFAULT_URL) -> DataFrame:
    return Q.posts_by_url(load_forum(spark, data_dir, ["posts"])["posts"], url)


def top_level_comments(spark: SparkSession, data_dir: str, post_id: int | None = None) -> DataFrame:
    return Q.top_level_comments(load_forum(spark, data_dir, ["comments"])["comments"], post_id)


def comment_children(spark: SparkSession, data_dir: str, comment_id: int | None = None) -> DataFrame:
    return Q.comment_children(load_forum(spark, data_dir, ["comments"])["comments"], comment_id)


def latest_comments_by_user(spark: SparkSession, data_dir: str, username: str | None = None, k: int = 20) -> DataFrame:
    db = load_forum(spark, data_dir, ["users", "comments"])
    return Q.latest_comments_by_user(db["users"], db["comments"], username, k)


def post_scores(spark: SparkSession, data_dir: str, post_id: int | None = None) -> DataFrame:
    db = load_forum(spark, data_dir, ["posts", "votes"])
    return Q.post_scores(db["posts"], db["votes"], post_id)


def inactive_users(spark: SparkSession, data_dir: str, as_of: datetime.datetime = AS_OF, years: int = 1) -> DataFrame:
    return Q.inactive_users(load_forum(spark, data_dir, ["users"])["users"], as_of, years)


def top_posts_by_topic(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    db = load_forum(spark, data_dir, ["topics", "posts", "votes"])
    return Q.top_posts_by_topic(db["topics"], db["posts"], db["votes"], k)


def daily_forum_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    db = load_forum(spark, data_dir, ["posts", "comments", "votes"])
    return Q.daily_activity(db["posts"], db["comments"], db["votes"])


def duplicate_url_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_urls(load_forum(spark, data_dir, ["posts"])["posts"])


def find_user(spark: SparkSession, data_dir: str, username: str = DEFAULT_USER) -> DataFrame:
    return Q.find_user(load_forum(spark, data_dir, ["users"])["users"], username)


def find_topic(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Topics named ``name``; by default the name held by topic 1 (a scalar subquery)."""
    topics = load_forum(spark, data_dir, ["topics"])["topics"]
    target = name if name is not None else topics.where(F.col("id") == 1).select("name").scalar()
    return Q.find_topic(topics, target)


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    db = load_forum(spark, data_dir)
    return Q.user_activity(db["users"], db["posts"], db["comments"], db["votes"])


def topic_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    db = load_forum(spark, data_dir, ["topics", "posts", "comments", "votes"])
    return Q.topic_activity(db["topics"], db["posts"], db["comments"], db["votes"])


def post_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    db = load_forum(spark, data_dir, ["posts", "comments", "votes"])
    return Q.post_engagement(db["posts"], db["comments"], db["votes"])


def comment_thread_depth3(spark: SparkSession, data_dir: str, max_depth: int = 3, post_id: int | None = None) -> DataFrame:
    return T.thread_levels(load_forum(spark, data_dir, ["comments"])["comments"], max_depth, post_id)


def comment_tree_json(spark: SparkSession, data_dir: str, max_depth: int = 3, post_id: int | None = None) -> DataFrame:
    db = load_forum(spark, data_dir, ["posts", "comments"])
    return T.comment_tree_json(db["posts"], db["comments"], max_depth, post_id)


def full_comment_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.full_threads(load_forum(spark, data_dir, ["comments"])["comments"])


def thread_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.thread_sizes(load_forum(spark, data_dir, ["comments"])["comments"])


def comment_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.comment_cycles(load_forum(spark, data_dir, ["comments"])["comments"])


def cross_post_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.cross_post_replies(load_forum(spark, data_dir, ["comments"])["comments"])


def user_reply_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.user_reply_components(load_forum(spark, data_dir, ["comments"])["comments"])


def approx_distinct_voters_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    db = load_forum(spark, data_dir, ["posts", "votes"])
    return A.distinct_voters_by_topic(db["posts"], db["votes"])


def approx_top_commenters(spark: SparkSession, data_dir: str, threshold: float = 0.002) -> DataFrame:
    return A.top_commenters(load_forum(spark, data_dir, ["comments"])["comments"], threshold)


def approx_score_quantiles_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    db = load_forum(spark, data_dir, ["posts", "votes"])
    return A.score_quantiles_by_topic(db["posts"], db["votes"])


def post_vote_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post and UTC day: votes, the day's score and the post's running score."""
    return Q.post_vote_timeline(load_forum(spark, data_dir, ["votes"])["votes"])


def thread_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per thread: size, distinct participants and the top participant's share."""
    return T.thread_participants(load_forum(spark, data_dir, ["comments"])["comments"])


def topic_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and month: new posts, comments and first-time posters."""
    db = load_forum(spark, data_dir, ["posts", "comments"])
    return Q.topic_growth(db["posts"], db["comments"])


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sign-up month: cohort size and users still active 1, 3 and 12 months later."""
    db = load_forum(spark, data_dir)
    return Q.user_retention(db["users"], db["posts"], db["comments"], db["votes"])


def vote_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: hours from posting to its 10th, 100th and 1000th vote."""
    db = load_forum(spark, data_dir, ["posts", "votes"])
    return Q.vote_velocity(db["posts"], db["votes"])


def reciprocal_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of users who upvote each other's posts, to spot vote trading."""
    db = load_forum(spark, data_dir, ["posts", "votes"])
    return I.reciprocal_voters(db["posts"], db["votes"])


def user_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by PageRank over who answers whom."""
    db = load_forum(spark, data_dir, ["posts", "comments"])
    return I.page_rank(I.answer_links(db["posts"], db["comments"]))


def related_topics(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every topic the topics whose active users overlap most with its own, to suggest to its readers."""
    db = load_forum(spark, data_dir, ["topics", "posts", "comments", "votes"])
    members = Q.topic_members(db["topics"], db["posts"], db["comments"], db["votes"])
    found = most_similar_sets(members, "topic_id", "user_id", k)
    return found.select("topic_id", "rank", F.col("related_topic_id"), F.col("shared").alias("shared_users"), "similarity")


def comment_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All comments in reading order, numbered so that whatever lies beneath one is a range."""
    return T.comment_intervals(load_forum(spark, data_dir, ["comments"])["comments"])


def vote_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of users who upvote each other's posts, and how tightly each user is tied into one."""
    return I.vote_rings(reciprocal_voters(spark, data_dir))


def user_home_feed(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Every user's home page: the newest posts they haven't dealt with, from the topics they take part in."""
    db = load_forum(spark, data_dir)
    return home_feed(db["users"], db["topics"], db["posts"], db["comments"], db["votes"], k)
