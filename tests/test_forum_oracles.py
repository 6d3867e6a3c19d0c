"""Forum, maintenance and streaming jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from tessera.plans import forum_maintenance, oracle_sql
from tessera.streaming import jobs as streaming_jobs
from tests.compare import assert_same_rows, duck

QUERY_JOBS = [
    "users_without_posts", "topics_without_posts", "latest_posts_by_topic", "latest_posts_by_user", "posts_by_url",
    "top_level_comments", "comment_children", "latest_comments_by_user", "post_scores", "inactive_users",
    "top_posts_by_topic", "daily_forum_activity", "duplicate_url_posts", "find_user", "find_topic",
    "user_activity_summary", "topic_activity_summary", "post_engagement", "comment_thread_depth3",
    "full_comment_threads", "thread_sizes", "comment_cycles", "cross_post_replies", "user_reply_components",
    "post_vote_timeline", "thread_participants", "topic_growth", "user_retention",
    "vote_velocity", "reciprocal_voters", "related_topics", "comment_intervals",
    "user_home_feed",
]
MAINTENANCE_JOBS = [
    "forum_integrity_audit", "forum_table_counts", "votes_latest_per_user", "forum_clustered_layout",
    "delete_users_anonymize", "delete_posts_cascade", "delete_topics_cascade", "delete_comment_subtrees",
    "user_content_archive", "forum_export_repair", "forum_search_index", "legacy_forum_export",
]
STREAMING_JOBS = ["streaming_post_scores", "streaming_topic_comment_counts", "streaming_latest_posts_by_topic",
                  "streaming_vote_unwind"]


def _check(spark, data_dir, module, name):
    df = getattr(module, name)(spark, data_dir)
    return assert_same_rows(df, duck(data_dir), oracle_sql(name))


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name", MAINTENANCE_JOBS)
def test_maintenance_job(spark, request, folder, name):
    assert _check(spark, request.getfixturevalue(folder), forum_maintenance, name) > 0


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_streaming_job_equals_batch_answer(spark, request, folder, name):
    assert _check(spark, request.getfixturevalue(folder), streaming_jobs, name) > 0
