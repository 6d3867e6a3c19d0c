"""Checks against brute force: sketches within their bounds, trees, positions, forecasts, streams, plans."""

from __future__ import annotations

import datetime
import json
import math
import os
import tempfile
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import panel as P
from tessera.operators.forum import dedupe
from tessera.operators.ranking import position_within
from tessera.plans import forum_queries, panel_reports
from tessera.sources.schemas import SCHEMAS
from tessera.sources.stored import StoredTables
from tessera.streaming import jobs as S
from tests.compare import duck


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_distinct_voters_within_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.topic_id: r.voters_estimate for r in forum_queries.approx_distinct_voters_by_topic(spark, data_dir).collect()}
    exact = dict(duck(data_dir).execute(
        "SELECT p.topic_id, count(DISTINCT v.user_id) FROM (SELECT DISTINCT * FROM votes) v "
        "JOIN posts p ON p.id = v.post_id WHERE v.user_id IS NOT NULL GROUP BY p.topic_id").fetchall())
    assert set(got) == set(exact)
    for topic, n in exact.items():
        assert abs(got[topic] - n) <= max(0.05 * n, 2), (topic, got[topic], n)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_top_commenters_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.user_id: r.comments_estimate for r in forum_queries.approx_top_commenters(spark, data_dir).collect()}
    exact = dict(duck(data_dir).execute(
        "SELECT user_id, count(*) FROM (SELECT DISTINCT * FROM comments) WHERE user_id IS NOT NULL GROUP BY user_id").fetchall())
    n = sum(exact.values())
    for user, count in exact.items():
        if count >= 0.002 * n:
            assert user in got
        if count < 0.0015 * n:
            assert user not in got
    for user, est in got.items():
        assert abs(est - exact[user]) <= 0.0005 * n


def _rank_ok(values, got, q, slack):
    values = sorted(values)
    target = math.ceil(q * len(values))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= slack for r in ranks)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_score_quantiles_within_rank_error(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    got = {r.topic_id: r for r in forum_queries.approx_score_quantiles_by_topic(spark, sf001).collect()}
    rows = duck(sf001).execute(
        "SELECT p.topic_id, coalesce(sum(v.value), 0) FROM posts p LEFT JOIN (SELECT DISTINCT * FROM votes) v "
        "ON v.post_id = p.id GROUP BY p.id, p.topic_id").fetchall()
    scores = defaultdict(list)
    for topic, score in rows:
        scores[topic].append(score)
    assert set(got) == set(scores)
    for topic, vals in scores.items():
        slack = max(1, 0.01 * len(vals))
        assert got[topic].posts == len(vals)
        assert _rank_ok(vals, got[topic].median_score, 0.5, slack)
        assert _rank_ok(vals, got[topic].p90_score, 0.9, slack)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_region_share_quantiles_within_rank_error(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    got = {r.region: r for r in panel_reports.approx_region_share_quantiles(spark, sf001).collect()}
    panel = panel_reports.load_panel(spark, sf001)
    rows = P._non_total(panel, "World").where((F.col("year") == 2016) & F.col("percent_forest").isNotNull()).collect()
    shares = defaultdict(list)
    for r in rows:
        shares[r.region].append(r.percent_forest)
    assert set(got) == set(shares)
    for region, vals in shares.items():
        slack = max(1, 0.01 * len(vals))
        assert got[region].entities == len(vals)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(vals, getattr(got[region], name), q, slack)


def test_comment_tree_json_matches_python_build(spark, sf0001):
    comments = [r.asDict() for r in dedupe(spark.read.parquet(os.path.join(sf0001, "comments.parquet"))).collect()]
    post_ids = [r.id for r in spark.read.parquet(os.path.join(sf0001, "posts.parquet")).select("id").collect()]
    children = defaultdict(list)
    for c in comments:
        if c["parent_comment_id"] is not None:
            children[c["parent_comment_id"]].append(c)

    def key(c):
        return (c["created_at"] is None, c["created_at"] or datetime.datetime.min, c["id"])

    def iso(ts):
        return None if ts is None else ts.astimezone(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")

    def node(c, depth):
        out = {"id": c["id"], "text_content": c["text_content"], "created_at": iso(c["created_at"])}
        if depth < 3:
            kids = [node(k, depth + 1) for k in sorted(children[c["id"]], key=key)]
            out["children"] = kids or None
        return out

    expected = {}
    for p in post_ids:
        roots = sorted([c for c in comments if c["post_id"] == p and c["parent_comment_id"] is None], key=key)
        expected[p] = [node(c, 1) for c in roots] or None
    got = {r.post_id: (json.loads(r.tree) if r.tree else None)
           for r in forum_queries.comment_tree_json(spark, sf0001).collect()}
    assert got == expected


def test_positions_on_a_skewed_group_equal_a_plain_window(spark):
    # One group holds most rows; positions must equal row_number over the group.
    rows = [(0 if i % 10 else i % 7, i, (i * 37) % 101) for i in range(3000)]
    df = spark.createDataFrame(rows, "g bigint, id bigint, t bigint")
    got = {(r.g, r.id): r.position for r in position_within(df, ["g"], [F.col("t"), F.col("id")]).collect()}
    from pyspark.sql import Window
    w = Window.partitionBy("g").orderBy("t", "id")
    exp = {(r.g, r.id): r.p for r in df.withColumn("p", F.row_number().over(w)).collect()}
    assert got == exp


def test_forecast_recovers_a_linear_trend(spark):
    rows = [("LIN", "Lin", y, 1000.0 - 5.0 * (y - 1990)) for y in range(1990, 2017)]
    rows += [("ONE", "One", 2000, 42.0), ("GAP", "Gap", 1990, None)]
    forest = spark.createDataFrame(rows, SCHEMAS["forest_area"])
    out = {(r.country_code, r.year): r.forecast_forest_area_sqkm for r in P.forest_forecast(forest, horizon=3).collect()}
    assert out[("LIN", 2017)] == pytest.approx(865.0) and out[("LIN", 2019)] == pytest.approx(855.0)
    assert out[("ONE", 2018)] == pytest.approx(42.0)
    assert ("GAP", 2017) not in out


def test_trend_slope_matches_numpy(spark, sf001):
    forest = spark.read.parquet(os.path.join(sf001, "forest_area.parquet"))
    got = {r.country_code: r.slope for r in P.forest_trend_slope(forest).collect()}
    points = defaultdict(list)
    for r in forest.where(F.col("forest_area_sqkm").isNotNull()).collect():
        points[r.country_code].append((r.year, r.forest_area_sqkm))
    for code, pts in points.items():
        years = {y for y, _ in pts}
        if len(years) < 2:
            assert got[code] is None
            continue
        x, y = np.array([p[0] for p in pts], float), np.array([p[1] for p in pts], float)
        assert got[code] == pytest.approx(np.polyfit(x, y, 1)[0], rel=1e-6, abs=1e-6)


def test_streaming_scores_resume_without_double_counting(spark):
    base = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    first = [(1, 10, 1, 1, base), (2, 10, 2, -1, base), (3, 11, 1, 1, base)]
    # Second file: a repeated vote row (id 3), a late row for post 10 and a new post.
    second = [(3, 11, 1, 1, base), (4, 10, 3, 1, base - datetime.timedelta(days=30)), (5, 12, 4, -1, base)]
    spark.createDataFrame(first, SCHEMAS["votes"]).coalesce(1).write.parquet(f"{landing}/votes.parquet/part=0")
    S.streaming_post_scores(spark, landing, out_dir=out).collect()
    spark.createDataFrame(second, SCHEMAS["votes"]).coalesce(1).write.parquet(f"{landing}/votes.parquet/part=1")
    rows = {r.post_id: (r.score, r.votes) for r in S.streaming_post_scores(spark, landing, out_dir=out).collect()}
    assert rows == {10: (1, 3), 11: (1, 1), 12: (-1, 1)}
    again = {r.post_id: (r.score, r.votes) for r in S.streaming_post_scores(spark, landing, out_dir=out).collect()}
    assert again == rows


@pytest.mark.parametrize("job, rows", [
    ("streaming_post_scores", 24),
    ("streaming_latest_posts_by_topic", 24),
    ("streaming_vote_unwind", 24),
    ("streaming_topic_comment_counts", 24),
])
def test_streams_take_many_small_files_at_once(spark, tmp_path, job, rows):
    base = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    tables = {"votes": lambda i: (i, i, i, 1, base), "posts": lambda i: (i, i, 1, "t", None, "b", base), "comments": lambda i: (i, i, 1, None, "x", base),
              "bad_posts": lambda i: (i, "t", "u", "x", None, "b", "ann", None)}
    for name, row in tables.items():
        spark.createDataFrame([row(i) for i in range(24)], SCHEMAS[name]).repartition(6, "id").write.parquet(f"{tmp_path}/{name}.parquet")
    assert getattr(S, job)(spark, str(tmp_path), out_dir=f"{tmp_path}/out").count() == rows
    assert [f.name for f in (tmp_path / "out/_checkpoint/commits").iterdir() if f.name.isdigit()] == ["0"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["latest_posts_by_topic", "latest_posts_by_user", "latest_comments_by_user",
                                  "top_posts_by_topic"])
def test_feeds_limit_before_the_shuffle(spark, sf001, name):
    plan = _plan(getattr(forum_queries, name)(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["post_engagement", "user_activity_summary", "daily_forum_activity",
                                  "comment_thread_depth3", "cross_post_replies", "duplicate_url_posts"])
def test_no_python_udfs_or_cartesian_products(spark, sf001, name):
    plan = _plan(getattr(forum_queries, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_year_filters_reach_the_scan(spark, sf001):
    panel = panel_reports.load_panel(spark, sf001)
    plan = _plan(P.entity_period_change(panel, 1990, 2016))
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,1990)" in plan or "EqualTo(year,1990)" in plan


def test_replayed_batch_counts_once(spark, tmp_path):
    store, newest = StoredTables(spark, str(tmp_path)), S.largest("post_id", "votes", "score")
    batches = [[(1, 5, 2), (2, -1, 1)], [(1, 5, 2), (2, -1, 1)], [(1, 6, 3)]]
    for rows, number in zip(batches, (0, 0, 1)):  # the first batch comes again, as after a restart
        store.merge("current", spark.createDataFrame(rows, "post_id bigint, score bigint, votes bigint"), ["post_id"], newest, batch=number)
    assert sorted((r.post_id, r.score, r.votes) for r in store.read("current").collect()) == [(1, 6, 3), (2, -1, 1)]


def test_a_hot_key_is_numbered_across_partitions(spark):
    # One key holds 90% of the rows; range partitioning on (key, order) must split it.
    from tessera.operators.keys import assign_dense_keys
    df = spark.range(0, 20000).select(F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(F.lit(-1)).alias("k"),
                                      F.col("id"))
    keyed = assign_dense_keys(df, ["k", "id"], key="n", partitions=8)
    spread = keyed.where(F.col("k") == -1).select(F.spark_partition_id().alias("p")).distinct().count()
    assert spread >= 6
    ids = [r.n for r in keyed.select("n").collect()]
    assert sorted(ids) == list(range(1, 20001))


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(list)
    for v in list(parent):
        comps[find(v)].append(v)
    return {v: min(vs) for vs in comps.values() for v in vs}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    from tessera.operators.graph import connected_components
    rng = np.random.default_rng(seed)
    # A long path (a worst case for plain label propagation) plus random sparse edges.
    edges = [(i, i + 1) for i in range(1000, 1400)]
    edges += [tuple(int(x) for x in rng.integers(0, 600, 2)) for _ in range(500)]
    edges = [(a, b) for a, b in edges if a != b]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_clustered_posts_are_sorted_within_files(spark, sf001, tmp_path):
    import glob

    import pyarrow.parquet as pq
    from tessera.plans import forum_maintenance
    forum_maintenance.forum_clustered_layout(spark, sf001, out_dir=str(tmp_path)).collect()
    files = glob.glob(str(tmp_path / "posts_by_topic" / "*.parquet"))
    assert files
    for path in files:
        t = pq.read_table(path, columns=["topic_id", "created_at", "id"]).to_pylist()
        keys = [(r["topic_id"], -(r["created_at"].timestamp()) if r["created_at"] else float("-inf"), -r["id"])
                for r in t]
        assert keys == sorted(keys)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_forecast_beats_last_value_on_held_out_years(spark, request, folder):
    panel = panel_reports.load_panel(spark, request.getfixturevalue(folder)) \
        .select("country_code", "year", "forest_area_sqkm").where(F.col("forest_area_sqkm").isNotNull())
    train, test = panel.where(F.col("year") <= 2011), panel.where(F.col("year") > 2011)
    forecast = P.forest_forecast(train, horizon=5, end_year=2011)
    err = test.join(forecast, ["country_code", "year"]).agg(
        F.avg(F.abs(F.col("forest_area_sqkm") - F.col("forecast_forest_area_sqkm")))).first()[0]
    last = train.groupBy("country_code").agg(F.max_by("forest_area_sqkm", "year").alias("last"))
    naive = test.join(last, "country_code").agg(F.avg(F.abs(F.col("forest_area_sqkm") - F.col("last")))).first()[0]
    assert err < naive


def test_streaming_feed_and_unwind_resume(spark):
    base = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    landing = tempfile.mkdtemp(prefix="landing-")
    out_feed, out_unwind = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="unwind-")

    def post(i, topic, minutes):
        ts = None if minutes is None else base + datetime.timedelta(minutes=minutes)
        return (i, topic, 1, "t", None, "b", ts)
    first = [post(i, 1 + i % 2, i) for i in range(1, 30)]
    # The second file brings a late post (older than most), a NULL time and a newer post.
    second = [post(100, 1, -50), post(101, 2, None), post(102, 1, 500)]
    legacy1 = [(1, "t", "u", "x", None, "b", "ann, bob", "cat"), (2, "t", "u", "x", None, "b", None, "ann")]
    legacy2 = [(3, "t", "u", "x", None, "b", "ann,ann , dan", ""), (1, "t", "u", "x", None, "b", "ann, bob", "cat")]
    spark.createDataFrame(first, SCHEMAS["posts"]).coalesce(1).write.parquet(f"{landing}/posts.parquet/part=0")
    spark.createDataFrame(legacy1, SCHEMAS["bad_posts"]).coalesce(1).write.parquet(f"{landing}/bad_posts.parquet/part=0")
    S.streaming_latest_posts_by_topic(spark, landing, k=5, out_dir=out_feed).collect()
    S.streaming_vote_unwind(spark, landing, out_dir=out_unwind).collect()
    spark.createDataFrame(second, SCHEMAS["posts"]).coalesce(1).write.parquet(f"{landing}/posts.parquet/part=1")
    spark.createDataFrame(legacy2, SCHEMAS["bad_posts"]).coalesce(1).write.parquet(f"{landing}/bad_posts.parquet/part=1")
    feed = {(r.topic_id, r.rank): r.post_id for r in S.streaming_latest_posts_by_topic(spark, landing, k=5, out_dir=out_feed).collect()}
    every = sorted((p for p in first + second if p[6] is not None), key=lambda p: (p[6], p[0]), reverse=True)
    expected = {}
    for topic in (1, 2):
        for rank, p in enumerate([p for p in every if p[1] == topic][:5], start=1):
            expected[(topic, rank)] = p[0]
    assert feed == expected
    triples = sorted(tuple(r) for r in S.streaming_vote_unwind(spark, landing, out_dir=out_unwind).collect())
    assert triples == sorted([(1, "ann", 1), (1, "bob", 1), (1, "cat", -1), (2, "ann", -1), (3, "ann", 1), (3, "dan", 1)])


def test_streaming_topic_counts_resume(spark):
    base = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="counts-")
    posts = [(1, 7, 1, "t", None, "b", base), (2, 8, 1, "t", None, "b", base)]
    spark.createDataFrame(posts, SCHEMAS["posts"]).coalesce(1).write.parquet(f"{landing}/posts.parquet")

    def comment(i, post, minutes):
        return (i, post, 1, None, "x", None if minutes is None else base + datetime.timedelta(minutes=minutes))
    first = [comment(1, 1, 5), comment(2, 1, 9), comment(3, 2, None)]
    # Second file: a repeated row (id 2), a late comment, and one on a post that does not exist.
    second = [comment(2, 1, 9), comment(4, 2, 1), comment(5, 99, 50)]
    spark.createDataFrame(first, SCHEMAS["comments"]).coalesce(1).write.parquet(f"{landing}/comments.parquet/part=0")
    S.streaming_topic_comment_counts(spark, landing, out_dir=out).collect()
    spark.createDataFrame(second, SCHEMAS["comments"]).coalesce(1).write.parquet(f"{landing}/comments.parquet/part=1")
    rows = {r.topic_id: (r.comments, r.last_comment_at.timestamp()) for r in
            S.streaming_topic_comment_counts(spark, landing, out_dir=out).collect()}
    minute = datetime.timedelta(minutes=1)
    assert rows == {7: (2, (base + 9 * minute).timestamp()), 8: (2, (base + minute).timestamp())}
