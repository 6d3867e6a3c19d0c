"""Small hand-built inputs with known answers, including the awkward rows."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from tessera.operators import cascade as C
from tessera.operators import panel as P
from tessera.operators import threads as T
from tessera.operators.graph import RoundLimitExceeded, climb
from tessera.sources.schemas import SCHEMAS

# Entities: (code, name, region, forest t0, forest t1, land sq mi); GGG has no dimension row.
PANEL = [
    ("WLD", "World", "World", 1000.0, 700.0, 1000.0),
    ("AAA", "Alpha", "North", 50.0, 64.75, 100.0),
    ("BBB", "Beta", "North", 200.0, 129.5, 100.0),
    ("USA", "United States", "North", 259.0, 259.0, 200.0),
    ("CCC", "Gamma", "South", 0.0, 194.26, 100.0),
    ("DDD", "Delta", "South", None, 120.0, 50.0),
    ("EEE", "Epsilon", "South", 80.0, 40.0, None),
    ("FFF", "Zeta", None, 160.0, 183.0, 400.0),
    ("GGG", "Eta", "(none)", 10.0, 5.0, 10.0),
]


@pytest.fixture(scope="module")
def panel(spark):
    forest, land, regions = [], [], []
    for code, name, region, f0, f1, sq_mi in PANEL:
        forest += [(code, name, 1990, f0), (code, name, 2016, f1)]
        land += [(code, name, 1990, sq_mi), (code, name, 2016, sq_mi)]
        if region != "(none)":
            regions.append((code, name, region, None))
    return P.panel_view(spark.createDataFrame(forest, SCHEMAS["forest_area"]),
                        spark.createDataFrame(land, SCHEMAS["land_area"]),
                        spark.createDataFrame(regions, SCHEMAS["regions"]))


def test_panel_rows(panel):
    assert panel.count() == 16


def test_global_situation(panel):
    rows = P.global_situation(panel, 1990, 2016).collect()
    assert [tuple(r) for r in rows] == [(1000.0, 700.0, -300.0, -30.0, "Alpha", pytest.approx(259.0))]


def test_regional_outlook_order_and_values(panel):
    rows = [tuple(r) for r in P.regional_outlook(panel, 1990, 2016).collect()]
    assert rows == [("World", 38.61, 27.03, -11.58), ("North", 49.13, 43.75, -5.38),
                    ("South", 0.0, 75.0, 75.0), (None, 15.44, 17.66, None)]


def test_gain_and_loss_lists(panel):
    lists = P.loss_and_gain_lists(panel, 1990, 2016)
    name_value = {tag: [(r.name0, r.change if tag.endswith("ABSOLUTE") else r.pct) for r in df.collect()]
                  for tag, df in lists.items()}
    assert name_value["SUCCESS_ABSOLUTE"] == [("Gamma", pytest.approx(194.26)), ("Zeta", 23.0)]
    assert name_value["SUCCESS_PERCENT"] == [("Alpha", 29.5)]
    assert [n for n, _ in name_value["CONCERN_ABSOLUTE"]] == ["Beta", "Epsilon", "United States", "Alpha", "Zeta"]
    assert name_value["CONCERN_PERCENT"] == [("Epsilon", -50.0), ("Beta", -35.25), ("United States", 0.0),
                                             ("Zeta", 14.38), ("Alpha", 29.5)]


def test_bands_and_benchmark(panel):
    counts = {r.quartile: r.countries for r in P.band_counts(panel, 2016).collect()}
    assert counts == {"0-25%": 2, "25-50%": 2, "50-75%": 1, "75-100%": 1}
    assert P.count_above_benchmark(panel, 2016, "United States").first()[0] == 2
    assert P.count_above_benchmark(panel, 2016, "Nowhere").first()[0] == 0
    detail = P.country_detail(panel, 1990, 2016, benchmark="United States").collect()
    assert len(detail) == 19
    tops = [(r.country_name, r.change_value) for r in detail if r.query_type == "TOP_QUARTILE"]
    assert tops == [("Delta", 92.66)]


def test_repeated_benchmark_counts_with_its_largest_share(panel):
    again = panel.where("country_name = 'United States'").withColumn("percent_forest", F.lit(80.0))
    assert P.count_above_benchmark(panel.unionByName(again), 2016, "United States").first()[0] == 1


def test_band_counts_add_up(panel):
    total = sum(r.countries for r in P.band_counts(panel, 2016).collect())
    eligible = P.final_year_shares(panel, 2016).count()
    assert total == eligible == 6


# Threads: (id, post_id, parent); created_at rises with id. 6 replies across posts; 7 and 8 form a loop.
THREAD = [(1, 1, None), (2, 1, 1), (3, 1, 2), (4, 1, 3), (5, 1, None), (6, 2, 1), (7, 2, 8), (8, 2, 7)]


@pytest.fixture(scope="module")
def forum(spark):
    base = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    comments = spark.createDataFrame(
        [(i, p, 10 + i, parent, f"text {i}", base + datetime.timedelta(minutes=i)) for i, p, parent in THREAD]
        + [(2, 1, 12, 1, "text 2", base + datetime.timedelta(minutes=2))],  # an exact copy, as exports repeat rows
        SCHEMAS["comments"])
    posts = spark.createDataFrame([(1, 1, 10, "a", None, "b", base), (2, 1, 10, "c", None, "d", base),
                                   (3, 2, 11, "e", "http://x", None, base)], SCHEMAS["posts"])
    votes = spark.createDataFrame([(1, 1, 11, 1, base), (2, 1, 12, 1, base), (3, 1, 13, -1, base), (4, 2, 11, 1, base)],
                                  SCHEMAS["votes"])
    users = spark.createDataFrame([(u, f"u{u}", None, base) for u in range(10, 14)], SCHEMAS["users"])
    topics = spark.createDataFrame([(1, "t1", "", None, base), (2, "t2", "", 11, base)], SCHEMAS["topics"])
    return {"users": users, "topics": topics, "posts": posts, "comments": comments, "votes": votes}


def test_thread_levels(forum):
    rows = T.thread_levels(forum["comments"], 3).where(F.col("root_post_id") == 1).collect()
    by_depth = {}
    for r in rows:
        by_depth.setdefault(r.depth, set()).add(r.id)
    assert by_depth == {1: {1, 5}, 2: {2, 6}, 3: {3}}


def test_comment_tree_json(forum):
    trees = {r.post_id: r.tree for r in T.comment_tree_json(forum["posts"], forum["comments"]).collect()}
    assert trees[2] is None and trees[3] is None
    tree = json.loads(trees[1])
    assert [n["id"] for n in tree] == [1, 5]
    assert tree[1]["children"] is None
    level2 = tree[0]["children"]
    assert [n["id"] for n in level2] == [2, 6] and level2[1]["children"] is None
    level3 = level2[0]["children"]
    assert [n["id"] for n in level3] == [3] and "children" not in level3[0]
    assert level3[0]["created_at"] == "2024-01-01T00:03:00.000000+00:00"


def test_full_threads_and_cycles(forum):
    rows = {r.id: (r.root_comment_id, r.root_post_id, r.depth) for r in T.full_threads(forum["comments"]).collect()}
    assert rows == {1: (1, 1, 1), 2: (1, 1, 2), 3: (1, 1, 3), 4: (1, 1, 4), 6: (1, 1, 2), 5: (5, 1, 1)}
    cycles = {r.comment_id: r.cycle_length for r in T.comment_cycles(forum["comments"]).collect()}
    assert cycles == {7: 2, 8: 2}


def test_longer_loop_and_tail(spark):
    # A loop of three (1 -> 2 -> 3 -> 1), a tail into it (4 -> 1) and a chain ending at a missing parent.
    nodes = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (4, 1), (5, 99)], "id bigint, parent_comment_id bigint")
    cycles = {r.comment_id: r.cycle_length for r in T.comment_cycles(nodes.withColumn("post_id", F.lit(1)))
              .collect()}
    assert cycles == {1: 3, 2: 3, 3: 3}


def test_round_limit_raises(spark):
    chain = spark.createDataFrame([(i, i - 1 if i > 1 else None, i == 1) for i in range(1, 40)],
                                  "id bigint, parent bigint, marked boolean")
    with pytest.raises(RoundLimitExceeded):
        climb(chain, max_rounds=2)
    done = climb(chain, max_rounds=10).where(F.col("id") == 39).first()
    assert done.found == 1 and done.dist == 38


def test_delete_comment_subtrees(forum, spark):
    ids = spark.createDataFrame([(2,)], "id bigint")
    report, db = C.delete_comments(forum, ids)
    assert sorted(r.id for r in report.collect()) == [2, 3, 4]
    ids = spark.createDataFrame([(7,)], "id bigint")
    report, _ = C.delete_comments(forum, ids)
    assert sorted(r.id for r in report.collect()) == [7, 8]


def test_delete_post_and_topic(forum, spark):
    report, db = C.delete_posts(forum, spark.createDataFrame([(1,)], "id bigint"))
    removed = {(r.table_name, r.id) for r in report.collect()}
    assert {i for t, i in removed if t == "comments"} == {1, 2, 3, 4, 5, 6}
    assert {i for t, i in removed if t == "votes"} == {1, 2, 3}
    assert db["comments"].select("id").distinct().count() == 2
    report, db = C.delete_topics(forum, spark.createDataFrame([(1,)], "id bigint"))
    assert db["posts"].count() == 1 and db["votes"].count() == 0 and db["users"].count() == 4


def test_delete_users_keeps_scores(forum, spark):
    from tessera.operators.forum import post_scores
    before = {r.id: r.score for r in post_scores(forum["posts"], forum["votes"]).collect()}
    report, db = C.delete_users(forum, spark.createDataFrame([(11,), (12,)], "id bigint"))
    after = {r.id: r.score for r in post_scores(db["posts"], db["votes"]).collect()}
    assert before == after == {1: 1, 2: 1, 3: 0}
    assert db["votes"].where(F.col("user_id").isNull() & (F.col("post_id") == 1)).count() == 2
    assert ("topics", 2, "owner_cleared") in {tuple(r) for r in report.collect()}


def test_audit_lists_each_broken_rule(spark):
    from tessera.operators.integrity import integrity_audit
    base = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    # Made-up rows: a NULL name, a name of spaces, a 26-character name and a repeated name.
    users = [(1, None, None, base), (2, "   ", None, base), (3, "u" * 26, None, base), (4, "dup", None, base), (5, "dup", None, None)]
    topics = [(1, "t", "d" * 501, 77, base)]
    # Post 3 is there twice, its text once as the url: two rows with one id. Post 4 is an exact copy.
    posts = [(1, 1, 1, "t", "u", "x", base), (2, 1, 1, "t", None, None, base), (3, 1, 1, "t", "x", None, base),
             (3, 1, 1, "t", None, "x", base), (4, 1, 1, "t", "x", None, base), (4, 1, 1, "t", "x", None, base)]
    comments = [(1, 1, 1, 9, "c", base)]
    votes = [(1, 1, 4, 1, base), (2, 1, 4, 2, base), (3, 9, None, -1, base), (4, 2, None, 1, base), (5, 2, None, 1, base)]
    rows = {"users": users, "topics": topics, "posts": posts, "comments": comments, "votes": votes}
    found = integrity_audit({name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()})
    assert sorted(tuple(r) for r in found.collect()) == sorted([
        ("users", "not_null", "username", 1), ("users", "not_null", "created_at", 5), ("users", "non_empty", "username", 2),
        ("users", "max_length", "username", 3), ("users", "unique", "username", 4), ("users", "unique", "username", 5),
        ("topics", "max_length", "description", 1), ("topics", "foreign_key", "created_by", 1),
        ("posts", "exactly_one", "url,text_content", 1), ("posts", "exactly_one", "url,text_content", 2), ("posts", "unique", "id", 3),
        ("comments", "foreign_key", "parent_comment_id", 1), ("votes", "domain", "value", 2), ("votes", "foreign_key", "post_id", 3),
        ("votes", "unique", "user_id,post_id", 1), ("votes", "unique", "user_id,post_id", 2)])


def test_audit_sorts_no_references(spark):
    from tessera.operators.integrity import foreign_key_violations, unique_violations
    posts, votes = (spark.createDataFrame([], SCHEMAS[name]) for name in ("posts", "votes"))

    def plan(df):
        return df._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin" in plan(foreign_key_violations(votes.repartition(2), "votes", "post_id", posts.repartition(2)))
    assert "Join" not in plan(unique_violations(votes.repartition(2), "votes", ["id"]))


def test_global_situation_without_or_with_repeated_total(panel):
    none = P.global_situation(panel.where(F.col("country_name") != "World"), 1990, 2016)
    assert none.count() == 0 and none.columns[-2:] == ["closest_country", "closest_country_area"]
    # A second, different World row in 2016 pairs with the 1990 row and gives a second target.
    extra = panel.where((F.col("country_name") == "World") & (F.col("year") == 2016)) \
        .withColumn("forest_area_sqkm", F.lit(741.0))
    rows = sorted(tuple(r)[:5] for r in P.global_situation(panel.unionByName(extra), 1990, 2016).collect())
    assert rows == [(1000.0, 700.0, -300.0, -30.0, "Alpha"), (1000.0, 741.0, -259.0, -25.9, "Alpha")]
