"""Users' items are numbered newest first, whether or not a user holds a large share of them."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators import ranking
from tessera.operators.forum import user_content
from tessera.operators.ranking import position_within
from tessera.sources.schemas import SCHEMAS


def day(n):
    return datetime.datetime(2024, 1, n)


@pytest.mark.parametrize("large", [0.01, 0.25, 10])  # no user, one, or all of them have many items
def test_odd_rows(spark, monkeypatch, large):
    monkeypatch.setattr(ranking, "LARGE", large)
    # Made-up rows: a post twice, items without a user or of an unknown one, missing times and texts.
    users = spark.createDataFrame([(1, "ann", None, None), (1, "ann", None, None), (2, "bob", None, None), (3, "cy", None, None)], SCHEMAS["users"])
    posts = spark.createDataFrame([(1, 1, 1, "a", None, None, day(1)), (1, 1, 1, "a", None, None, day(1)), (2, 1, None, "b", None, None, day(2)),
                                   (3, 1, 9, "c", None, None, day(3)), (4, 1, 2, None, None, None, None)], SCHEMAS["posts"])
    comments = spark.createDataFrame([(1, 1, 1, None, "x", day(1)), (2, 7, 1, None, None, day(5)), (3, 7, 2, None, "", None)], SCHEMAS["comments"])
    votes = spark.createDataFrame([(1, 1, 1, -1, None), (2, 3, 1, 1, day(1)), (3, 3, None, 1, day(1))], SCHEMAS["votes"])
    found = user_content(users, posts, comments, votes)
    assert found.dtypes[:2] == [("user_id", "bigint"), ("position", "bigint")]
    assert sorted(tuple(r)[:6] for r in found.collect()) == [
        (1, 1, "comment", 2, 7, None), (1, 2, "comment", 1, 1, "x"), (1, 3, "post", 1, 1, "a"), (1, 4, "post", 1, 1, "a"),
        (1, 5, "vote", 2, 3, "1"), (1, 6, "vote", 1, 1, "-1"), (2, 1, "comment", 3, 7, ""), (2, 2, "post", 4, 4, None)]


@pytest.mark.parametrize("hot", [2000, 0])
def test_positions_with_known_sizes_equal_a_plain_window(spark, hot):
    rows = spark.range(1000 + hot).select(F.when(F.col("id") < hot, 0).otherwise(1 + F.col("id") % 100).alias("g"), "id", (F.col("id") * 37 % 101).alias("t"))
    sizes = rows.where("g <> 7").groupBy("g").agg(F.count("*").alias("n"))
    placed = position_within(rows, ["g"], ["t", "id"], sizes=sizes)
    expected = rows.where("g <> 7").withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy("t", "id")))
    assert sorted(placed.collect()) == sorted(expected.collect())
    # Only a group too large for one task is dealt out by order; the others' rows are moved once.
    assert ("Union" in placed._jdf.queryExecution().optimizedPlan().toString()) == bool(hot)
