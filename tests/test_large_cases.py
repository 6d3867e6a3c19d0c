"""Long chains, many targets and huge values get full results."""

from __future__ import annotations

import bisect
import random

from pyspark.sql import functions as F

from tessera.functions.numeric import percent
from tessera.operators.forum import table_counts
from tessera.operators.graph import connected_components
from tessera.operators.panel import nearest_entity
from tessera.session import cut_lineage


def test_chain_with_the_smallest_id_at_its_end(spark):
    edges = spark.range(1, 1000).select((F.col("id") * 7919 % 100003 + 10).alias("src"), ((F.col("id") + 1) * 7919 % 100003 + 10).alias("dst"))
    last = 1000 * 7919 % 100003 + 10
    edges = edges.unionByName(spark.createDataFrame([(last, 1), (200001, 200000)], "src bigint, dst bigint"))
    rows = connected_components(edges).collect()
    assert len(rows) == 1003 and {r.component for r in rows} == {1, 200000}


def test_nearest_of_many_targets(spark):
    rng = random.Random(1)
    areas = [(f"C{i:04}", f"n{i}", float(rng.randrange(9000))) for i in range(700)]
    targets = [float(x) / 2 for x in rng.sample(range(-50, 19000), 5000)]
    got = nearest_entity(spark.createDataFrame(areas, "country_code string, country_name string, total_area_sqkm double"),
                         spark.createDataFrame([(t,) for t in targets + targets[:9] + [None]], "target double")).collect()
    assert len(got) == 5001
    values = sorted({a for *_, a in areas})
    for r in got:
        if r.target is None:
            assert r.key == "C0000"
            continue
        i = bisect.bisect(values, r.target)
        apart = min(abs(v - r.target) for v in values[max(0, i - 1):i + 1])
        assert r.key == min(k for k, _, v in areas if abs(v - r.target) == apart)


def test_nearest_reads_each_row_once(spark):
    areas = spark.range(9).select(F.col("id").cast("string").alias("country_code"), F.lit("n").alias("country_name"), F.col("id").cast("double").alias("total_area_sqkm"))
    plan = nearest_entity(areas, spark.range(1).select(F.lit(4.4).alias("target")))._jdf.queryExecution().optimizedPlan().toString()
    # A range that runs from each row to the end would be read again for every row.
    assert "RangeFrame, unboundedpreceding$(), currentrow$()" in plan and "RangeFrame, currentrow$(), unboundedfollowing$()" not in plan


def test_percent_of_huge_values(spark):
    row = spark.range(1).select(percent(F.lit(1e10), F.lit(1e-11)).alias("a"), percent(F.lit(-1e30), F.lit(3.0)).alias("b"), percent(F.lit(1.0), F.lit(3.0)).alias("c")).first()
    assert row.a == 1e23 and row.b == -3.33333333333333e31 and row.c == 33.33


def test_empty_tables_count_zero(spark):
    empty = spark.createDataFrame([], "id bigint, name string")
    assert table_counts({"users": empty}, ["users"]).first().rows == 0


def test_many_rounds_keep_planning_short(spark):
    state = spark.range(50).transform(cut_lineage)
    for _ in range(25):
        state = state.join(state.select("id"), "id").transform(cut_lineage)
    assert state.count() == 50
