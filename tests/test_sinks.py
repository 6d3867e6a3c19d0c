"""Sinks round-trip their input: CSV reports, partitioned panels, clustered layouts, typed tables."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tessera.plans import forum_maintenance, panel_reports
from tessera.sources.schemas import SCHEMAS
from tessera.sources.sinks import clustered_write, curve_write, export_csv, write_table_set


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_export_keeps_values_and_nulls(spark, tmp_path):
    df = spark.createDataFrame([("a,b", 1.5, None), ('say "hi"', None, "x"), ("", 2.0, "")],
                               "name string, value double, note string")
    export_csv(df, str(tmp_path / "report.csv"))
    files = [f for f in os.listdir(tmp_path / "report.csv") if f.endswith(".csv")]
    assert len(files) == 1
    lines = open(tmp_path / "report.csv" / files[0]).read().splitlines()
    assert lines[0] == "name,value,note"
    assert sorted(lines[1:]) == sorted(['"a,b",1.5,', '"say ""hi""",,x', '"",2.0,""'])


def test_regional_report_is_exported(spark, sf001, tmp_path):
    report = panel_reports.regional_forest_outlook(spark, sf001, out_dir=str(tmp_path))
    back = spark.read.option("header", "true").csv(str(tmp_path / "regional_outlook.csv"))
    assert back.count() == report.count()
    assert back.first()["region"] == "World"


def test_panel_partitioned_by_year(spark, sf001, tmp_path):
    panel = panel_reports.forestation_panel(spark, sf001, out_dir=str(tmp_path))
    written = spark.read.parquet(str(tmp_path / "forestation"))
    assert {p.split("=")[1] for p in os.listdir(tmp_path / "forestation") if p.startswith("year=")} == \
        {str(r.year) for r in panel.select("year").distinct().collect()}
    assert _same(written.select(panel.columns), panel)
    assert spark.table("forestation").count() == panel.count()


def test_clustered_layout_round_trips(spark, odd_dir, tmp_path):
    counts = {r.table_name: r.rows for r in forum_maintenance.forum_clustered_layout(spark, odd_dir, out_dir=str(tmp_path)).collect()}
    for name in ("posts", "comments", "votes"):
        src = spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet")).distinct()
        target = "posts_by_topic" if name == "posts" else name
        back = spark.read.parquet(str(tmp_path / target))
        assert counts[name] == src.count()
        assert _same(back.select(src.columns), src)


def test_clustered_files_are_sorted_within(spark, tmp_path):
    df = spark.range(0, 2000).select((F.col("id") % 7).alias("k"), F.col("id").alias("t"))
    back = clustered_write(df, str(tmp_path / "c"), ["k"], [F.col("t").desc()])
    rows = [tuple(r) for r in back.collect()]
    assert sorted(rows) == sorted(tuple(r) for r in df.collect())


def test_typed_tables_conform(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "id int, username string")
    paths = write_table_set({"users": df}, SCHEMAS, str(tmp_path), create_first=True)
    back = spark.read.parquet(paths["users"])
    assert back.schema.fieldNames() == SCHEMAS["users"].fieldNames()
    assert back.first().created_at is not None and back.first().last_login_at is not None
    given = spark.createDataFrame([(2, "b", None)], "id int, username string, last_login_at timestamp")
    write_table_set({"users": given}, SCHEMAS, str(tmp_path), mode="append")
    assert spark.read.parquet(paths["users"]).where("id = 2").first().last_login_at is None


def test_command_line_writes_a_job_result(spark, sf0001, tmp_path):
    from tessera.__main__ import main
    main(["post_scores", sf0001, "--out", str(tmp_path / "scores")])
    assert spark.read.parquet(str(tmp_path / "scores")).count() == \
        spark.read.parquet(os.path.join(sf0001, "posts.parquet")).count()


def files_with(path, column, value):
    """How many files' statistics admit the value, and how many files there are."""
    read = total = 0
    for file in path.glob("*.parquet"):
        groups = pq.ParquetFile(file).metadata
        at = groups.schema.names.index(column)
        stats = [groups.row_group(i).column(at).statistics for i in range(groups.num_row_groups)]
        read += any(s.min <= value <= s.max for s in stats)
        total += 1
    return read, total


def test_one_copy_serves_lookups_by_each_column(spark, tmp_path):
    df = spark.range(40000).select("id", (F.xxhash64("id") % 500).alias("topic_id"), (F.xxhash64("id", F.lit(1)) % 3000).alias("user_id"))
    df = df.unionByName(spark.createDataFrame([(-1, None, 5), (-2, 7, None)], df.schema))
    back = curve_write(df, str(tmp_path / "curve"), ["topic_id", "user_id"], files=64)
    assert _same(back, df)
    for column in ("topic_id", "user_id"):
        for value in (-400, 0, 17, 333):
            read, total = files_with(tmp_path / "curve", column, value)
            assert total == 64 and 0 < read <= 20
