"""Where to act against forest loss first, and which country's gain could serve as a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.keys import assign_dense_keys
from tessera.operators.nearest import nearest_points

#: Rows whose sums are added up at once for a running total.
BLOCK = 10_000


def running_share(ranked: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Add the share of the total that the rows up to each one hold, by the dense key ``order``.

    Totals of blocks of rows come first, so that no task has to go through all rows.
    """
    blocked = ranked.withColumn("_block", F.floor(F.col(order) / BLOCK))
    whole = Window.partitionBy(F.lit(0))  # one row per block
    blocks = blocked.groupBy("_block").agg(F.sum(value).alias("_sum")).select(
        "_block", F.coalesce(F.sum("_sum").over(whole.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("_before"),
        F.sum("_sum").over(whole).alias("_total"))
    within = Window.partitionBy("_block").orderBy(order)
    share = (F.col("_before") + F.sum(value).over(within)) / F.col("_total")
    return blocked.join(blocks, "_block").withColumn(name, share).drop("_block", "_before", "_total")


def forest_action_plan(panel: DataFrame, regions: DataFrame, first_year: int, last_year: int, total_name: str = "World") -> DataFrame:
    """Countries by forest loss between two years of a gap-filled panel, largest first.

    ``cumulative_share`` is the part of all losses down to a country. ``model_code`` is the country
    with growing forest whose forest and land area were most alike in the first year, by the
    distance of their logarithms; NULL where an area is unknown or 0.
    """
    def at(year, name):
        return F.max(F.when(F.col("year") == year, F.col(name)))

    codes = regions.where(F.col("region") != total_name).select("country_code", "region")
    countries = panel.where(F.col("year").isin(first_year, last_year)).groupBy("country_code").agg(
        at(first_year, "forest_area_sqkm").alias("forest"), at(first_year, "total_area_sqkm").alias("land"),
        (at(last_year, "forest_area_sqkm") - at(first_year, "forest_area_sqkm")).alias("change")).join(codes, "country_code").checkpoint()
    losing = countries.where("change < 0").select("country_code", "region", (-F.col("change")).alias("loss_sqkm"))
    ranked = assign_dense_keys(losing, [F.col("loss_sqkm").desc(), "country_code"], key="priority")

    sized = countries.where("forest > 0 and land > 0").select(F.col("country_code").alias("key"), F.ln("forest").alias("x"), F.ln("land").alias("y"), "change")
    models = nearest_points(sized.where("change < 0").drop("change"), sized.where("change > 0").drop("change")) \
        .select(F.col("key").alias("country_code"), F.col("other_key").alias("model_code"), "distance")
    return running_share(ranked, "priority", "loss_sqkm", "cumulative_share").join(models, "country_code", "left").select(
        "priority", "country_code", "region", "loss_sqkm", "cumulative_share", "model_code", "distance")
