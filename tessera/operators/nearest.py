"""The nearest point in the plane for each of many points, without comparing all pairs.

Points are sorted into square cells. Whatever lies within a cell's width of a point is in its own
cell or one of the eight around it, so a nearest point found at less than that distance is final.
Points without one look again among cells of twice the width.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import shared_dir


def nearest_points(points: DataFrame, others: DataFrame) -> DataFrame:
    """(key, other_key, distance) for each point of (key, x, y) and its nearest of ``others``.

    Ties go to the smaller key. Points with a NULL, infinite or undefined coordinate have no
    neighbours and are none; without any ``others`` the result is empty.
    """
    shared_dir(points.sparkSession)
    finite = "abs(x) < double('infinity') and abs(y) < double('infinity')"
    # Points at one place share their answer, and of others at one place the smallest key wins.
    points = points.where(finite).checkpoint()
    others = others.where(finite).groupBy(F.col("x").alias("other_x"), F.col("y").alias("other_y")).agg(F.min("key").alias("other_key")).checkpoint()
    waiting = points.select("x", "y").distinct()
    ends = others.select(F.col("other_x").alias("x"), F.col("other_y").alias("y")).unionByName(waiting)
    low_x, high_x, low_y, high_y = ends.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    count = others.count()
    if not count or low_x is None:
        return points.select("key", F.col("key").alias("other_key"), F.col("x").alias("distance")).limit(0)
    extent = max(high_x - low_x, high_y - low_y)
    width = extent / count**0.5 or 1.0
    found = []
    while True:
        def cell(name, low):
            return F.floor((F.col(name) - low) / width)

        steps = F.explode(F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)))).alias("step")
        around = waiting.select("x", "y", steps).select("x", "y", (cell("x", low_x) + F.col("step.i")).alias("cx"), (cell("y", low_y) + F.col("step.j")).alias("cy"))
        placed = others.select("*", cell("other_x", low_x).alias("cx"), cell("other_y", low_y).alias("cy"))
        a, b = F.col("x") - F.col("other_x"), F.col("y") - F.col("other_y")
        best = around.join(placed, ["cx", "cy"]).groupBy("x", "y").agg(F.min(F.struct(F.sqrt(a * a + b * b).alias("distance"), "other_key")).alias("best"))
        # Once a cell is as wide as all points lie apart, every other point has been looked at.
        final = best if width > extent else best.where(F.col("best.distance") < 0.999 * width)
        found.append(final.checkpoint())
        waiting = waiting.join(found[-1], ["x", "y"], "left_anti").checkpoint()
        if width > extent or waiting.isEmpty():
            break
        width *= 2
    answers = reduce(DataFrame.unionByName, found)
    return points.join(answers, ["x", "y"]).select("key", "best.other_key", "best.distance")
