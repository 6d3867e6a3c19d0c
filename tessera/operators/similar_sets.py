"""The most similar other sets of every set, without comparing all pairs.

Similarity is the shared part of all members of both sets. Members are looked up rarest first, so
the ones that belong to nearly every set, and would pair nearly every set with every other, come
last. After ``seen`` of its ``n`` members, a set knows

* at least how similar each partner met so far is, from the members shared up to here,
* at most how similar it can be, if all members to come are shared, too, and
* that a partner not met yet shares at most ``n - seen`` members.

A set stops as soon as no partner it hasn't met can come among its best ``k``. The members that are
left are then looked up for the few partners only that still can.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import position_within, top_k_per_group
from tessera.session import shared_dir

#: The share of its members that a set has looked up after each step.
STEPS = (0.5, 0.75, 0.9, 1.0)


def likeness(shared: Column) -> Column:
    return shared / (F.col("n") + F.col("other_n") - shared)


def most_similar_sets(members: DataFrame, set_column: str, member_column: str, k: int = 5) -> DataFrame:
    """(set, rank, other, shared, similarity): for each set the ``k`` others most similar to it.

    ``members`` has one row per set and member, which may repeat. Only similarities above 0 count;
    ties go to the smaller set id. NULL is neither a set nor a member.
    """
    shared_dir(members.sparkSession)
    known = members.select(F.col(set_column).alias("a"), F.col(member_column).alias("m")).where("a is not null and m is not null").distinct()
    spread = known.withColumn("sets", F.count("*").over(Window.partitionBy("m")))
    # A member of one set only can't be shared, but counts for the set's size.
    placed = position_within(spread, ["a"], [F.col("sets").asc(), F.col("m").asc()], name="place").checkpoint()
    sizes = placed.groupBy("a").agg(F.count("*").alias("n"))
    placed = placed.where("sets > 1").join(sizes, "a").select("a", "m", "place", "n").checkpoint()
    holders = placed.select(F.col("a").alias("b"), "m", F.col("n").alias("other_n"))

    going, met, done = sizes.withColumn("seen", F.lit(0).cast("bigint")), None, []
    for step in STEPS:
        upto = F.ceil(F.col("n") * step)
        looked_up = placed.join(going.select("a", "seen"), "a").where((F.col("place") > F.col("seen")) & (F.col("place") <= upto))
        found = looked_up.join(holders, "m").where("a <> b").groupBy("a", "b", "n", "other_n").agg(F.count("*").alias("shared"))
        if met is not None:
            found = found.unionByName(met).groupBy("a", "b", "n", "other_n").agg(F.sum("shared").alias("shared"))
        found = found.withColumn("least", likeness(F.col("shared"))).checkpoint()
        bar = top_k_per_group(found, ["a"], [F.col("least").desc(), F.col("b").asc()], k).where(F.col("rank") == k)
        going = (going.join(bar.select("a", F.col("least").alias("bar")), "a", "left")
                 .select("a", "n", upto.alias("seen"), F.coalesce("bar", F.lit(0.0)).alias("bar")).checkpoint())
        ended = (F.col("seen") == F.col("n")) | ((F.col("n") - F.col("seen")) / F.col("n") < F.col("bar"))
        done.append(found.join(going.where(ended).select("a", "seen", "bar"), "a"))
        met, going = found.drop("least").join(going.where(~ended).select("a"), "a", "left_semi"), going.where(~ended).drop("bar")
        if going.isEmpty():
            break

    reached = done[0]
    for part in done[1:]:
        reached = reached.unionByName(part)
    most = F.least(F.col("shared") + F.col("n") - F.col("seen"), F.col("n"), F.col("other_n"))
    close = reached.where(likeness(most) >= F.col("bar")).select("a", "b", "n", "other_n", "shared", "seen").checkpoint()
    rest = (placed.select("a", "m", "place").join(close.select("a", "b", "seen"), "a").where("place > seen")
            .join(holders.select("b", "m"), ["b", "m"], "left_semi").groupBy("a", "b").agg(F.count("*").alias("more")))
    shared = F.col("shared") + F.coalesce("more", F.lit(0))
    exact = close.join(rest, ["a", "b"], "left").select("a", "b", shared.alias("shared"), likeness(shared).alias("similarity"))
    best = top_k_per_group(exact, ["a"], [F.col("similarity").desc(), F.col("b").asc()], k)
    return best.select(F.col("a").alias(set_column), "rank", F.col("b").alias(f"related_{set_column}"), "shared", "similarity")
