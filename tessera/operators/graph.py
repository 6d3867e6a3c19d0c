"""Walks over parent-pointer forests and undirected graphs, as iterated DataFrame joins.

Reply chains have no depth limit, so a walk that follows one parent per round would need
as many rounds as the deepest chain, each scanning every comment. :func:`climb` instead
uses pointer jumping: every node keeps a pointer into its ancestor chain and a hop count,
and each round replaces the pointer by the pointer's pointer, so the covered distance
doubles per round and any chain resolves in about ``log2(depth)`` rounds. Cycles are
detected two ways: a node whose jumped pointer comes back to itself is on a loop (this
ends short loops within a round or two), and a node still unresolved after covering more
hops than there are nodes must be on, or below, a loop.

Each round's state is written to the shared folder, which cuts the lineage (the
plan would otherwise grow with every round) and lets a lost executor recompute one round
instead of the whole walk. A walk that needs more than ``max_rounds`` rounds raises
rather than return a partial answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage, shared_dir

ACTIVE, FOUND, MISSING, LOOP = 0, 1, 2, 3

# A round looks up only the pointed-at nodes once the active nodes are fewer than this
# fraction (1 / ratio) of all nodes.
SMALL_ACTIVE_RATIO = 100


class RoundLimitExceeded(RuntimeError):
    """An iterative walk did not converge within its round limit."""


def climb(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent", marked_col: str = "marked",
          max_rounds: int = 64) -> DataFrame:
    """For every node, the nearest marked node on its ancestor-or-self chain.

    ``nodes`` has one row per node: id, parent (NULL for a root) and a boolean mark.
    Returns ``(id, found, dist, status, ptr)``: ``found`` is the nearest marked node,
    ``dist`` the hops to it (0 when the node is marked), and ``status`` is FOUND, MISSING
    (the chain ends at a root or at a parent absent from ``nodes`` without a mark) or
    LOOP (the chain runs into a cycle without a mark; ``ptr`` is then a node on it).
    """
    spark = nodes.sparkSession
    shared_dir(spark)
    n = nodes.count()
    base = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"),
                        F.coalesce(F.col(marked_col), F.lit(False)).alias("marked"))
    state = base.select(
        "id",
        F.when(F.col("marked"), F.lit(None).cast("long")).otherwise(F.col("parent")).alias("ptr"),
        F.lit(1).cast("long").alias("hops"),
        F.when(F.col("marked"), F.col("id")).alias("found"),
        F.when(F.col("marked"), F.lit(0).cast("long")).alias("dist"),
        F.when(F.col("marked"), F.lit(FOUND))
         .when(F.col("parent").isNull(), F.lit(MISSING)).otherwise(F.lit(ACTIVE)).alias("status"),
    ).transform(cut_lineage)
    # Resolved nodes are written once, in the round that resolves them; only the shrinking
    # active set is rewritten each round. Lookups read the union of both.
    finished = [state.where(F.col("status") != ACTIVE)]
    active = state.where(F.col("status") == ACTIVE)
    rounds = 0
    active_n = active.count()
    while active_n:
        rounds += 1
        if rounds > max_rounds:
            raise RoundLimitExceeded(f"ancestor walk did not finish within {max_rounds} rounds")
        current = active
        for part in finished:
            current = current.unionByName(part)
        look = current.select(F.col("id").alias("ptr"), F.col("ptr").alias("p2"), F.col("hops").alias("h2"),
                              F.col("found").alias("f2"), F.col("dist").alias("d2"), F.col("status").alias("s2"))
        if active_n * SMALL_ACTIVE_RATIO < n:
            # Once few nodes are active, only the nodes they point at are looked up: the
            # semi-join against the small pointer set is broadcast, so the full state is
            # scanned rather than shuffled for the join.
            look = look.join(active.select("ptr").distinct(), "ptr", "left_semi")
        j = active.join(look, "ptr", "left")
        hops = F.col("hops") + F.col("h2")
        status = (F.when(F.col("s2").isNull(), F.lit(MISSING))
                  .when(F.col("s2") == FOUND, F.lit(FOUND))
                  .when(F.col("s2") == MISSING, F.lit(MISSING))
                  .when(F.col("s2") == LOOP, F.lit(LOOP))
                  .when(hops > F.lit(n), F.lit(LOOP))
                  .when(F.col("p2") == F.col("id"), F.lit(LOOP))
                  .otherwise(F.lit(ACTIVE)))
        stepped = j.select(
            "id",
            F.when(F.col("s2").isin(ACTIVE, LOOP), F.col("p2")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(F.col("s2") == ACTIVE, hops).otherwise(F.col("hops")).alias("hops"),
            F.when(F.col("s2") == FOUND, F.col("f2")).alias("found"),
            F.when(F.col("s2") == FOUND, F.col("hops") + F.col("d2")).alias("dist"),
            status.alias("status")).transform(cut_lineage)
        finished.append(stepped.where(F.col("status") != ACTIVE))
        active = stepped.where(F.col("status") == ACTIVE)
        active_n = active.count()
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out


def descendants(nodes: DataFrame, seeds: DataFrame, id_col: str = "id", parent_col: str = "parent",
                max_rounds: int = 64) -> DataFrame:
    """Seeds and every node below one, at any depth: ``(id, seed_id)`` with the nearest seed.

    Nodes in a parent cycle are included only if a seed lies on their chain.
    """
    marked = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent")).join(
        seeds.select(F.col(id_col).alias("id")).distinct().withColumn("marked", F.lit(True)), "id", "left")
    walked = climb(marked, max_rounds=max_rounds)
    return walked.where(F.col("status") == FOUND).select("id", F.col("found").alias("seed_id"))


def cycle_members(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent", max_rounds: int = 64) -> DataFrame:
    """Nodes lying on a parent cycle, with the number of nodes on their cycle.

    The climb leaves every node on or below a loop with status LOOP and a pointer that is
    on the loop; because all nodes of one loop advance in step, their pointers cover the
    whole loop. Each loop is then labelled by its smallest id with a second doubling pass
    restricted to those nodes, and the loop length is the size of each label.
    """
    base = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"))
    walked = climb(base.withColumn("marked", F.lit(False)), max_rounds=max_rounds)
    on_loop = walked.where(F.col("status") == LOOP).select(F.col("ptr").alias("id")).distinct()
    loop = base.join(on_loop, "id", "left_semi").select("id", F.col("parent").alias("ptr"),
                                                        F.least("id", "parent").alias("mn")).transform(cut_lineage)
    size = loop.count()
    steps = 0
    reach = 1
    while reach < size:
        steps += 1
        if steps > max_rounds:
            raise RoundLimitExceeded(f"cycle labelling did not finish within {max_rounds} rounds")
        look = loop.select(F.col("id").alias("ptr"), F.col("ptr").alias("p2"), F.col("mn").alias("m2"))
        loop = loop.join(look, "ptr", "inner").select(
            "id", F.col("p2").alias("ptr"), F.least("mn", "m2").alias("mn")).transform(cut_lineage)
        reach *= 2
    sizes = loop.groupBy("mn").agg(F.count(F.lit(1)).cast("int").alias("cycle_length"))
    return loop.join(sizes, "mn").select("id", "cycle_length")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every vertex of an undirected graph with the smallest vertex id of its component.

    Each round a vertex takes the smallest label among its neighbours, hands it on to the
    vertex that its old label names, and then jumps to its label's label. So whole trees of
    labels merge at once and a chain of n links takes about log2(n) rounds, wherever its
    smallest id lies. Rounds go on until no label changes. Returns ``(vertex, component)``.
    """
    shared_dir(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().transform(cut_lineage)
    labels = both.groupBy(F.col("a").alias("v")).agg(F.min("b").alias("label")).select("v", F.least("v", "label").alias("label"))
    labels = labels.transform(cut_lineage)
    while True:
        near = both.join(labels.withColumnRenamed("v", "b"), "b").groupBy(F.col("a").alias("v")).agg(F.min("label").alias("near"))
        found = labels.join(near, "v").select("v", "label", F.least("label", "near").alias("new"))
        handed = found.groupBy(F.col("label").alias("v")).agg(F.min("new").alias("handed"))
        merged = found.join(handed, "v", "left").select("v", "label", F.least("new", "handed").alias("new"))
        jump = merged.select(F.col("v").alias("new"), F.col("new").alias("next"))
        merged = merged.join(jump, "new").select("v", F.col("label").alias("old"), F.least("new", "next").alias("label")).transform(cut_lineage)
        labels = merged.select("v", "label")
        if merged.where("old <> label").isEmpty():
            return labels.select(F.col("v").alias("vertex"), F.col("label").alias("component"))
