"""Per-group ordering: bounded top-k feeds and exact positions within unbounded groups.

Top-k (``row_number() <= k``) is planned by Spark as a partial per-task limit before the
shuffle, so a group holding a third of the rows costs each task only k rows. A full
position within a group cannot be limited that way; :func:`position_within` therefore
numbers the whole table in the group-then-order sequence with range-partitioned dense
keys (no task holds more than its range slice) and subtracts each group's first key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.keys import assign_dense_keys
from tessera.session import shared_dir

#: A group is large if it holds more than this part (one in ...) of the rows that a partition holds on average.
LARGE = 10


def _as_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k_per_group(df: DataFrame, group_cols, order_cols, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order_cols`` (a total order), with the rank."""
    w = Window.partitionBy(*_as_cols(group_cols)).orderBy(*_as_cols(order_cols))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k) \
             .withColumn(rank_col, F.col(rank_col).cast("int"))


def position_within(df: DataFrame, group_cols, order_cols, name: str = "position", sizes: DataFrame | None = None) -> DataFrame:
    """1-based position of every row within its group under ``order_cols`` (a total order).

    The global dense number follows (group, order); a group's positions are its numbers
    minus its smallest number. The per-group minimum is a partial aggregation, and the
    join back is an equi-join on the group that adaptive execution splits when a group is
    skewed.

    Where the number of rows of each group is cheap to get, pass it as ``sizes``: the group columns
    and ``n``, one row for each group wanted, none of them NULL. Rows of other groups are left out, and
    groups that easily fit into a task are numbered there, which moves their rows only once.
    """
    groups = [c if isinstance(c, str) else None for c in group_cols]
    if None in groups:
        raise ValueError("group columns must be given by name")
    if sizes is not None:
        return _position_by_size(df, groups, order_cols, name, sizes)
    sort_key = [F.col(g).asc_nulls_first() for g in groups] + _as_cols(order_cols)
    numbered = assign_dense_keys(df, sort_key, key="__g")
    first = numbered.groupBy(*groups).agg(F.min("__g").alias("__g0"))
    cond = None
    renamed = first.select(*[F.col(g).alias(f"__k_{g}") for g in groups], "__g0")
    for g in groups:
        c = numbered[g].eqNullSafe(renamed[f"__k_{g}"])
        cond = c if cond is None else cond & c
    joined = numbered.join(renamed, cond, "inner")
    return joined.withColumn(name, (F.col("__g") - F.col("__g0") + 1).cast("int")) \
                 .drop("__g", "__g0", *[f"__k_{g}" for g in groups])


def _position_by_size(df: DataFrame, groups: list[str], order_cols, name: str, sizes: DataFrame) -> DataFrame:
    """Small groups by a window, each in one task; large ones by numbering all their rows."""
    shared_dir(df.sparkSession)
    sizes = sizes.checkpoint()
    rows, largest = sizes.agg(F.sum("n"), F.max("n")).first()
    # No more groups than LARGE for each partition can exceed this, however many rows there are.
    most = (rows or 0) / (LARGE * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    large = F.broadcast(sizes.where(F.col("n") > most).select(*groups))
    split = (largest or 0) > most
    # The window leaves the rows in the order that the join needs.
    window = Window.partitionBy(*groups).orderBy(*_as_cols(order_cols))
    small = (df.join(large, groups, "left_anti") if split else df).withColumn(name, F.row_number().over(window))
    placed = small.join(sizes.select(*groups), groups).select(*df.columns, name)
    return placed.unionByName(position_within(df.join(large, groups, "left_semi"), groups, order_cols, name)) if split else placed
