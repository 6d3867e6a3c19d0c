"""Dense surrogate keys, assigned in a stated order without a single-task window.

``row_number()`` over a window with no partition moves the whole table into one task,
and ``monotonically_increasing_id`` is sparse and changes with the partitioning. Dense
keys are instead built in four steps:

1. range-partition the rows on the ordering columns and sort within each partition, so
   partition ``p`` holds a contiguous slice of the order (a hot value of the leading
   column is split because the later columns differ);
2. record each row's partition and its index inside the partition;
3. checkpoint, so the sampled range bounds and indexes are fixed before they are used
   twice, and so a lost executor cannot renumber rows;
4. count rows per partition (one row per partition), turn the counts into running
   offsets, broadcast that small table and add each row's offset to its index.

The ordering must be total over the rows (include a unique column), or keys among tied
rows are arbitrary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shared_dir

_PID, _IDX, _OFF, _N = "__pid", "__idx", "__offset", "__n"


def _as_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def assign_dense_keys(df: DataFrame, order_by, key: str = "id", start=1, partitions: int | None = None) -> DataFrame:
    """Add ``key`` numbering the rows ``start, start + 1, ...`` in ``order_by`` order.

    ``start`` may be an int or a one-value Column (for example a scalar subquery with the
    largest existing key plus one). The result is checkpointed to the shared folder.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _as_cols(order_by)
    indexed = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn(_PID, F.spark_partition_id())
               .withColumn(_IDX, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33)))
    indexed = indexed.checkpoint(eager=True)
    counts = indexed.groupBy(_PID).agg(F.count(F.lit(1)).alias(_N))
    # One row per partition: a single-task running sum over a table of at most n rows.
    running = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum(_N).over(running), F.lit(0)).alias(_OFF))
    first = start if isinstance(start, Column) else F.lit(start)
    keyed = indexed.join(F.broadcast(offsets), _PID, "inner").withColumn(
        key, (F.col(_OFF) + F.col(_IDX)).cast("long") + first.cast("long"))
    return keyed.drop(_PID, _IDX, _OFF)


def next_key(existing: DataFrame, key: str = "id") -> Column:
    """Scalar column: one more than the largest ``key`` of ``existing``, 1 when it is empty."""
    return existing.agg((F.coalesce(F.max(key), F.lit(0)) + F.lit(1)).alias("next")).scalar()


def continue_keys(existing: DataFrame, new_rows: DataFrame, order_by, key: str = "id") -> DataFrame:
    """Dense keys for ``new_rows`` that continue after the largest key of ``existing``.

    The largest key is read once, as one value, so the result stays fixed even after the
    new rows are appended to ``existing``; the rows themselves are fixed by the checkpoint
    inside :func:`assign_dense_keys`.
    """
    largest = existing.agg(F.max(key)).first()[0]
    return assign_dense_keys(new_rows, order_by, key=key, start=(largest or 0) + 1)
