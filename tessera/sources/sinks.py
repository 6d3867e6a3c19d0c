"""Sinks: CSV reports, partitioned and clustered Parquet tables, versioned table sets.

Writers never touch a path the plan is still reading, and never replace data that is
already there: a job writes a new version into a fresh folder, and writing to an existing
path fails (mode ``errorifexists``) unless the caller asks for another mode. Reports are
tiny by construction (a few dozen rows), so they are written as a single CSV part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.session import shared_dir
from tessera.sources.schemas import DEFAULT_NOW


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast ``df`` to a declared schema.

    Columns missing from ``df`` take their default (``DEFAULT_NOW``: the time of the write), or
    NULL if they have none. A NULL in a column that ``df`` has stays NULL.
    """
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            value = F.col(field.name)
        else:
            value = F.current_timestamp() if field.name in DEFAULT_NOW else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(cols)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a small report as one CSV file with a header; NULL becomes an empty field.

    Commas and quotes inside values are quoted. Returns the report read back as text
    columns, which is how a spreadsheet or ``psql`` would see it.
    """
    shared_dir(df.sparkSession)
    # The checkpoint keeps the report's own work out of the one task that writes the file.
    (df.checkpoint().coalesce(1).write.mode("errorifexists")
       .option("header", "true").option("nullValue", "").option("emptyValue", '""')
       .option("quoteAll", "false").option("escape", '"')
       .csv(path))
    return df.sparkSession.read.option("header", "true").csv(path)


def write_partitioned(df: DataFrame, path: str, partition_cols, mode: str = "errorifexists") -> DataFrame:
    """Write a Parquet table partitioned by ``partition_cols``; returns it read back.

    Rows are first gathered by the partition columns, so that each output directory gets few
    large files instead of one file per task; large partitions are split over several tasks.
    """
    cols = list(partition_cols)
    df.hint("rebalance", *cols).write.mode(mode).partitionBy(*cols).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def clustered_write(df: DataFrame, path: str, cluster_cols, order_cols, bloom_columns=(),
                    mode: str = "errorifexists") -> DataFrame:
    """Lay a table out for keyed reads: range-partitioned on the keys, sorted within files.

    Range partitioning on ``cluster_cols + order_cols`` keeps one key's rows in few
    contiguous files (Parquet min/max statistics then skip the rest), and splits a hot key
    across several files because the order columns vary. ``bloom_columns`` get Parquet
    bloom filters for equality lookups on columns the layout does not sort by.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in list(cluster_cols) + list(order_cols)]
    writer = df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode(mode)
    for col_name in bloom_columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{col_name}", "true")
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def curve_write(df: DataFrame, path: str, columns: list[str], files: int | None = None, bits: int = 6) -> DataFrame:
    """Lay one copy of a table out for lookups by any of several columns.

    Each column's values are divided into ``2 ** bits`` equally full ranges. Rows are written in
    the order of a Z-curve through these ranges, so each file holds a small range of every column,
    and the statistics in the files rule most of them out whichever column is asked for. Columns
    are numbers, dates or timestamps; NULL comes first.
    """
    cuts = df.agg(*(F.percentile_approx(c, [k / 2**bits for k in range(1, 2**bits)], 10000).alias(c) for c in columns)).first()
    order = F.lit(0).cast("bigint")
    for j, column in enumerate(columns):
        limits = sorted(set(cuts[column] or []))
        part = F.lit(0)
        for limit in limits:
            part += F.coalesce((F.col(column) > F.lit(limit)).cast("int"), F.lit(0))
        for i in range(bits):
            order = order.bitwiseOR(F.shiftleft(F.shiftright(part, i).bitwiseAND(1).cast("bigint"), i * len(columns) + j))
    keys = ["_curve", *columns]
    placed = df.withColumn("_curve", order)
    placed = placed.repartitionByRange(files, *keys) if files else placed.repartitionByRange(*keys)
    placed.sortWithinPartitions(*keys).drop("_curve").write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_tables(spark: SparkSession, specs: dict[str, StructType], location: str) -> dict[str, str]:
    """Create empty typed Parquet tables ``location/<name>`` for each schema; returns their paths."""
    paths = {}
    for name, schema in specs.items():
        path = f"{location.rstrip('/')}/{name}"
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths


def write_table_set(tables: dict[str, DataFrame], schemas: dict[str, StructType], location: str,
                    mode: str = "errorifexists", create_first: bool = False) -> dict[str, str]:
    """Write each DataFrame, conformed to its schema, to ``location/<name>``; returns paths.

    With ``create_first`` the typed target tables are created empty before any is loaded,
    so a reader never finds a target missing or with another schema mid-load.
    """
    spark = next(iter(tables.values())).sparkSession
    paths = {n: f"{location.rstrip('/')}/{n}" for n in tables}
    if create_first:
        # The empty typed tables were made just now by this call, so loading replaces them.
        create_tables(spark, {n: schemas[n] for n in tables}, location)
        mode = "overwrite"
    for name, df in tables.items():
        conform(df, schemas[name]).write.mode(mode).parquet(paths[name])
    return paths


def read_table_set(spark: SparkSession, paths: dict[str, str], schemas: dict[str, StructType]) -> dict[str, DataFrame]:
    return {name: spark.read.schema(schemas[name]).parquet(path) for name, path in paths.items()}
