"""Table scans with declared schemas.

A data folder holds one table per name (``<folder>/<name>.parquet``, a file or a folder
of part files). Scans go through ``spark.read.schema(...)`` so Catalyst prunes columns
and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, path: str, schema, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Load a table with a declared schema (Parquet by default, or CSV with a header)."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return scan_table(spark, table_path(data_dir, name), SCHEMAS[name])


def load_tables(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    """Scan several named tables of a data folder into a dict of DataFrames."""
    return {name: load_table(spark, data_dir, name) for name in names}


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name a DataFrame for later SQL; returns the DataFrame read back through the catalog."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
