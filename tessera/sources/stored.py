"""Stored tables that are replaced and merged as a whole: readers see the state before or after a change.

A folder of stored tables holds the tables' Parquet files and, below ``_versions``, one small file
per version that says which files make up each table. A change writes new files first and then
adds a version file, so what was stopped halfway is never seen, and a reader keeps the version it
began with.

A merged table is split into buckets by the hash of its key. Merging rows rewrites the buckets they
fall into and takes the others over as they are, so the work follows the rows that come, not the
table. One job at a time may change a folder; a second one fails when it adds its version.

Files of earlier versions stay. They can be deleted once nobody reads those versions any more.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.session import fs_path, shared_dir

VERSIONS = "_versions"
BUCKET = "_bucket"


@dataclass(frozen=True)
class StoredTables:
    """The stored tables of one folder."""

    spark: SparkSession
    location: str

    def _path(self, *parts) -> str:
        return "/".join((self.location.rstrip("/"), *map(str, parts)))

    def version(self) -> int:
        """The number of the latest version; 0 if there is none."""
        fs, folder = fs_path(self.spark, self._path(VERSIONS))
        names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
        return max((int(name[:-5]) for name in names if name.endswith(".json")), default=0)

    def _tables(self, version: int | None = None) -> dict:
        version = self.version() if version is None else version
        if not version:
            return {}
        fs, path = fs_path(self.spark, self._path(VERSIONS, f"{version:012}.json"))
        source = fs.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
        finally:
            source.close()

    def _commit(self, before: int, tables: dict) -> None:
        """Add the version after ``before``; fails if another job has added it."""
        fs, target = fs_path(self.spark, self._path(VERSIONS, f"{before + 1:012}.json"))
        _, draft = fs_path(self.spark, self._path(VERSIONS, f"_{uuid.uuid4().hex}"))
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(tables), "utf-8"))
        out.close()
        # Renaming is what makes the version appear at once and whole.
        if fs.exists(target) or not fs.rename(draft, target):
            fs.delete(draft, False)
            raise RuntimeError(f"another job has changed the tables in {self.location}")

    def names(self) -> list[str]:
        return sorted(self._tables())

    def files(self, name: str) -> list[str]:
        """The folders that make up a table, one per bucket if it has any."""
        return sorted(self._path(p) for p in self._tables()[name]["parts"].values())

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """A table as of the latest version, or of an earlier one."""
        table = self._tables(version)[name]
        return self._rows(table, table["parts"].values())

    def _rows(self, table: dict, parts) -> DataFrame:
        schema, paths = StructType.fromJson(table["schema"]), [self._path(p) for p in parts]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def replace(self, tables: dict[str, DataFrame]) -> None:
        """Store new contents for all given tables in one step; other tables of the folder stay."""
        before = self.version()
        stored = self._tables(before)
        for name, df in tables.items():
            part = f"{name}/{uuid.uuid4().hex}"
            df.write.parquet(self._path(part))
            stored[name] = {"schema": df.schema.jsonValue(), "parts": {"": part}}
        self._commit(before, stored)

    def merge(self, name: str, rows: DataFrame, keys: list[str], settle: Callable[[DataFrame], DataFrame], buckets: int = 16,
              batch: int | None = None) -> int:
        """Merge rows into a table; returns the number of buckets that were rewritten.

        ``settle`` gets the stored and the new rows of the buckets concerned and returns what
        stays; it decides by ``keys`` alone which rows compete. The first merge creates the table
        with its number of buckets, best such that each holds about a gigabyte in the end. ``batch``
        numbers the merges of a stream: one that has been merged already is skipped.
        """
        shared_dir(self.spark)
        before = self.version()
        stored = self._tables(before)
        table = stored.setdefault(name, {"schema": rows.schema.jsonValue(), "parts": {}, "keys": keys, "buckets": buckets, "batch": -1})
        if table.get("keys") != keys:
            raise ValueError(f"{name} is not merged by {keys}")
        if batch is not None and batch <= table["batch"]:
            return 0
        names = StructType.fromJson(table["schema"]).names
        bucket = F.pmod(F.xxhash64(*keys), F.lit(table["buckets"])).cast("int")
        fresh = rows.select(names).withColumn(BUCKET, bucket).checkpoint()
        touched = [str(r[0]) for r in fresh.select(BUCKET).distinct().collect()]
        if touched:
            old = self._rows(table, [table["parts"][b] for b in touched if b in table["parts"]])
            settled = settle(old.unionByName(fresh.drop(BUCKET))).select(names).withColumn(BUCKET, bucket)
            part = f"{name}/{uuid.uuid4().hex}"
            settled.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(self._path(part))
            fs, folder = fs_path(self.spark, self._path(part))
            written = {s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()}
            kept = {b: p for b, p in table["parts"].items() if b not in touched}
            table["parts"] = kept | {b: f"{part}/{BUCKET}={b}" for b in touched if f"{BUCKET}={b}" in written}
        if batch is not None:
            table["batch"] = batch
        self._commit(before, stored)
        return len(touched)
