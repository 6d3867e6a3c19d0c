"""Keep one of all documents with the same text, byte for byte.

Texts are told apart by a 64-bit key first; only keys that occur more than once need a look at
the texts. These are held in an extendible hash index in the shared folder:

1. A directory maps the leading bits of a key to a bucket. It starts with one bucket; as long as
   a bucket holds more bytes of text than it should, it is split in two by its next bit, for which
   the directory doubles. So buckets are even ranges of keys, whatever the corpus looks like.
2. Tasks combine equal texts they come across, so that each sends a text once, however often it
   occurs, and deal them out by bucket.
3. The task that owns a bucket goes through its keys in order. Texts under one key are compared
   byte for byte and form a chain; each link gets the id to keep and the number of copies. These
   links, without the texts, are written to the index.

Documents then look up their link. Those with a key of their own are never moved with their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tessera.session import run_folder

DEPTH = 20
BUCKET_BYTES = 64 << 20
COMBINED_BYTES = 32 << 20


def directory(weights: np.ndarray, most: int) -> np.ndarray:
    """The bucket of every slot, in order of the keys.

    ``weights`` holds the bytes under each of the finest slots, a power of two. A bucket above
    ``most`` bytes is split until one slot is left of it.
    """
    slots, fresh = np.zeros(1, np.int64), np.ones(1, bool)
    while len(slots) < len(weights):
        overfull = fresh & (weights.reshape(len(slots), -1).sum(axis=1) > most)
        if not overfull.any():
            break
        # Both halves of a bucket that is not split stay with it.
        slots, fresh = np.repeat(slots, 2), np.repeat(overfull, 2)
        slots[1::2][overfull] = slots.max() + 1 + np.arange(overfull.sum())
    return np.cumsum(np.concatenate(([0], slots[1:] != slots[:-1])))


def combined(slots, larger: bool, names: list[str], schema: pa.Schema):
    """Combine equal texts within a task: (bucket, key, text, id, copies)."""
    def run(batches):
        seen, size = {}, 0

        def rows():
            columns = zip(*((*head, *tail) for head, tail in seen.items()))
            key, text, best, n = (list(c) for c in columns)
            leading = (np.array(key, np.int64).view(np.uint64) >> np.uint64(64 - DEPTH)).astype(np.int64)
            bucket = slots.value[leading * len(slots.value) >> DEPTH]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((bucket, key, text, best, n), schema)], schema=schema)

        for batch in batches:
            for key, text, own in zip(*(batch[name].to_pylist() for name in names)):
                if (key, text) in seen:
                    entry = seen[key, text]
                    entry[0], entry[1] = preferred(entry[0], own, larger), entry[1] + 1
                else:
                    seen[key, text] = [own, 1]
                    size += len(text) + 200
                    if size > COMBINED_BYTES:
                        yield rows()
                        seen, size = {}, 0
        if seen:
            yield rows()

    return run


def preferred(a, b, larger: bool):
    """The id that stays; any id is preferred to none."""
    if a is None or b is None:
        return b if a is None else a
    return max(a, b) if larger else min(a, b)


def chained(larger: bool, schema: pa.Schema):
    """Compare the texts under each key; rows come in order of their keys."""
    def run(batches):
        last, chain = None, []

        def links(chain):
            return [(last, hashlib.sha256(text).digest(), best, n) for text, best, n in chain]

        for batch in batches:
            done = []
            for key, text, own, n in zip(*(batch[name].to_pylist() for name in ("key", "text", "id", "copies"))):
                if key != last:
                    done += links(chain)
                    last, chain = key, []
                for link in chain:
                    if link[0] == text:
                        link[1], link[2] = preferred(link[1], own, larger), link[2] + n
                        break
                else:
                    chain.append([text, own, n])
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema=schema)
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in links(chain)], schema=schema)

    return run


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text", keep: list[str] | None = None, larger: bool = True,
                key_of: Callable[[Column], Column] = F.xxhash64, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` with what becomes of each row when one of all equal texts stays.

    Adds ``keep_id`` (the largest id of the equal texts, or the smallest), ``group_size`` (their
    rows), ``kept`` and ``text_sha256``. Null counts as an empty text. A row without an id stays
    only if no equal text has one. Rows that repeat both id and text are marked alike. ``key_of``
    gives a text's 64-bit key; texts that share one are still told apart.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "exact_dedup")
    added = ["keep_id", "group_size", "kept", "text_sha256"]
    own = [F.col(f"`{c}`") for c in (docs.columns if keep is None else keep) if c not in added]
    source = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    texts = docs.select(key_of(source).alias("key"), source.cast("binary").alias("text"), F.col(f"`{id_column}`").alias("id"))

    often = texts.groupBy("key").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).alias("size")).where("n > 1")
    often.write.parquet(f"{folder}/keys")
    often = spark.read.parquet(f"{folder}/keys")
    slot = F.shiftrightunsigned("key", 64 - DEPTH).cast("int")
    sizes = often.groupBy(slot.alias("slot")).agg(F.sum("size").alias("size")).toArrow()
    weights = np.zeros(1 << DEPTH, np.int64)
    weights[sizes["slot"].to_numpy()] = sizes["size"].to_numpy()
    slots = directory(weights, bucket_bytes)

    id_type = docs.schema[id_column].dataType
    entries = T.StructType().add("bucket", T.IntegerType()).add("key", T.LongType()).add("text", T.BinaryType()).add("id", id_type).add("copies", T.LongType())
    links = T.StructType().add("key", T.LongType()).add("digest", T.BinaryType()).add("keep_id", id_type).add("group_size", T.LongType())
    (texts.join(often.select("key"), "key", "left_semi").select("key", "text", "id")
     .mapInArrow(combined(spark.sparkContext.broadcast(slots), larger, ["key", "text", "id"], to_arrow_schema(entries)), entries)
     .repartitionById(int(slots[-1]) + 1, F.col("bucket")).sortWithinPartitions("key")
     .mapInArrow(chained(larger, to_arrow_schema(links)), links).write.parquet(f"{folder}/links"))

    linked = spark.read.parquet(f"{folder}/links").select(*(F.col(c).alias(f"link {c}") for c in links.names))
    rows = docs.select(*own, F.col(f"`{id_column}`").alias("link id"), key_of(source).alias("link key"), F.unhex(F.sha2(source, 256)).alias("link digest"))
    found = rows.join(linked, ["link key", "link digest"], "left")
    stays = F.when(F.col("link group_size").isNull(), F.col("link id")).otherwise(F.col("link keep_id"))
    return found.select(*own, stays.alias("keep_id"), F.coalesce("link group_size", F.lit(1)).cast("bigint").alias("group_size"),
                        stays.eqNullSafe(F.col("link id")).alias("kept"), F.lower(F.hex("link digest")).alias("text_sha256"))
