"""Bottom-k sketches of documents: small fingerprints that estimate how alike texts are.

A fingerprint holds the k smallest distinct hashes of a text's five-word shingles. The
fingerprint of several parts together is the k smallest of their fingerprints' hashes, so
parts can be sketched anywhere and merged later.
"""

from __future__ import annotations

import binascii

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.text_arrays import NON_SPACE, shingles, with_text_columns, word_hashes

K = 128
WIDTH = 5


def sketches(texts: pa.Array, k: int = K, width: int = WIDTH) -> list[np.ndarray]:
    """The sketch of each text: its k smallest distinct shingle hashes, rising."""
    hashes, offsets = shingles(*word_hashes(texts, NON_SPACE), width)
    return [smallest(hashes[a:b], k) for a, b in zip(offsets, offsets[1:])]


def smallest(hashes: np.ndarray, k: int) -> np.ndarray:
    if not len(hashes):
        return hashes
    hashes = np.sort(hashes)
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))][:k]


def to_text(sketch: np.ndarray) -> str:
    return binascii.b2a_base64(sketch.astype(">u8").tobytes(), newline=False).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(binascii.a2b_base64(fingerprint), ">u8").astype(np.uint64)


def merge(a: np.ndarray, b: np.ndarray, k: int = K) -> np.ndarray:
    """The sketch of both texts' shingles together."""
    return smallest(np.concatenate((a, b)), k)


def distinct_shingles(sketch: np.ndarray, k: int = K) -> float:
    """The estimated number of distinct shingles; exact below k."""
    return float(len(sketch)) if len(sketch) < k else (k - 1) / (float(sketch[-1]) / 2.0**64)


def resemblance(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated shared share of all shingles of both texts; 1 for two empty ones."""
    both = np.sort(np.concatenate((a, b)))
    if not len(both):
        return 1.0
    again = both[1:] == both[:-1]
    distinct = both[np.concatenate(([True], ~again))]
    n = min(k, len(distinct))
    return float(np.count_nonzero(both[1:][again] <= distinct[n - 1])) / n


def containment(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated share of a's shingles that b has too; 1 if a is empty."""
    if not len(a):
        return 1.0
    union = distinct_shingles(merge(a, b, k), k)
    return min(1.0, resemblance(a, b, k) * union / distinct_shingles(a, k))


def fingerprint(docs: DataFrame, text: str = "text", k: int = K, width: int = WIDTH) -> DataFrame:
    """``docs`` with each whole text's ``fingerprint``; null counts as empty, whose fingerprint is ''."""
    return with_text_columns(docs, "fingerprint string", lambda texts: [[to_text(s) for s in sketches(texts, k, width)]], text)


def merge_fingerprints(prints: DataFrame, keys: list[str], k: int = K) -> DataFrame:
    """One fingerprint per group of ``keys``; each task passes on at most k hashes of a group."""
    @F.pandas_udf("array<binary>")
    def split(column: pd.Series) -> pd.Series:
        return column.map(lambda s: [b[i:i + 8] for b in [binascii.a2b_base64(s or "")] for i in range(0, len(b), 8)])

    hashes = prints.select(*keys, F.explode_outer(split("fingerprint")).alias("hash")).distinct()
    ranked = hashes.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("hash").asc_nulls_last())))
    joined = F.aggregate(F.array_sort(F.collect_list("hash")), F.lit(b""), lambda all_, h: F.concat(all_, h))
    return (ranked.where(F.col("rank") <= k).groupBy(*keys)
            .agg(F.translate(F.base64(joined), "\r\n", "").alias("fingerprint")))


def compare_texts(rows: DataFrame, text: str, others: dict[str, str], keep: list[str] | None = None, k: int = K) -> DataFrame:
    """Fingerprints of a text column and of others in the same rows, and how alike they are.

    ``others`` maps a name to a column; each gives ``<name>_fingerprint`` and ``near_<name>``, the
    estimated resemblance from 0 to 1. The text itself gives ``fingerprint``.
    """
    def compute(first, *rest):
        own, out = sketches(first, k), []
        for texts in rest:
            found = sketches(texts, k)
            out += [list(map(to_text, found)), [resemblance(a, b, k) for a, b in zip(own, found)]]
        return [list(map(to_text, own)), *out]

    added = ", ".join(["fingerprint string", *(f"{n}_fingerprint string, near_{n} double" for n in others)])
    return with_text_columns(rows, added, compute, [text, *others.values()], keep)
