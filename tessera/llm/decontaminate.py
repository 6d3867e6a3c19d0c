"""Find benchmark passages in a corpus by a prefix-filtered join of shingles.

A window of benchmark words occurs in a document only if every shingle of the window does,
so one shingle of each window is enough to look up: the one that is rarest in the corpus,
counted over all documents. A document position with that shingle fixes where the window
would start and end; if it lies within the document, its words are compared.

The benchmark goes to every task in blocks of bounded size; a large benchmark takes several
passes, each over all documents.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_arrays import ALPHANUMERIC, fold, with_text_columns, word_hashes

WINDOW = 10
SHINGLE = 3
BLOCK_BYTES = 32 << 20


class Lookup:
    """Positions of sorted 64-bit keys, with a bit table that turns most misses away at once."""

    def __init__(self, keys: np.ndarray, bits: int = 20):
        self.keys, self.shift = keys, np.uint64(64 - bits)
        self.seen = np.zeros(1 << bits, bool)
        self.seen[keys >> self.shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are keys, and which keys they are."""
        if not len(self.keys):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.flatnonzero(self.seen[hashes >> self.shift])
        key = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        same = self.keys[key] == hashes[at]
        return at[same], key[same]


class Windows:
    """The distinct word windows of some benchmark items, grouped by their length."""

    def __init__(self, items: list[tuple[str, str]], size: int):
        self.names = [name for name, _ in items]
        hashes, before = word_hashes(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
        found: dict[int, dict[bytes, set[int]]] = {}
        for item, (a, b) in enumerate(zip(before, before[1:])):
            n = min(size, b - a)
            for start in range(a, b - n + 1 if n else a):
                found.setdefault(int(n), {}).setdefault(hashes[start:start + n].tobytes(), set()).add(item)
        self.words = {n: np.frombuffer(b"".join(w), np.uint64).reshape(-1, n) for n, w in found.items()}
        self.items = {n: list(w.values()) for n, w in found.items()}

    def shingles(self, n: int) -> np.ndarray:
        """The shingles of each window of n words, a row per window."""
        width = min(SHINGLE, n)
        rows = self.words[n]
        return np.stack([fold(rows[:, k:k + width].ravel(), width)[::width] for k in range(n - width + 1)], axis=1)

    def vocabulary(self) -> dict[int, np.ndarray]:
        """All shingles by their width."""
        by: dict[int, list] = {}
        for n in self.words:
            by.setdefault(min(SHINGLE, n), []).append(self.shingles(n).ravel())
        return {w: np.unique(np.concatenate(x)) for w, x in by.items()}

    def choose(self, counts: dict[int, np.ndarray]) -> None:
        """Keep of each window the shingle with the lowest count (the first of equals)."""
        vocabulary, self.probes = self.vocabulary(), {}
        for n in self.words:
            rows, width = self.shingles(n), min(SHINGLE, n)
            place = np.argmin(counts[width][np.searchsorted(vocabulary[width], rows)], axis=1)
            keys = rows[np.arange(len(rows)), place]
            order = np.argsort(keys, kind="stable")
            distinct, first = np.unique(keys[order], return_index=True)
            self.probes[n] = Lookup(distinct), np.append(first, len(order)), order, place

    def find(self, hashes: np.ndarray, before: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, where windows start in the words and which windows they are."""
        out, folded = [], {}
        for n, (lookup, first, order, place) in self.probes.items():
            width = min(SHINGLE, n)
            if width not in folded:
                folded[width] = fold(hashes, width)
            at, key = lookup.find(folded[width])
            times = first[key + 1] - first[key]
            window = order[np.repeat(first[key], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)]
            start = np.repeat(at, times) - place[window]
            doc = np.searchsorted(before, np.repeat(at, times), "right") - 1
            inside = (start >= before[doc]) & (start + n <= before[doc + 1])
            start, window = start[inside], window[inside]
            same = (hashes[start[:, None] + np.arange(n)] == self.words[n][window]).all(axis=1)
            out.append((n, start[same], window[same]))
        return out


def shingle_counts(docs: DataFrame, windows, vocabulary: dict[int, np.ndarray], text: str) -> dict[int, np.ndarray]:
    """How often each benchmark shingle occurs in all documents; one number per shingle comes back."""
    counts = {w: np.zeros(len(v), np.int64) for w, v in vocabulary.items()}

    def count(texts):
        hashes, _ = word_hashes(texts, ALPHANUMERIC)
        rows = [None] * len(texts)
        if rows:
            rows[0] = [{"width": w, "shingle": int(k), "n": int(n)} for w, v in windows.value.vocabulary().items()
                       for k, n in zip(*np.unique(Lookup(v).find(fold(hashes, w))[1], return_counts=True))]
        return [rows]

    found = with_text_columns(docs, "found array<struct<width:int,shingle:int,n:bigint>>", count, text, keep=[])
    for width, shingle, n in found.select(F.inline("found")).groupBy("width", "shingle").agg(F.sum("n")).collect():
        counts[width][shingle] = n
    return counts


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None,
                      window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside benchmark windows) and ``items``.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window`` consecutive words of an
    item, or the whole item if it has fewer. ``items`` are the ids of the items found, as sorted
    strings; windows of items without an id count in ``n_hit`` only. Words are runs of letters,
    digits and non-ASCII characters, compared in lower case (A-Z). Null texts have no words.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("n_words", "n_hit", "items", "hits")]
    own = [F.col(f"`{c}`") for c in kept]
    found = docs.select(*own, F.col(text).alias("whole text"), F.lit(None).cast("array<bigint>").alias("hits"),
                        F.lit(None).cast("array<string>").alias("items"))
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        windows = Windows([tuple(r) for r in part.select(F.col("item_id").cast("string"), "text").collect()], window)
        send = docs.sparkSession.sparkContext.broadcast
        windows.choose(shingle_counts(docs, send(windows), windows.vocabulary(), text))
        found = with_text_columns(found, "n_words bigint, new_hits array<bigint>, new_items array<string>",
                                  finder(send(windows)), "whole text")
        found = found.select(*own, "whole text", "n_words", *(
            F.concat(F.coalesce(c, F.array()), f"new_{c}").alias(c) for c in ("hits", "items")))
    # Hits are word positions; several blocks can hit the same word.
    return found.select(*own, "n_words", F.size(F.array_distinct("hits")).cast("bigint").alias("n_hit"),
                        F.array_sort(F.array_distinct("items")).alias("items"))


def finder(windows):
    def compute(texts):
        hashes, before = word_hashes(texts, ALPHANUMERIC)
        steps, items = np.zeros(len(hashes) + 1, np.int64), [set() for _ in range(len(texts))]
        for n, start, window in windows.value.find(hashes, before):
            np.add.at(steps, start, 1)
            np.add.at(steps, start + n, -1)
            for doc, w in np.unique(np.stack([np.searchsorted(before, start, "right") - 1, window]), axis=1).T.tolist():
                items[doc] |= windows.value.items[n][w]
        hit = np.flatnonzero(np.cumsum(steps[:-1]) > 0)
        ends = np.searchsorted(hit, before)
        names = windows.value.names
        return [np.diff(before).tolist(), [(hit[a:b] - s).tolist() for a, b, s in zip(ends, ends[1:], before)],
                [[names[i] for i in x if names[i] is not None] for x in items]]

    return compute
