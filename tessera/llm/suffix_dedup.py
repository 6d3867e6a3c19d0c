"""Remove passages that occur more than once in a corpus, byte for byte.

A sparse suffix array over all documents is built by a distributed merge sort. Of the suffixes
in any stretch of ``length`` bytes, the one whose first bytes have the smallest hash is kept;
equal stretches keep the same one, so their suffixes meet in the sorted order. Suffixes whose
first bytes occur once in the corpus are left out.

Tasks sort their suffixes and front-code them: each is stored as the length of the prefix it
shares with the one before, and the rest. The runs are exchanged by the hash of their first
bytes and merged by a loser tree that keeps the shared prefix lengths and never compares known
bytes again. Suffixes that share their first bytes come out side by side, and the stretches
around them that occur again are marked.
"""

from __future__ import annotations

import hashlib
import marshal
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_arrays import pieces, range_hashes, utf8, with_text_columns

LENGTH = 200
HEAD = 64
SLOTS = 1 << 26
RUN_BYTES = 16 << 20


def kept_suffixes(data: np.ndarray, offsets: np.ndarray, length: int, head: int) -> tuple[np.ndarray, ...]:
    """For each kept suffix its start, the first and last stretch that keep it, and its head's hash."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, np.zeros(0, np.uint64)
    starts = np.arange(len(data) - head + 1)
    hashes = range_hashes(data, starts, starts + head)
    place_bits = np.uint64(max(1, int(len(data)).bit_length()))
    # The low bits hold the place, so that the minimum names it, the first of equals.
    ranked = (hashes >> place_bits << place_bits) | starts.astype(np.uint64)
    window = length - head + 1
    n = len(ranked) - window + 1
    padded = np.full(-(-len(ranked) // window) * window, np.iinfo(np.uint64).max)
    padded[:len(ranked)] = ranked
    blocks = padded.reshape(-1, window)
    rising = np.minimum.accumulate(blocks, axis=1).ravel()
    falling = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(falling[:n], rising[window - 1:window - 1 + n]) & ((np.uint64(1) << place_bits) - np.uint64(1))
    sizes = np.diff(offsets)
    inside = np.ones(n, bool)
    for end, size in zip(offsets[1:].tolist(), sizes.tolist()):
        inside[max(end - min(length - 1, size), 0):end] = False
    at = np.flatnonzero(inside)
    least = least[at].astype(np.int64)
    new = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (at[1:] != at[:-1] + 1)))) if len(at) else none
    last = np.append(new[1:], len(at)) - 1 if len(at) else none
    return least[new], at[new], at[last], hashes[least[new]]


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """The length of the longest common prefix, of which ``known`` bytes need no comparison."""
    end, step = min(len(a), len(b)), 16
    while known < end:
        if a[known:known + step] == b[known:known + step]:
            known = min(end, known + step)
            step *= 2
        elif step == 1:
            return known
        else:
            step = max(1, step // 4)
    return end


class Run:
    """A front-coded sorted run, read from its start."""

    def __init__(self, coded: bytes):
        self.shared, self.rest, self.backs, self.places = marshal.loads(coded)
        self.at, self.key = -1, b""
        self.step()

    def step(self) -> None:
        """Go on to the next suffix; ``known`` is the prefix it shares with the one before."""
        self.at += 1
        if self.at < len(self.rest):
            self.known = self.shared[self.at]
            self.key = self.key[:self.known] + self.rest[self.at]
        else:
            self.key = None


def front_code(items: dict[tuple[bytes, bytes], list]) -> bytes:
    """Code suffixes with their left contexts and places as a sorted run."""
    order, shared, last = sorted(items), [], b""
    for key, _ in order:
        shared.append(shared_prefix(last, key))
        last = key
    return marshal.dumps((shared, [k[s:] for s, (k, _) in zip(shared, order)], [b for _, b in order], [items[k] for k in order]))


def merge_runs(runs: list[Run]) -> Iterator[tuple[int, bytes, bytes, list]]:
    """(shared, suffix, left context, places) of all runs in order.

    A loser tree: each inner node holds the run that lost there and the prefix it shares with
    the winner. Of two suffixes that both follow the last one out, the one that shares more
    with it comes first; only if they share as much are further bytes compared.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    contenders = [[r.key, 0, r] for r in runs] + [[None, 0, None]] * (size - len(runs))
    losers: list = [None] * size

    def play(a, b):
        """Winner and loser; the loser then knows what it shares with the winner."""
        if a[0] is None or b[0] is None:
            return (b, a) if a[0] is None else (a, b)
        if a[1] != b[1]:
            return (a, b) if a[1] > b[1] else (b, a)
        same = shared_prefix(a[0], b[0], a[1])
        first, second = (a, b) if a[0][same:same + 1] <= b[0][same:same + 1] else (b, a)
        return first, [second[0], same, second[2]]

    level = [(c, size + i) for i, c in enumerate(contenders)]
    while len(level) > 1:
        above = []
        for (a, i), (b, _) in zip(level[::2], level[1::2]):
            winner, losers[i // 2] = play(a, b)
            above.append((winner, i // 2))
        level = above
    place = {id(r): size + i for i, r in enumerate(runs)}
    winner = level[0][0]
    while winner[0] is not None:
        run = winner[2]
        yield winner[1], winner[0], run.backs[run.at], run.places[run.at]
        run.step()
        winner = [run.key, run.known if run.key is not None else 0, run]
        node = place[id(run)] // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def repeated(items: list[tuple[bytes, bytes, list]], length: int) -> Iterator[tuple[int, int, int]]:
    """(document, start, end) for stretches that occur again among the suffixes' surroundings."""
    texts = [back + suffix for suffix, back, _ in items]
    data, sizes = np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts])
    counts = sizes - length + 1
    before = np.concatenate(([0], np.cumsum(counts)))
    starts = np.arange(before[-1]) + np.repeat(np.cumsum(sizes) - sizes - before[:-1], counts)
    _, which = np.unique(range_hashes(data, starts, starts + length), return_inverse=True)
    often = np.bincount(which, np.repeat([len(p) for *_, p in items], counts))[which] > 1
    for (_, _, places), a, b in zip(items, before, before[1:]):
        own = np.flatnonzero(np.diff(np.concatenate(([False], often[a:b], [False])).astype(np.int8))).tolist()
        for start, end in zip(own[::2], own[1::2]):
            for doc, at in places:
                yield doc, at + start, at + end - 1 + length


def recurring_heads(docs: DataFrame, length: int, head: int) -> np.ndarray:
    """A bit table of fixed size with the hashes of heads that occur more than once, and some others."""
    def run(batches):
        for batch in batches:
            for _, texts in pieces(batch, batch["text"]):
                found, n = np.unique(kept_suffixes(*utf8(texts), length, head)[3], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["head", "n"])

    heads = docs.select("text").mapInArrow(run, "head bigint, n bigint").groupBy("head").agg(F.sum("n").alias("n")).where("n > 1")
    words = heads.groupBy(F.expr(f"(head & {SLOTS - 1}) div 64").cast("int").alias("word")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(head & 63 as int))")).alias("bits"))
    table = np.zeros(SLOTS // 64, np.int64)
    for batch in words.toArrow().to_batches():
        table[batch["word"].to_numpy()] = batch["bits"].to_numpy()
    return table.view(np.uint8)


def marked(table: np.ndarray, heads: np.ndarray) -> np.ndarray:
    slots = heads & np.uint64(SLOTS - 1)
    return (table[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def sorted_runs(docs: DataFrame, recurring, length: int, head: int, buckets: int) -> DataFrame:
    """(bucket, run): each task's suffixes with recurring heads, sorted and front-coded."""
    def run(batches):
        items, size = [{} for _ in range(buckets)], 0

        def coded():
            full = [(b, front_code(x)) for b, x in enumerate(items) if x]
            return pa.RecordBatch.from_arrays([pa.array([b for b, _ in full], pa.int32()), pa.array([r for _, r in full], pa.binary())], names=["bucket", "run"])

        for batch in batches:
            for rows, texts in pieces(batch, batch["text"]):
                data, offsets = utf8(texts)
                suffix, first, last, heads = kept_suffixes(data, offsets, length, head)
                again = marked(recurring.value, heads)
                suffix, first, last = suffix[again], first[again], last[again]
                doc = np.searchsorted(offsets, first, "right") - 1
                keys, whole = rows["key"].to_numpy()[doc].tolist() if len(doc) else [], data.tobytes()
                for b, s, f, e, k, at in zip((heads[again] % np.uint64(buckets)).tolist(), suffix.tolist(), first.tolist(), (last + length).tolist(),
                                             keys, (first - offsets[doc]).tolist()):
                    items[b].setdefault((whole[s:e], whole[f:s]), []).append((k, at))
                size += len(data)
                if size >= RUN_BYTES:
                    yield coded()
                    items, size = [{} for _ in range(buckets)], 0
        yield coded()

    return docs.select("key", "text").mapInArrow(run, "bucket int, run binary")


def merged(length: int, head: int):
    """Merge a bucket's runs and return the repeated stretches."""
    def run(table: pa.Table) -> pa.Table:
        found, items, size = [], [], 0
        for shared, suffix, back, places in merge_runs([Run(r) for r in table["run"].to_pylist()]):
            # Equal stretches keep equal heads, so no repetition spans suffixes with different heads.
            if size > 4 << 20 and shared < head:
                found += repeated(items, length)
                items, size = [], 0
            items.append((suffix, back, places))
            size += len(suffix) + len(back)
        if items:
            found += repeated(items, length)
        key, start, end = np.array(found, np.int64).reshape(-1, 3).T
        return pa.table({"key": key, "start": start, "end": end})

    return run


def remove_repeats(docs: DataFrame, text: str = "text", keep: list[str] | None = None, length: int = LENGTH, head: int = HEAD) -> DataFrame:
    """``docs`` with what is left when every repeated stretch of ``length`` bytes is removed.

    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept_sha256``. A stretch is
    repeated if it also starts anywhere else, in the same document too; overlaps count, and
    stretches never cross documents. Null texts count as empty.
    """
    spark = docs.sparkSession
    own = [F.col(f"`{c}`") for c in (docs.columns if keep is None else keep) if c not in ("n_bytes", "n_removed", "n_spans", "kept_sha256")]
    # Rows that are equal in all that is kept lose the same bytes, so they can share a key.
    keyed = docs.select(*own, F.col(text).cast("string").alias("whole text"), F.xxhash64(*own, text).alias("whole key"))
    source = keyed.select(F.col("whole key").alias("key"), F.col("whole text").alias("text"))
    recurring = spark.sparkContext.broadcast(recurring_heads(source, length, head))
    buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spans = sorted_runs(source, recurring, length, head, buckets).groupBy("bucket").applyInArrow(merged(length, head), "key bigint, start bigint, end bigint")
    spans = spans.groupBy(F.col("key").alias("whole key")).agg(F.array_join(F.array_sort(F.collect_set(F.concat_ws(" ", "start", "end"))), " ").alias("whole spans"))

    def compute(texts, spans):
        data, offsets = utf8(texts)
        out = [[], [], [], []]
        for a, b, places in zip(offsets.tolist(), offsets[1:].tolist(), spans.to_pylist()):
            gone = np.zeros(b - a + 2, np.int8)
            places = [int(x) for x in places.split()] if places else []
            for start, end in zip(places[::2], places[1::2]):
                gone[start + 1:end + 1] = 1
            kept = data[a:b][gone[1:-1] == 0]
            for column, value in zip(out, (b - a, b - a - len(kept), int(np.count_nonzero(np.diff(gone) == 1)), hashlib.sha256(kept.tobytes()).hexdigest())):
                column.append(value)
        return out

    return with_text_columns(keyed.join(spans, "whole key", "left"), "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
                             compute, ["whole text", "whole spans"], [c for c in keyed.columns if not c.startswith("whole ")])
