"""Exact similarity join of documents by the Jaccard distance of their shingle sets.

The distance is a metric, so distances to a third point bound the distance of two documents.

1. Each set is cut into parts by the hashes of its shingles. Similar sets differ in few shingles,
   so among more parts than that one is equal in both. The documents that have such a part in
   common with a pivot, the first of them, form its region. A document at the border of several
   regions is copied into each, so similar documents always meet in one. Parts hold two shingles
   or more, so that texts which only share a phrase stay apart, however many there are. Sets with
   too few such parts also meet by their rarest shingles (if at least p % of both sets are shared,
   no p % of the rarest can all be missing). Members that no other member matches in size are left
   out before profiles move.
2. Every document has a profile: how many of its shingles fall into each of 256 fixed classes.
   Profiles never differ by more than the sets do, so most pairs are ruled out by them.
3. What is left is measured against its region's pivot. Documents within reach are linked to it,
   and with that to each other: a region of copies costs one comparison per document.
4. Only documents out of the pivot's reach can have links that aren't known yet. Each becomes a
   pivot of its own for the region's others. Documents near the first pivot take part only where
   others lie within twice the reach. What profiles can't rule out is joined to smaller groups,
   and these are compared exactly: a document linked to one of a component skips its others.
   Large regions and groups are dealt out in blocks of bounded size.

Equal sets count as one document from step 2 on, and links between sets are joined to components.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.text_arrays import NON_SPACE, mix, pieces, shingles, with_text_columns, word_hashes
from tessera.operators.graph import connected_components
from tessera.session import shared_dir

BLOCK = 1000
CLASSES, FINE = 256, 512
#: Places in the filter that keeps most texts without links out of the shuffle.
SLOTS = 1 << 20
COMMON = 100_000


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, rising."""
    hashes, offsets = shingles(*word_hashes(texts, NON_SPACE), width)
    out = []
    for a, b in zip(offsets, offsets[1:]):
        own = np.sort(hashes[a:b])
        out.append(own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) else own)
    return out


def set_key(shingle_set: np.ndarray) -> int:
    """A 64-bit key that equal sets share."""
    return int(mix(np.array([mix(shingle_set).sum() + np.uint64(len(shingle_set))], np.uint64)).view(np.int64)[0])


def equal_parts(shingle_set: np.ndarray, percent: int) -> tuple[np.ndarray, bool]:
    """Hashes of parts of the set, and whether they are enough to meet any similar set.

    Sets of 2**k to 2**(k+1) - 1 shingles are cut into the same number of parts, and so are the
    smaller ones that may be similar to one of them. If two similar sets differ in d shingles, at
    most d of their parts differ. So each gives its first d + 1 parts of two or more shingles, for
    the largest d possible. The first such part that is equal in both is among these. A set with
    fewer gives all, which is enough unless the other set has too few, too.
    """
    n, found, enough = len(shingle_set), [], True
    step = 1 << n.bit_length() - 1
    while 100 * n >= percent * step:
        end = 2 * step - 1
        parts = 5 * (2 * end * (100 - percent) // (100 + percent) + 1) // 4
        differ = (n + min(100 * n // percent, end)) * (100 - percent) // (100 + percent)
        part = (shingle_set % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        sizes = np.bincount(part, minlength=parts)
        filled = np.flatnonzero(sizes)
        sums = np.add.reduceat(shingle_set[order], (np.cumsum(sizes) - sizes)[filled])
        large = np.flatnonzero(sizes[filled] >= min(2, n))[:differ + 1]
        found.append(mix(sums[large] + mix(filled[large].astype(np.uint64) + np.uint64(step << 24))))
        enough &= len(large) > differ
        step *= 2
    return np.concatenate(found), enough


def common_hashes(docs: DataFrame, text: str, width: int, percent: int, most: int = COMMON) -> dict[str, np.ndarray]:
    """Up to ``most`` of the parts and shingles by which many documents may meet, with their counts.

    They only order the shingles by rarity, and tell which marks need no shuffle; any choice gives
    the same links. Each task counts all its documents in groups of some thousands and passes on
    what recurs within a group.
    """
    def run(batches):
        found, size, held = [], 0, 0

        def recurring():
            values, counts = np.unique(np.concatenate(found), return_counts=True)
            often = counts >= max(4, size // 1000)
            return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])], names=["shingle", "n"])

        for batch in batches:
            for _, texts in pieces(batch, batch.column(0)):
                for s in filter(len, shingle_sets(texts, width)):
                    parts, enough = equal_parts(s, percent)
                    found += [parts] if enough else [parts, s]
                    held += len(found[-1])
                size += len(texts)
                if held > 4_000_000:
                    yield recurring()
                    found, size, held = [], 0, 0
        if found:
            yield recurring()

    counted = docs.select(F.col(text).cast("string")).mapInArrow(run, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counted.orderBy(F.desc("n"), "shingle").limit(most).collect()
    shingle = np.array([r.shingle for r in rows], np.int64).view(np.uint64)
    order = np.argsort(shingle)
    return {"shingle": shingle[order], "n": np.array([r.n for r in rows], np.int64)[order]}


def marks(shingle_set: np.ndarray, common: dict[str, np.ndarray], percent: int) -> np.ndarray:
    """Marks of which any similar set has one, too: its equal parts and, if need be, its rarest shingles.

    40 bits of a hash are enough to find regions; a chance meeting only costs a comparison.
    The marks of common hashes are negative.
    """
    def counts(hashes):
        if not len(common["shingle"]):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(common["shingle"], hashes), len(common["shingle"]) - 1)
        return np.where(common["shingle"][at] == hashes, common["n"][at], 0)

    found, enough = equal_parts(shingle_set, percent)
    if not enough:
        need = len(shingle_set) - -(-percent * len(shingle_set) // 100) + 1
        found = np.concatenate((found, shingle_set[np.argsort(counts(shingle_set), kind="stable")[:need]]))
    short = (found >> np.uint64(24)).view(np.int64)
    return np.where(counts(found) > 0, ~short, short)


def shared_sizes(pivot: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set shares with the pivot."""
    if not sets:
        return np.zeros(0, np.int64)
    together = np.concatenate(sets)
    at = np.minimum(np.searchsorted(pivot, together), len(pivot) - 1)
    return np.add.reduceat((pivot[at] == together).astype(np.int64), np.cumsum([0, *map(len, sets[:-1])]))


def profile(shingle_set: np.ndarray) -> bytes:
    """How many shingles fall into each class, at most 255."""
    return np.minimum(np.bincount((shingle_set % np.uint64(CLASSES)).astype(np.int64), minlength=CLASSES), 255).astype(np.uint8).tobytes()


def least_distance(profiles: np.ndarray, sizes: np.ndarray, other: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """A lower bound of the Jaccard distance, row by row."""
    apart = np.maximum(np.abs(profiles - other).sum(axis=-1), np.abs(sizes - other_sizes))
    return 2 * apart / (sizes + other_sizes + apart)


def read_profiles(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, CLASSES).astype(np.int16)


def regions_of(rare: DataFrame, common: DataFrame) -> DataFrame:
    """(pivot, pivot_n, set_key, n_shingles): each set with the first set that has one of its ``mark``s, too.

    A common mark can be in any share of all documents, so its pivot is found by partial
    aggregation and sent to where the documents are; there are at most ``COMMON`` such marks.
    """
    one = F.struct("set_key", "n_shingles")
    so_far = Window.partitionBy("mark").orderBy("set_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pivots = common.groupBy("mark").agg(F.min(one).alias("first"))
    met = rare.withColumn("first", F.first(one).over(so_far)).unionByName(common.join(F.broadcast(pivots), "mark"))
    return (met.where("first.set_key <> set_key")
            .select(F.col("first.set_key").alias("pivot"), F.col("first.n_shingles").alias("pivot_n"), "set_key", "n_shingles").distinct())


def with_matching_size(regions: DataFrame, percent: int) -> DataFrame:
    """The members that may be similar to their pivot or to another member, judged by size.

    Sizes of similar sets lie in the same or in neighbouring steps of a logarithmic scale.
    """
    step = max(-math.log(percent / 100), 1e-6) * (1 + 1e-9)
    sized = regions.withColumn("step", F.floor(F.log("n_shingles") / step))
    like_pivot = 100 * F.least("n_shingles", "pivot_n") >= percent * F.greatest("n_shingles", "pivot_n")
    around = (sized.groupBy("pivot", "step").agg(F.count("*").alias("n"))
              .select("pivot", "n", F.explode(F.array(F.col("step") - 1, F.col("step"), F.col("step") + 1)).alias("step"))
              .groupBy("pivot", "step").agg(F.sum("n").alias("n")).where("n > 1").drop("n"))
    return sized.where(like_pivot).unionByName(sized.where(~like_pivot).join(around, ["pivot", "step"], "left_semi")).drop("step")


def with_least_distance(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """(pivot, set_key, n_shingles, bound): the least distance from the pivot that the profiles allow."""
    def run(batches):
        for b in batches:
            bound = least_distance(read_profiles(b["profile"]), b["n_shingles"].to_numpy(), read_profiles(b["pivot_profile"]), b["pivot_n"].to_numpy())
            yield pa.RecordBatch.from_arrays([*(b[c] for c in ("pivot", "set_key", "n_shingles")), pa.array(bound)],
                                             names=["pivot", "set_key", "n_shingles", "bound"])

    both = members.join(profiles, "set_key").join(profiles.toDF("pivot", "pivot_profile"), "pivot")
    return both.mapInArrow(run, "pivot bigint, set_key bigint, n_shingles bigint, bound double")


def texts_of(places: DataFrame, docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``places``, rows with a ``set_key``, with the ``text`` of one document that has this set."""
    first = rows.groupBy("set_key").agg(F.min(F.struct("hash", "doc_id")).alias("first"))
    wanted = places.join(first, "set_key").select(*places.columns, F.col("first.hash").alias("first_hash"), F.col("first.doc_id").alias("first_id")).checkpoint()
    slots = wanted.select(F.pmod("first_hash", F.lit(SLOTS)).alias("slot")).distinct()
    some = docs.withColumn("slot", F.pmod("hash", F.lit(SLOTS))).join(F.broadcast(slots), "slot", "left_semi")
    return some.join(wanted, F.expr("hash = first_hash and doc_id <=> first_id")).select(*places.columns, "text")


def compared_to_pivot(width: int, percent: int):
    """Links (src, dst) of pivots to similar documents; each pivot's text comes right before theirs."""
    def run(batches):
        place, pivot, last = None, None, None
        for batch in batches:
            found = []
            for rows, texts in pieces(batch, batch["text"]):
                columns = (rows[c].to_pylist() for c in ("pivot", "part", "member", "set_key"))
                for src, part, member, key, own in zip(*columns, shingle_sets(texts, width)):
                    if (src, part) != place:
                        place, pivot, last = (src, part), own, src
                    # Repeated rows bring a text more than once.
                    if member and key != last:
                        last, same = key, int(shared_sizes(pivot, [own])[0])
                        if 100 * same >= percent * (len(pivot) + len(own) - same):
                            found.append((src, key))
            yield from edge_table(found).to_batches()

    return run


def links_to_pivots(close: DataFrame, docs: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (src, dst) of pivots and documents whose texts are similar; compares the whole sets.

    Each text goes straight to its pivots. A large region is dealt out in parts, each with the pivot's text.
    """
    parts = close.groupBy("src").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("dst"), "parts").cast("int").alias("part")
    members = close.join(parts, "src").select(F.col("src").alias("pivot"), part, F.lit(True).alias("member"), F.col("dst").alias("set_key"))
    pivots = parts.select(F.col("src").alias("pivot"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(False).alias("member"),
                          F.col("src").alias("set_key"))
    placed = texts_of(members.unionByName(pivots), docs, rows)
    return (placed.repartition("pivot", "part").sortWithinPartitions("pivot", "part", "member", "set_key")
            .mapInArrow(compared_to_pivot(width, percent), "src bigint, dst bigint"))


def candidates_in_block(percent: int):
    """For a block of a region: joins documents out of the pivot's reach to all that may be similar.

    The pairs it returns form a forest: two documents that may be similar are connected by them.
    """
    reach = 1 - percent / 100 + 1e-9

    def run(table: pa.Table) -> pa.Table:
        keys, left, near, bound, size = (table[c].to_numpy() for c in ("set_key", "left", "near", "bound", "n_shingles"))
        profiles, group, found = read_profiles(table["profile"]), np.arange(len(keys)), []
        right = np.flatnonzero(table["right"].to_numpy())
        for y in np.flatnonzero(left):
            # Two documents out of reach stand on both sides; one order of their keys is enough.
            others = right[np.where(near[right], bound[y] <= 2 * reach, keys[right] > keys[y]) & (group[right] != group[y])]
            close = others[least_distance(profiles[others], size[others], profiles[y], size[y]) <= reach]
            groups, one = np.unique(group[close], return_index=True)
            found += [(keys[y], k) for k in keys[close[one]]]
            group[np.isin(group, groups)] = group[y]
        return edge_table(found)

    return run


def edge_table(found: list) -> pa.Table:
    src, dst = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"src": src, "dst": dst})


def links_in_group(percent: int, width: int):
    """For a group of documents, or two blocks of one: links that connect all similar ones."""
    reach = 1 - percent / 100 + 1e-9

    def run(table: pa.Table) -> pa.Table:
        sets = [s for b in table.combine_chunks().to_batches() for _, t in pieces(b, b["text"]) for s in shingle_sets(t, width)]
        keys, block = table["set_key"].to_numpy(), table["block"].to_numpy()
        one_block = table["row"][0] == table["column"][0]
        size, label, found = np.array([len(s) for s in sets]), np.arange(len(sets)), []
        right_text = np.array([set_key(s) == k for s, k in zip(sets, keys)])
        classes = np.stack([np.bincount((s % np.uint64(FINE)).astype(np.int64), minlength=FINE) for s in sets]).astype(np.int32)
        for i in np.flatnonzero(right_text):
            others = np.flatnonzero(right_text[:i] & (label[:i] != label[i]) & ((block[:i] != block[i]) | one_block))
            bound = least_distance(classes[others], size[others], classes[i], size[i])
            others = others[bound <= reach][np.argsort(bound[bound <= reach], kind="stable")]
            while len(others):
                j = others[0]
                same = int(shared_sizes(sets[i], [sets[j]])[0])
                if 100 * same >= percent * (size[i] + size[j] - same):
                    found.append((keys[i], keys[j]))
                    label[label == label[j]] = label[i]
                others = others[1:][label[others[1:]] != label[i]]
        return edge_table(found)

    return run


def candidates_out_of_reach(members: DataFrame, near: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Pairs that connect all documents that may be similar but aren't linked by their region's pivot."""
    reach = 1 - percent / 100 + 1e-9
    members = members.join(near.select(F.col("src").alias("pivot"), F.col("dst").alias("set_key"), F.lit(True).alias("near")), ["pivot", "set_key"], "left") \
        .withColumn("near", F.coalesce("near", F.lit(False)))
    far = members.where("not near").groupBy("pivot").agg(F.count("*").alias("n_far"), F.min("bound").alias("nearest"))
    taking = members.join(far, "pivot").where((~F.col("near")) | (F.col("nearest") <= 2 * reach))
    sizes = taking.groupBy("pivot").agg(F.count("*").alias("n_all")).where("n_all > 1")
    blocks = [F.ceil(F.col(n) / BLOCK).cast("int").alias(b) for n, b in (("n_far", "rows"), ("n_all", "columns"))]
    taking = taking.join(sizes, "pivot").select(*members.columns, *blocks)
    # A cell compares one block of the documents out of reach (left) with one block of all (right).
    place = F.xxhash64("set_key")
    row, column = F.pmod(place, "rows").cast("int"), F.pmod(place, "columns").cast("int")
    as_left = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda c: F.struct(
        row.alias("row"), c.alias("column"), F.lit(True).alias("left"), (c == column).alias("right")))
    as_right = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda r: F.struct(
        r.alias("row"), column.alias("column"), F.lit(False).alias("left"), F.lit(True).alias("right")))
    cells = F.when(F.col("near"), as_right).otherwise(F.concat(as_left, F.filter(as_right, lambda cell: cell["row"] != row)))
    placed = taking.join(profiles, "set_key").select(*members.columns, "profile", F.inline(cells))
    return placed.groupBy("pivot", "row", "column").applyInArrow(candidates_in_block(percent), "src bigint, dst bigint").distinct()


def links_of_candidates(candidates: DataFrame, docs: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare exactly within each group that the candidates connect; returns links (src, dst)."""
    groups = connected_components(candidates).select(F.col("vertex").alias("set_key"), F.col("component").alias("group"))
    blocks = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = groups.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks").cast("int"))
    placed = texts_of(placed, docs, rows).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = placed.select("group", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column"), "block", "set_key", "text")
    return cells.groupBy("group", "row", "column").applyInArrow(links_in_group(percent, width), "src bigint, dst bigint")


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked if ``100 * shared >= percent * total`` for their sets of distinct
    shingles of ``width`` words (ASCII lower case, split at white space; a shorter text is one
    shingle). ``component_id`` is the smallest id reachable by links. Null, empty and blank texts
    have no shingles and keep their own id; so do rows without an id.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    common = spark.sparkContext.broadcast(common_hashes(docs, text, width, percent))

    seen = set()

    def read(texts, marks_wanted):
        """The sets, their keys and, of equal sets in the first one only, the marks that are wanted."""
        sets = shingle_sets(texts, width)
        keys, found = [set_key(s) for s in sets], []
        for key, s in zip(keys, sets):
            own = marks(s, common.value, percent) if len(s) and key not in seen else None
            found.append(None if own is None else own[marks_wanted(own)])
            seen.add(key)
        return sets, keys, found

    def describe(texts):
        sets, keys, found = read(texts, lambda m: m < 0)
        return [[len(s) for s in sets], keys, found, [None if m is None else profile(s) for m, s in zip(found, sets)]]

    def rare_marks(texts):
        sets, keys, found = read(texts, lambda m: m >= 0)
        return [[len(s) for s in sets], keys, found]

    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).withColumn("hash", F.xxhash64("text"))
    rows = with_text_columns(docs, "n_shingles bigint, set_key bigint, marks array<bigint>, profile binary", describe, keep=["doc_id", "hash"]).checkpoint()
    profiles = rows.where("profile is not null").select("set_key", "profile").dropDuplicates(["set_key"])
    # Rare marks are many and needed once: reading the texts again takes less than storing them.
    rare = with_text_columns(docs, "n_shingles bigint, set_key bigint, marks array<bigint>", rare_marks, keep=["doc_id"])
    regions = regions_of(*(df.select("set_key", "n_shingles", F.explode("marks").alias("mark")) for df in (rare, rows)))
    # Sizes are looked up in the regions several times; the marks behind them are sorted only once.
    members = with_least_distance(with_matching_size(regions.checkpoint(), percent), profiles).checkpoint()

    close = members.where(F.col("bound") <= 1 - percent / 100 + 1e-9).select(F.col("pivot").alias("src"), F.col("set_key").alias("dst"))
    near = links_to_pivots(close, docs, rows, width, percent).checkpoint()
    others = candidates_out_of_reach(members, near, profiles, percent).checkpoint()
    links = near.unionByName(links_of_candidates(others, docs, rows, width, percent))

    labels = connected_components(links)
    named = rows.select("doc_id", "set_key", "n_shingles").join(labels.withColumnRenamed("vertex", "set_key"), "set_key", "left") \
        .withColumn("component", F.coalesce("component", "set_key"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return named.join(smallest, "component").select(
        F.col("doc_id").alias(doc_id), "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"))
