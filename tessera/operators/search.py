"""Full-text search over the forum: an index of weighted words, and searches answered from it.

Words are the longest runs of letters, marks and numbers, in lower case. A word weighs more in a
document the more often it occurs there, the shorter the document is, and the fewer documents hold
it (BM25). Weights are worked out when the index is built, so a search only adds them up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.forum import dedupe
from tessera.session import cut_lineage

WORD = r"[\p{L}\p{M}\p{N}]+"
#: How fast further occurrences of a word stop counting, and how much a document's length matters.
SATURATION, LENGTH_SHARE = 1.2, 0.75
#: The most words whose numbers of holders are sent to every task.
COMMON = 100_000


def words_of(text: Column) -> Column:
    """All words of a text in order, repeats included; none for NULL."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)
    return F.transform(found, lambda word: F.lower(word))


def forum_documents(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """(kind, item_id, text): posts with title and text, and distinct comments."""
    return (posts.select(F.lit("post").alias("kind"), F.col("id").alias("item_id"), F.concat_ws("\n", "title", "text_content").alias("text"))
            .unionByName(dedupe(comments).select(F.lit("comment").alias("kind"), F.col("id").alias("item_id"), F.col("text_content").alias("text"))))


def word_counts(documents: DataFrame) -> DataFrame:
    """(kind, item_id, length, counts), one row per document that has words.

    ``counts`` holds a ``word`` and its ``occurrences`` for each distinct word. A document's words are
    sorted and counted within its row. ``length`` is the document's number of words.
    """
    sorted_words = documents.select("kind", "item_id", F.sort_array(words_of(F.col("text"))).alias("words")).where(F.size("words") > 0)
    word, length = F.col("words"), F.size("words")
    firsts = F.filter(F.sequence(F.lit(0), length - 1), lambda i: (i == 0) | (F.get(word, i) != F.get(word, i - 1)))
    starts = sorted_words.select("*", firsts.alias("starts"))
    counted = F.transform("starts", lambda start, place: F.struct(
        F.get(word, start).alias("word"), (F.coalesce(F.get("starts", place + 1), length) - start).cast("bigint").alias("occurrences")))
    return starts.select("kind", "item_id", length.alias("length"), counted.alias("counts"))


def with_holders(entries: DataFrame, holders: DataFrame, least: float) -> DataFrame:
    """``entries``, rows with a ``word``, with the word's number of ``holders``.

    Words with at least ``least`` holders are sent to where the entries are, so only entries of rarer words move.
    """
    common = F.broadcast(holders.where(F.col("holders") >= least))
    rare = entries.join(common, "word", "left_anti").join(holders.where(F.col("holders") < least), "word")
    return entries.join(common, "word").unionByName(rare)


def search_index(documents: DataFrame) -> DataFrame:
    """(word, kind, item_id, occurrences, weight) for every word of every document of (kind, item_id, text).

    The words of each document are counted once and stored in the shared folder, as the weights need totals of them first.
    """
    counted = cut_lineage(word_counts(documents))
    total, mean, entries = counted.agg(F.count("*"), F.avg("length"), F.sum(F.size("counts"))).first()
    holders = counted.select(F.explode("counts.word").alias("word")).groupBy("word").agg(F.count("*").alias("holders"))
    # However many entries there are, no more than COMMON words can each have this share of them.
    counts = with_holders(counted.select("kind", "item_id", "length", F.inline("counts")), holders, (entries or 0) / COMMON)
    rarity = F.log(1 + (F.lit(total) - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    relative = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean)
    often = F.col("occurrences") * (SATURATION + 1) / (F.col("occurrences") + SATURATION * relative)
    return counts.select("word", "kind", "item_id", "occurrences", (rarity * often).alias("weight"))


def search(index: DataFrame, text: str, k: int | None = None) -> DataFrame:
    """(kind, item_id, score), best match first, for the words of ``text``; all matches or the best ``k``.

    Only the entries of these words are read from a stored index that is sorted by word.
    """
    wanted = index.sparkSession.range(1).select(F.array_distinct(words_of(F.lit(text)))).first()[0]
    found = index.where(F.col("word").isin(wanted)).groupBy("kind", "item_id").agg(F.sum("weight").alias("score"))
    best = found.select("kind", "item_id", "score").orderBy(F.col("score").desc(), "kind", "item_id")
    return best if k is None else best.limit(k)
