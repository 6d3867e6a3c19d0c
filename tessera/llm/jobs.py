"""Corpus jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (bpe, decontaminate, exact_dedup, fill_in_middle, html_extract, jaccard_join, quality, secret_scan, suffix_dedup,
                         url_reputation)
from tessera.llm.url_reputation import Rule

URL_RULES = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
             Rule("block", "net", "/es/"), Rule("block", "net", "/fr/")]
#: The hosts of the page table are registered below the domains kept for examples.
URL_SUFFIXES = ["example.com", "example.net", "example.org"]
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
LEAST_QUALITY = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return bpe.token_digests(table(spark, data_dir, "documents"), rank_file(), SPECIAL_TOKENS, keep=["doc_id"])


def opening(text: Column) -> Column:
    """The first 60 characters with white space made even, as page headings show them."""
    return F.trim(F.regexp_replace(F.substring(text, 1, 60), r"\s+", " "))


def heading(source: Column) -> Column:
    """The text of a page's first heading; '' if it has none."""
    found = F.regexp_extract(source, r"(?s)<h1>(.*?)</h1>", 1)
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&amp;", "&")):
        found = F.replace(found, F.lit(entity), F.lit(char))
    return F.trim(F.regexp_replace(found, r"\s+", " "))


def page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled pages as (host, good).

    A page shows the document that opens with the page's heading; it is good if most labels
    of such documents say so: of high quality and not toxic.
    """
    labels = table(spark, data_dir, "labels").where("quality is not null")
    known = (table(spark, data_dir, "documents").select("doc_id", opening(F.col("text")).alias("opening"))
             .join(labels, "doc_id").where("opening <> ''").groupBy("opening")
             .agg(F.avg(((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")).alias("share"))
             .select("opening", (F.col("share") > 0.5).cast("int").alias("good")))
    pages = table(spark, data_dir, "pages").select(url_reputation.host_of(F.col("url")).alias("host"), heading(F.col("html")).alias("opening"))
    return pages.join(known, "opening").select("host", "good")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL, by rule or by its host's reputation."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    judged = url_reputation.judge_urls(pages, page_outcomes(spark, data_dir), URL_RULES, URL_SUFFIXES, least_good=0.7)
    return judged.select("page_id", "host", "path", "rule", "verdict", "good_share")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items they come from."""
    found = decontaminate.benchmark_overlap(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model learnt from the labelled ones."""
    docs = table(spark, data_dir, "documents")
    model = quality.train_quality(docs, table(spark, data_dir, "labels"))
    scored = quality.score_quality(docs, model, keep=["doc_id"])
    return scored.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secret_scan.find_secrets(table(spark, data_dir, "documents"), keep=["doc_id"])

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    known = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(secret_scan.listed(known), 256).alias("base_sha256"), secret_scan.listed(F.col("secrets")).alias("spans"))


def labelled_pages(spark: SparkSession, data_dir: str, most: int = 500) -> DataFrame:
    """Up to ``most`` pages as (html, main_text), where a document opens with the page's heading."""
    pages = (table(spark, data_dir, "pages").orderBy(F.xxhash64("page_id", "url")).limit(most)
             .select("html", heading(F.col("html")).alias("opening")).where("opening <> ''"))
    docs = table(spark, data_dir, "documents").select(F.col("text").alias("main_text"), opening(F.col("text")).alias("opening"))
    docs = docs.join(F.broadcast(pages.select("opening").distinct()), "opening", "left_semi")
    return pages.join(docs.groupBy("opening").agg(F.min("main_text").alias("main_text")), "opening").select("html", "main_text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    model = html_extract.train_extractor(labelled_pages(spark, data_dir))
    found = html_extract.extract_text(table(spark, data_dir, "pages"), model, keep=["page_id", "url"])
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles, directly or in a chain."""
    return jaccard_join.similar_groups(table(spark, data_dir, "documents"), width=4, percent=85)


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur again."""
    return suffix_dedup.remove_repeats(table(spark, data_dir, "documents"), keep=["doc_id"])


def middles_to_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, and restored from that."""
    found = fill_in_middle.rearrange(table(spark, data_dir, "documents"), keep=["doc_id"])
    restored = fill_in_middle.restored(F.col("output"), F.col("form"))
    return found.select("doc_id", F.col("n_units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def copies_marked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of all documents with equal texts stays, and how many they are."""
    return exact_dedup.mark_copies(table(spark, data_dir, "documents"), keep=["doc_id"])
