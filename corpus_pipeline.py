"""From raw documents to token ids: score, deduplicate, decontaminate, redact, encode.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. Its result is written as
Parquet and read again as the next stage's documents. All stages but the last return the
columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, decontaminate, jaccard_join, quality, secret_scan
from tessera.llm.jobs import LEAST_QUALITY, SPECIAL_TOKENS, rank_file, table
from tessera.session import run_folder


def packed(docs: DataFrame) -> DataFrame:
    """Only ``doc_id``, ``text`` and one column with all others, so that no stage mistakes them for its own."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("any other"), *others).alias("others"))


def unpacked(rows: DataFrame, columns: list[str]) -> list[Column]:
    """The columns that :func:`packed` started from, in their order."""
    return [rows[c] if c in ("doc_id", "text") else rows["others"][c].alias(c) for c in columns]


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Null and empty texts are scored, too."""
    model, rows = quality.train_quality(docs, table(spark, data_dir, "labels")), packed(docs)
    scored = quality.score_quality(rows.withColumn("kept text", F.col("text")), model, "kept text", rows.columns)
    good = scored.where(F.col("score") >= LEAST_QUALITY)
    return good.select(unpacked(good, docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near duplicates (80 % of five-word shingles, directly or in a chain) keep the one with the smallest id.

    Rows are told apart by id and text, so different texts may share an id; of those in one group
    and of exact repeats one stays. Rows without an id come last. Those without text, too, stay.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    rows = packed(docs).withColumn("row key", key)
    groups = jaccard_join.similar_groups(rows, "row key", width=5, percent=80)
    first = groups.where("`row key` = component_id").groupBy("row key").agg(F.count("*").alias("n"), F.max("n_shingles").alias("n_shingles"))
    first = first.select("row key", F.expr("n > 1 and (n_shingles > 0 or not `row key`.unnamed)").alias("repeated"))
    kept = rows.join(first, "row key")
    kept = kept.where("not repeated").unionByName(kept.where("repeated").dropDuplicates(["row key", "text"]))
    return kept.select(unpacked(kept, docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark. Null and empty texts hold none."""
    clean = decontaminate.benchmark_overlap(packed(docs), table(spark, data_dir, "benchmark")).where("n_hit = 0")
    return clean.select(unpacked(clean, docs.columns))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark, and correct ``n_chars`` if there is such a column. Null stays null."""
    found = secret_scan.find_secrets(packed(docs)).withColumn("text", secret_scan.redact(F.col("text"), F.col("secrets")))
    columns = unpacked(found, docs.columns)
    if "n_chars" in docs.columns:
        at = docs.columns.index("n_chars")
        columns[at] = F.when(F.size("secrets") > 0, F.length("text")).otherwise(columns[at]).cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return found.select(columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts; ``token_ids`` and ``n_tokens`` take their place and that of columns so named. Null counts as empty."""
    found = bpe.encode_texts(packed(docs), rank_file(), SPECIAL_TOKENS)
    own = [c for c in docs.columns if c not in ("text", "token_ids", "n_tokens")]
    return found.select(*unpacked(found, own), "token_ids", F.size("token_ids").cast("bigint").alias("n_tokens"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", redact_secrets),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each is written to the shared folder."""
    docs, folder = table(spark, data_dir, "documents"), run_folder(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
