"""Structured Streaming jobs that keep forum results current as rows arrive.

Sources are Parquet folders read with declared schemas, in file order; late rows are simply rows
in a later file. A batch takes files up to a gigabyte, however many they are: each batch has a
fixed cost, so the number of batches must follow the amount of data, not of files. Every job
keeps its progress in a checkpoint folder; rerunning a job with the same ``out_dir``
resumes from where it stopped without losing or double-counting rows.

Running results are merged into a stored table, which holds the current value of every key and
nothing else; a merge rewrites only the buckets that a batch touches, and a batch that is replayed
after a failure is skipped. The unwind job uses the exactly-once Parquet file sink.

Jobs run with ``availableNow`` triggers by default (process what is there, then stop), the
mode a scheduler uses; pass ``trigger={"processingTime": "1 minute"}`` to keep running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.normalize import voter_triples
from tessera.operators.ranking import top_k_per_group
from tessera.session import is_file, run_folder
from tessera.sources.schemas import SCHEMAS
from tessera.sources.stored import StoredTables
from tessera.sources.tables import table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, max_bytes: int = 1 << 30, schema=None) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as a stream with its declared schema.

    The table may be a folder of files or a single file; a single file is read through
    its folder with a file-name filter. A batch takes at most ``max_bytes`` of files, at least one.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema or SCHEMAS[name]).option("maxBytesPerTrigger", max_bytes)
    if is_file(spark, path):
        folder, file_name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def _run(stream, checkpoint: str, trigger: dict | None):
    writer = stream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if trigger is None or trigger.get("availableNow"):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _keep_current(stream: DataFrame, mode: str, location: str, keys: list[str], settle, schema: str, trigger: dict | None) -> DataFrame:
    """Merge every batch of ``stream`` into the table ``current`` of ``location``; returns that table.

    ``settle`` says which of the stored and new rows of a key stay.
    """
    spark = stream.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        StoredTables(batch.sparkSession, location).merge("current", batch, keys, settle, batch=batch_id)

    _run(stream.writeStream.outputMode(mode).foreachBatch(merge), f"{location}/_checkpoint", trigger)
    store = StoredTables(spark, location)
    return store.read("current") if "current" in store.names() else spark.createDataFrame([], schema)


def largest(key: str, count: str, *others: str):
    """Of the totals of a key, those that count most: totals over distinct rows only grow."""
    def settle(rows: DataFrame) -> DataFrame:
        return rows.groupBy(key).agg(F.max(count).alias(count), *(F.max_by(c, count).alias(c) for c in others))
    return settle


def running_scores(votes: DataFrame) -> DataFrame:
    """Score and vote count per post over distinct vote ids (a streaming aggregation)."""
    return votes.dropDuplicates(["id"]).groupBy("post_id").agg(
        F.sum(F.col("value").cast("long")).alias("score"), F.count(F.lit(1)).alias("votes"))


def streaming_post_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """Keep post scores current from a stream of vote rows (repeats counted once)."""
    return _keep_current(running_scores(stream_table(spark, data_dir, "votes")), "update", out_dir or run_folder(spark, "streaming_post_scores"),
                         ["post_id"], largest("post_id", "votes", "score"), "post_id bigint, score bigint, votes bigint", trigger)


def streaming_topic_comment_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                   trigger: dict | None = None) -> DataFrame:
    """Comments per topic from a stream of comments joined to the static posts table."""
    posts = spark.read.schema(SCHEMAS["posts"]).parquet(table_path(data_dir, "posts")) \
        .select(F.col("id").alias("post_id"), "topic_id")
    comments = stream_table(spark, data_dir, "comments").dropDuplicates(["id"])
    counts = comments.join(posts, "post_id", "inner").groupBy("topic_id").agg(
        F.count(F.lit(1)).alias("comments"), F.max("created_at").alias("last_comment_at"))
    return _keep_current(counts, "update", out_dir or run_folder(spark, "streaming_topic_comment_counts"), ["topic_id"],
                         largest("topic_id", "comments", "last_comment_at"), "topic_id bigint, comments bigint, last_comment_at timestamp", trigger)


def newest_posts(k: int):
    """The k newest posts of each topic, each post once."""
    def settle(rows: DataFrame) -> DataFrame:
        return top_k_per_group(rows.drop("rank").dropDuplicates(["post_id"]), ["topic_id"], [F.col("created_at").desc(), F.col("post_id").desc()], k)
    return settle


def streaming_latest_posts_by_topic(spark: SparkSession, data_dir: str, k: int = 20, out_dir: str | None = None,
                                    trigger: dict | None = None) -> DataFrame:
    """Each topic's k newest posts, maintained from a stream of posts."""
    posts = stream_table(spark, data_dir, "posts").where(F.col("created_at").isNotNull())
    posts = posts.select("topic_id", F.lit(None).cast("int").alias("rank"), F.col("id").alias("post_id"), "created_at")
    return _keep_current(posts, "append", out_dir or run_folder(spark, "streaming_latest_posts_by_topic"), ["topic_id"], newest_posts(k),
                         "topic_id bigint, rank int, post_id bigint, created_at timestamp", trigger)


def unwind_stream(bad_posts: DataFrame) -> DataFrame:
    """Distinct (post_id, username, value) voter triples of a stream of legacy posts.

    Repeated posts are dropped by id before their lists are split, so the stream remembers
    one id per post instead of one entry per vote.
    """
    return voter_triples(bad_posts.dropDuplicates(["id"]))


def streaming_vote_unwind(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """Voter triples from a stream of legacy posts, written once each to a Parquet sink."""
    location = out_dir or run_folder(spark, "streaming_vote_unwind")
    triples = unwind_stream(stream_table(spark, data_dir, "bad_posts"))
    _run(triples.writeStream.outputMode("append").format("parquet").option("path", f"{location}/triples"),
         f"{location}/_checkpoint", trigger)
    return spark.read.schema("post_id bigint, username string, value smallint").parquet(f"{location}/triples")
