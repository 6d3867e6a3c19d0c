"""Continuous legacy-to-normalised migration.

Legacy posts and comments land as Parquet files in one folder. Each of the five tables is a stream
of its own over them, with the same rules as the migration of a whole dump:

* a name's key is its hash, so no batch has to look up the names that came before;
* each name, post and comment is written when it first arrives, and never again;
* comments and posts are joined as streams. A comment that comes before its post waits in the
  state under its post's id and is written with the batch that brings the post, and the other way
  round.

So a batch's work follows its own rows, not what has been loaded so far. What has to be remembered
are the ids and names seen; the RocksDB state store keeps them on the executors' disks, with
checkpoints in the shared folder. Hashes have 64 bits: among ten million names, the odds that any
two share a key are about 1 to 370,000.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import non_blank, split_tokens
from tessera.operators import normalize as N
from tessera.plans.forum_migration import table_row_counts
from tessera.session import is_file, path_exists, run_folder
from tessera.sources.schemas import FORUM_TABLES, SCHEMAS
from tessera.sources.sinks import conform
from tessera.sources.tables import table_path


def landing_stream(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """All files of a legacy table, those still to come included: ``<name>*.parquet``, or a folder of that name."""
    reader, folder = spark.readStream.schema(SCHEMAS[name]), table_path(landing_dir, name)
    if path_exists(spark, folder) and not is_file(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(landing_dir)


def _usable(name: Column, most: int) -> Column:
    return non_blank(name) & (F.length(name) <= most)


def migrated_streams(bad_posts: DataFrame, bad_comments: DataFrame, as_of=N.AS_OF) -> dict[str, DataFrame]:
    """The five tables as streams of new rows, from streams of legacy posts and comments."""
    now = F.lit(as_of).cast("timestamp")
    user, topic = F.col("username"), F.col("topic")
    named = F.array_distinct(F.concat(F.array("username"), split_tokens(F.col("upvotes")), split_tokens(F.col("downvotes"))))
    names = bad_posts.select(F.explode(named).alias("username")).unionByName(bad_comments.select("username"))
    kept = bad_posts.where(_usable(topic, N.MAX_TOPIC) & _usable(user, N.MAX_USERNAME)).dropDuplicates(["id"])
    votes = N.resolved_votes(kept).where(F.length("username") <= N.MAX_USERNAME)
    comments = bad_comments.where(F.col("text_content").isNotNull() & F.col("post_id").isNotNull() & _usable(user, N.MAX_USERNAME))
    return {
        "users": names.where(_usable(user, N.MAX_USERNAME)).dropDuplicates(["username"])
        .select(F.xxhash64("username").alias("id"), "username", now.alias("last_login_at"), now.alias("created_at")),
        "topics": bad_posts.select("topic").where(_usable(topic, N.MAX_TOPIC)).dropDuplicates(["topic"])
        .select(F.xxhash64("topic").alias("id"), topic.alias("name"), F.lit("").alias("description"), F.lit(None).alias("created_by"), now.alias("created_at")),
        "posts": N.clean_post_content(kept).select(
            "id", F.xxhash64("topic").alias("topic_id"), F.xxhash64("username").alias("user_id"), "title", "url", "text_content", now.alias("created_at")),
        "comments": comments.dropDuplicates(["id"]).join(kept.select(F.col("id").alias("post_id")), "post_id")
        .select("id", "post_id", F.xxhash64("username").alias("user_id"), F.lit(None).alias("parent_comment_id"), "text_content", now.alias("created_at")),
        "votes": votes.select(F.xxhash64("post_id", "username").alias("id"), "post_id", F.xxhash64("username").alias("user_id"), "value", now.alias("created_at")),
    }


def streaming_forum_migration(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=N.AS_OF,
                              trigger: dict | None = None) -> DataFrame:
    """Migrate legacy files as they land in ``data_dir``; returns the tables' row counts.

    By default what has landed is processed, and a later run with the same ``out_dir`` goes on from
    there. Each table has its own progress, so a reader may see a post shortly before its author.
    """
    location = out_dir or run_folder(spark, "streaming_forum_migration")
    streams = migrated_streams(*(landing_stream(spark, data_dir, name) for name in ("bad_posts", "bad_comments")), as_of)
    queries = [conform(df, SCHEMAS[name]).writeStream.format("parquet").option("path", f"{location}/{name}")
               .option("checkpointLocation", f"{location}/_checkpoints/{name}").trigger(**(trigger or {"availableNow": True})).start()
               for name, df in streams.items()]
    if trigger is None or trigger.get("availableNow"):
        for query in queries:
            query.awaitTermination()
    tables = {name: f"{location}/{name}" for name in FORUM_TABLES}
    return table_row_counts({name: spark.read.schema(SCHEMAS[name]).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], SCHEMAS[name])
                             for name, path in tables.items()})
