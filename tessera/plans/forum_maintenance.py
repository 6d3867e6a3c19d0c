"""Maintenance jobs over the live forum export: audits, reconciliation, upserts, layouts, deletes.

Jobs that change tables never write in place: they write a complete new version of the
affected tables into a fresh run folder (``out_dir`` or one under the shared folder) and
return a report DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cascade as C
from tessera.operators import denormalize as D
from tessera.operators import forum as Q
from tessera.operators.integrity import integrity_audit
from tessera.operators.repair import repair_forum
from tessera.operators.search import forum_documents, search_index
from tessera.session import run_folder
from tessera.sources.schemas import FORUM_TABLES, SCHEMAS
from tessera.sources.sinks import clustered_write, curve_write, read_table_set, write_table_set
from tessera.sources.stored import StoredTables
from tessera.sources.tables import load_tables


def _db(spark: SparkSession, data_dir: str, names=FORUM_TABLES) -> dict[str, DataFrame]:
    return load_tables(spark, data_dir, names)


def _ids(spark: SparkSession, ids) -> DataFrame:
    return spark.createDataFrame([(int(i),) for i in ids], "id bigint")


def forum_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row that breaks a rule of the normalised schema."""
    return integrity_audit(_db(spark, data_dir))


def forum_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and distinct ids per table, for reconciliation."""
    return Q.table_counts(_db(spark, data_dir))


def votes_latest_per_user(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current vote per user and post, after merging the votes of ``data_dir`` into the stored ones.

    The table ``votes`` of ``out_dir`` (see :class:`StoredTables`) grows with every run; only the
    buckets that new votes fall into are rewritten. Votes without a user stay in it as they are.
    """
    store = StoredTables(spark, out_dir or run_folder(spark, "votes_latest_per_user"))
    store.merge("votes", _db(spark, data_dir, ["votes"])["votes"], ["user_id", "post_id"], Q.merge_latest_votes)
    return store.read("votes").where("user_id is not null").select("user_id", "post_id", F.col("id").alias("vote_id"), "value", "created_at")


def forum_clustered_layout(spark: SparkSession, data_dir: str, out_dir: str | None = None, one_copy: bool = False) -> DataFrame:
    """Rewrite posts, comments and votes laid out for keyed, newest-first reads.

    posts by (topic_id, newest first) with a bloom filter on url, a second copy of posts
    by (user_id, newest first), comments by (post_id, parent_comment_id, oldest first) and
    votes by post_id. With ``one_copy``, posts are written once, in an order that serves lookups by
    topic, user and time alike, but doesn't sort them newest first. Returns the distinct rows written per table, read back from storage.
    """
    db = _db(spark, data_dir, ["posts", "comments", "votes"])
    location = out_dir or run_folder(spark, "forum_clustered_layout")
    newest = [F.col("created_at").desc_nulls_first(), F.col("id").desc()]
    if one_copy:
        posts = curve_write(db["posts"].distinct(), f"{location}/posts", ["topic_id", "user_id", "created_at"])
    else:
        posts = clustered_write(db["posts"].distinct(), f"{location}/posts_by_topic", ["topic_id"], newest,
                                bloom_columns=["url", "user_id"])
        clustered_write(db["posts"].distinct(), f"{location}/posts_by_user", ["user_id"], newest, bloom_columns=["url"])
    comments = clustered_write(db["comments"].distinct(), f"{location}/comments", ["post_id", "parent_comment_id"],
                               [F.col("created_at").asc_nulls_last(), F.col("id").asc()])
    votes = clustered_write(db["votes"].distinct(), f"{location}/votes", ["post_id"], ["user_id", "id"])
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in (("posts", posts), ("comments", comments), ("votes", votes))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _write_version(spark: SparkSession, job: str, db: dict[str, DataFrame], out_dir: str | None) -> str:
    location = out_dir or run_folder(spark, job)
    write_table_set(db, SCHEMAS, location)
    return location


def delete_topics_cascade(spark: SparkSession, data_dir: str, topic_ids=(1, 2), out_dir: str | None = None) -> DataFrame:
    """Delete topics with their posts, votes, comments and all replies; write the new version."""
    db = _db(spark, data_dir)
    report, new_db = C.delete_topics(db, _ids(spark, topic_ids))
    report = report.checkpoint(eager=True)
    _write_version(spark, "delete_topics_cascade", new_db, out_dir)
    return report


def delete_posts_cascade(spark: SparkSession, data_dir: str, post_ids=(1,), out_dir: str | None = None) -> DataFrame:
    """Delete posts with their votes, comments and all replies; write the new version."""
    db = _db(spark, data_dir, ["posts", "comments", "votes"])
    report, new_db = C.delete_posts(db, _ids(spark, post_ids))
    report = report.checkpoint(eager=True)
    _write_version(spark, "delete_posts_cascade", {k: new_db[k] for k in ("posts", "comments", "votes")}, out_dir)
    return report


def delete_comment_subtrees(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete empty comments (NULL or only white space) and every reply beneath them."""
    comments = _db(spark, data_dir, ["comments"])["comments"]
    text = F.col("text_content")
    seeds = Q.dedupe(comments).where(text.isNull() | F.regexp_like(text, F.lit(r"^\s*$"))).select("id")
    removed = C.comment_subtrees(comments, seeds).checkpoint(eager=True)
    kept = comments.join(removed.select("id"), "id", "left_anti")
    _write_version(spark, "delete_comment_subtrees", {"comments": kept}, out_dir)
    return removed.select(F.col("id").alias("comment_id"), "seed_id")


def delete_users_anonymize(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete accounts that never logged in; their content stays with a cleared owner."""
    db = _db(spark, data_dir)
    never = db["users"].where(F.col("last_login_at").isNull()).select("id")
    report, new_db = C.delete_users(db, never)
    report = report.checkpoint(eager=True)
    _write_version(spark, "delete_users_anonymize", new_db, out_dir)
    return report


def user_content_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each user's own posts, comments and votes, newest first, for data requests and account pages.

    Writes ``archive`` and full copies of ``comments_by_user`` and ``votes_by_user``, all sorted by
    user, so that reading one user's items skips the files and row groups of the others.
    """
    db = _db(spark, data_dir, ["users", "posts", "comments", "votes"])
    location = out_dir or run_folder(spark, "user_content_archive")
    newest = [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    for name in ("comments", "votes"):
        db[name] = clustered_write(Q.dedupe(db[name]), f"{location}/{name}_by_user", ["user_id"], newest)
    archive = Q.user_content(db["users"], db["posts"], db["comments"], db["votes"])
    return clustered_write(archive, f"{location}/archive", ["user_id"], ["position"])


def forum_export_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn the export into five tables that pass the integrity audit; returns the kept rows.

    The repaired tables are written as a new version, the rows left out to ``dropped/<table>``.
    """
    db = _db(spark, data_dir)
    location = out_dir or run_folder(spark, "forum_export_repair")
    kept = read_table_set(spark, write_table_set(repair_forum(db), SCHEMAS, location), SCHEMAS)
    for name in FORUM_TABLES:
        db[name].join(kept[name].select("id"), "id", "left_anti").write.parquet(f"{location}/dropped/{name}")
    none = F.lit(None)
    shown = {"users": (none, F.col("username")), "topics": (F.col("created_by"), F.col("name")), "posts": (F.col("user_id"), F.col("title")),
             "comments": (F.col("user_id"), none), "votes": (F.col("user_id"), none)}
    return reduce(DataFrame.unionByName, [
        kept[name].select(F.lit(name).alias("table_name"), "id", owner.cast("bigint").alias("owner_id"), label.cast("string").alias("name"), "created_at")
        for name, (owner, label) in shown.items()])


def forum_search_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every word of posts and comments with its weight, written for :func:`tessera.operators.search.search`.

    The table ``search_index`` is sorted by word and falling weight, so a search reads the entries of its
    words only.
    """
    db = _db(spark, data_dir, ["posts", "comments"])
    index = search_index(forum_documents(db["posts"], db["comments"]))
    location = out_dir or run_folder(spark, "forum_search_index")
    return clustered_write(index, f"{location}/search_index", ["word"], [F.col("weight").desc(), F.col("kind"), F.col("item_id")])


def legacy_forum_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the live forum back into the two flat legacy tables; returns the rows of both.

    ``unlisted_votes`` holds the current votes on existing posts that the legacy lists can't, with the reason.
    """
    db = _db(spark, data_dir)
    location = out_dir or run_folder(spark, "legacy_forum_export")
    voters = D.voter_names(db["users"], db["posts"], db["votes"]).checkpoint()
    voters.where("reason is not null").write.parquet(f"{location}/unlisted_votes")
    legacy = {"bad_posts": D.legacy_posts(db["users"], db["topics"], db["posts"], voters), "bad_comments": D.legacy_comments(db["users"], db["comments"])}
    written = read_table_set(spark, write_table_set(legacy, SCHEMAS, location), SCHEMAS)
    both = written["bad_posts"].withColumn("table_name", F.lit("bad_posts")).unionByName(
        written["bad_comments"].withColumn("table_name", F.lit("bad_comments")), allowMissingColumns=True)
    return both.select("table_name", "id", "topic", "username", "title", "url", "text_content", "upvotes", "downvotes", "post_id")
