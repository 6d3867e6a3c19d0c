"""Migration jobs: legacy flat forum dump to the five-table normalised forum.

Each ``migrate_*`` job builds one target table from ``bad_posts`` and ``bad_comments``;
:func:`forum_migration` is the whole job (validate, create typed targets, write all five
tables and report their counts); :func:`forum_incremental_load` appends a second batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import normalize as N
from tessera.session import run_folder
from tessera.sources.schemas import FORUM_TABLES, LEGACY_TABLES, SCHEMAS
from tessera.sources.sinks import conform, read_table_set, write_table_set
from tessera.sources.stored import StoredTables
from tessera.sources.tables import load_tables


class MigrationError(RuntimeError):
    """Raised before any write when the legacy rows break the target schema."""


def _legacy(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    t = load_tables(spark, data_dir, LEGACY_TABLES)
    return t["bad_posts"], t["bad_comments"]


def migrate_users(spark: SparkSession, data_dir: str, as_of=N.AS_OF) -> DataFrame:
    """Users from every author, commenter and voter name, keyed in binary name order."""
    bp, bc = _legacy(spark, data_dir)
    return N.extract_users(bp, bc, as_of)


def migrate_topics(spark: SparkSession, data_dir: str, as_of=N.AS_OF) -> DataFrame:
    """Topics from the distinct topic names of legacy posts."""
    bp, _ = _legacy(spark, data_dir)
    return N.extract_topics(bp, as_of)


def _migrated(spark: SparkSession, data_dir: str, table: str, as_of=N.AS_OF) -> DataFrame:
    bp, bc = _legacy(spark, data_dir)
    return N.migrate(bp, bc, as_of, tables=[table])[table]


def migrate_posts(spark: SparkSession, data_dir: str, as_of=N.AS_OF) -> DataFrame:
    """Posts with topic and author keys and cleaned titles and bodies."""
    return _migrated(spark, data_dir, "posts", as_of)


def migrate_comments(spark: SparkSession, data_dir: str, as_of=N.AS_OF) -> DataFrame:
    """Top-level comments on migrated posts by known authors."""
    return _migrated(spark, data_dir, "comments", as_of)


def migrate_votes(spark: SparkSession, data_dir: str, as_of=N.AS_OF) -> DataFrame:
    """One vote per user and post, unwound from the voter lists."""
    return _migrated(spark, data_dir, "votes", as_of)


def raw_forum_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy rows that would break the normalised schema."""
    bp, bc = _legacy(spark, data_dir)
    return N.raw_validation(bp, bc)


def migration_drop_report(spark: SparkSession, data_dir: str, as_of=N.AS_OF) -> DataFrame:
    """Why each legacy post or comment left out of the migration was dropped."""
    bp, bc = _legacy(spark, data_dir)
    tables = N.migrate(bp, bc, as_of, tables=["posts", "comments"])
    return N.drop_report(bp, bc, tables["posts"], tables["comments"])


def run_migration(bad_posts: DataFrame, bad_comments: DataFrame, location: str, as_of=N.AS_OF,
                  on_violation: str = "fail") -> StoredTables:
    """Validate, then store the five typed tables in ``location``.

    ``on_violation="fail"`` raises :class:`MigrationError` before anything is written if a
    blocking rule is broken (blank comment text only warns). ``"quarantine"`` writes the
    offending rows with their rule to the table ``quarantine`` and migrates the rest. The
    tables are loaded from key 1 and replace those of an earlier run all at once; until then, and if
    this run is stopped, readers see the earlier ones.
    """
    if on_violation not in ("fail", "quarantine"):
        raise ValueError("on_violation must be 'fail' or 'quarantine'")
    issues = N.raw_validation(bad_posts, bad_comments)
    blocking = issues.where(F.col("rule").isin(*N.BLOCKING_RULES))
    if on_violation == "fail":
        sample = blocking.limit(5).collect()
        if sample:
            raise MigrationError(f"legacy rows break the target schema, e.g. {[tuple(r) for r in sample]}")
    tables = {name: conform(df, SCHEMAS[name]) for name, df in N.migrate(bad_posts, bad_comments, as_of).items()}
    store = StoredTables(bad_posts.sparkSession, location)
    store.replace(tables if on_violation == "fail" else {**tables, "quarantine": issues})
    return store


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table: (table_name, rows)."""
    parts = [tables[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name in FORUM_TABLES if name in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def forum_migration(spark: SparkSession, data_dir: str, as_of=N.AS_OF, on_violation: str = "quarantine",
                    out_dir: str | None = None) -> DataFrame:
    """The whole migration job; returns the written tables' row counts.

    A run that was stopped can be started again with the same ``out_dir``: all five tables are loaded
    from key 1 and replace what is there. ``StoredTables(spark, out_dir)`` reads them.
    """
    bp, bc = _legacy(spark, data_dir)
    location = out_dir or run_folder(spark, "forum_migration")
    store = run_migration(bp, bc, location, as_of, on_violation)
    return table_row_counts({name: store.read(name) for name in FORUM_TABLES})


def split_batches(bad_posts: DataFrame, bad_comments: DataFrame):
    """Batch 1 holds the rows with odd ids, batch 2 the rest."""
    odd = (F.col("id") % 2) == 1
    return (bad_posts.where(odd), bad_comments.where(odd)), (bad_posts.where(~odd), bad_comments.where(~odd))


def append_increment(spark: SparkSession, paths: dict[str, str], bad_posts: DataFrame, bad_comments: DataFrame,
                     as_of=N.AS_OF) -> DataFrame:
    """Load a batch into the tables at ``paths`` by appending; returns the added rows.

    The added rows are fixed before the append, so the append never reads the files it is
    writing: users, topics and votes are fixed by their key assignment, posts and comments
    (which are anti-joined against the stored ids) are checkpointed. Output:
    (table_name, id, name) with the username or topic name, NULL for other tables.
    """
    state = read_table_set(spark, paths, SCHEMAS)
    added = N.load_increment(state, bad_posts, bad_comments, as_of)
    for name in ("posts", "comments"):
        added[name] = added[name].checkpoint(eager=True)
    write_table_set(added, SCHEMAS, paths["users"].rsplit("/", 1)[0], mode="append")
    parts = []
    for name in FORUM_TABLES:
        label = {"users": F.col("username"), "topics": F.col("name")}.get(name, F.lit(None).cast("string"))
        parts.append(added[name].select(F.lit(name).alias("table_name"), F.col("id"), label.alias("name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def forum_incremental_load(spark: SparkSession, data_dir: str, as_of=N.AS_OF, out_dir: str | None = None) -> DataFrame:
    """Migrate batch 1, then append batch 2 to it; returns the rows batch 2 added."""
    bp, bc = _legacy(spark, data_dir)
    (bp1, bc1), (bp2, bc2) = split_batches(bp, bc)
    location = out_dir or run_folder(spark, "forum_incremental_load")
    paths = write_table_set(N.migrate(bp1, bc1, as_of), SCHEMAS, location)
    return append_increment(spark, paths, bp2, bc2, as_of)


def legacy_name_merge_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among legacy user and topic names, and the name to merge them into."""
    return N.name_variants(*_legacy(spark, data_dir))
