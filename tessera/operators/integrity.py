"""Integrity checks of the normalised forum schema, run as jobs over whole tables.

Parquet tables enforce none of the schema's rules (primary and unique keys, foreign keys,
length limits, CHECK constraints), so each rule is a DataFrame that lists the violating
rows as (table_name, rule, column_name, row_id). Checks only report; none blocks a job.
Uniqueness is a partial aggregation per key, followed by a semi-join back to the rows unless the key is the id;
foreign keys are anti-joins against the distinct parent ids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.schemas import MAX_LENGTH

OUT = ["table_name", "rule", "column_name", "row_id"]

NOT_NULL = {
    "users": ["username", "created_at"],
    "topics": ["name", "created_at"],
    "posts": ["topic_id", "title", "created_at"],
    "comments": ["post_id", "text_content", "created_at"],
    "votes": ["post_id", "value", "created_at"],
}
UNIQUE = {
    "users": [["id"], ["username"]],
    "topics": [["id"], ["name"]],
    "posts": [["id"]],
    "comments": [["id"]],
    "votes": [["id"], ["user_id", "post_id"]],
}
FOREIGN_KEYS = [
    ("topics", "created_by", "users"),
    ("posts", "topic_id", "topics"),
    ("posts", "user_id", "users"),
    ("comments", "post_id", "posts"),
    ("comments", "user_id", "users"),
    ("comments", "parent_comment_id", "comments"),
    ("votes", "post_id", "posts"),
    ("votes", "user_id", "users"),
]
NON_EMPTY = {"users": ["username"], "topics": ["name"], "posts": ["title"], "comments": ["text_content"]}


def _rows(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                     F.col("id").alias("row_id"))


def unique_violations(df: DataFrame, table: str, keys) -> DataFrame:
    """Rows whose non-NULL key is held by two or more distinct rows (each such row).

    Only the key and a hash of the row are shuffled, and a repeated id needs no look back at the
    rows, as it is all that is reported of them. The hash covers which columns are NULL, as
    the hash function skips NULLs: a value that moves to another column gives another row.
    """
    row = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    present = df.select("id", *[k for k in keys if k != "id"], row.alias("row")).dropna(subset=list(keys))
    repeated = present.groupBy(*keys).agg(F.min("row").alias("least"), F.max("row").alias("most")).where("least <> most")
    if list(keys) == ["id"]:
        return _rows(repeated, table, "unique", "id")
    return _rows(present.join(repeated.hint("shuffle_hash"), list(keys), "left_semi"), table, "unique", ",".join(keys))


def foreign_key_violations(child: DataFrame, table: str, column: str, parent: DataFrame) -> DataFrame:
    """Non-NULL references with no parent row.

    A task keeps its parents' ids in memory and reads the references past them, without sorting these.
    """
    parents = parent.select(F.col("id").alias(column)).hint("shuffle_hash")
    references = child.select("id", column).where(F.col(column).isNotNull())
    return _rows(references.join(parents, column, "left_anti"), table, "foreign_key", column)


def row_rule_violations(df: DataFrame, table: str) -> DataFrame:
    """All row-local rules of one table in a single pass: not-null, length, exactly-one,
    domain and non-empty checks become one array of (rule, column) per row, exploded."""
    checks = [("not_null", c, F.col(c).isNull()) for c in NOT_NULL.get(table, [])]
    checks += [("max_length", c, F.length(c) > n) for (t, c), n in MAX_LENGTH.items() if t == table]
    if table == "posts":
        checks.append(("exactly_one", "url,text_content", F.col("url").isNull() == F.col("text_content").isNull()))
    if table == "votes":
        checks.append(("domain", "value", F.col("value").isNotNull() & ~F.col("value").isin(-1, 1)))
    checks += [("non_empty", c, F.trim(F.col(c)) == F.lit("")) for c in NON_EMPTY.get(table, [])]
    hits = F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
                     for rule, col, cond in checks])
    exploded = df.select("id", F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("v"))
    return exploded.select(F.lit(table).alias("table_name"), "v.rule", "v.column_name", F.col("id").alias("row_id"))


def integrity_audit(db: dict[str, DataFrame]) -> DataFrame:
    """Every violation of every schema rule over the five tables (exact copies count once).

    Row-local rules take one pass per table; uniqueness is one aggregation per key and
    foreign keys one anti-join per reference. Repeated rows report the same violation, so
    only the violations are made distinct, never the tables.
    """
    parts = [row_rule_violations(df, name) for name, df in db.items()]
    parts += [unique_violations(db[name], name, keys) for name, keysets in UNIQUE.items() for keys in keysets]
    parts += [foreign_key_violations(db[child], child, column, db[parent]) for child, column, parent in FOREIGN_KEYS]
    return reduce(DataFrame.unionByName, parts).distinct()
