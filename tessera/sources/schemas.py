"""Declared schemas of every table the jobs read or write.

Nothing is inferred: a scan applies the declared schema, so a file with a missing or
retyped column fails at read time instead of producing wrong reports.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, ShortType, StringType, StructField, StructType, TimestampType,
)

_TYPES = {"STRING": StringType(), "INT": IntegerType(), "BIGINT": LongType(), "SMALLINT": ShortType(),
          "DOUBLE": DoubleType(), "TIMESTAMP": TimestampType()}

_DDL = {
    # Forest panel: country-by-year measurements and the country dimension.
    "forest_area": "country_code STRING, country_name STRING, year INT, forest_area_sqkm DOUBLE",
    "land_area": "country_code STRING, country_name STRING, year INT, total_area_sq_mi DOUBLE",
    "regions": "country_code STRING, country_name STRING, region STRING, income_group STRING",
    # Legacy flat forum dump.
    "bad_posts": ("id BIGINT, topic STRING, username STRING, title STRING, url STRING, "
                  "text_content STRING, upvotes STRING, downvotes STRING"),
    "bad_comments": "id BIGINT, username STRING, post_id BIGINT, text_content STRING",
    # Normalised five-table forum.
    "users": "id BIGINT, username STRING, last_login_at TIMESTAMP, created_at TIMESTAMP",
    "topics": "id BIGINT, name STRING, description STRING, created_by BIGINT, created_at TIMESTAMP",
    "posts": ("id BIGINT, topic_id BIGINT, user_id BIGINT, title STRING, url STRING, "
              "text_content STRING, created_at TIMESTAMP"),
    "comments": ("id BIGINT, post_id BIGINT, user_id BIGINT, parent_comment_id BIGINT, "
                 "text_content STRING, created_at TIMESTAMP"),
    "votes": "id BIGINT, post_id BIGINT, user_id BIGINT, value SMALLINT, created_at TIMESTAMP",
}

def _struct(ddl: str) -> StructType:
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {name: _struct(ddl) for name, ddl in _DDL.items()}

PANEL_TABLES = ("forest_area", "land_area", "regions")
LEGACY_TABLES = ("bad_posts", "bad_comments")
FORUM_TABLES = ("users", "topics", "posts", "comments", "votes")

# Column limits of the normalised forum schema, in characters.
MAX_LENGTH = {
    ("users", "username"): 25,
    ("topics", "name"): 30,
    ("topics", "description"): 500,
    ("posts", "title"): 100,
}

# Columns that hold the time of the write when an appended row leaves them out.
DEFAULT_NOW = ("created_at", "last_login_at")


def schema_of(name: str) -> StructType:
    return SCHEMAS[name]


def columns_of(name: str) -> list[str]:
    return SCHEMAS[name].fieldNames()
