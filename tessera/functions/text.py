"""String and time expressions.

Blankness follows the forum schema's rules: NULL, the empty string, or only space
characters. Tabs and other white space are content, so ``trim`` (which strips spaces
only) is the right tool and ``\\s`` patterns are not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(c: Column) -> Column:
    """NULL, empty, or only spaces."""
    return c.isNull() | (F.trim(c) == F.lit(""))


def non_blank(c: Column) -> Column:
    """Not NULL and holding at least one character that is not a space."""
    return c.isNotNull() & (F.trim(c) != F.lit(""))


def split_tokens(list_col: Column) -> Column:
    """Comma-separated list to an array of space-trimmed, non-empty tokens (NULL list: empty)."""
    parts = F.split(F.coalesce(list_col, F.lit("")), ",")
    trimmed = F.transform(parts, lambda t: F.trim(t))
    return F.filter(trimmed, lambda t: t != F.lit(""))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), ts))


def utc_iso(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.ffffff+00:00`` in UTC, NULL for NULL."""
    wall = F.convert_timezone(None, F.lit("UTC"), ts)
    return F.concat(F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
