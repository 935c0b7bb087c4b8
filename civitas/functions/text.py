"""Text expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space in the Unicode sense (spaces, tabs, newlines, no-break
# spaces), as a general-purpose strip would remove; Spark's ``trim`` removes spaces only.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space of any kind; null stays null."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def strip_lower(c: Column) -> Column:
    """Stripped and lower-cased, for case- and padding-insensitive identity keys."""
    return F.lower(strip(c))


def empty_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))
