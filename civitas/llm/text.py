"""Column expressions on texts that several jobs share."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
# The rest of an HTML tag after its name. Quoted values may hold ">"; an unclosed tag runs to the end.
TAG_REST = r"""((?:=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+)(?:>|\Z)"""


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other letter as it is."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words_between(text: Column, separators: str) -> Column:
    """The non-empty pieces of a text between matches of ``separators``; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def alphanumeric_words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return words_between(lower_ascii(text), NOT_IN_WORDS)


def row_key(*columns: Column) -> Column:
    """96 bits that tell rows with different values apart; equal rows share a key."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.hash(*reversed(columns)).alias("b"))
