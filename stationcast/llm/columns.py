"""String column expressions that must be independent of locale and Unicode version."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_strip(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace (space, and tab through carriage return)."""
    return F.btrim(text, F.lit(string.whitespace))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))
