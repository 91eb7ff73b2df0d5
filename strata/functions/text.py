"""Text rules.

The warehouse compares text keys and codes ignoring case and trailing spaces,
and trims spaces only (tabs and line breaks stay).  These helpers make that
behaviour explicit on top of Spark's binary string comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions._util import col


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces (only U+0020); NULL stays NULL."""
    return F.trim(col(c))


def join_key(c: Column | str) -> Column:
    """Normalised text key: upper case without trailing spaces.

    Two keys match when their normalised forms are equal, which is how the
    warehouse joins text keys (case and trailing spaces never matter).
    """
    return F.upper(F.rtrim(col(c)))


def untrimmed(c: Column | str, strict: bool = False) -> Column:
    """True when a value carries padding.

    By default trailing spaces never matter (as in key comparisons), so a
    value is flagged exactly when it starts with a space and is not all spaces.  ``strict=True`` flags any
    leading or trailing space.  NULL is never flagged.
    """
    c = col(c)
    if strict:
        return F.coalesce(c != F.trim(c), F.lit(False))
    return F.coalesce(F.rtrim(c) != F.trim(c), F.lit(False))


def concat_nullsafe(*parts: Column | str) -> Column:
    """Concatenate, treating NULL parts as empty strings (never NULL)."""
    return F.concat(*[F.coalesce(col(p), F.lit("")) for p in parts])
