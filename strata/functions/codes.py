"""Code standardisation and key-format rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions._util import col

NOT_AVAILABLE = "n/a"


def _code(c: Column) -> Column:
    return F.upper(F.trim(c))


def map_codes(c: Column | str, mapping: Mapping[str, Sequence[str]],
              default: str = NOT_AVAILABLE) -> Column:
    """Map a coded value to a label.

    ``mapping`` gives, per label, the codes that mean it.  The value is trimmed
    of spaces and upper-cased before matching; codes are matched upper-cased.
    Anything unmatched, NULL included, becomes ``default``.
    """
    code = _code(col(c))
    expr = None
    for label, codes in mapping.items():
        cond = code.isin([k.upper() for k in codes])
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def map_aliases(c: Column | str, mapping: Mapping[str, Sequence[str]],
                blank: str = NOT_AVAILABLE, trim_unmatched: bool = True) -> Column:
    """Map known aliases to a standard name and pass other values through.

    Like :func:`map_codes`, but only NULL or blank values become ``blank``;
    other unmatched values are returned trimmed (or exactly as stored when
    ``trim_unmatched`` is False).
    """
    c = col(c)
    code = _code(c)
    expr = None
    for label, codes in mapping.items():
        cond = code.isin([k.upper() for k in codes])
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    cond_blank = code.isNull() | (code == F.lit(""))
    expr = F.when(cond_blank, F.lit(blank)) if expr is None else expr.when(cond_blank, F.lit(blank))
    return expr.otherwise(F.trim(c) if trim_unmatched else c)


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix``, matched ignoring case; other values pass unchanged."""
    c = col(c)
    n = len(prefix)
    rest = c.substr(F.lit(n + 1), F.greatest(F.length(c) - n, F.lit(0)))
    return F.when(F.upper(F.substring(c, 1, n)) == F.lit(prefix.upper()), rest).otherwise(c)


def strip_separator(c: Column | str, sep: str) -> Column:
    """Remove every occurrence of ``sep``."""
    return F.replace(col(c), F.lit(sep), F.lit(""))


def prefer_source(primary: Column | str, fallback: Column | str, missing: str = NOT_AVAILABLE) -> Column:
    """The primary value unless it is ``missing`` or NULL; then the fallback; then ``missing``."""
    p, f = col(primary), col(fallback)
    return F.when(p != F.lit(missing), p).otherwise(F.coalesce(f, F.lit(missing)))
