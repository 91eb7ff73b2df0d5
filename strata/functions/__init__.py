"""Column-level cleansing rules, all built from ``pyspark.sql.functions``.

They return ``Column`` expressions, so they run inside whole-stage code
generation and can be combined freely in one ``select``.
"""

from strata.functions.codes import map_aliases, map_codes, prefer_source, strip_prefix, strip_separator
from strata.functions.dates import (
    day_before, full_years, int_to_date, months_between_calendar, null_if_after, timestamp_literal, years_between,
)
from strata.functions.numbers import int_div, repair_amount, repair_price, truncated_mean
from strata.functions.text import (
    concat_nullsafe, join_key, trim_spaces, untrimmed,
)

__all__ = [
    "map_aliases", "map_codes", "prefer_source", "strip_prefix", "strip_separator",
    "day_before", "full_years", "int_to_date", "months_between_calendar", "null_if_after", "timestamp_literal", "years_between",
    "int_div", "repair_amount", "repair_price", "truncated_mean",
    "concat_nullsafe", "join_key", "trim_spaces", "untrimmed",
]
