"""DataFrame-level building blocks of the warehouse.

Each operator takes and returns DataFrames and is independent of any one
table's columns, so the same rule serves the raw and the cleansed layer.
"""

from strata.operators.asof import as_of_join
from strata.operators.checks import (
    amount_mismatch, bad_int_dates, count_offending, date_outliers, distinct_values, duplicate_keys,
    is_amount_mismatch, is_bad_int_date, is_date_outlier, is_negative_or_null, is_nonpositive, is_out_of_order,
    join_fanout, negative_or_null, nonpositive, null_count, out_of_order, untrimmed_values,
)
from strata.operators.dedup import keep_latest
from strata.operators.keys import lookup_key, with_dense_key
from strata.operators.membership import not_in
from strata.operators.merge import changed_rows, merge_keeping_keys
from strata.operators.numbering import with_position, with_stored_key
from strata.operators.pairs import pair_counts
from strata.operators.ranking import lower_count_rank, top_ranked
from strata.operators.versions import close_ranges, current_rows

__all__ = [
    "amount_mismatch", "bad_int_dates", "count_offending", "date_outliers", "distinct_values", "duplicate_keys",
    "is_amount_mismatch", "is_bad_int_date", "is_date_outlier", "is_negative_or_null", "is_nonpositive",
    "is_out_of_order",
    "join_fanout", "negative_or_null", "nonpositive", "null_count", "out_of_order",
    "untrimmed_values", "keep_latest", "lookup_key", "with_dense_key", "with_position", "with_stored_key",
    "not_in",
    "lower_count_rank", "top_ranked", "close_ranges", "current_rows",
    "as_of_join", "changed_rows", "merge_keeping_keys", "pair_counts",
]
