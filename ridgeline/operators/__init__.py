"""Reusable DataFrame operators of the warehouse."""

from ridgeline.operators.dedup import keep_first
from ridgeline.operators.history import validity_end_date
from ridgeline.operators.joins import checked_broadcast, orphan_rows
from ridgeline.operators.numbering import consecutive_numbers
from ridgeline.operators.profiling import count_per_key, distinct_by_text
from ridgeline.operators.skew import hot_keys, left_join_spread, left_lookup

__all__ = [
    "checked_broadcast",
    "consecutive_numbers",
    "count_per_key",
    "distinct_by_text",
    "hot_keys",
    "left_join_spread",
    "left_lookup",
    "keep_first",
    "orphan_rows",
    "validity_end_date",
]
