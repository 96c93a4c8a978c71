"""Column expressions of the cleansing rules.

Every function takes and returns a :class:`pyspark.sql.Column`, so the rules
compile into whole-stage code and run inside the JVM.
"""

from ridgeline.functions.amounts import repair_amount, repair_price
from ridgeline.functions.dates import int_to_date, previous_day, month_start
from ridgeline.functions.text import (
    decode_codes,
    decode_synonyms,
    has_leading_spaces,
    read_integer,
    standardize_values,
    strip_prefix,
    text_key,
)

__all__ = [
    "decode_codes",
    "decode_synonyms",
    "has_leading_spaces",
    "int_to_date",
    "month_start",
    "previous_day",
    "read_integer",
    "repair_amount",
    "repair_price",
    "standardize_values",
    "strip_prefix",
    "text_key",
]
