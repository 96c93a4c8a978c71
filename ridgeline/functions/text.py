"""Text rules: comparison keys, code maps and key conformance.

Text in the source systems is compared ignoring case and trailing spaces;
``text_key`` builds that comparison key.  Trimming removes spaces only, never
tabs or other white space.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_key(c: Column) -> Column:
    """Comparison key: upper case with trailing spaces removed."""
    return F.upper(F.rtrim(c))


def _code(c: Column) -> Column:
    return F.upper(F.trim(c))


def decode_codes(c: Column, mapping: Mapping[str, str], default: str) -> Column:
    """Closed code map on trimmed, upper-cased text; anything else is ``default``."""
    key = _code(c)
    expr = None
    for code, label in mapping.items():
        cond = key == F.lit(code.upper())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def decode_synonyms(c: Column, synonyms: Mapping[str, Sequence[str]], default: str) -> Column:
    """Closed map where each label lists several accepted spellings."""
    key = _code(c)
    expr = None
    for label, codes in synonyms.items():
        cond = key.isin([x.upper() for x in codes])
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def standardize_values(c: Column, synonyms: Mapping[str, Sequence[str]], blank: str) -> Column:
    """Open map: known spellings become their label, blank or null becomes
    ``blank``, anything else passes through trimmed."""
    trimmed = F.trim(c)
    key = F.upper(trimmed)
    expr = None
    for label, codes in synonyms.items():
        cond = key.isin([x.upper() for x in codes])
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(trimmed.isNull() | (trimmed == ""), F.lit(blank)).otherwise(trimmed)


def strip_prefix(c: Column, prefix: str) -> Column:
    """Remove ``prefix`` once when the text starts with it, ignoring case."""
    starts = F.upper(F.substring(c, 1, len(prefix))) == F.lit(prefix.upper())
    return F.when(starts, F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def has_leading_spaces(c: Column) -> Column:
    """True when the text, trailing spaces ignored, starts with a space."""
    return F.rtrim(c) != F.trim(c)


def read_integer(c: Column) -> Column:
    """Text read as a whole number: optional surrounding spaces, optional sign,
    digits (leading zeros allowed).  Anything else, or an overflow, is null."""
    trimmed = F.trim(c)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+\z"), trimmed.try_cast("bigint"))
