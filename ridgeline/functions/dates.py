"""Date rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_to_date(c: Column, strict: bool = False) -> Column:
    """A ``yyyyMMdd`` integer as a date.

    Only positive eight-digit values are read; anything else gives null.  An
    impossible calendar date such as 20230431 gives null too, or, with
    ``strict``, fails the query the way the source system's load stops.
    """
    eight_digits = c.between(10000000, 99999999)
    parsed = F.try_to_date(c.cast("string"), "yyyyMMdd")
    if strict:
        failure = F.raise_error(F.concat(F.lit("impossible yyyyMMdd date: "), c.cast("string")))
        return F.when(eight_digits & parsed.isNull(), failure).when(eight_digits, parsed)
    return F.when(eight_digits, parsed)


def previous_day(c: Column) -> Column:
    """The day before a date or timestamp, as a date."""
    return F.date_sub(c.cast("date"), 1)


def month_start(c: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(c, "month")
