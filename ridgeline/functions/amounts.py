"""Repair of sales amounts and prices.

Both rules read the *raw* amount, quantity and price, so a repaired line may
still disagree with itself (amount 50, quantity 2, price -10 becomes amount
20, price 25).  Compute both in one projection from the raw columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def repair_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Recompute a missing, non-positive or inconsistent amount as
    ``abs(price) * quantity``; a comparison with null keeps the amount.  A
    product too large for the column gives null."""
    expected = F.abs(price.cast("bigint")) * quantity
    bad = amount.isNull() | (amount <= 0) | (amount != expected)
    return F.when(bad, expected.try_cast("int")).otherwise(amount)


def repair_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Derive a missing or non-positive price as amount divided by quantity,
    truncated toward zero; null when the quantity is 0 or null."""
    return F.when(
        price.isNull() | (price <= 0),
        F.call_function("div", amount, F.nullif(quantity, F.lit(0))).try_cast("int"),
    ).otherwise(price)
