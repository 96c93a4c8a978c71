"""Surrogate keys that never change between runs.

The dimensions of the star schema are numbered anew by every run, so a report
that stores their keys goes stale.  Here each customer id and product number
keeps the key that it got first, also after it has left the silver tables.

The keys are kept in layer ``keys``.  A run adds one part with the keys of new
customers and products and never rewrites earlier parts
(``Warehouse.merge_parts`` joins them when they have become many).  Runs of one
warehouse must follow one another.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions import text_key
from ridgeline.operators import consecutive_numbers
from ridgeline.plans.gold import fact_sales
from ridgeline.plans.refresh import load_layer, raise_on_failure
from ridgeline.sources.schemas import SILVER_SCHEMAS
from ridgeline.sources.storage import Warehouse


class Keyed(NamedTuple):
    """What gets a key: a value of a silver table.  ``schema`` names the key first."""

    source: str
    value: Callable[[], Column]
    schema: str


KEYED = {
    "customers": Keyed("crm_cust_info", lambda: F.col("cst_id"), "customer_key bigint, customer_id bigint"),
    "products": Keyed("crm_prd_info", lambda: text_key(F.col("prd_key")), "product_key bigint, product_number string"),
}


def lasting_keys(wh: Warehouse, name: str) -> DataFrame:
    """Every key given so far to ``customers`` or ``products``."""
    return wh.read_all_runs("keys", name, KEYED[name].schema)


def new_keys(wh: Warehouse, name: str, run_id: str) -> DataFrame:
    """Keys for the values of a silver run that have none, in ascending order
    after the greatest key so far."""
    known, keyed = lasting_keys(wh, name), KEYED[name]
    key, value = known.columns
    last = known.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    rows = wh.read("silver", keyed.source, run_id, SILVER_SCHEMAS[keyed.source])
    values = rows.select(keyed.value().alias(value)).filter(F.col(value).isNotNull()).distinct()
    numbered = consecutive_numbers(values.join(known.select(value), value, "left_anti"), [F.col(value)], key)
    return numbered.select((F.col(key) + last).alias(key), value)


def extend_keys(wh: Warehouse, run_id: str) -> None:
    """Give a key to every customer and product that is new in the silver tables of ``run_id``."""
    raise_on_failure(load_layer(wh, "keys", {name: partial(new_keys, wh, name, run_id) for name in KEYED}, run_id))


def publish_sales(wh: Warehouse, run_id: str) -> DataFrame:
    """Store the sales fact of ``run_id`` with lasting keys, and return it.

    Each silver line gives one row: a value has one key, so no line is
    multiplied, and lines without a match have null keys.
    """
    extend_keys(wh, run_id)
    sales = wh.read("silver", "crm_sales_detail", run_id, SILVER_SCHEMAS["crm_sales_detail"])
    fact = partial(fact_sales, sales, lasting_keys(wh, "customers"), lasting_keys(wh, "products"))
    raise_on_failure(load_layer(wh, "gold", {"sales_with_lasting_keys": fact}, run_id))
    return wh.read("gold", "sales_with_lasting_keys", run_id)
