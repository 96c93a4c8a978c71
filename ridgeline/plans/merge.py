"""Merging a delivery into existing tables.

Both merges are expressed as an anti-join of the target against the
delivered keys plus a union with the delivered rows, so they shuffle once on
the merge key and need no row-level update support from the storage.
Applying the same delivery twice gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.operators import keep_first
from ridgeline.plans.silver import CRM_GENDER, MARITAL_STATUS, clean_sales_columns, load_time
from ridgeline.functions import decode_codes


def delivered_customers(accepted: DataFrame, merge_time: dt.datetime) -> DataFrame:
    """Delivered customer lines cleansed by the silver rules; per customer id
    the line with the greatest line id wins."""
    latest = keep_first(
        accepted.filter(F.col("cst_id").isNotNull()), ["cst_id"], [F.col("line_id").desc()]
    )
    return latest.select(
        "cst_id",
        "cst_key",
        F.trim("cst_firstname").alias("cst_firstname"),
        F.trim("cst_lastname").alias("cst_lastname"),
        decode_codes(F.col("cst_marital_status"), MARITAL_STATUS, "Unknown").alias("cst_marital_status"),
        decode_codes(F.col("cst_gndr"), CRM_GENDER, "Unknown").alias("cst_gndr"),
        "cst_create_date",
        load_time(merge_time).alias("dwh_create_date"),
    )


def merge_customers(target: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert by customer id: a delivered row replaces its id's target row.

    A delivered row that differs from the target in no column but the load time
    leaves it as it is, so merging a delivery again changes nothing."""
    other = [c for c in target.columns if c != "dwh_create_date"]
    stored = target.select(F.col("cst_id").alias("_rl_id"), F.struct(*other).alias("_rl_row"))
    same = F.struct(*other).eqNullSafe(F.col("_rl_row"))
    changed = delivered.join(stored, (F.col("cst_id") == F.col("_rl_id")) & same, "left_anti")
    kept = target.join(changed.select("cst_id"), "cst_id", "left_anti")
    return kept.unionByName(changed.select(*target.columns))


def merge_sales(target_raw: DataFrame, delivered_raw: DataFrame) -> DataFrame:
    """Replace every target line of a delivered order number by the
    delivered lines of that order, then cleanse all lines by the silver
    sales rules (without the load time)."""
    orders = delivered_raw.select(F.col("sls_order_num").alias("_rl_order")).distinct()
    kept = target_raw.join(orders, target_raw["sls_order_num"].eqNullSafe(orders["_rl_order"]), "left_anti")
    merged = kept.unionByName(delivered_raw.select(*target_raw.columns))
    return merged.select(*clean_sales_columns(merged))
