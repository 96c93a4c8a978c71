"""Erasing the personal data of customers from every layer of a warehouse.

The bronze tables are written again without the customers, and silver and gold
are built from them.  Sales lines stay, but lose their customer id, so the
totals of all reports hold.  Only when no layer finds the customers any more are
the older versions dropped that still do.

Started again with the same run id, a stopped erasure goes on where it stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions import read_integer
from ridgeline.operators import left_lookup
from ridgeline.operators.joins import possible_matches
from ridgeline.plans.delivery import with_keys
from ridgeline.plans.identity import normalized_customer_number
from ridgeline.plans.lasting_keys import lasting_keys
from ridgeline.plans.refresh import LAYERS, load_layer, load_silver, publish_gold, raise_on_failure, read_layer
from ridgeline.runtime import current_time, stored
from ridgeline.sources.schemas import RAW_TABLES
from ridgeline.sources.storage import Warehouse

#: Layers that hold copies of rows for one run only.
WORKING_LAYERS = ("staging", "changes", "repair", "checks_silver", "checks_gold")


def customer_form(number: Column) -> Column:
    """The form in which customer numbers of all sources compare; null if empty."""
    form = normalized_customer_number(number)
    return F.when(form != "", form)


def without_customers(bronze: dict[str, DataFrame], ids: DataFrame, forms: DataFrame) -> dict[str, DataFrame]:
    """The bronze tables that hold customers, without those of ``ids`` and of the
    customer numbers ``forms`` (each a column ``key``)."""
    customers = with_keys(bronze["crm_cust_info"], F.col("cst_id"), ids, "left_anti")
    unnamed = F.when(F.col("cst_id").isNull(), customer_form(F.col("cst_key")))
    sales, buyer = bronze["crm_sales_detail"], read_integer(F.col("sls_cust_id"))
    near, far = possible_matches(sales, buyer, ids, ids.count())
    marked = left_lookup(near, buyer, ids.withColumnRenamed("key", "_erased"), "_erased")
    masked = marked.withColumn("sls_cust_id", F.when(F.col("_erased").isNull(), F.col("sls_cust_id"))).select(sales.columns)
    return {
        "crm_cust_info": with_keys(customers, unnamed, forms, "left_anti"),
        "crm_sales_detail": masked if far is None else masked.unionByName(far),
        **{n: with_keys(bronze[n], customer_form(F.col("cid")), forms, "left_anti") for n in ("erp_cust_az12", "erp_loc_a101")},
    }


def rows_found(wh: Warehouse, run_id: str, ids: DataFrame, forms: DataFrame) -> int:
    """Rows of a run, in any layer, that still belong to the customers."""
    found = with_keys(wh.read("gold", "dim_customers", run_id), F.col("customer_id"), ids).count()
    for layer in ("bronze", "silver"):
        tables = read_layer(wh, layer, RAW_TABLES, run_id)
        found += with_keys(tables["crm_cust_info"], F.col("cst_id"), ids).count()
        found += with_keys(tables["crm_sales_detail"], read_integer(F.col("sls_cust_id")), ids).count()
        found += sum(with_keys(tables[n], customer_form(F.col("cid")), forms).count() for n in ("erp_cust_az12", "erp_loc_a101"))
    return found


def rewrite_layers(wh: Warehouse, ids: DataFrame, run_id: str, as_of: dt.datetime) -> DataFrame:
    """Write all layers without the customers ``ids``; what that changed per bronze table."""
    before = wh.latest_common_run("bronze", RAW_TABLES, before=run_id)
    bronze = read_layer(wh, "bronze", RAW_TABLES, before)
    forms = stored(with_keys(bronze["crm_cust_info"], F.col("cst_id"), ids).select(customer_form(F.col("cst_key")).alias("key")).dropna().distinct())
    changed = without_customers(bronze, ids, forms)
    raise_on_failure(load_layer(wh, "bronze", changed, run_id))
    for name in set(RAW_TABLES) - set(changed):
        if wh.path_for_run("bronze", name, run_id) is None:
            wh.carry_over("bronze", name, run_id, before)
    after = read_layer(wh, "bronze", RAW_TABLES, run_id)
    raise_on_failure(load_silver(wh, after, run_id, as_of))
    raise_on_failure(publish_gold(wh, run_id))
    if left := rows_found(wh, run_id, ids, forms):
        raise RuntimeError(f"{left} rows of erased customers are left in run {run_id}")

    rows = []
    for name in RAW_TABLES:
        counts = {v["run"]: v["rows"] for v in wh.versions("bronze", name)}
        masked = 0
        if name == "crm_sales_detail":
            masked = bronze[name].filter("sls_cust_id is not null").count() - after[name].filter("sls_cust_id is not null").count()
        rows.append((name, counts[before] - counts[run_id], masked, counts[run_id]))
    return wh.spark.createDataFrame(rows, "table_name string, rows_removed bigint, rows_masked bigint, row_count bigint")


def forget_keys(wh: Warehouse, ids: DataFrame) -> list[str]:
    """Take the customers out of the lasting keys; a key stays used, without an id.
    Returns the folders left as ``Warehouse.keep_only`` does."""
    parts = wh.versions("keys", "customers")
    if not parts:
        return []
    keys = left_lookup(lasting_keys(wh, "customers"), F.col("customer_id"), ids.withColumnRenamed("key", "_erased"), "_erased")
    masked = keys.select("customer_key", F.when(F.col("_erased").isNull(), F.col("customer_id")).alias("customer_id"))
    run_id = parts[-1]["run"]
    raise_on_failure([wh.write(masked, "keys", "customers", run_id, replaces=[v["path"] for v in parts])])
    return wh.keep_only("keys", "customers", run_id)


def erase_customers(wh: Warehouse, requests: DataFrame, run_id: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Erase the customers whose ``cst_id`` is in ``requests`` from all layers.

    With a customer go its rows in the customer, demographics and location
    tables, and customer rows without an id that carry its number.  Returns per
    bronze table ``table_name, rows_removed, rows_masked, row_count``;
    ``rows_masked`` counts sales lines that lost their customer id.

    Earlier versions of all tables stop counting, as do tables derived from them.
    So queries that still read them fail, deliveries before the erasure cannot be
    undone, and catalog names need publishing again.  Folders that this ``wh`` has
    written are removed.  Those of other processes are listed in table
    ``folders_left`` of layer ``erasures``, for the operator to remove.  Table
    ``requests`` there tells when each customer was erased.  Tables that streams
    store are not changed.
    """
    ids = stored(requests.select(F.col("cst_id").cast("bigint").alias("key")).dropna().distinct())
    if wh.path_for_run("erasures", "report", run_id) is None:
        report = rewrite_layers(wh, ids, run_id, as_of or current_time())
        raise_on_failure(load_layer(wh, "erasures", {"report": report}, run_id))

    held = [(layer, name) for layer in (*LAYERS, *WORKING_LAYERS) for name in wh.tables(layer)]
    left = forget_keys(wh, ids) + [folder for layer, name in held for folder in wh.keep_only(layer, name, run_id)]
    done = ids.select(F.col("key").alias("cst_id"), F.lit(current_time()).alias("erased_at"))
    folders = wh.spark.createDataFrame([(folder,) for folder in left], "folder string")
    raise_on_failure(load_layer(wh, "erasures", {"folders_left": folders, "requests": done}, run_id))
    return wh.read("erasures", "report", run_id)
