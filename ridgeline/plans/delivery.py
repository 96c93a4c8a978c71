"""Taking a delivery of the extracts into an existing warehouse.

A delivered row replaces all bronze rows with its key; of a sales order all
delivered lines together replace the stored ones.  Beside the new bronze tables
the load stores the keys of the silver rows that it affects (layer
``changes``).  The silver refresh then cleans only the bronze rows with those
keys and carries the other silver rows over.

Silver tables are written under the id of the bronze run that they reflect, so
the newest complete silver run tells up to where bronze has been processed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions import text_key
from ridgeline.operators import keep_first
from ridgeline.operators.joins import rows_with_keys
from ridgeline.plans import silver
from ridgeline.plans.refresh import (
    GOLD_TABLES,
    LAYERS,
    LoadFailed,
    check_dates,
    gold_check_suite,
    latest_whole_run,
    load_layer,
    publish_gold,
    raise_on_failure,
    read_layer,
    silver_check_suite,
)
from ridgeline.runtime import current_time
from ridgeline.sources.delimited import accepted_rows, classify_lines, rejected_lines
from ridgeline.sources.schemas import RAW_TABLES
from ridgeline.sources.storage import Warehouse, WriteResult


class Keys(NamedTuple):
    """Key expressions of one table: which bronze rows a delivered row replaces,
    and which silver rows depend on a bronze row (from raw and from silver columns)."""

    replaces: Callable[[], Column]
    affects: Callable[[], Column]
    silver: Callable[[], Column]


def _column(name: str) -> Keys:
    return Keys(*[lambda: F.col(name)] * 3)


def _cleaned(clean: Callable[[Column], Column]) -> Keys:
    return Keys(*[lambda: clean(F.col("cid"))] * 2, lambda: F.col("cid"))


def _product(category: Column, number: Column) -> Column:
    """Versions of one product depend on each other through their end dates."""
    return F.concat_ws("|", text_key(category), text_key(number))


KEYS = {
    "crm_cust_info": _column("cst_id"),
    "crm_prd_info": Keys(
        lambda: F.col("prd_id"),
        lambda: _product(*silver.product_key_parts(F.col("prd_key"))),
        lambda: _product(F.col("cat_id"), F.col("prd_key")),
    ),
    "crm_sales_detail": _column("sls_order_num"),
    "erp_cust_az12": _cleaned(silver.demographics_number),
    "erp_loc_a101": _cleaned(silver.location_number),
    "erp_px_cat_g1v2": _column("id"),
}


def with_keys(rows: DataFrame, key: Column, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose ``key`` is in ``keys`` (``left_anti``: is not)."""
    return rows_with_keys(rows, key, keys.select("key"), how)


def delivered_rows(staged: DataFrame, name: str) -> DataFrame:
    """The accepted rows of one table that have a key.  Of rows sharing one the
    last line counts; of a sales order all lines do."""
    key = KEYS[name].replaces()
    rows = accepted_rows(staged, name, keep=("line_id",)).withColumn("_rl_key", key).filter("_rl_key is not null")
    if name != "crm_sales_detail":
        rows = keep_first(rows, ["_rl_key"], [F.col("line_id").desc()])
    return rows.drop("line_id", "_rl_key")


def lines_without_key(staged: DataFrame) -> DataFrame:
    """Accepted lines that no key ties to a row."""
    lost = [
        accepted_rows(staged, name, keep=("line_id", "file_path", "line_no", "line")).filter(KEYS[name].replaces().isNull())
        .select("line_id", "file_path", "line_no", "line", F.lit("no_key").alias("reason"))
        for name in RAW_TABLES
    ]
    return reduce(DataFrame.unionByName, lost)


def deliver_bronze(wh: Warehouse, lines: DataFrame, run_id: str) -> None:
    """New versions of the six bronze tables with the delivered ``lines`` taken
    in, the quarantine of lines left out, and the keys of affected silver rows.

    Delivering the same lines again gives the same tables.
    """
    raise_on_failure(load_layer(wh, "staging", {"extract_lines": classify_lines(lines)}, run_id))
    staged = wh.read("staging", "extract_lines", run_id)
    before = read_layer(wh, "bronze", RAW_TABLES, wh.latest_common_run("bronze", RAW_TABLES, before=run_id))
    new = {name: delivered_rows(staged, name) for name in RAW_TABLES}
    changes = {name: new[name].select(KEYS[name].affects().alias("key")).distinct() for name in RAW_TABLES}
    # a replaced row may have belonged to another product
    replaces = KEYS["crm_prd_info"].replaces()
    versions = new["crm_prd_info"].select(replaces.alias("key")).distinct()
    replaced = with_keys(before["crm_prd_info"], replaces, versions).select(KEYS["crm_prd_info"].affects())
    changes["crm_prd_info"] = changes["crm_prd_info"].union(replaced).distinct()
    raise_on_failure(load_layer(wh, "changes", changes, run_id))

    tables = {}
    for name in RAW_TABLES:
        # the other tables are replaced by the keys just stored, which need not be found in the lines again
        keys = versions if name == "crm_prd_info" else wh.read("changes", name, run_id)
        tables[name] = with_keys(before[name], KEYS[name].replaces(), keys, "left_anti").unionByName(new[name])
    tables["quarantine"] = rejected_lines(staged).unionByName(lines_without_key(staged))
    raise_on_failure(load_layer(wh, "bronze", tables, run_id))


def affected_keys(wh: Warehouse, name: str, done: str, run_id: str) -> DataFrame | None:
    """Keys of the silver rows that deliveries after the run ``done`` and up to
    ``run_id`` affect; None if anything else has changed the table in between."""
    between = lambda layer: {run: path for run, path in wh.committed(layer, name) if done < run <= run_id}
    pending = between("changes")
    if not pending or (set(between("bronze")) | set(between("silver"))) - set(pending):
        return None
    return wh.spark.read.parquet(*pending.values()).distinct()


class SilverUpdate(NamedTuple):
    """Per table: the rows before, the keys affected (None: all), and the affected rows where they are known."""

    old: dict[str, DataFrame]
    keys: dict[str, DataFrame | None]
    cleaned: dict[str, DataFrame]


def update_silver(wh: Warehouse, run_id: str, as_of: dt.datetime | None = None) -> SilverUpdate:
    """Bring silver up to the bronze tables of ``run_id``.

    Takes in every delivery since the last complete silver run.  A table that a
    full load has replaced since then is cleaned as a whole.  The result
    equals a full load of silver, but that rows carried over keep their load
    time and the birth dates judged by it.
    """
    done = wh.latest_common_run("silver", RAW_TABLES, before=run_id)
    bronze, old = read_layer(wh, "bronze", RAW_TABLES, run_id), read_layer(wh, "silver", RAW_TABLES, done)
    keys, tables, cleaned = {}, {}, {}
    for name in RAW_TABLES:
        pending = {run: path for run, path in wh.committed("changes", name) if done < run <= run_id}
        if {run for run, _ in wh.committed("bronze", name) if done < run <= run_id} - set(pending):
            keys[name], tables[name] = None, silver.SILVER_BUILDS[name](bronze[name], as_of or current_time())
            continue
        keys[name] = wh.spark.read.parquet(*pending.values())
        if len(pending) > 1:  # those of one delivery are distinct
            keys[name] = keys[name].distinct()
        if name == "crm_sales_detail" and len(pending) == 1 and wh.path_for_run("staging", "extract_lines", run_id):
            # the delivered lines are all lines of their orders, so the large table needs no search for them
            affected = delivered_rows(wh.read("staging", "extract_lines", run_id), name)
        else:
            affected = with_keys(bronze[name], KEYS[name].affects(), keys[name])
        redone = silver.SILVER_BUILDS[name](affected, as_of or current_time())
        if name == "crm_sales_detail":
            cleaned[name] = redone
        tables[name] = with_keys(old[name], KEYS[name].silver(), keys[name], "left_anti").unionByName(redone)
    raise_on_failure(load_layer(wh, "silver", tables, run_id))
    return SilverUpdate(old, keys, cleaned)


def refresh_silver(wh: Warehouse, run_id: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Update silver (see ``update_silver``) and report what changed, per table
    ``table_name, row_count, rows_added, rows_removed``."""
    old, keys, cleaned = update_silver(wh, run_id, as_of)
    new = read_layer(wh, "silver", RAW_TABLES, run_id)
    return reduce(DataFrame.unionByName, [changed_rows(name, old[name], new[name], keys[name], cleaned.get(name)) for name in RAW_TABLES])


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """A row in 96 bits, from two hashes of its values and of which are null.
    Among a billion different rows the chance that any two agree is below 1 in 10^10."""
    values = [*[F.col(c).isNull() for c in columns], *columns]
    return [F.xxhash64(*values).alias("_rl_long"), F.hash(*values).alias("_rl_short")]


def changed_rows(
    name: str, old: DataFrame, new: DataFrame, keys: DataFrame | None, redone: DataFrame | None = None, key: Column | None = None
) -> DataFrame:
    """How two versions of a table differ, load times aside; repeated rows count each.

    Only rows whose ``key``, by default that of the silver table, is among the
    affected ``keys`` are compared.  Without keys all are, by their fingerprints,
    so that large tables need not be shuffled whole.  ``redone`` are the affected
    rows of ``new``, where they are known."""
    columns = [c for c in new.columns if c != "dwh_create_date"]
    signed = lambda df, n: df.select(*columns, F.lit(n).alias("_rl_n"))
    affected = lambda df: df if keys is None else with_keys(df, KEYS[name].silver() if key is None else key, keys)
    if redone is None:
        sides = affected(signed(new, 1).union(signed(old, -1)))
    else:
        sides = signed(redone, 1).union(affected(signed(old, -1)))
    net = sides.groupBy(*(fingerprint(columns) if keys is None else columns)).agg(F.sum("_rl_n").alias("_rl_n"))
    total = {"rows_added": F.greatest("_rl_n", F.lit(0)), "rows_removed": F.greatest(-F.col("_rl_n"), F.lit(0))}
    counts = net.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(c) for c, n in total.items()])
    return counts.select(F.lit(name).alias("table_name"), F.lit(new.count()).cast("bigint").alias("row_count"), *total)


def apply_delivery(wh: Warehouse, lines: DataFrame, run_id: str, as_of: dt.datetime | None = None, strict_dates: bool = False) -> DataFrame:
    """Take a delivery through bronze, silver and gold, run the checks, and
    return the new sales fact.  Started again with the same run id, it goes on
    where it stopped.  With ``strict_dates`` an impossible sales date ends the
    run before silver changes."""
    as_of = as_of or current_time()
    deliver_bronze(wh, lines, run_id)
    if strict_dates and (bad := check_dates(wh, wh.read("bronze", "crm_sales_detail", run_id), run_id)):
        failed = WriteResult("silver", "crm_sales_detail", "failed", None, None, f"{bad} impossible dates")
        wh.append_audit(run_id, [failed])
        raise LoadFailed(failed)
    update_silver(wh, run_id, as_of)
    raise_on_failure(publish_gold(wh, run_id))
    silver_check_suite(wh, run_id, as_of)
    gold_check_suite(wh, run_id)
    return read_layer(wh, "gold", GOLD_TABLES, run_id)["fact_sales"]


def undo_delivery(wh: Warehouse, delivered: str, run_id: str) -> DataFrame:
    """Return all layers to the state before the run ``delivered``.

    The earlier tables count again as those of ``run_id``; nothing is copied, and
    readers of the newest whole run switch with the last of them.  Later
    deliveries start from this state.  Returns per table ``layer, table_name,
    row_count, rows_withdrawn, rows_returned``.
    """
    good = latest_whole_run(wh, before=delivered)
    if good is None:
        raise FileNotFoundError(f"no complete run before {delivered} under {wh.root}")
    keys = {name: affected_keys(wh, name, good, delivered) for name in RAW_TABLES}
    undone, changes = [], []
    for layer, names in LAYERS.items():
        for name in names:
            rows = wh.carry_over(layer, name, run_id, good)
            undone.append(WriteResult(layer, name, "success", rows, 0.0, None))
            key = KEYS[name].affects() if layer == "bronze" else None
            change = changed_rows(name, wh.read(layer, name, delivered), wh.read(layer, name, run_id), keys.get(name), key=key)
            changes.append(change.select(F.lit(layer).alias("layer"), "table_name", "row_count", F.col("rows_removed").alias("rows_withdrawn"), F.col("rows_added").alias("rows_returned")))
    wh.append_audit(run_id, undone)
    return reduce(DataFrame.unionByName, changes)
