"""Layer loads and the full warehouse refresh.

A refresh copies the raw tables to bronze, cleans them into silver, publishes
the gold star schema, and runs both check suites, every table written through
:class:`~ridgeline.sources.storage.Warehouse`.  Each write is audited.  A
layer stops at its first failed table; earlier tables of the layer hold their
new version, the failed and later ones keep their previous version.

A refresh is identified by its run id.  Started again with the same run id
(for example after the driver was stopped), it skips every table already
committed by that run and redoes the rest, so the result equals an
uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions import int_to_date
from ridgeline.plans import gold, quality, silver
from ridgeline.runtime import current_time
from ridgeline.sources.raw import read_raw_tables
from ridgeline.sources.schemas import GOLD_SCHEMAS, RAW_SCHEMAS, RAW_TABLES, SILVER_SCHEMAS
from ridgeline.sources.storage import Warehouse, WriteResult, new_run_id

GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")

#: Called before each table write with ``(layer, table_name)``; returning
#: True stops the refresh there (used to stop a run part way).
Interrupt = Callable[[str, str], bool]


class LoadFailed(RuntimeError):
    """A layer load stopped at a failed table."""

    def __init__(self, result: WriteResult):
        super().__init__(f"{result.layer}.{result.table_name} failed: {result.error}")
        self.result = result


class RefreshInterrupted(RuntimeError):
    """The refresh was stopped before a table write."""


def load_layer(
    wh: Warehouse,
    layer: str,
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
    run_id: str,
    interrupt: Interrupt | None = None,
) -> list[WriteResult]:
    """Write ``tables`` in order as the layer's new versions.

    Tables already committed by ``run_id`` are skipped.  The load stops at
    the first failed table.  One audit row per write is appended when the
    layer ends; rows that a killed run could not append are added on restart.
    """
    done = wh.complete_audit(layer, tables, run_id)
    results = []
    try:
        for name, table in tables.items():
            if name in done:
                continue
            if interrupt is not None and interrupt(layer, name):
                raise RefreshInterrupted(f"stopped before {layer}.{name}")
            df = table() if callable(table) else table
            result = wh.write(df, layer, name, run_id)
            results.append(result)
            if result.status != "success":
                break
    finally:
        wh.append_audit(run_id, results)
    return results


def write_independent(
    wh: Warehouse,
    layer: str,
    tables: Mapping[str, DataFrame],
    run_id: str,
    interrupt: Interrupt | None = None,
    parallelism: int = 4,
) -> list[WriteResult]:
    """Write tables that do not depend on each other (check results), a few
    Spark jobs at a time; skips tables already committed by ``run_id`` and
    appends one audit row per write."""
    done = wh.complete_audit(layer, tables, run_id)
    todo = {n: df for n, df in tables.items() if n not in done}
    for name in todo:
        if interrupt is not None and interrupt(layer, name):
            raise RefreshInterrupted(f"stopped before {layer}.{name}")
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = {n: pool.submit(wh.write, df, layer, n, run_id) for n, df in todo.items()}
        results = [futures[n].result() for n in todo]
    wh.append_audit(run_id, results)
    return results


def raise_on_failure(results: list[WriteResult]) -> None:
    for r in results:
        if r.status != "success":
            raise LoadFailed(r)


def load_bronze_copy(
    wh: Warehouse, raw: Mapping[str, DataFrame], run_id: str, interrupt: Interrupt | None = None
) -> list[WriteResult]:
    """Bronze: the raw tables copied unchanged."""
    return load_layer(wh, "bronze", {n: raw[n] for n in RAW_TABLES}, run_id, interrupt)


def load_silver(
    wh: Warehouse,
    source: Mapping[str, DataFrame],
    run_id: str,
    as_of: dt.datetime | None = None,
    strict_dates: bool = False,
    interrupt: Interrupt | None = None,
) -> list[WriteResult]:
    """Silver: the six cleansed tables from ``source`` (raw or bronze tables),
    all stamped with the same load time ``as_of``, by default the current time."""
    built = silver.build_silver(dict(source), as_of or current_time(), strict_dates)
    return load_layer(wh, "silver", built, run_id, interrupt)


def check_dates(wh: Warehouse, sales: DataFrame, run_id: str) -> int:
    """How many dates of the sales lines are eight digits but no calendar day.
    The lines that hold them are stored for repair, in layer ``repair``."""
    dates = [F.col(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")]
    wrong = [(d.between(10000000, 99999999) & int_to_date(d).isNull()) for d in dates]
    lines = sales.withColumn("bad_dates", reduce(lambda a, b: a + b, [F.coalesce(w, F.lit(False)).cast("int") for w in wrong])).filter("bad_dates > 0")
    raise_on_failure(load_layer(wh, "repair", {"crm_sales_detail": lines}, run_id))
    return wh.read("repair", "crm_sales_detail", run_id).agg(F.coalesce(F.sum("bad_dates"), F.lit(0))).first()[0]


def load_strict_silver(wh: Warehouse, source: Mapping[str, DataFrame], run_id: str, as_of: dt.datetime) -> list[WriteResult]:
    """Silver as ``load_silver`` makes it, but sales with an impossible date
    fail: that table and all after it keep their earlier rows."""
    tables = silver.build_silver(dict(source), as_of)
    names = list(tables)
    first = names[: names.index("crm_sales_detail")]
    results = load_layer(wh, "silver", {n: tables[n] for n in first}, run_id)
    if any(r.status != "success" for r in results):
        return results
    if bad := check_dates(wh, source["crm_sales_detail"], run_id):
        failed = WriteResult("silver", "crm_sales_detail", "failed", None, None, f"{bad} impossible dates")
        wh.append_audit(run_id, [failed])
        return [*results, failed]
    return results + load_layer(wh, "silver", {n: t for n, t in tables.items() if n not in first}, run_id)


def strict_refresh(wh: Warehouse, raw: Mapping[str, DataFrame], run_id: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Rebuild the warehouse, but stop at an impossible sales date.

    Returns what became of each of the fifteen tables, also of a failed run:
    ``layer, table_name, status, row_count, bad_dates``.  Tables that failed or
    were skipped keep the rows of the run before.
    """
    raise_on_failure(load_bronze_copy(wh, raw, run_id))
    silver_results = load_strict_silver(wh, read_layer(wh, "bronze", RAW_TABLES, run_id), run_id, as_of or current_time())
    failed = {r.table_name for r in silver_results if r.status != "success"}
    if failed - {"crm_sales_detail"}:
        raise_on_failure(silver_results)
    if not failed:
        raise_on_failure(publish_gold(wh, run_id))
    bad = wh.read("repair", "crm_sales_detail", run_id).agg(F.coalesce(F.sum("bad_dates"), F.lit(0))).first()[0]
    rows = []
    for layer, names in LAYERS.items():
        for name in names:
            count = next((v["rows"] for v in reversed(wh.versions(layer, name)) if v["run"] == run_id), None)
            stopped = layer == "silver" and name in failed
            status = "success" if count is not None else "failed" if stopped else "skipped"
            rows.append((layer, name, status, count, bad if (layer, name) == ("silver", "crm_sales_detail") else 0))
    return wh.spark.createDataFrame(rows, "layer string, table_name string, status string, row_count bigint, bad_dates bigint")


LAYER_SCHEMAS = {"bronze": RAW_SCHEMAS, "silver": SILVER_SCHEMAS, "gold": GOLD_SCHEMAS}


def read_layer(wh: Warehouse, layer: str, names, run_id: str | None = None) -> dict[str, DataFrame]:
    """Tables of one layer, all written by one run: ``run_id``, or the newest
    run that has committed every one of them.  So the sales fact and its
    dimensions always switch together, with the last of them."""
    names = list(names)
    run_id = run_id or wh.latest_common_run(layer, names)
    if run_id is None:
        raise FileNotFoundError(f"no run has committed all of {', '.join(names)} in {layer} under {wh.root}")
    schemas = LAYER_SCHEMAS.get(layer, {})
    return {n: wh.read(layer, n, run_id, schemas.get(n)) for n in names}


LAYERS = {"bronze": RAW_TABLES, "silver": RAW_TABLES, "gold": GOLD_TABLES}


def latest_whole_run(wh: Warehouse, before: str | None = None) -> str | None:
    """The newest run (older than ``before``) that has all fifteen tables, so
    that readers of several layers see one state of the warehouse."""
    runs = [{r for r, _ in wh.committed(layer, n) if before is None or r < before} for layer, names in LAYERS.items() for n in names]
    return max(set.intersection(*runs), default=None)


def publish_gold(wh: Warehouse, run_id: str, interrupt: Interrupt | None = None) -> list[WriteResult]:
    """Gold: both dimensions and the fact, built from this run's silver
    tables.  The fact is built from the stored dimensions of the same run."""
    s = read_layer(wh, "silver", RAW_TABLES, run_id)

    def dim_c():
        return gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])

    def dim_p():
        return gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])

    def fact():
        return gold.fact_sales(
            s["crm_sales_detail"],
            wh.read("gold", "dim_customers", run_id, GOLD_SCHEMAS["dim_customers"]),
            wh.read("gold", "dim_products", run_id, GOLD_SCHEMAS["dim_products"]),
        )

    return load_layer(
        wh, "gold", {"dim_customers": dim_c, "dim_products": dim_p, "fact_sales": fact}, run_id, interrupt
    )


def run_check_suite(
    wh: Warehouse,
    suite: str,
    checks: Mapping[str, DataFrame],
    kinds: Mapping[str, str],
    run_id: str,
    interrupt: Interrupt | None = None,
) -> DataFrame:
    """Store each check's rows and report ``check_name, result_rows, kind``."""
    layer = f"checks_{suite}"
    results = write_independent(wh, layer, dict(checks), run_id, interrupt)
    raise_on_failure(results)
    written = {r.table_name: r.row_count for r in results}
    counts = []
    for name in checks:
        n = written.get(name)
        if n is None:
            n = wh.spark.read.parquet(wh.path_for_run(layer, name, run_id)).count()
        counts.append((name, n, kinds[name]))
    return wh.spark.createDataFrame(counts, "check_name string, result_rows bigint, kind string")


def silver_check_suite(wh: Warehouse, run_id: str, as_of: dt.datetime, interrupt: Interrupt | None = None) -> DataFrame:
    s = read_layer(wh, "silver", RAW_TABLES, run_id)
    raw_sales = wh.read("bronze", "crm_sales_detail", run_id, RAW_SCHEMAS["crm_sales_detail"])
    checks = quality.silver_checks(s, raw_sales, as_of)
    return run_check_suite(wh, "silver", checks, quality.SILVER_CHECKS, run_id, interrupt)


def gold_check_suite(wh: Warehouse, run_id: str, interrupt: Interrupt | None = None) -> DataFrame:
    g = read_layer(wh, "gold", GOLD_TABLES, run_id)
    checks = quality.gold_checks(g)
    return run_check_suite(wh, "gold", checks, quality.GOLD_CHECKS, run_id, interrupt).drop("kind")


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    root: str,
    as_of: dt.datetime | None = None,
    run_id: str | None = None,
    interrupt: Interrupt | None = None,
    database_prefix: str | None = None,
    strict_dates: bool = False,
) -> tuple[str, DataFrame]:
    """Rebuild the whole warehouse under ``root`` from the raw tables in
    ``source_dir``; return the run id and the published sales fact.

    Pass the run id of a stopped refresh to finish it.  With
    ``database_prefix`` the run's tables are also published in the session
    catalog (``<prefix>_bronze``, ``_silver``, ``_gold``).  With ``strict_dates``
    an impossible sales date fails the run (see ``check_dates``).
    """
    as_of = as_of or current_time()
    wh = Warehouse(spark, root)
    run_id = run_id or new_run_id()
    raise_on_failure(load_bronze_copy(wh, read_raw_tables(spark, source_dir), run_id, interrupt))
    bronze = read_layer(wh, "bronze", RAW_TABLES, run_id)
    raise_on_failure(load_strict_silver(wh, bronze, run_id, as_of) if strict_dates else load_silver(wh, bronze, run_id, as_of, interrupt=interrupt))
    raise_on_failure(publish_gold(wh, run_id, interrupt))
    silver_check_suite(wh, run_id, as_of, interrupt)
    gold_check_suite(wh, run_id, interrupt)
    if database_prefix:
        publish_run(wh, run_id, database_prefix)
    return run_id, wh.read("gold", "fact_sales", run_id, GOLD_SCHEMAS["fact_sales"])


def publish_run(wh: Warehouse, run_id: str, database_prefix: str) -> list[str]:
    """Publish this run's tables in the catalog: bronze and silver as tables,
    then the fact and both dimensions as views that switch together."""
    names = []
    for layer in ("bronze", "silver"):
        for t in RAW_TABLES:
            if wh.path_for_run(layer, t, run_id) is not None:
                names.append(wh.publish(layer, t, database_prefix, run_id))
    return names + wh.publish_together("gold", GOLD_SCHEMAS, database_prefix, run_id)


def catalogue(spark: SparkSession, database_prefix: str) -> DataFrame:
    """Every column of the published tables and views, read by their names:
    ``layer, object_name, object_type, column_name, position, data_type, row_count``."""
    rows = []
    for layer, tables in (("bronze", RAW_TABLES), ("silver", RAW_TABLES), ("gold", GOLD_TABLES)):
        for name in tables:
            table = spark.table(f"`{database_prefix}_{layer}`.`{name}`")
            kind, n = "view" if layer == "gold" else "table", table.count()
            rows += [(layer, name, kind, f.name, k, f.dataType.simpleString(), n) for k, f in enumerate(table.schema, 1)]
    return spark.createDataFrame(
        rows,
        "layer string, object_name string, object_type string, column_name string, "
        "position int, data_type string, row_count bigint",
    )


def audit_rows(wh: Warehouse, run_id: str) -> DataFrame:
    """Audit rows of one run in the published audit columns."""
    return wh.audit().filter(F.col("run_id") == run_id).select(
        "layer", "table_name", "status", "row_count", "seconds", "error"
    )
