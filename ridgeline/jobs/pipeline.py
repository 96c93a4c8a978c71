"""Load, refresh and check-suite jobs that write a warehouse.

Each job writes under a fresh folder in the session's shared checkpoint
folder and returns what it reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.jobs.warehouse import silver_tables
from ridgeline.plans import delivery, erasure, gold, lasting_keys, silver
from ridgeline.plans import refresh as R
from ridgeline.runtime import DEFAULT_AS_OF, checkpoint_dir, scratch_path
from ridgeline.sources.raw import read_extract_lines, read_raw, read_raw_tables
from ridgeline.sources.schemas import RAW_TABLES
from ridgeline.sources.storage import Warehouse, new_run_id


def _fresh(spark: SparkSession) -> tuple[Warehouse, str]:
    return Warehouse(spark, scratch_path(spark, "warehouse")), new_run_id()


def _silver_run(spark: SparkSession, source_dir: str) -> tuple[Warehouse, str]:
    wh, run_id = _fresh(spark)
    R.raise_on_failure(R.load_bronze_copy(wh, read_raw_tables(spark, source_dir), run_id))
    bronze = R.read_layer(wh, "bronze", RAW_TABLES, run_id)
    R.raise_on_failure(R.load_silver(wh, bronze, run_id, DEFAULT_AS_OF))
    return wh, run_id


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the six silver tables; one row per table with its row count."""
    wh, run_id = _fresh(spark)
    results = R.load_silver(wh, read_raw_tables(spark, source_dir), run_id, DEFAULT_AS_OF)
    R.raise_on_failure(results)
    rows = [(r.table_name, r.row_count) for r in results]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit rows of a full bronze and silver refresh."""
    wh, run_id = _silver_run(spark, source_dir)
    return R.audit_rows(wh, run_id)


def load_failure_capture(spark: SparkSession, source_dir: str) -> DataFrame:
    """A silver load that stops at its first failed table.

    A normal load runs first.  In a second load the build of the sales table
    fails on purpose, whatever the data hold.  Its audit rows are returned; the
    tables it did not replace keep the first load's version, readable as before.
    """
    wh, first_run = _silver_run(spark, source_dir)
    second_run = new_run_id()
    bronze = R.read_layer(wh, "bronze", RAW_TABLES, first_run)
    tables = silver.build_silver(bronze, DEFAULT_AS_OF)
    stop = F.raise_error(F.lit("the sales load was made to fail")).cast("int")
    tables["crm_sales_detail"] = tables["crm_sales_detail"].withColumn("sls_price", stop)
    R.load_layer(wh, "silver", tables, second_run)
    return R.audit_rows(wh, second_run)


def run_silver_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run and store the sixteen silver checks; rows per check."""
    wh, run_id = _silver_run(spark, source_dir)
    return R.silver_check_suite(wh, run_id, DEFAULT_AS_OF)


def run_gold_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run and store the three gold checks; rows per check."""
    wh, run_id = _silver_run(spark, source_dir)
    R.raise_on_failure(R.publish_gold(wh, run_id))
    return R.gold_check_suite(wh, run_id)


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh through bronze, silver, gold and both check suites; the
    published sales fact."""
    _, fact = R.refresh_warehouse(spark, source_dir, scratch_path(spark, "warehouse"), DEFAULT_AS_OF)
    return fact


def resume_refresh_after_stop(spark: SparkSession, source_dir: str, stop_before: int = 9) -> DataFrame:
    """A refresh stopped before its ``stop_before``-th table write, then
    started again with the same run id; the published sales fact."""
    root = scratch_path(spark, "warehouse")
    run_id = new_run_id()
    seen = []

    def stop(layer: str, name: str) -> bool:
        seen.append((layer, name))
        return len(seen) >= stop_before

    try:
        R.refresh_warehouse(spark, source_dir, root, DEFAULT_AS_OF, run_id, interrupt=stop)
    except R.RefreshInterrupted:
        pass
    _, fact = R.refresh_warehouse(spark, source_dir, root, DEFAULT_AS_OF, run_id)
    return fact


def incremental_silver_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take the delivered lines into bronze and refresh silver from the changed
    rows only; rows added and removed per silver table."""
    wh, _ = _silver_run(spark, source_dir)
    run_id = new_run_id()
    delivery.deliver_bronze(wh, read_extract_lines(spark, source_dir), run_id)
    return delivery.refresh_silver(wh, run_id, DEFAULT_AS_OF)


def apply_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take the delivered lines through all layers of an existing warehouse;
    the updated sales fact."""
    wh, _ = _silver_run(spark, source_dir)
    return delivery.apply_delivery(wh, read_extract_lines(spark, source_dir), new_run_id(), DEFAULT_AS_OF)


def undo_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take the delivered lines through all layers and back; what the return
    changed per table."""
    wh, first = _silver_run(spark, source_dir)
    R.raise_on_failure(R.publish_gold(wh, first))
    delivered = new_run_id()
    delivery.apply_delivery(wh, read_extract_lines(spark, source_dir), delivered, DEFAULT_AS_OF)
    return delivery.undo_delivery(wh, delivered, new_run_id())


def sales_with_lasting_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact after a delivery, with customer and product keys that
    were given before it and stay."""
    wh, first = _silver_run(spark, source_dir)
    lasting_keys.extend_keys(wh, first)
    run_id = new_run_id()
    delivery.deliver_bronze(wh, read_extract_lines(spark, source_dir), run_id)
    delivery.refresh_silver(wh, run_id, DEFAULT_AS_OF)
    return lasting_keys.publish_sales(wh, run_id)


def erase_customers(spark: SparkSession, source_dir: str, requests: DataFrame) -> DataFrame:
    """Build the warehouse, then erase the customers whose ``cst_id`` is in
    ``requests``; rows removed and masked per raw table."""
    wh, first = _silver_run(spark, source_dir)
    R.raise_on_failure(R.publish_gold(wh, first))
    return erasure.erase_customers(wh, requests, new_run_id(), DEFAULT_AS_OF)


def strict_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """A refresh that stops at an impossible sales date; the state of each table."""
    wh, run_id = _fresh(spark)
    return R.strict_refresh(wh, read_raw_tables(spark, source_dir), run_id, DEFAULT_AS_OF)


def publish_layers(spark: SparkSession, source_dir: str, database_prefix: str = "ridgeline") -> DataFrame:
    """Build the warehouse, publish it in the catalog as ``<prefix>_bronze``,
    ``_silver`` and ``_gold``, and describe what stands under those names.

    Runs of one session share a folder, so that a later one switches the gold
    views in one step.
    """
    wh, run_id = Warehouse(spark, f"{checkpoint_dir(spark)}/published"), new_run_id()
    R.raise_on_failure(R.load_bronze_copy(wh, read_raw_tables(spark, source_dir), run_id))
    R.raise_on_failure(R.load_silver(wh, R.read_layer(wh, "bronze", RAW_TABLES, run_id), run_id, DEFAULT_AS_OF))
    R.raise_on_failure(R.publish_gold(wh, run_id))
    R.publish_run(wh, run_id, database_prefix)
    return R.catalogue(spark, database_prefix)


def sales_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The star schema as one wide stored table with readable product names."""
    tables = dict(silver_tables(spark, source_dir))
    tables["crm_prd_info"] = silver.silver_products(read_raw(spark, source_dir, "crm_prd_info"), DEFAULT_AS_OF, carry_name=True)
    wh, run_id = _fresh(spark)
    R.raise_on_failure(R.load_layer(wh, "gold", {"sales_mart": gold.sales_mart(tables)}, run_id))
    return wh.read("gold", "sales_mart", run_id)
