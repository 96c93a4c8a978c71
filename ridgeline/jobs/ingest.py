"""Ingest and merge jobs over the delivered extract lines of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridgeline.plans import ingest, merge, silver
from ridgeline.plans.refresh import load_bronze_copy, load_layer, raise_on_failure
from ridgeline.runtime import DEFAULT_AS_OF, scratch_path
from ridgeline.sources.delimited import accepted_rows, classify_lines
from ridgeline.sources.raw import read_extract_lines, read_raw, read_raw_tables
from ridgeline.sources.storage import Warehouse, new_run_id


def csv_bulk_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted sales detail lines, typed, with file and line number."""
    return ingest.csv_bulk_load(read_extract_lines(spark, source_dir))


def quarantine_bad_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected delivered lines with the reason."""
    return ingest.quarantine_bad_lines(read_extract_lines(spark, source_dir))


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full bronze load from delivered lines; loaded and rejected per table."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    return ingest.load_bronze(wh, read_extract_lines(spark, source_dir), new_run_id())


def load_within_error_limit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the delivered lines over the raw tables, unless a file has more than
    ten bad lines; the state of each bronze table."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    raise_on_failure(load_bronze_copy(wh, read_raw_tables(spark, source_dir), new_run_id()))
    return ingest.load_within_limit(wh, read_extract_lines(spark, source_dir), new_run_id())


def load_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Full bronze load of the files under ``folder``; loaded and rejected per file."""
    return ingest.load_folder(Warehouse(spark, scratch_path(spark, "warehouse")), folder, new_run_id())


def _merge_and_store(spark: SparkSession, name: str, merged: DataFrame) -> DataFrame:
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    run_id = new_run_id()
    results = load_layer(wh, "silver", {name: merged}, run_id)
    if results[-1].status != "success":
        raise RuntimeError(results[-1].error)
    return wh.read("silver", name, run_id)


def merge_customer_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customers with the delivered customer lines upserted."""
    target = silver.silver_customers(read_raw(spark, source_dir, "crm_cust_info"), DEFAULT_AS_OF)
    classified = classify_lines(read_extract_lines(spark, source_dir))
    delivered = merge.delivered_customers(accepted_rows(classified, "crm_cust_info", keep=("line_id",)), DEFAULT_AS_OF)
    return _merge_and_store(spark, "crm_cust_info", merge.merge_customers(target, delivered))


def merge_sales_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed sales after replacing re-sent orders and adding new ones."""
    target = read_raw(spark, source_dir, "crm_sales_detail")
    classified = classify_lines(read_extract_lines(spark, source_dir))
    delivered = accepted_rows(classified, "crm_sales_detail")
    return _merge_and_store(spark, "crm_sales_detail", merge.merge_sales(target, delivered))
