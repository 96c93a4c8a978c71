"""Rules for versions without dates, oversized amounts, failures and stray files."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from ridgeline.jobs import pipeline, quality, warehouse
from ridgeline.plans import reports, silver
from ridgeline.plans.history import customer_version_history
from ridgeline.plans.ingest import csv_bulk_load
from ridgeline.runtime import DEFAULT_AS_OF, scratch_path
from ridgeline.sources.delimited import classify_lines, rejected_lines
from ridgeline.sources.schemas import RAW_SCHEMAS
from ridgeline.sources.storage import Warehouse

DAY = dt.date(2021, 5, 1)


def customers(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["crm_cust_info"])


def test_only_the_last_version_is_current(spark):
    rows = [(1, "KX1", "Ann", "B", "S", "F", None), (1, "KX1", "Bea", "B", "S", "F", None), (1, "KX1", "Cis", "B", "S", "F", DAY)]
    got = {r.cst_firstname: (r.valid_to, r.is_current) for r in customer_version_history(customers(spark, rows)).collect()}
    assert got == {"Ann": (None, False), "Bea": (DAY - dt.timedelta(1), False), "Cis": (None, True)}
    undated = customer_version_history(customers(spark, rows[:2])).collect()
    assert [r.cst_firstname for r in undated if r.is_current] == ["Bea"]


def test_customers_as_they_stood(spark):
    rows = [(1, "KX1", "Old", "B", "S", "F", DAY), (1, "KX1", "New", "B", "M", "F", dt.date(2023, 1, 1)), (2, "KX2", "Late", "C", "S", "M", dt.date(2023, 1, 1)), (3, "KX3", "Undated", "D", "S", "M", None), (None, "KX4", "x", "y", "S", "M", DAY)]
    names = lambda date: {r.cst_id: r.cst_firstname for r in silver.customers_as_of(customers(spark, rows), date, DEFAULT_AS_OF).collect()}
    assert names(dt.date(2022, 6, 30)) == {1: "Old", 3: "Undated"}
    assert names(dt.date(2024, 1, 1)) == {1: "New", 2: "Late", 3: "Undated"}


def test_an_oversized_amount_does_not_stop_the_load(spark):
    line = ("SO1", "P", "1", 20240101, 20240105, 20240103, 5, 3, 2_000_000_000)
    sales = silver.silver_sales(spark.createDataFrame([line, ("SO2", "p ", "1", 20240101, 20240102, 20240103, 6, 3, 2)], RAW_SCHEMAS["crm_sales_detail"]), DEFAULT_AS_OF)
    assert {r.sls_order_num: (r.sls_sales, r.sls_price) for r in sales.collect()} == {"SO1": (None, 2_000_000_000), "SO2": (6, 2)}
    late = reports.late_shipments_by_product(sales).first()
    assert tuple(late) == ("P", 2, 1, 2.0, 0.5)


def test_orders_with_more_fact_rows_than_lines(spark):
    # made up for the test: order A is doubled, order B sent twice, one order without a number
    sales = spark.createDataFrame([("A", 5), ("B", 7), ("B", 7), (None, None)], "sls_order_num string, sls_sales int")
    fact = spark.createDataFrame([("A", 5), ("A", 5), ("B", 7), ("B", 7), (None, None), (None, None)], "order_number string, sales_amount int")
    got = {tuple(r) for r in reports.overcounted_orders(sales, fact).collect()}
    assert got == {("A", 1, 2, 5, 10), (None, 1, 2, 0, 0)}


def test_a_failed_table_is_recorded_with_its_cause(spark, tiny_dir):
    rows = {r.table_name: r for r in pipeline.load_failure_capture(spark, tiny_dir).collect()}
    assert rows["crm_cust_info"].status == "success" and rows["crm_sales_detail"].status == "failed"
    error = next(v for k, v in rows["crm_sales_detail"].asDict().items() if "error" in k)
    assert "made to fail" in error
    wh = Warehouse(spark, scratch_path(spark, "blocked"))
    bad = spark.range(3).selectExpr("raise_error('line one\nline two') as x")
    assert "line two" in wh.write(bad, "silver", "t", "run").error


def test_lines_of_unknown_files_are_quarantined(spark):
    rows = [(1, "x/notes.csv", 2, "a,b"), (2, "x/sales_details_extra.csv", 2, "SO1,P,1,20240101,20240105,20240103,5,1,5"), (3, "x/notes.csv", 3, "c")]
    lines = spark.createDataFrame(rows, "line_id bigint, file_path string, line_no bigint, line string")
    # a file belongs to an extract by its exact name; the bulk load of sales takes all that start with it
    assert {(r.line_id, r.reason) for r in rejected_lines(classify_lines(lines)).collect()} == {(k, "unknown_file") for k in (1, 2, 3)}
    assert [r.sls_order_num for r in csv_bulk_load(lines).collect()] == ["SO1"]


@pytest.mark.parametrize("job, tables", [
    (quality.qc_gender_domain, ["erp_cust_az12"]),
    (quality.qc_sales_date_order, ["crm_sales_detail"]),
    (warehouse.dim_products, ["crm_prd_info", "erp_px_cat_g1v2"]),
    (warehouse.customer_as_of, ["crm_cust_info", "erp_cust_az12", "erp_loc_a101"]),
])
def test_jobs_read_only_the_tables_they_use(spark, tiny_dir, tmp_path, job, tables):
    for table in tables:
        shutil.copy(f"{tiny_dir}/{table}.parquet", tmp_path)
    assert job(spark, str(tmp_path)).count() > 0


def test_silver_checks_report_the_rows_of_each_check(spark, odd_dir):
    got = {r[0]: r for r in pipeline.run_silver_checks(spark, odd_dir).collect()}
    assert len(got) == 16
    for name in ("qc_sales_consistency", "qc_customer_pk", "qc_country_domain"):
        assert getattr(quality, name)(spark, odd_dir).count() in tuple(got[name])
