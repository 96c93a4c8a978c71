"""Physical plans: filters and columns reach the scan, no Python in the
warehouse path, no single-partition exchange, no shuffle where none is
needed."""

from __future__ import annotations

from ridgeline.jobs import quality, reports, warehouse


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_parquet_scan(spark, tiny_dir):
    plan = executed(quality.qc_raw_due_date(spark, tiny_dir))
    assert "ReadSchema: struct<sls_due_dt:int>" in plan
    assert "PushedFilters: [Or(LessThan(sls_due_dt,19000101),GreaterThan(sls_due_dt,20500101))]" in plan


def test_row_cleansing_needs_no_shuffle(spark, tiny_dir):
    assert "Exchange" not in executed(warehouse.silver_sales(spark, tiny_dir))
    assert "Exchange" not in executed(warehouse.silver_locations(spark, tiny_dir))


def test_star_schema_has_no_python_and_no_single_partition_exchange(spark, tiny_dir):
    for df in (warehouse.fact_sales(spark, tiny_dir), reports.rfm_scores(spark, tiny_dir)):
        plan = executed(df)
        assert "SinglePartition" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_is_taken_per_partition_first(spark, tiny_dir):
    plan = executed(reports.product_pairs_in_orders(spark, tiny_dir))
    assert "TakeOrderedAndProject" in plan


def test_keep_first_limits_each_key_before_the_shuffle(spark, tiny_dir):
    plan = executed(warehouse.silver_customers(spark, tiny_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def test_reports_join_the_fact_to_each_dimension_once(spark, tiny_dir):
    def joins(df) -> int:
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        return plan.count("Join LeftOuter") + plan.count("Join Inner")

    once = joins(warehouse.fact_sales(spark, tiny_dir))
    for report in (reports.revenue_by_category, reports.sales_by_country, reports.top_products_by_revenue, reports.sales_by_product_line):
        assert joins(report(spark, tiny_dir)) == once
