"""Report, profiling and sketch jobs over a folder of raw tables (as of 2025-01-01)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridgeline.jobs.warehouse import gold_tables, sales_with, silver_tables
from ridgeline.plans import baskets, gold, history, identity, models, profiling, reports, sketches
from ridgeline.runtime import DEFAULT_AS_OF
from ridgeline.sources.raw import read_raw, read_raw_tables


def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines, units and revenue per month of order date."""
    return reports.sales_by_month(gold_tables(spark, source_dir)["fact_sales"])


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, units and revenue per product category and subcategory."""
    return reports.revenue_by_category(sales_with(spark, source_dir, "category", "subcategory"))


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten product numbers with the highest revenue."""
    return reports.top_products_by_revenue(sales_with(spark, source_dir, "product_number"))


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last order, orders, lines and revenue per customer key."""
    g = gold_tables(spark, source_dir)
    return reports.customer_order_summary(g["fact_sales"], g["dim_customers"])


def sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, orders and revenue per customer country."""
    return reports.sales_by_country(sales_with(spark, source_dir, "country", "customer_id"))


def new_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per month of their first order."""
    return reports.new_customers_by_month(sales_with(spark, source_dir, "customer_id"))


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order year: active customers, returning customers and their share."""
    return reports.repeat_purchase_rate(sales_with(spark, source_dir, "customer_id"))


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, units, amount and distinct products per sales order."""
    return reports.order_totals(silver_tables(spark, source_dir)["crm_sales_detail"])


def shipping_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order month: mean days to ship, late lines and lines never shipped."""
    return reports.shipping_lead_times(silver_tables(spark, source_dir)["crm_sales_detail"])


def product_sales_as_of_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, cost and margin per product version valid on each order date."""
    s = silver_tables(spark, source_dir)
    return reports.product_sales_as_of_version(s["crm_sales_detail"], s["crm_prd_info"])


def product_cost_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions, start range, cost range and open versions per product number."""
    return reports.product_cost_history(silver_tables(spark, source_dir)["crm_prd_info"])


def customer_age_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and revenue per age band at the as-of date."""
    g = gold_tables(spark, source_dir, carry=["birthdate"])
    return reports.customer_age_bands(g["fact_sales"], g["dim_customers"], DEFAULT_AS_OF.date())


def customer_profile_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension rows per gender and marital status."""
    s = silver_tables(spark, source_dir)
    return reports.customer_profile_mix(gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]))


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value with 1-5 scores per ordering customer."""
    return reports.rfm_scores(sales_with(spark, source_dir, "customer_id"), DEFAULT_AS_OF.date())


def category_yearly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per category and year with last year's revenue and growth."""
    return reports.category_yearly_growth(sales_with(spark, source_dir, "category"))


def monthly_running_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per category with its running total."""
    return reports.monthly_running_revenue(sales_with(spark, source_dir, "category"))


def product_pairs_in_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hundred product pairs bought together in the most orders."""
    return reports.product_pairs_in_orders(silver_tables(spark, source_dir)["crm_sales_detail"])


def key_match_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers and sales lines resolve across the sources."""
    s = silver_tables(spark, source_dir)
    g = gold.build_gold(s)
    return reports.key_match_rates(s, g["dim_customers"], g["dim_products"])


def unmatched_sales_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales product keys and customer ids that resolve to nothing, with line counts."""
    s = silver_tables(spark, source_dir)
    g = gold.build_gold(s)
    return reports.unmatched_sales_keys(s["crm_sales_detail"], g["dim_customers"], g["dim_products"])


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, nulls, blanks and distinct values of every raw column."""
    return profiling.column_null_profile(read_raw_tables(spark, source_dir))


def duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows and repeated rows of every raw table."""
    return profiling.duplicate_rows_report(read_raw_tables(spark, source_dir))


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per month (HyperLogLog++)."""
    return sketches.approx_distinct_customers_by_month(silver_tables(spark, source_dir)["crm_sales_detail"])


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of order value (quantile sketch)."""
    return sketches.approx_order_value_quantiles(silver_tables(spark, source_dir)["crm_sales_detail"])


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on at least one percent of sales lines, with line counts."""
    return sketches.approx_top_products(read_raw(spark, source_dir, "crm_sales_detail"))


def frequent_product_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product sets bought together in at least one percent of orders (FP-Growth)."""
    return baskets.frequent_product_sets(read_raw(spark, source_dir, "crm_sales_detail"))


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer identifier spelling linked into clusters of one customer."""
    names = ("crm_cust_info", "erp_cust_az12", "erp_loc_a101", "crm_sales_detail")
    return identity.customer_identity_clusters(*(read_raw(spark, source_dir, name) for name in names))


def customer_segments_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer segments learned by k-means on recency, frequency and monetary value."""
    return models.customer_segments(sales_with(spark, source_dir, "customer_id"), DEFAULT_AS_OF.date())


def monthly_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six-month revenue forecast per product category."""
    return models.monthly_revenue_forecast(sales_with(spark, source_dir, "category"))


def repeat_purchase_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance that a customer orders again within 180 days, from a logistic model."""
    return models.repeat_purchase_model(sales_with(spark, source_dir, "customer_id"))


def customer_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct cleansed customer version with its validity range."""
    return history.customer_version_history(read_raw(spark, source_dir, "crm_cust_info"))


def sales_by_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, units and revenue per product line and month."""
    return reports.sales_by_product_line(sales_with(spark, source_dir, "product_line"))


def overcounted_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that the sales fact counts too high, as their lines match several dimension rows."""
    s = silver_tables(spark, source_dir)
    return reports.overcounted_orders(s["crm_sales_detail"], gold.build_gold(s)["fact_sales"])


def late_shipments_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines shipped after their due date per product number."""
    return reports.late_shipments_by_product(silver_tables(spark, source_dir)["crm_sales_detail"])


def cleansing_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw codes and dates that cleansing does not understand, with their rows."""
    return profiling.cleansing_losses(read_raw_tables(spark, source_dir), DEFAULT_AS_OF)
