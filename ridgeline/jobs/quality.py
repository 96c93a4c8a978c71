"""Quality-check jobs over tables built from a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridgeline.jobs.warehouse import gold_tables, silver_tables
from ridgeline.plans import gold
from ridgeline.plans import quality as Q
from ridgeline.runtime import DEFAULT_AS_OF
from ridgeline.sources.raw import read_raw


def _silver(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return silver_tables(spark, source_dir)[name]


def qc_customer_pk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed customer ids that are null or repeated, with their row count."""
    return Q.qc_customer_pk(_silver(spark, source_dir, "crm_cust_info"))


def qc_customer_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed customer numbers that start with spaces."""
    return Q.qc_customer_spaces(_silver(spark, source_dir, "crm_cust_info"))


def qc_marital_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct marital status values of cleansed customers."""
    return Q.qc_marital_domain(_silver(spark, source_dir, "crm_cust_info"))


def qc_product_pk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product version ids that are null or repeated, with their row count."""
    return Q.qc_product_pk(_silver(spark, source_dir, "crm_prd_info"))


def qc_product_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed product names that start with spaces."""
    return Q.qc_product_spaces(_silver(spark, source_dir, "crm_prd_info"))


def qc_product_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed product versions with a negative or missing cost."""
    return Q.qc_product_cost(_silver(spark, source_dir, "crm_prd_info"))


def qc_product_line_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct product line values of cleansed products."""
    return Q.qc_product_line_domain(_silver(spark, source_dir, "crm_prd_info"))


def qc_product_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed product versions ending before they start."""
    return Q.qc_product_date_order(_silver(spark, source_dir, "crm_prd_info"))


def qc_raw_due_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales due dates that are not plausible yyyyMMdd integers."""
    return Q.qc_raw_due_date(read_raw(spark, source_dir, "crm_sales_detail"))


def qc_sales_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed sales lines ordered after they were shipped or due."""
    return Q.qc_sales_date_order(_silver(spark, source_dir, "crm_sales_detail"))


def qc_sales_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct amount, quantity, price triples that break amount = quantity x price."""
    return Q.qc_sales_consistency(_silver(spark, source_dir, "crm_sales_detail"))


def qc_birthdate_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct cleansed birth dates before 1924 or after the as-of date."""
    return Q.qc_birthdate_range(_silver(spark, source_dir, "erp_cust_az12"), DEFAULT_AS_OF)


def qc_gender_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct ERP gender values after cleansing."""
    return Q.qc_gender_domain(_silver(spark, source_dir, "erp_cust_az12"))


def qc_country_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct cleansed country values, sorted."""
    return Q.qc_country_domain(_silver(spark, source_dir, "erp_loc_a101"))


def qc_category_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category rows with leading spaces in category, subcategory or maintenance."""
    return Q.qc_category_spaces(_silver(spark, source_dir, "erp_px_cat_g1v2"))


def qc_maintenance_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct maintenance flag values of the category table."""
    return Q.qc_maintenance_domain(_silver(spark, source_dir, "erp_px_cat_g1v2"))


def qc_customer_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer surrogate keys held by more than one dimension row."""
    s = silver_tables(spark, source_dir)
    return Q.qc_customer_key_unique(gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]))


def qc_product_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product surrogate keys held by more than one dimension row."""
    s = silver_tables(spark, source_dir)
    return Q.qc_product_key_unique(gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"]))


def qc_fact_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose customer or product key finds no dimension row."""
    g = gold_tables(spark, source_dir)
    return Q.qc_fact_integrity(g["fact_sales"], g["dim_customers"], g["dim_products"])
