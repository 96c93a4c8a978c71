"""Data-quality checks.

A *defect* check returns offending rows (empty means pass); a *profile*
check lists a value domain for a person to read.  Every check is a plain
DataFrame plan over the silver or gold tables (one over the raw sales).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.functions import has_leading_spaces, text_key
from ridgeline.operators import count_per_key, distinct_by_text, orphan_rows

#: Earliest plausible birth date for the birth-date check.
BIRTHDATE_CHECK_FLOOR = dt.date(1924, 1, 1)
#: Plausible range of raw yyyyMMdd due dates.
RAW_DATE_RANGE = (19000101, 20500101)


def qc_customer_pk(customers: DataFrame) -> DataFrame:
    """Null or repeated customer ids."""
    dup = F.col("duplicate_count")
    return count_per_key(customers, ["cst_id"], (dup > 1) | F.col("cst_id").isNull())


def qc_customer_spaces(customers: DataFrame) -> DataFrame:
    """Customer numbers with leading spaces."""
    return customers.filter(has_leading_spaces(F.col("cst_key"))).select("cst_key")


def qc_marital_domain(customers: DataFrame) -> DataFrame:
    """Profile of marital status."""
    return distinct_by_text(customers, "cst_marital_status")


def qc_product_pk(products: DataFrame) -> DataFrame:
    """Null or repeated product version ids."""
    dup = F.col("duplicate_count")
    return count_per_key(products, ["prd_id"], (dup > 1) | F.col("prd_id").isNull())


def qc_product_spaces(products: DataFrame) -> DataFrame:
    """Product names with leading spaces."""
    return products.filter(has_leading_spaces(F.col("prd_nm"))).select("prd_nm")


def qc_product_cost(products: DataFrame) -> DataFrame:
    """Negative or missing product cost (zero passes)."""
    cost = F.col("prd_cost")
    return products.filter((cost < 0) | cost.isNull()).select("prd_cost")


def qc_product_line_domain(products: DataFrame) -> DataFrame:
    """Profile of product line."""
    return distinct_by_text(products, "prd_line")


def qc_product_date_order(products: DataFrame) -> DataFrame:
    """Product versions ending before they start."""
    return products.filter(F.col("prd_end_dt") < F.col("prd_start_dt"))


def qc_raw_due_date(raw_sales: DataFrame) -> DataFrame:
    """Raw due dates that are not plausible yyyyMMdd integers (0 shown as null).

    The range test also covers non-positive values and values without eight
    characters."""
    due = F.col("sls_due_dt")
    lo, hi = RAW_DATE_RANGE
    return raw_sales.filter(~due.between(lo, hi)).select(F.nullif(due, F.lit(0)).alias("sls_due_dt"))


def qc_sales_date_order(sales: DataFrame) -> DataFrame:
    """Sales lines ordered after they were shipped or due."""
    order = F.col("sls_order_dt")
    return sales.filter((order > F.col("sls_ship_dt")) | (order > F.col("sls_due_dt")))


def qc_sales_consistency(sales: DataFrame) -> DataFrame:
    """Distinct amount, quantity, price triples that break amount = quantity x
    price or hold missing or non-positive values, sorted."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    bad = (
        (s != q.cast("bigint") * p) | s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0)
    )
    return (
        sales.filter(bad)
        .select("sls_sales", "sls_quantity", "sls_price")
        .distinct()
        .orderBy(s.asc_nulls_first(), q.asc_nulls_first(), p.asc_nulls_first())
    )


def qc_birthdate_range(demographics: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Distinct birth dates before the floor or after the as-of date."""
    b = F.col("bdate")
    return (
        demographics.filter((b < F.lit(BIRTHDATE_CHECK_FLOOR)) | (b > F.lit(as_of.date())))
        .select("bdate")
        .distinct()
    )


def qc_gender_domain(demographics: DataFrame) -> DataFrame:
    """Profile of ERP gender."""
    return distinct_by_text(demographics, "gen")


def qc_country_domain(locations: DataFrame) -> DataFrame:
    """Profile of country, sorted ignoring case."""
    return distinct_by_text(locations, "cntry").orderBy(
        text_key(F.col("cntry")).asc_nulls_first(), F.col("cntry").asc_nulls_first()
    )


def qc_category_spaces(categories: DataFrame) -> DataFrame:
    """Category rows with leading spaces in category, subcategory or maintenance."""
    bad = (
        has_leading_spaces(F.col("cat"))
        | has_leading_spaces(F.col("subcat"))
        | has_leading_spaces(F.col("maintenance"))
    )
    return categories.filter(bad).select("id", "cat", "subcat", "maintenance")


def qc_maintenance_domain(categories: DataFrame) -> DataFrame:
    """Profile of the maintenance flag."""
    return distinct_by_text(categories, "maintenance")


def qc_customer_key_unique(dim_cust: DataFrame) -> DataFrame:
    """Repeated customer surrogate keys."""
    return count_per_key(dim_cust, ["customer_key"], F.col("duplicate_count") > 1)


def qc_product_key_unique(dim_prod: DataFrame) -> DataFrame:
    """Repeated product surrogate keys."""
    return count_per_key(dim_prod, ["product_key"], F.col("duplicate_count") > 1)


def qc_fact_integrity(fact: DataFrame, dim_cust: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """Fact rows whose customer or product key finds no dimension row."""
    return orphan_rows(
        fact,
        [
            ("customer_key", dim_cust, "customer_key", "dim_customer_key"),
            ("product_key", dim_prod, "product_key", "dim_product_key"),
        ],
    )


#: Check name -> kind, in run order.
SILVER_CHECKS = {
    "qc_customer_pk": "defect",
    "qc_customer_spaces": "defect",
    "qc_marital_domain": "profile",
    "qc_product_pk": "defect",
    "qc_product_spaces": "defect",
    "qc_product_cost": "defect",
    "qc_product_line_domain": "profile",
    "qc_product_date_order": "defect",
    "qc_raw_due_date": "defect",
    "qc_sales_date_order": "defect",
    "qc_sales_consistency": "defect",
    "qc_birthdate_range": "defect",
    "qc_gender_domain": "profile",
    "qc_country_domain": "profile",
    "qc_category_spaces": "defect",
    "qc_maintenance_domain": "profile",
}
GOLD_CHECKS = {
    "qc_customer_key_unique": "defect",
    "qc_product_key_unique": "defect",
    "qc_fact_integrity": "defect",
}


def silver_checks(silver: dict[str, DataFrame], raw_sales: DataFrame, as_of: dt.datetime) -> dict[str, DataFrame]:
    """The sixteen silver checks as lazy plans, keyed by check name."""
    c, p, s = silver["crm_cust_info"], silver["crm_prd_info"], silver["crm_sales_detail"]
    d, loc, cat = silver["erp_cust_az12"], silver["erp_loc_a101"], silver["erp_px_cat_g1v2"]
    return {
        "qc_customer_pk": qc_customer_pk(c),
        "qc_customer_spaces": qc_customer_spaces(c),
        "qc_marital_domain": qc_marital_domain(c),
        "qc_product_pk": qc_product_pk(p),
        "qc_product_spaces": qc_product_spaces(p),
        "qc_product_cost": qc_product_cost(p),
        "qc_product_line_domain": qc_product_line_domain(p),
        "qc_product_date_order": qc_product_date_order(p),
        "qc_raw_due_date": qc_raw_due_date(raw_sales),
        "qc_sales_date_order": qc_sales_date_order(s),
        "qc_sales_consistency": qc_sales_consistency(s),
        "qc_birthdate_range": qc_birthdate_range(d, as_of),
        "qc_gender_domain": qc_gender_domain(d),
        "qc_country_domain": qc_country_domain(loc),
        "qc_category_spaces": qc_category_spaces(cat),
        "qc_maintenance_domain": qc_maintenance_domain(cat),
    }


def gold_checks(gold: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three gold checks as lazy plans, keyed by check name."""
    dc, dp, f = gold["dim_customers"], gold["dim_products"], gold["fact_sales"]
    return {
        "qc_customer_key_unique": qc_customer_key_unique(dc),
        "qc_product_key_unique": qc_product_key_unique(dp),
        "qc_fact_integrity": qc_fact_integrity(f, dc, dp),
    }
