"""Gold layer: customer and product dimensions and the sales fact.

Dimensions get consecutive surrogate keys in order of their business id, ties
broken by every other output column, so keys are unique even where a
duplicate ERP match multiplies a customer.  The fact keeps every cleansed
sales line; a line matching several dimension rows is multiplied, an
unmatched line keeps a null key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.functions import read_integer, text_key
from ridgeline.operators import consecutive_numbers, left_lookup

DIM_CUSTOMER_COLUMNS = [
    "customer_key", "customer_id", "customer_number", "first_name", "last_name",
    "marital_status", "country", "gender", "birthdate", "create_date",
]
DIM_PRODUCT_COLUMNS = [
    "product_key", "product_id", "product_number", "product_name", "category_id",
    "category", "subcategory", "maintenance", "cost", "product_line", "start_date",
]
FACT_COLUMNS = [
    "order_number", "customer_key", "product_key", "order_date", "ship_date",
    "due_date", "sales_amount", "quantity", "price",
]


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers enriched with ERP birth date, gender and country,
    before numbering.  CRM gender wins unless it is Unknown."""
    demo = demographics.select(text_key(F.col("cid")).alias("_rl_demo_key"), "bdate", "gen")
    loc = locations.select(text_key(F.col("cid")).alias("_rl_loc_key"), "cntry")
    key = text_key(F.col("cst_key"))
    joined = left_lookup(customers, key, demo, "_rl_demo_key")
    joined = left_lookup(joined, key, loc, "_rl_loc_key")
    crm_gender = F.col("cst_gndr")
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("cntry").alias("country"),
        F.when(crm_gender != "Unknown", crm_gender)
        .otherwise(F.coalesce(F.col("gen"), F.lit("Unknown")))
        .alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension keyed 1..N by customer id."""
    rows = customer_rows(customers, demographics, locations)
    keyed = consecutive_numbers(rows, [F.col("customer_id").asc_nulls_first()], "customer_key")
    return keyed.select(*DIM_CUSTOMER_COLUMNS)


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category, before numbering."""
    cats = categories.select(text_key(F.col("id")).alias("_rl_cat_key"), "cat", "subcat", "maintenance")
    current = products.filter(F.col("prd_end_dt").isNull())
    joined = left_lookup(current, text_key(F.col("cat_id")), cats, "_rl_cat_key")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension keyed 1..N by product (version) id."""
    rows = product_rows(products, categories)
    keyed = consecutive_numbers(rows, [F.col("product_id").asc_nulls_first()], "product_key")
    return keyed.select(*DIM_PRODUCT_COLUMNS)


def resolve_sales(sales: DataFrame, dim_cust: DataFrame, dim_prod: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Sales lines joined to every matching customer and current product row.

    The customer id is text read as an integer; the product number matches
    ignoring case and trailing spaces.  Keeps the sales columns plus
    ``customer_key``, ``product_key`` and the dimension columns named in
    ``carry``.
    """
    cust_cols = [c for c in DIM_CUSTOMER_COLUMNS[1:] if c in carry]
    prod_cols = [c for c in DIM_PRODUCT_COLUMNS[1:] if c in carry]
    cust = dim_cust.select("customer_key", F.col("customer_id").alias("_rl_cust_id"), *cust_cols)
    prod = dim_prod.select("product_key", text_key(F.col("product_number")).alias("_rl_prod_key"), *prod_cols)
    lookups = [(read_integer(F.col("sls_cust_id")), cust, "_rl_cust_id"), (text_key(F.col("sls_prd_key")), prod, "_rl_prod_key")]
    if not prod_cols:  # the few products first, so that their short keys replace the numbers in the larger join
        lookups.reverse()
    out = sales
    for key, dimension, column in lookups:
        out = left_lookup(out, key, dimension, column)
    return out.drop("_rl_cust_id", "_rl_prod_key")


def fact_sales(sales: DataFrame, dim_cust: DataFrame, dim_prod: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Sales fact with both surrogate keys.

    ``carry`` adds dimension columns that a report needs.  They come from the
    lookup that finds the keys, so the fact is not joined to a dimension again.
    """
    return resolve_sales(sales, dim_cust, dim_prod, carry).select(
        F.col("sls_order_num").alias("order_number"),
        "customer_key",
        "product_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *carry,
    )


#: Dimension columns of the wide sales table.
MART_COLUMNS = [
    *DIM_CUSTOMER_COLUMNS[1:-1], "product_id", "product_number", "product_name",
    "category", "subcategory", "maintenance", "cost", "product_line",
]


def sales_mart(silver: Mapping[str, DataFrame]) -> DataFrame:
    """One wide row per fact row, with the details of its customer and product
    instead of their keys.  Product names are as good as those in ``silver``."""
    return build_gold(silver, MART_COLUMNS)["fact_sales"].drop("customer_key", "product_key")


def build_gold(silver: Mapping[str, DataFrame], carry: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The three gold tables from the silver tables, the fact with the
    dimension columns named in ``carry``."""
    dc = dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    dp = dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    return {"dim_customers": dc, "dim_products": dp, "fact_sales": fact_sales(silver["crm_sales_detail"], dc, dp, carry)}
