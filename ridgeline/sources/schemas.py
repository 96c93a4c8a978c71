"""Schemas of the six extracts and of the silver and gold tables.

Extracts bind by position, so the column order here is the order of the
fields in the delivered files.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

#: Raw extract tables (bronze): name -> DDL, in file field order.
RAW_SCHEMAS: dict[str, str] = {
    "crm_cust_info": (
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"
    ),
    "crm_prd_info": (
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"
    ),
    "crm_sales_detail": (
        "sls_order_num string, sls_prd_key string, sls_cust_id string, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    ),
    "erp_cust_az12": "cid string, bdate date, gen string",
    "erp_loc_a101": "cid string, cntry string",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string",
}

#: Load order of the raw tables (also the order of the silver load).
RAW_TABLES: tuple[str, ...] = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_detail",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)

#: Delivered file stem -> raw table it loads.
EXTRACT_FILES: dict[str, str] = {
    "cust_info": "crm_cust_info",
    "prd_info": "crm_prd_info",
    "sales_details": "crm_sales_detail",
    "CUST_AZ12": "erp_cust_az12",
    "LOC_A101": "erp_loc_a101",
    "PX_CAT_G1V2": "erp_px_cat_g1v2",
}

SILVER_SCHEMAS: dict[str, str] = {
    "crm_cust_info": (
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date, "
        "dwh_create_date timestamp_ntz"
    ),
    "crm_prd_info": (
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, "
        "prd_line string, prd_start_dt date, prd_end_dt date, dwh_create_date timestamp_ntz"
    ),
    "crm_sales_detail": (
        "sls_order_num string, sls_prd_key string, sls_cust_id string, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, "
        "dwh_create_date timestamp_ntz"
    ),
    "erp_cust_az12": "cid string, bdate date, gen string, dwh_create_date timestamp_ntz",
    "erp_loc_a101": "cid string, cntry string, dwh_create_date timestamp_ntz",
    "erp_px_cat_g1v2": (
        "id string, cat string, subcat string, maintenance string, dwh_create_date timestamp_ntz"
    ),
}

GOLD_SCHEMAS: dict[str, str] = {
    "dim_customers": (
        "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
        "last_name string, marital_status string, country string, gender string, "
        "birthdate date, create_date date"
    ),
    "dim_products": (
        "product_key bigint, product_id bigint, product_number string, product_name string, "
        "category_id string, category string, subcategory string, maintenance string, "
        "cost int, product_line string, start_date date"
    ),
    "fact_sales": (
        "order_number string, customer_key bigint, product_key bigint, order_date date, "
        "ship_date date, due_date date, sales_amount int, quantity int, price int"
    ),
}

#: Longest text a stored field may hold.
MAX_TEXT_LENGTH = 50


def struct(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)
