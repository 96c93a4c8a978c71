"""Silver layer: one cleansed table per raw extract.

Each build reads one raw table and no other table, so the six builds are
independent.  ``load_time`` stamps ``dwh_create_date`` on every row; it is
fixed once per run so that every silver table of a run carries the same time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions import (
    decode_codes,
    decode_synonyms,
    int_to_date,
    repair_amount,
    repair_price,
    standardize_values,
    strip_prefix,
    text_key,
)
from ridgeline.operators import keep_first, validity_end_date

# Code maps of the source systems (labels exactly as published, including the
# lower-case "unknown" of the product line).
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CRM_GENDER = {"M": "Male", "F": "Female"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales"}
ERP_GENDER = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}
COUNTRY = {"Germany": ["DE"], "United States": ["US", "USA"]}

#: Earliest birth date kept by the demographics cleansing.
BIRTHDATE_FLOOR = dt.date(1924, 12, 30)


def load_time(as_of: dt.datetime) -> Column:
    """The run's load time as a ``timestamp_ntz`` literal.  It is built from
    text so that no session or machine time zone can shift it."""
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def clean_customer_columns() -> list[Column]:
    """The customer cleansing as one projection over raw columns."""
    return [
        F.col("cst_id"),
        F.col("cst_key"),
        F.trim("cst_firstname").alias("cst_firstname"),
        F.trim("cst_lastname").alias("cst_lastname"),
        decode_codes(F.col("cst_marital_status"), MARITAL_STATUS, "Unknown").alias("cst_marital_status"),
        decode_codes(F.col("cst_gndr"), CRM_GENDER, "Unknown").alias("cst_gndr"),
        F.col("cst_create_date"),
    ]


def silver_customers(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Customers: drop rows without id, keep the earliest version per id
    (a null create date counts as earliest), trim names, decode codes.
    ``cst_key`` is kept as delivered."""
    order = [
        F.col("cst_create_date").asc_nulls_first(),
        *(F.col(c).asc_nulls_first() for c in
          ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")),
    ]
    first = keep_first(raw.filter(F.col("cst_id").isNotNull()), ["cst_id"], order)
    return first.select(*clean_customer_columns(), load_time(as_of).alias("dwh_create_date"))


def customers_as_of(raw: DataFrame, date: dt.date, as_of: dt.datetime) -> DataFrame:
    """Customers as they stood on ``date``: of each id the last version created
    by then (one without a date is the oldest), cleansed by the same rules.
    Customers that came later are left out."""
    created = F.col("cst_create_date")
    known = raw.filter(F.col("cst_id").isNotNull() & (created.isNull() | (created <= F.lit(date))))
    newest = [F.col(c).desc_nulls_last() for c in
              ("cst_create_date", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")]
    return keep_first(known, ["cst_id"], newest).select(*clean_customer_columns(), load_time(as_of).alias("dwh_create_date"))


def product_key_parts(key: Column) -> tuple[Column, Column]:
    """Category id (characters 1-5, dashes to underscores) and product number
    (characters 7 on) of a raw product key."""
    return F.replace(F.substring(key, 1, 5), F.lit("-"), F.lit("_")), F.substring(key, 7, 1 << 30)


def silver_products(raw: DataFrame, as_of: dt.datetime, carry_name: bool = False) -> DataFrame:
    """Product versions: split the raw key into category id and product number,
    default a missing cost to 0, decode the line, and rebuild end dates from the next
    version's start.  The delivered end date is not carried, and the name only
    with ``carry_name``, without spaces around it."""
    order = [F.col(c).asc_nulls_first() for c in
             ("prd_start_dt", "prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt", "prd_key")]
    ended = validity_end_date(
        raw, text_key(F.col("prd_key")), order, F.col("prd_start_dt"), "_rl_end"
    )
    category, number = product_key_parts(F.col("prd_key"))
    return ended.select(
        "prd_id",
        category.alias("cat_id"),
        number.alias("prd_key"),
        (F.trim("prd_nm") if carry_name else F.lit(None).cast("string")).alias("prd_nm"),
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        decode_codes(F.col("prd_line"), PRODUCT_LINE, "unknown").alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.col("_rl_end").alias("prd_end_dt"),
        load_time(as_of).alias("dwh_create_date"),
    )


def clean_sales_columns(raw: DataFrame, strict_dates: bool = False) -> list[Column]:
    """The sales cleansing as one projection over raw columns (no shuffle).

    With ``strict_dates`` an impossible calendar date fails the build instead
    of becoming null."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return [
        F.col("sls_order_num"),
        F.col("sls_prd_key"),
        F.col("sls_cust_id"),
        int_to_date(F.col("sls_order_dt"), strict_dates).alias("sls_order_dt"),
        int_to_date(F.col("sls_ship_dt"), strict_dates).alias("sls_ship_dt"),
        int_to_date(F.col("sls_due_dt"), strict_dates).alias("sls_due_dt"),
        repair_amount(s, q, p).alias("sls_sales"),
        q.alias("sls_quantity"),
        repair_price(s, q, p).alias("sls_price"),
    ]


def silver_sales(raw: DataFrame, as_of: dt.datetime, strict_dates: bool = False) -> DataFrame:
    """Sales lines: parse the three integer dates, repair amount and price
    from the raw values; every line is kept."""
    return raw.select(*clean_sales_columns(raw, strict_dates), load_time(as_of).alias("dwh_create_date"))


def silver_categories(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Product categories, copied unchanged."""
    return raw.select("id", "cat", "subcat", "maintenance", load_time(as_of).alias("dwh_create_date"))


def location_number(cid: Column) -> Column:
    """The customer number of a location: every dash dropped."""
    return F.replace(cid, F.lit("-"), F.lit(""))


def demographics_number(cid: Column) -> Column:
    """The customer number of a demographics row: a leading NAS dropped once."""
    return strip_prefix(cid, "NAS")


def silver_locations(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Customer locations: drop every dash from the customer number and
    standardize the country."""
    return raw.select(
        location_number(F.col("cid")).alias("cid"),
        standardize_values(F.col("cntry"), COUNTRY, "Unknown").alias("cntry"),
        load_time(as_of).alias("dwh_create_date"),
    )


def plausible_birthdate(bdate: Column, as_of: dt.datetime) -> Column:
    """A birth date from the floor to the as-of date; else null."""
    return F.when((bdate >= F.lit(BIRTHDATE_FLOOR)) & (bdate <= F.lit(as_of.date())), bdate)


def silver_demographics(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Demographics: strip a leading NAS once, null birth dates before the
    floor or after the as-of date, decode gender."""
    return raw.select(
        demographics_number(F.col("cid")).alias("cid"),
        plausible_birthdate(F.col("bdate"), as_of).alias("bdate"),
        decode_synonyms(F.col("gen"), ERP_GENDER, "Unknown").alias("gen"),
        load_time(as_of).alias("dwh_create_date"),
    )


#: Raw table -> its silver build, in load order.
SILVER_BUILDS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_detail": silver_sales,
    "erp_px_cat_g1v2": silver_categories,
    "erp_loc_a101": silver_locations,
    "erp_cust_az12": silver_demographics,
}


def build_silver(
    raw: dict[str, DataFrame], as_of: dt.datetime, strict_dates: bool = False
) -> dict[str, DataFrame]:
    """All six silver tables from the raw tables, keyed by raw table name, in
    load order.  ``strict_dates`` makes impossible sales dates fail the sales
    build, as the source system's load does."""
    out = {}
    for name, build in SILVER_BUILDS.items():
        if name == "crm_sales_detail":
            out[name] = silver_sales(raw[name], as_of, strict_dates)
        else:
            out[name] = build(raw[name], as_of)
    return out
