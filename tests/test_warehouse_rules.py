"""Silver and gold rules on small hand-built tables."""

from __future__ import annotations

import datetime as dt


from pyspark.sql import functions as F

from ridgeline.plans import gold, quality, silver
from ridgeline.runtime import DEFAULT_AS_OF
from ridgeline.sources.schemas import RAW_SCHEMAS

D = dt.date
TS = dt.datetime


def raw(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def test_customer_dedup_keeps_earliest_and_null_date_wins(spark):
    rows = [
        (1, "K1", "A", "B", "S", "M", D(2020, 6, 1)),
        (1, "K1", "A", "B", "S", "M", D(2020, 1, 1)),
        (2, "K2", " Ann ", "Lee ", "m", "f", D(2020, 6, 1)),
        (2, "K2", "Bob", "Lee", "m", "f", None),
        (None, "K3", "C", "D", "S", "F", D(2020, 1, 1)),
    ]
    out = silver.silver_customers(raw(spark, "crm_cust_info", rows), DEFAULT_AS_OF).orderBy("cst_id").collect()
    assert [(r.cst_id, r.cst_create_date, r.cst_firstname) for r in out] == [(1, D(2020, 1, 1), "A"), (2, None, "Bob")]
    assert out[1].cst_marital_status == "Married" and out[1].cst_gndr == "Female"


def test_product_end_dates_follow_next_start(spark):
    rows = [
        (1, "C1-S2-PR-9", "x", 5, "M", TS(2020, 1, 1), None),
        (2, "C1-S2-PR-9", "x", None, "r", TS(2021, 1, 1), TS(2000, 1, 1)),
        (3, "C1-S2-QQ", "y", 1, "S", TS(2020, 1, 1), None),
        (4, "c1-s2-qq ", "y", 1, "S", TS(2020, 1, 1), None),
        (5, "C1", None, 1, None, TS(2020, 1, 1), None),
    ]
    out = {r.prd_id: r for r in silver.silver_products(raw(spark, "crm_prd_info", rows), DEFAULT_AS_OF).collect()}
    assert (out[1].prd_end_dt, out[2].prd_end_dt) == (D(2020, 12, 31), None)
    assert (out[1].cat_id, out[1].prd_key, out[2].prd_cost, out[2].prd_line) == ("C1_S2", "PR-9", 0, "Road")
    # Equal starts under one key (case and trailing spaces ignored): the first ends before it starts.
    assert (out[3].prd_end_dt, out[4].prd_end_dt) == (D(2019, 12, 31), None)
    assert (out[5].cat_id, out[5].prd_key, out[5].prd_line) == ("C1", "", "unknown")
    flagged = quality.qc_product_date_order(silver.silver_products(raw(spark, "crm_prd_info", rows), DEFAULT_AS_OF))
    assert [r.prd_id for r in flagged.collect()] == [3]


def test_birth_dates_outside_range_become_null(spark):
    rows = [("NAS1", D(1924, 12, 30), "F"), ("2", D(2025, 1, 1), "M"), ("3", D(1924, 12, 29), None), ("4", D(2025, 1, 2), "x")]
    out = silver.silver_demographics(raw(spark, "erp_cust_az12", rows), DEFAULT_AS_OF).collect()
    assert [r.bdate for r in out] == [D(1924, 12, 30), D(2025, 1, 1), None, None]
    assert [r.cid for r in out][0] == "1"


def _silver_set(spark, customers, demo, locations, products, categories, sales):
    as_of = DEFAULT_AS_OF
    return {
        "crm_cust_info": silver.silver_customers(raw(spark, "crm_cust_info", customers), as_of),
        "erp_cust_az12": silver.silver_demographics(raw(spark, "erp_cust_az12", demo), as_of),
        "erp_loc_a101": silver.silver_locations(raw(spark, "erp_loc_a101", locations), as_of),
        "crm_prd_info": silver.silver_products(raw(spark, "crm_prd_info", products), as_of),
        "erp_px_cat_g1v2": silver.silver_categories(raw(spark, "erp_px_cat_g1v2", categories), as_of),
        "crm_sales_detail": silver.silver_sales(raw(spark, "crm_sales_detail", sales), as_of),
    }


def test_star_schema_multiplies_duplicate_matches(spark):
    customers = [(7, "CU7", "A", "B", "S", "M", D(2020, 1, 1)), (8, "CU8", "C", "D", "M", "X", D(2020, 1, 1)),
                 (9, "CU9", "E", "F", "M", "X", D(2020, 1, 1))]
    demo = [("NASCU8", D(1980, 1, 1), "F")]
    locations = [("CU-7", "DE"), ("CU7", "US")]
    products = [(1, "C1-S1-PR-9", "a", 1, "M", TS(2020, 1, 1), None), (2, "C2-S1-PR-9", "b", 1, "M", TS(2020, 1, 1), None)]
    categories = [("C1_S1", "Bikes", "Road", "Yes"), ("c2_s1 ", "Bikes", "Mountain", "No")]
    sales = [("SO1", "pr-9 ", "007", 20200105, 20200110, 20200115, 10, 1, 10),
             ("SO2", "PR-9", "999", 20200105, 20200110, 20200115, 10, 1, 10)]
    s = _silver_set(spark, customers, demo, locations, products, categories, sales)
    g = gold.build_gold(s)
    dc = g["dim_customers"].orderBy("customer_key").collect()
    assert [(r.customer_key, r.customer_id, r.country) for r in dc] == [
        (1, 7, "Germany"), (2, 7, "United States"), (3, 8, None), (4, 9, None)]
    # CRM gender wins unless Unknown; then ERP gender, else Unknown.
    assert [r.gender for r in dc] == ["Male", "Male", "Female", "Unknown"]
    dp = g["dim_products"].orderBy("product_key").collect()
    assert [(r.product_key, r.product_number, r.category_id, r.subcategory) for r in dp] == [
        (1, "PR-9", "C1_S1", "Road"), (2, "PR-9", "C2_S1", "Mountain")]
    fact = g["fact_sales"].collect()
    # '007' resolves to customer 7 (two rows) and two current products: 4 rows; '999' keeps a null customer.
    assert sorted((r.order_number, r.customer_key, r.product_key) for r in fact if r.order_number == "SO1") == [
        ("SO1", 1, 1), ("SO1", 1, 2), ("SO1", 2, 1), ("SO1", 2, 2)]
    assert sorted((r.customer_key, r.product_key) for r in fact if r.order_number == "SO2") == [(None, 1), (None, 2)]
    orphans = quality.qc_fact_integrity(g["fact_sales"], g["dim_customers"], g["dim_products"]).collect()
    assert {r.order_number for r in orphans} == {"SO2"}
    assert quality.qc_customer_key_unique(g["dim_customers"]).count() == 0


def test_quality_checks_catch_defects(spark):
    cust = silver.silver_customers(
        raw(spark, "crm_cust_info", [(1, " K", "a", "b", "S", "M", D(2020, 1, 1)), (2, "K ", "a", "b", "S", "M", None)]),
        DEFAULT_AS_OF,
    )
    assert [r.cst_key for r in quality.qc_customer_spaces(cust).collect()] == [" K"]
    dup = spark.createDataFrame([(1,), (1,), (None,), (3,)], "cst_id bigint")
    assert sorted((r.cst_id or 0, r.duplicate_count) for r in quality.qc_customer_pk(dup).collect()) == [(0, 1), (1, 2)]
    sales = raw(spark, "crm_sales_detail", [("S", "P", "1", 1, 1, 0, 1, 1, 1), ("S", "P", "1", 1, 1, 20600101, 1, 1, 1),
                                           ("S", "P", "1", 1, 1, 20240101, 1, 1, 1), ("S", "P", "1", 1, 1, None, 1, 1, 1)])
    assert sorted(r.sls_due_dt or 0 for r in quality.qc_raw_due_date(sales).collect()) == [0, 20600101]
    demo = spark.createDataFrame([(D(1923, 5, 1),), (D(1923, 5, 1),), (D(1990, 1, 1),), (D(2030, 1, 1),)], "bdate date")
    assert sorted(r.bdate for r in quality.qc_birthdate_range(demo, DEFAULT_AS_OF).collect()) == [D(1923, 5, 1), D(2030, 1, 1)]


def test_domain_profile_groups_by_text_key_and_shows_smallest_spelling(spark):
    df = spark.createDataFrame([("Yes",), ("yes ",), ("YES",), (None,), ("No",)], "maintenance string")
    got = sorted((r.maintenance or "") for r in quality.qc_maintenance_domain(df).collect())
    assert got == ["", "No", "YES"]


def test_country_domain_is_sorted_ignoring_case(spark):
    df = spark.createDataFrame([("peru",), ("Chile",), (None,), ("Austria",)], "cntry string")
    assert [r.cntry for r in quality.qc_country_domain(df).collect()] == [None, "Austria", "Chile", "peru"]


def test_sales_consistency_is_sorted_nulls_first(spark):
    df = spark.createDataFrame([(5, 1, 4), (None, 1, 1), (2, 2, 2), (2, 1, 1), (5, 1, 4)],
                               "sls_sales int, sls_quantity int, sls_price int")
    out = [tuple(r) for r in quality.qc_sales_consistency(df).collect()]
    assert out == [(None, 1, 1), (2, 1, 1), (2, 2, 2), (5, 1, 4)]


def test_always_empty_checks_still_detect_defects(spark, tiny_dir):
    from ridgeline.jobs.warehouse import gold_tables, silver_tables

    g = gold_tables(spark, tiny_dir)
    dc, dp = g["dim_customers"], g["dim_products"]
    assert quality.qc_customer_key_unique(dc).count() == 0
    assert quality.qc_product_key_unique(dp).count() == 0
    # A second copy of every row whose key is divisible by 10 must be reported.
    dc2 = dc.unionByName(dc.filter(F.col("customer_key") % 10 == 0))
    dp2 = dp.unionByName(dp.filter(F.col("product_key") % 10 == 0))
    assert quality.qc_customer_key_unique(dc2).count() == dc.filter(F.col("customer_key") % 10 == 0).count() > 0
    assert quality.qc_product_key_unique(dp2).count() == dp.filter(F.col("product_key") % 10 == 0).count() > 0
    s = silver_tables(spark, tiny_dir)
    assert quality.qc_product_spaces(s["crm_prd_info"]).count() == 0
    names = spark.createDataFrame([(" Bottle",), ("Bottle ",), (None,)], "prd_nm string")
    assert [r.prd_nm for r in quality.qc_product_spaces(names).collect()] == [" Bottle"]
    assert quality.qc_customer_pk(s["crm_cust_info"]).count() == 0
    assert quality.qc_birthdate_range(s["erp_cust_az12"], DEFAULT_AS_OF).count() == 0
