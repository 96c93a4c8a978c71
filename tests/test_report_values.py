"""Reports over a handful of made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.types import StructType

from ridgeline.jobs import reports
from ridgeline.sources.schemas import RAW_SCHEMAS

d = dt.date
START = dt.datetime(2020, 1, 1)
ROWS = {
    "crm_cust_info": [
        (1, "KX1", "Ann", "Lee", "S", "F", d(2020, 1, 1)),
        (1, "KX1", "Ann", "Lee", "S", "F", d(2020, 1, 1)),
        (2, "KX2", "Bo", "Ray", "M", "M", d(2020, 1, 1)),
        (3, "KX3", "Cy", "Orr", None, None, d(2020, 1, 1)),
    ],
    "crm_prd_info": [
        (1, "AC-BT-P1", "Bottle", 3, "S", START, None),
        (2, "AC-BT-P1", "Bottle", 4, "S", dt.datetime(2024, 1, 1), None),
        (3, "BK-RD-P2", "Bike", 100, "R", START, None),
    ],
    "crm_sales_detail": [
        ("SO1", "P1", "1", 20230105, 20230107, 20230110, 10, 1, 10),
        ("SO1", "p2 ", "1", 20230105, 20230112, 20230110, 400, 2, 200),  # shipped late
        ("SO2", "P1", "2", 20240210, None, 20240220, 20, 2, 10),
        ("SO3", "P1", " 01", 20240301, 20240302, 20240310, 10, 1, 10),
        ("SO4", "ZZ", "x", 0, 0, 0, 5, 1, 5),  # no date, customer or product
    ],
    "erp_cust_az12": [("NASKX1", d(1990, 5, 5), "F"), ("KX2", d(1960, 1, 2), "Male")],
    "erp_loc_a101": [("KX-1", "DE"), ("KX-2", " USA")],
    "erp_px_cat_g1v2": [("AC_BT", "Accessories", "Bottles", "No"), ("BK_RD", "Bikes", "Road", "Yes")],
}
JAN, FEB, MAR = d(2023, 1, 1), d(2024, 2, 1), d(2024, 3, 1)

EXPECTED = {
    "sales_by_month": (
        "order_month date, orders bigint, lines bigint, quantity bigint, revenue bigint",
        [(JAN, 1, 2, 3, 410), (FEB, 1, 1, 2, 20), (MAR, 1, 1, 1, 10), (None, 1, 1, 1, 5)],
    ),
    "revenue_by_category": (
        "category string, subcategory string, lines bigint, quantity bigint, revenue bigint",
        [("Accessories", "Bottles", 3, 4, 40), ("Bikes", "Road", 1, 2, 400), (None, None, 1, 1, 5)],
    ),
    "top_products_by_revenue": ("rank int, product_number string, revenue bigint, quantity bigint", [(1, "P2", 400, 2), (2, "P1", 40, 4)]),
    "customer_order_summary": (
        "customer_key bigint, customer_id bigint, first_order_date date, last_order_date date, orders bigint, lines bigint, revenue bigint",
        [(1, 1, d(2023, 1, 5), d(2024, 3, 1), 2, 3, 420), (2, 2, d(2024, 2, 10), d(2024, 2, 10), 1, 1, 20)],
    ),
    "sales_by_country": ("country string, customers bigint, orders bigint, revenue bigint", [("Germany", 1, 2, 420), ("United States", 1, 1, 20), (None, 0, 1, 5)]),
    "new_customers_by_month": ("first_order_month date, new_customers bigint", [(JAN, 1), (FEB, 1)]),
    "repeat_purchase_rate": ("order_year int, active_customers bigint, returning_customers bigint, returning_share double", [(2023, 1, 0, 0.0), (2024, 2, 1, 0.5)]),
    "order_totals": (
        "order_number string, order_date date, lines bigint, units bigint, amount bigint, distinct_products bigint",
        [("SO1", d(2023, 1, 5), 2, 3, 410, 2), ("SO2", d(2024, 2, 10), 1, 2, 20, 1), ("SO3", d(2024, 3, 1), 1, 1, 10, 1), ("SO4", None, 1, 1, 5, 1)],
    ),
    "shipping_lead_times": (
        "order_month date, lines bigint, avg_ship_days double, late_lines bigint, missing_ship bigint",
        [(JAN, 2, 4.5, 1, 0), (FEB, 1, None, 0, 1), (MAR, 1, 1.0, 0, 0)],
    ),
    "product_cost_history": (
        "product_number string, versions bigint, first_start date, last_start date, min_cost int, max_cost int, current_versions bigint",
        [("P1", 2, d(2020, 1, 1), d(2024, 1, 1), 3, 4, 1), ("P2", 1, d(2020, 1, 1), d(2020, 1, 1), 100, 100, 1)],
    ),
    "product_sales_as_of_version": (
        "prd_id bigint, product_number string, lines bigint, revenue bigint, cost_total bigint, margin bigint",
        [(1, "P1", 1, 10, 3, 7), (2, "P1", 2, 30, 12, 18), (3, "P2", 1, 400, 200, 200)],
    ),
    "key_match_rates": (
        "metric string, value bigint",
        [("customers", 3), ("customers_with_demographics", 2), ("customers_with_location", 2), ("sales_lines", 5), ("lines_with_customer", 4), ("lines_with_product", 4)],
    ),
    "unmatched_sales_keys": ("key_type string, key_value string, lines bigint", [("product", "ZZ", 1), ("customer", "x", 1)]),
    "duplicate_rows_report": (
        "table_name string, rows bigint, distinct_rows bigint, repeated_rows bigint",
        [("crm_cust_info", 4, 3, 1), ("crm_prd_info", 3, 3, 0), ("crm_sales_detail", 5, 5, 0), ("erp_cust_az12", 2, 2, 0), ("erp_loc_a101", 2, 2, 0), ("erp_px_cat_g1v2", 2, 2, 0)],
    ),
    "monthly_running_revenue": (
        "category string, order_month date, revenue bigint, running_revenue bigint",
        [("Accessories", JAN, 10, 10), ("Accessories", FEB, 20, 30), ("Accessories", MAR, 10, 40), ("Bikes", JAN, 400, 400)],
    ),
    "category_yearly_growth": (
        "category string, order_year int, revenue bigint, prev_revenue bigint, growth double",
        [("Accessories", 2023, 10, None, None), ("Accessories", 2024, 30, 10, 2.0), ("Bikes", 2023, 400, None, None)],
    ),
    "customer_age_bands": ("age_band string, customers bigint, revenue bigint", [("25_34", 1, 420), ("55_64", 1, 20), ("unknown", 1, 0)]),
    "customer_profile_mix": ("gender string, marital_status string, customers bigint", [("Female", "Single", 1), ("Male", "Married", 1), ("Unknown", "Unknown", 1)]),
    "rfm_scores": (
        "customer_id bigint, recency_days int, frequency bigint, monetary bigint, r_score int, f_score int, m_score int",
        [(1, 306, 2, 420, 5, 5, 5), (2, 326, 1, 20, 3, 3, 3)],
    ),
    "frequent_product_sets": ("items array<string>, size int, orders bigint", [(["P1"], 1, 3), (["P2"], 1, 1), (["P1", "P2"], 2, 1), (["ZZ"], 1, 1)]),
    "customer_identity_clusters": (
        "source string, value string, cluster string",
        [(s, v, f"crm_id:{n}") for n in (1, 2) for s, v in (("crm_id", f"{n}"), ("crm_key", f"KX{n}"), ("erp_loc", f"KX-{n}"), ("sales", f"{n}"))]
        + [("erp_demo", "NASKX1", "crm_id:1"), ("erp_demo", "KX2", "crm_id:2"), ("sales", " 01", "crm_id:1")]
        + [("crm_id", "3", "crm_id:3"), ("crm_key", "KX3", "crm_id:3"), ("sales", "x", "sales:x")],
    ),
}


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("raw"))
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, source_dir, name):
    ddl, rows = EXPECTED[name]
    got = getattr(reports, name)(spark, source_dir)
    assert [(f.name, f.dataType.simpleString()) for f in got.schema] == [(f.name, f.dataType.simpleString()) for f in StructType.fromDDL(ddl)]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, rows))


def test_column_profile(spark, source_dir):
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in reports.column_null_profile(spark, source_dir).collect()}
    assert len(got) == sum(len(StructType.fromDDL(ddl)) for name, ddl in RAW_SCHEMAS.items() if name in ROWS)
    assert got["crm_cust_info", "cst_gndr"] == (4, 1, 0, 2) and got["crm_sales_detail", "sls_ship_dt"] == (5, 1, 0, 4)
