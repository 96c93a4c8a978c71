"""Deliveries into an existing warehouse, publishing, and the wide sales table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridgeline.jobs import pipeline, warehouse
from ridgeline.plans import delivery, gold, silver
from ridgeline.plans import refresh as R
from ridgeline.runtime import DEFAULT_AS_OF
from ridgeline.sources.raw import read_extract_lines, read_raw
from ridgeline.sources.schemas import RAW_TABLES
from ridgeline.sources.storage import new_run_id


def difference(a, b):
    a, b = (df.drop("dwh_create_date") for df in (a, b))
    return a.exceptAll(b).count() + b.exceptAll(a).count()


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_delivery_equals_a_full_load_of_the_changed_bronze(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    wh, first = pipeline._silver_run(spark, source_dir)
    lines = read_extract_lines(spark, source_dir)

    run_id = new_run_id()
    fact = delivery.apply_delivery(wh, lines, run_id, DEFAULT_AS_OF)
    bronze = R.read_layer(wh, "bronze", RAW_TABLES, run_id)
    full = silver.build_silver(bronze, DEFAULT_AS_OF)
    refreshed = R.read_layer(wh, "silver", RAW_TABLES, run_id)
    assert {n: difference(refreshed[n], full[n]) for n in RAW_TABLES} == dict.fromkeys(RAW_TABLES, 0)
    assert difference(fact, gold.build_gold(full)["fact_sales"]) == 0

    old = R.read_layer(wh, "silver", RAW_TABLES, first)
    again = new_run_id()
    delivery.deliver_bronze(wh, lines, again)
    for row in delivery.refresh_silver(wh, again, DEFAULT_AS_OF).collect():
        assert (row.rows_added, row.rows_removed) == (0, 0), row
        assert row.row_count == refreshed[row.table_name].count()
    changes = {n: delivery.changed_rows(n, old[n], refreshed[n], wh.read("changes", n, run_id)).first() for n in RAW_TABLES}
    for name, row in changes.items():
        bare = [df.drop("dwh_create_date") for df in (refreshed[name], old[name])]
        assert row.rows_added == bare[0].exceptAll(bare[1]).count()
        assert row.rows_removed == bare[1].exceptAll(bare[0]).count()


def test_delivered_keys_are_found_once(spark, tiny_dir, monkeypatch):
    """Sales lines are replaced by the stored keys of the delivery, not by keys found in its lines again."""
    wh, _ = pipeline._silver_run(spark, tiny_dir)
    used, search = [], delivery.with_keys
    monkeypatch.setattr(delivery, "with_keys", lambda rows, key, keys, how="left_semi": used.append((rows.columns, keys)) or search(rows, key, keys, how))
    run_id = new_run_id()
    delivery.deliver_bronze(wh, read_extract_lines(spark, tiny_dir), run_id)
    keys = [keys for columns, keys in used if "sls_order_num" in columns]
    assert keys and all("/changes/crm_sales_detail/" in file for df in keys for file in df.inputFiles())


def test_lines_without_key_are_kept_aside(spark, tiny_dir):
    wh, _ = pipeline._silver_run(spark, tiny_dir)
    rows = [  # made up for the test
        (1, "erp/LOC_A101_0000.csv", 1, "cid,cntry"),
        (2, "erp/LOC_A101_0000.csv", 2, ",DE"),
        (3, "erp/LOC_A101_0000.csv", 3, "KX-1,DE"),
        (4, "erp/LOC_A101_0000.csv", 4, "KX1,US"),
        (5, "erp/LOC_A101_0000.csv", 5, "KX1"),
    ]
    run_id = new_run_id()
    delivery.deliver_bronze(wh, spark.createDataFrame(rows, "line_id bigint, file_path string, line_no bigint, line string"), run_id)
    aside = wh.read("bronze", "quarantine", run_id).select("line_id", "reason").collect()
    assert sorted(map(tuple, aside)) == [(2, "no_key"), (5, "field_count")]
    own = wh.read("bronze", "erp_loc_a101", run_id).filter("replace(cid, '-', '') = 'KX1'").collect()
    assert [tuple(r) for r in own] == [("KX1", "US")]


def test_gold_views_switch_with_one_table(spark, tiny_dir):
    described = pipeline.publish_layers(spark, tiny_dir, "switching").collect()
    assert len({(r.layer, r.object_name) for r in described}) == 15
    assert {r.object_type for r in described if r.layer == "gold"} == {"view"}
    fact = warehouse.fact_sales(spark, tiny_dir)
    assert difference(spark.table("switching_gold.fact_sales"), fact) == 0

    releases = spark.table("switching_releases.gold").collect()
    again = pipeline.publish_layers(spark, tiny_dir, "switching").collect()
    assert again == described
    assert not set(releases) & set(spark.table("switching_releases.gold").collect())


def test_sales_mart_keeps_the_fact_and_names_products(spark, odd_dir):
    mart, fact = pipeline.sales_mart(spark, odd_dir), warehouse.fact_sales(spark, odd_dir)
    totals = [F.count(F.lit(1)), F.sum("sales_amount"), F.sum("quantity"), F.count("product_key")]
    assert mart.withColumn("product_key", F.col("product_number")).agg(*totals).first()[:3] == fact.agg(*totals).first()[:3]
    names = read_raw(spark, odd_dir, "crm_prd_info").select(F.col("prd_id").alias("product_id"), F.trim("prd_nm").alias("product_name"))
    named = mart.filter("product_name is not null").select("product_id", "product_name").distinct()
    assert named.count() > 0
    assert named.exceptAll(names.distinct()).count() == 0
