"""Erased customers are gone from every layer, and the sales totals stay."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridgeline.jobs import pipeline
from ridgeline.operators import joins
from ridgeline.plans import erasure
from ridgeline.plans import refresh as R
from ridgeline.plans.erasure import erase_customers
from ridgeline.plans.lasting_keys import extend_keys, lasting_keys
from ridgeline.runtime import DEFAULT_AS_OF
from ridgeline.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from ridgeline.sources.storage import Warehouse, new_run_id


def test_erased_from_every_layer(spark, tmp_path):
    empty = {n: spark.createDataFrame([], RAW_SCHEMAS[n]) for n in RAW_TABLES}
    raw = empty | {  # made up for the test: customer 7 with two numbers, its rows in all spellings, and others
        "crm_cust_info": spark.createDataFrame(
            [(7, "KX-1"), (7, " kx2 "), (None, "NASKX1"), (None, "KX3"), (8, "KX3"), (None, None), (9, "KX1"), (70, "")], "cst_id bigint, cst_key string"
        ),
        "erp_cust_az12": spark.createDataFrame([("NASKX1",), ("nask-x2",), ("KX3",), ("",), (None,)], "cid string"),
        "erp_loc_a101": spark.createDataFrame([("KX-1",), ("KX-1",), ("KX-3",)], "cid string"),
        "crm_sales_detail": spark.createDataFrame(
            [("S1", "7", 10), ("S1", " 007", 20), (None, "7", 30), ("S2", "8", 40), ("S3", "7x", 50), ("S4", None, 60)], "sls_order_num string, sls_cust_id string, sls_sales int"
        ),
    }
    raw = {n: empty[n].unionByName(df, allowMissingColumns=True) for n, df in raw.items()}
    wh, first = Warehouse(spark, str(tmp_path)), new_run_id()
    R.raise_on_failure(R.load_bronze_copy(wh, raw, first))
    R.raise_on_failure(R.load_silver(wh, R.read_layer(wh, "bronze", RAW_TABLES, first), first, DEFAULT_AS_OF))
    R.raise_on_failure(R.publish_gold(wh, first))
    extend_keys(wh, first)

    requests, run_id = spark.createDataFrame([(7,), (7,), (None,), (12345,)], "cst_id bigint"), new_run_id()
    got = {r.table_name: tuple(r)[1:] for r in erase_customers(wh, requests, run_id, DEFAULT_AS_OF).collect()}
    assert got == {
        "crm_cust_info": (3, 0, 5), "erp_cust_az12": (2, 0, 3), "erp_loc_a101": (2, 0, 1),
        "crm_sales_detail": (0, 3, 6), "crm_prd_info": (0, 0, 0), "erp_px_cat_g1v2": (0, 0, 0),
    }
    assert sorted(r[0] or "" for r in wh.read("bronze", "crm_sales_detail").select("sls_cust_id").collect()) == ["", "", "", "", "7x", "8"]
    assert wh.read("gold", "fact_sales").agg(F.sum("sales_amount")).first()[0] == wh.read("bronze", "crm_sales_detail").agg(F.sum("sls_sales")).first()[0]
    assert {r.cst_id for r in wh.read("erasures", "requests").collect()} == {7, 12345}

    assert sorted(map(tuple, lasting_keys(wh, "customers").collect())) == [(1, None), (2, 8), (3, 9), (4, 70)]

    # no version of before is left, on disk either
    assert {run for layer in R.LAYERS for name in wh.tables(layer) for run, _ in wh.committed(layer, name)} == {run_id}
    kept = {p for layer in R.LAYERS for name in wh.tables(layer) for _, p in wh.committed(layer, name)}
    assert {str(p) for layer in R.LAYERS for p in (tmp_path / layer).glob("*/v=*")} == kept
    assert wh.read("erasures", "folders_left").count() == 0

    again = erase_customers(wh, requests, new_run_id(), DEFAULT_AS_OF).collect()
    assert all((r.rows_removed, r.rows_masked) == (0, 0) for r in again)

    other = Warehouse(spark, str(tmp_path))  # as another process: it removes no folder that it has not written
    erase_customers(other, requests, new_run_id(), DEFAULT_AS_OF)
    assert other.read("erasures", "folders_left").count() > 0


def test_many_requests_meet_only_sales_lines_that_may_match(spark, monkeypatch):
    empty = {n: spark.createDataFrame([], RAW_SCHEMAS[n]) for n in RAW_TABLES}
    lines = spark.range(5000).selectExpr("concat('S', id) as sls_order_num", "if(id % 100 = 1, null, string(id)) as sls_cust_id")
    bronze = empty | {"crm_sales_detail": empty["crm_sales_detail"].unionByName(lines, allowMissingColumns=True)}
    joined, lookup = [], erasure.left_lookup
    monkeypatch.setattr(erasure, "left_lookup", lambda left, *more: joined.append(left.count()) or lookup(left, *more))
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 10)
    left = erasure.without_customers(bronze, spark.range(0, 5000, 50).toDF("key"), spark.createDataFrame([], "key string"))["crm_sales_detail"]
    assert joined[0] < 1000
    assert left.count() == 5000 and left.filter("sls_cust_id is null").count() == 150
    assert left.filter("int(sls_cust_id) % 50 = 0").count() == 0
