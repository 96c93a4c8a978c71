"""Versioned storage, failure capture, audit and restart of a refresh."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ridgeline.plans import refresh as R
from ridgeline.runtime import DEFAULT_AS_OF
from ridgeline.sources.raw import read_raw_tables
from ridgeline.sources.schemas import RAW_SCHEMAS
from ridgeline.sources.storage import Warehouse


@pytest.fixture()
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_new_version_switches_only_after_a_complete_write(spark, wh, tmp_path):
    first = wh.write(spark.range(3), "silver", "t", "0001")
    assert first.status == "success" and first.row_count == 3
    # A folder without the commit marker (a write that never finished) is ignored.
    half = tmp_path / "warehouse" / "silver" / "t" / "v=0002.dead"
    half.mkdir(parents=True)
    spark.range(100).write.parquet(str(half / "part"))
    assert wh.read("silver", "t").count() == 3
    failed = wh.write(spark.range(5).select(F.raise_error(F.lit("boom")).alias("id")), "silver", "t", "0003")
    assert failed.status == "failed" and "boom" in failed.error
    assert wh.read("silver", "t").count() == 3
    wh.write(spark.range(7), "silver", "t", "0004")
    assert wh.read("silver", "t").count() == 7
    assert wh.read("silver", "t", run_id="0001").count() == 3


def test_layer_load_stops_at_first_failure_and_audits_it(spark, wh, tiny_dir):
    raw = read_raw_tables(spark, tiny_dir)
    # A made-up sales line with an impossible calendar date.
    bad_line = spark.createDataFrame([("SO-X", "PR-X", "1", 20230431, None, None, 1, 1, 1)], RAW_SCHEMAS["crm_sales_detail"])
    raw["crm_sales_detail"] = raw["crm_sales_detail"].unionByName(bad_line)
    ok = R.load_silver(wh, raw, "0001", DEFAULT_AS_OF)
    assert [r.status for r in ok] == ["success"] * 6
    bad = R.load_silver(wh, raw, "0002", DEFAULT_AS_OF, strict_dates=True)
    assert [(r.table_name, r.status) for r in bad] == [
        ("crm_cust_info", "success"), ("crm_prd_info", "success"), ("crm_sales_detail", "failed")]
    audit = {(r.table_name, r.status) for r in R.audit_rows(wh, "0002").collect()}
    assert ("crm_sales_detail", "failed") in audit and len(audit) == 3
    # The failed and the untouched tables keep the first run's version.
    assert wh.current_path("silver", "crm_sales_detail") == wh.path_for_run("silver", "crm_sales_detail", "0001")
    assert wh.current_path("silver", "erp_loc_a101") == wh.path_for_run("silver", "erp_loc_a101", "0001")
    assert wh.current_path("silver", "crm_cust_info") == wh.path_for_run("silver", "crm_cust_info", "0002")


def test_audit_has_one_row_per_table_with_counts(spark, wh, tiny_dir):
    raw = read_raw_tables(spark, tiny_dir)
    R.load_bronze_copy(wh, raw, "0001")
    R.load_silver(wh, R.read_layer(wh, "bronze", raw, "0001"), "0001", DEFAULT_AS_OF)
    rows = R.audit_rows(wh, "0001").collect()
    assert len(rows) == 12
    counts = {(r.layer, r.table_name): r.row_count for r in rows}
    for name, df in raw.items():
        assert counts[("bronze", name)] == df.count()
    assert all(r.seconds >= 0 and r.error is None and r.status == "success" for r in rows)


@pytest.mark.parametrize("stop_before", [5, 18])
def test_stopped_refresh_finishes_to_the_same_result(spark, tiny_dir, tmp_path, stop_before):
    root = str(tmp_path / f"wh{stop_before}")
    calls = []

    def stop(layer, name):
        calls.append((layer, name))
        return len(calls) >= stop_before

    with pytest.raises(R.RefreshInterrupted):
        R.refresh_warehouse(spark, tiny_dir, root, DEFAULT_AS_OF, "0001", interrupt=stop)
    written_before = list(calls[:-1])
    _, fact = R.refresh_warehouse(spark, tiny_dir, root, DEFAULT_AS_OF, "0001")
    _, clean = R.refresh_warehouse(spark, tiny_dir, str(tmp_path / f"clean{stop_before}"), DEFAULT_AS_OF, "0001")
    assert sorted(map(tuple, fact.collect()), key=repr) == sorted(map(tuple, clean.collect()), key=repr)
    # Tables finished before the stop were not written again.
    audit = Warehouse(spark, root).audit().groupBy("layer", "table_name").count().collect()
    assert all(r["count"] == 1 for r in audit)
    assert len(written_before) == stop_before - 1


def test_rerun_replaces_tables_and_gives_the_same_rows(spark, tiny_dir, tmp_path):
    root = str(tmp_path / "wh")
    _, first = R.refresh_warehouse(spark, tiny_dir, root, DEFAULT_AS_OF, "0001")
    _, second = R.refresh_warehouse(spark, tiny_dir, root, DEFAULT_AS_OF, "0002")
    assert first.count() == second.count()
    assert sorted(map(tuple, first.collect()), key=repr) == sorted(map(tuple, second.collect()), key=repr)
    wh = Warehouse(spark, root)
    assert wh.latest_common_run("gold", R.GOLD_TABLES) == "0002"
    assert os.path.basename(wh.current_path("gold", "fact_sales")).startswith("v=0002.")


def test_catalog_tables_switch_to_the_newest_version(spark, wh):
    wh.write(spark.range(3), "gold", "t", "0001")
    name = wh.publish("gold", "t", "rltest")
    assert name == "rltest_gold.t" and spark.table(name).count() == 3
    wh.write(spark.range(8), "gold", "t", "0002")
    wh.publish("gold", "t", "rltest")
    assert spark.table(name).count() == 8


def test_readers_get_all_gold_tables_of_one_run(spark, wh):
    for run, tables in (("0001", R.GOLD_TABLES), ("0002", R.GOLD_TABLES[:2])):
        for name in tables:  # the second run stops before the fact
            wh.write(spark.createDataFrame([(int(run),)], "customer_key bigint"), "gold", name, run)
    for table in R.read_layer(wh, "gold", R.GOLD_TABLES).values():
        assert os.path.basename(os.path.dirname(table.inputFiles()[0])).startswith("v=0001.")
    with pytest.raises(FileNotFoundError):
        R.read_layer(wh, "gold", ["dim_customers", "unknown"])


def test_restart_adds_the_audit_rows_a_killed_run_lost(spark, wh):
    tables = {"a": spark.range(3), "b": spark.range(4)}
    wh.write(tables["a"], "silver", "a", "0001")  # killed before its audit row
    for _ in range(2):
        R.load_layer(wh, "silver", tables, "0001")
        rows = {r.table_name: (r.status, r.row_count) for r in R.audit_rows(wh, "0001").collect()}
        assert rows == {"a": ("success", 3), "b": ("success", 4)}
        assert wh.audit().count() == 2
