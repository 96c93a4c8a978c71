"""What the warehouse holds after limits, failures, deliveries and their undoing."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from ridgeline.plans import delivery, ingest, merge, silver
from ridgeline.plans import refresh as R
from ridgeline.runtime import DEFAULT_AS_OF
from ridgeline.sources.delimited import accepted_rows, classify_lines
from ridgeline.sources.schemas import GOLD_SCHEMAS, RAW_SCHEMAS, RAW_TABLES
from ridgeline.sources.storage import Warehouse
from ridgeline.streaming import sales

DAY = dt.date(2024, 1, 1)
# Rows made up for the tests.
RAW = {
    "crm_cust_info": [(1, "KX1", "Ann", "Lee", "S", "F", DAY), (2, "KX2", "Bo", "Ray", "M", "M", DAY)],
    "crm_prd_info": [(1, "AC-BT-P1", "Bottle", 3, "S", dt.datetime(2020, 1, 1), None)],
    "crm_sales_detail": [("SO1", "P1", "1", 20240105, 20240106, 20240110, 10, 1, 10), ("SO2", "P1", "2", 20240205, 20240206, 20240210, 20, 2, 10)],
    "erp_cust_az12": [("NASKX1", dt.date(1990, 5, 5), "F")],
    "erp_loc_a101": [("KX-1", "DE"), ("KX-2", "US")],
    "erp_px_cat_g1v2": [("AC_BT", "Accessories", "Bottles", "No")],
}
FILES = {
    "crm_cust_info": "crm/cust_info_0000.csv",
    "crm_prd_info": "crm/prd_info.csv",
    "crm_sales_detail": "crm/sales_details_0000.csv",
    "erp_cust_az12": "erp/CUST_AZ12.csv",
    "erp_loc_a101": "erp/LOC_A101.csv",
    "erp_px_cat_g1v2": "erp/PX_CAT_G1V2.csv",
}


@pytest.fixture()
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture()
def raw(spark):
    return {n: spark.createDataFrame(rows, RAW_SCHEMAS[n]) for n, rows in RAW.items()}


def delivered(spark, lines: dict[str, list[str]]):
    """Delivered files with a header and the given lines."""
    rows = [(f"{path}", n, line) for path, own in lines.items() for n, line in enumerate(["header", *own], 1)]
    return spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "line_id bigint, file_path string, line_no bigint, line string")


def build(wh, raw, run_id):
    R.raise_on_failure(R.load_bronze_copy(wh, raw, run_id))
    R.raise_on_failure(R.load_silver(wh, R.read_layer(wh, "bronze", RAW_TABLES, run_id), run_id, DEFAULT_AS_OF))
    R.raise_on_failure(R.publish_gold(wh, run_id))


def rows(df):
    return sorted(map(repr, df.drop("dwh_create_date").collect()))


def test_a_file_over_the_limit_ends_the_load(spark, wh, raw):
    R.load_bronze_copy(wh, raw, "0001")
    lines = {path: [] for path in FILES.values()}
    lines[FILES["crm_cust_info"]] = ["7,KX7,Cy,Orr,S,F,2024-02-02", "bad"]
    lines["crm/cust_info_backup_old.csv"] = ["8,KX8,Di,Orr,S,F,2024-02-02"] * 3
    lines[FILES["crm_sales_detail"]] = ["bad"] * 3
    lines["crm/sales_details_0001.csv"] = ["bad"] * 2
    got = ingest.load_within_limit(wh, delivered(spark, lines), "0002", max_errors=2).collect()
    assert [tuple(r) for r in got] == [
        ("crm_cust_info", "success", 1, 1),
        ("crm_prd_info", "success", 0, 0),
        ("crm_sales_detail", "failed", 2, 3),
        ("erp_cust_az12", "skipped", 1, 0),
        ("erp_loc_a101", "skipped", 2, 0),
        ("erp_px_cat_g1v2", "skipped", 1, 0),
    ]
    bronze = R.read_layer(wh, "bronze", RAW_TABLES, "0002")
    assert [r.cst_id for r in bronze["crm_cust_info"].collect()] == [7] and rows(bronze["crm_sales_detail"]) == rows(raw["crm_sales_detail"])
    assert wh.read("bronze", "quarantine", "0002").filter("reason = 'unknown_file'").count() == 3
    errors = {r.table_name: r.error for r in R.audit_rows(wh, "0002").filter("status = 'failed'").collect()}
    assert list(errors) == ["crm_sales_detail"] and "sales_details_0000.csv has 3" in errors["crm_sales_detail"]


def test_an_impossible_date_ends_a_strict_refresh(spark, wh, raw):
    assert {r.status for r in R.strict_refresh(wh, raw, "0001", DEFAULT_AS_OF).collect()} == {"success"}
    wrong = spark.createDataFrame([("SO3", "P1", "1", 20230431, 20230230, 5, 1, 1, 1)], RAW_SCHEMAS["crm_sales_detail"])
    raw["crm_sales_detail"] = raw["crm_sales_detail"].unionByName(wrong)
    got = {(r.layer, r.table_name): (r.status, r.row_count, r.bad_dates) for r in R.strict_refresh(wh, raw, "0002", DEFAULT_AS_OF).collect()}
    assert len(got) == 15 and got["bronze", "crm_sales_detail"] == ("success", 3, 0)
    assert got["silver", "crm_prd_info"] == ("success", 1, 0) and got["silver", "crm_sales_detail"] == ("failed", None, 2)
    assert {v for k, v in got.items() if k[0] == "gold" or k[1].startswith("erp") and k[0] == "silver"} == {("skipped", None, 0)}
    assert R.latest_whole_run(wh) == "0001" and R.read_layer(wh, "gold", GOLD_SCHEMAS)["fact_sales"].count() == 2
    assert [r.sls_order_num for r in wh.read("repair", "crm_sales_detail", "0002").collect()] == ["SO3"]


def test_a_delivery_can_be_undone_and_applied_again(spark, wh, raw):
    build(wh, raw, "0001")
    lines = delivered(spark, {FILES["crm_sales_detail"]: ["SO2,P1,2,20250205,,,30,3,10", "SO9,P1,1,20250105,,,10,1,10"], FILES["erp_loc_a101"]: ["KX2,DE"]})
    first = rows(delivery.apply_delivery(wh, lines, "0002", DEFAULT_AS_OF))
    changes = {(r.layer, r.table_name): (r.row_count, r.rows_withdrawn, r.rows_returned) for r in delivery.undo_delivery(wh, "0002", "0003").collect()}
    assert len(changes) == 15
    assert changes["bronze", "crm_sales_detail"] == changes["gold", "fact_sales"] == (2, 2, 1)
    assert changes["silver", "erp_loc_a101"] == changes["gold", "dim_customers"] == (2, 1, 1)
    assert changes["silver", "crm_prd_info"] == (1, 0, 0)
    assert R.latest_whole_run(wh) == "0003"
    for layer, names in R.LAYERS.items():
        for name in names:
            assert sorted(map(repr, wh.read(layer, name).collect())) == sorted(map(repr, wh.read(layer, name, "0001").collect()))
    assert rows(delivery.apply_delivery(wh, lines, "0004", DEFAULT_AS_OF)) == first


def test_undoing_compares_only_the_rows_that_a_delivery_affects(spark, wh, raw, monkeypatch):
    build(wh, raw, "0001")
    lines = delivered(spark, {FILES["crm_sales_detail"]: ["SO2,P1,2,20250205,,,30,3,10"], FILES["crm_prd_info"]: ["1,AC-BT-P2,Bottle,4,S,2020-01-01,"]})
    delivery.apply_delivery(wh, lines, "0002", DEFAULT_AS_OF)
    whole, compare = [], delivery.changed_rows
    monkeypatch.setattr(delivery, "changed_rows", lambda name, old, new, keys, **more: (keys is None and whole.append(name)) or compare(name, old, new, keys, **more))
    changes = {(r.layer, r.table_name): (r.row_count, r.rows_withdrawn, r.rows_returned) for r in delivery.undo_delivery(wh, "0002", "0003").collect()}
    assert whole == list(R.GOLD_TABLES)  # their keys can change in every row
    assert {k for k, v in changes.items() if v == (1, 1, 1)} == {("bronze", "crm_prd_info"), ("silver", "crm_prd_info"), ("gold", "dim_products")}
    assert changes["bronze", "crm_sales_detail"] == changes["silver", "crm_sales_detail"] == (2, 1, 1)


def test_a_refresh_takes_changed_sales_from_the_delivered_lines(spark, wh, raw, monkeypatch):
    build(wh, raw, "0001")
    delivery.deliver_bronze(wh, delivered(spark, {FILES["crm_sales_detail"]: ["SO2,P1,2,20250205,,,30,3,10"]}), "0002")
    searched, search = [], delivery.with_keys
    monkeypatch.setattr(delivery, "with_keys", lambda df, key, keys, how="left_semi": searched.append((df.columns[0], how)) or search(df, key, keys, how))
    changed = {r.table_name: (r.row_count, r.rows_added, r.rows_removed) for r in delivery.refresh_silver(wh, "0002", DEFAULT_AS_OF).collect()}
    assert changed["crm_sales_detail"] == (2, 1, 1)
    assert searched.count(("sls_order_num", "left_semi")) == 1  # only for the rows replaced


def test_a_delivery_after_a_full_load_cleans_the_loaded_tables(spark, wh, raw):
    build(wh, raw, "0001")
    raw["erp_loc_a101"] = spark.createDataFrame([("KX-1", "France"), ("KX-2", "US"), ("KX-3", "Italy")], RAW_SCHEMAS["erp_loc_a101"])
    R.load_bronze_copy(wh, raw, "0002")
    delivery.deliver_bronze(wh, delivered(spark, {FILES["erp_loc_a101"]: ["KX2,DE"]}), "0003")
    changed = {r.table_name: (r.row_count, r.rows_added, r.rows_removed) for r in delivery.refresh_silver(wh, "0003", DEFAULT_AS_OF).collect()}
    assert changed.pop("erp_loc_a101") == (3, 3, 2)
    assert {v[1:] for v in changed.values()} == {(0, 0)}
    full = silver.build_silver(R.read_layer(wh, "bronze", RAW_TABLES, "0003"), DEFAULT_AS_OF)
    assert all(rows(wh.read("silver", n, "0003")) == rows(full[n]) for n in RAW_TABLES)


def test_merging_a_delivery_a_day_later_changes_nothing(spark, raw):
    target = silver.silver_customers(raw["crm_cust_info"], DEFAULT_AS_OF)
    lines = delivered(spark, {FILES["crm_cust_info"]: ["1,KX1,Ann,Lee,S,F,2024-01-01", "2,KX2,Bo,Ray,S,M,2024-01-01", "3,KX3,,Ray,S,M,"]})
    accepted = accepted_rows(classify_lines(lines), "crm_cust_info", keep=("line_id",))
    first = merge.merge_customers(target, merge.delivered_customers(accepted, dt.datetime(2025, 2, 1)))
    times = {r.cst_id: r.dwh_create_date for r in first.collect()}
    assert times == {1: DEFAULT_AS_OF, 2: dt.datetime(2025, 2, 1), 3: dt.datetime(2025, 2, 1)}
    again = merge.merge_customers(first, merge.delivered_customers(accepted, dt.datetime(2025, 2, 2)))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, first.collect()))


def test_streamed_parts_merge_without_losing_a_row(spark, wh, tmp_path):
    lines = spark.range(40).selectExpr("concat('SO', id % 7) as sls_order_num", "'P' as sls_prd_key", "'1' as sls_cust_id", *[f"20240101 as {c}" for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")], *[f"1 as {c}" for c in ("sls_sales", "sls_quantity", "sls_price")])
    source, paths = str(tmp_path / "in"), sales.StreamPaths("", str(tmp_path / "progress"))
    for _ in range(2):  # the stream goes on after maintenance
        lines.repartition(5).write.mode("append").parquet(source)
        sales.start_stored_sales(sales.sales_stream(spark, source, max_files=1), wh, paths, merge_every=3).awaitTermination()
    before = sales.read_stored_sales(wh)
    parts = len(wh.versions("stream", "crm_sales_detail"))
    now = sales.maintain_stored_sales(wh, float("-inf"))
    assert 1 < parts < 10 and len(wh.versions("stream", "crm_sales_detail")) == 1
    assert before.count() == sales.read_stored_sales(wh).count() == 80  # old parts are still there
    sales.maintain_stored_sales(wh, now + 3600)
    assert len([p for p in (tmp_path / "warehouse/stream/crm_sales_detail").iterdir() if p.name.startswith("v=")]) == 1
    assert rows(sales.read_stored_sales(wh)) == rows(silver.silver_sales(lines.union(lines), DEFAULT_AS_OF))


def test_merged_parts_stay_in_files_of_bounded_size(spark, wh):
    for run in range(4):
        wh.write(spark.range(run * 1000, run * 1000 + 1000, 1, 1), "stream", "lines", f"{run:04d}")
    part = sum(f.stat().st_size for f in Path(wh.path_for_run("stream", "lines", "0000")).glob("*.parquet"))
    assert wh.merge_parts("stream", "lines", "id bigint", file_bytes=2 * part) == 4
    merged = wh.current_path("stream", "lines")
    assert len(list(Path(merged).glob("*.parquet"))) > 1
    wh.write(spark.range(4000, 4010, 1, 1), "stream", "lines", "0004")
    assert wh.merge_parts("stream", "lines", "id bigint", file_bytes=2 * part) == 0  # the large part is not written again
    assert wh.committed("stream", "lines")[0][1] == merged
    assert sorted(r.id for r in wh.read_all_runs("stream", "lines", "id bigint").collect()) == list(range(4010))


def test_a_new_column_shows_under_the_published_name(spark, wh):
    wh.write(spark.range(3), "gold", "wide", "0001")
    name = wh.publish("gold", "wide", "rlcolumns")
    wh.write(spark.range(4).selectExpr("id", "'x' as more"), "gold", "wide", "0002")
    assert wh.publish("gold", "wide", "rlcolumns") == name
    assert spark.table(name).columns == ["id", "more"] and spark.table(name).count() == 4
