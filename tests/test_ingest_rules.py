"""Rules for delivered extract lines, on made-up lines."""

from __future__ import annotations

from ridgeline.plans.ingest import csv_bulk_load, load_counts, quarantine_bad_lines
from ridgeline.plans.merge import delivered_customers, merge_customers, merge_sales
from ridgeline.runtime import DEFAULT_AS_OF
from ridgeline.sources.delimited import accepted_rows, classify_lines, read_line_files
from ridgeline.sources.schemas import RAW_SCHEMAS

# Made-up delivered lines for the test.
SALES = "source_crm/sales_details_0001.csv"
CUST = "source_crm/cust_info_0000.csv"
PRD = "source_crm/prd_info_0003.csv"
CAT = "source_erp/PX_CAT_G1V2_0000.csv"
LINES = [
    (1, SALES, 1, "sls_order_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"),
    (2, SALES, 2, "SO1,PR-1, 7,20250101,20250105,20250110,10,1,10"),
    (3, SALES, 3, "SO1,PR-1,7,20250101,,20250110,10,1"),
    (4, SALES, 4, "SO2,PR-1,7,2025 0101,20250105,20250110,10,1,10"),
    (5, SALES, 5, "SO3,\"PR-1,X\",7,20250101,20250105,20250110,10,1,10"),
    (6, SALES, 6, "SO4," + "P" * 51 + ",7,20250101,20250105,20250110,10,1,10"),
    (7, SALES, 7, "SO5," + "P" * 51 + ",7,2025x,20250105,20250110,10,1,10"),
    (8, SALES, 8, ""),
    (9, SALES, 9, "sls_order_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"),
    (10, SALES, 10, "SO6,PR-2,8,+20250101,-5,99999999999,10,1,10"),
    (11, CUST, 1, "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date"),
    (12, CUST, 2, "5,KX5, Ann ,Lee,s,f,2025-02-30"),
    (13, CUST, 3, "5,KX5, Ann ,Lee,s,f,2025-02-28"),
    (14, CUST, 4, "5,KX5b,Bo,Lee,m,M,2025-03-01"),
    (15, PRD, 2, "7,AC-BT-X,Bottle,3,S,2025-01-01 10:11:12,"),
    (16, PRD, 3, "8,AC-BT-Y,Bottle,3,S,2025-01-01 25:00:00,"),
    (17, CAT, 1, "id,cat,subcat,maintenance"),
    (18, CAT, 2, "id,cat,subcat,maintenance"),
    (19, "other/readme_0001.csv", 2, "a,b"),
]


def lines(spark):
    return spark.createDataFrame(LINES, "line_id bigint, file_path string, line_no bigint, line string")


def test_rejections_and_reasons(spark):
    got = {r.line_id: r.reason for r in quarantine_bad_lines(lines(spark)).collect()}
    assert got == {
        3: "field_count",
        4: "bad_integer",
        5: "field_count",
        6: "too_long",
        7: "too_long",
        9: "bad_integer",
        10: "bad_integer",
        12: "bad_date",
        16: "bad_date",
        19: "unknown_file",
    }


def test_leftmost_problem_decides_and_unparsable_beats_too_long(spark):
    row = [(1, SALES, 2, "SO1,PR,7," + "9" * 60 + ",x,20250110,10,1,10")]
    df = spark.createDataFrame(row, "line_id bigint, file_path string, line_no bigint, line string")
    assert [r.reason for r in quarantine_bad_lines(df).collect()] == ["bad_integer"]


def test_accepted_sales_are_typed_and_keep_text(spark):
    out = {r.line_no: r for r in csv_bulk_load(lines(spark)).collect()}
    assert set(out) == {2}
    r = out[2]
    assert (r.sls_cust_id, r.sls_order_dt, r.sls_price, r.file_path) == (" 7", 20250101, 10, SALES)


def test_repeated_header_of_a_text_table_is_an_ordinary_line(spark):
    classified = classify_lines(lines(spark))
    cats = accepted_rows(classified, "erp_px_cat_g1v2").collect()
    assert [tuple(r) for r in cats] == [("id", "cat", "subcat", "maintenance")]
    counts = {r.table_name: (r.rows_loaded, r.rows_rejected) for r in load_counts(classified).collect()}
    assert counts["crm_sales_detail"] == (1, 7)
    assert counts["crm_prd_info"] == (1, 1)
    assert counts["erp_loc_a101"] == (0, 0)


def test_customer_merge_upserts_latest_line_per_id(spark):
    target = spark.createDataFrame(
        [(5, "OLD", "A", "B", "Single", "Male", None, DEFAULT_AS_OF), (6, "KEEP", "C", "D", "Married", "Female", None, DEFAULT_AS_OF)],
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, "
        "cst_gndr string, cst_create_date date, dwh_create_date timestamp_ntz",
    )
    accepted = accepted_rows(classify_lines(lines(spark)), "crm_cust_info", keep=("line_id",))
    merged = merge_customers(target, delivered_customers(accepted, DEFAULT_AS_OF))
    rows = {r.cst_id: r for r in merged.collect()}
    assert rows[5].cst_key == "KX5b" and rows[5].cst_gndr == "Male" and rows[6].cst_key == "KEEP"
    again = merge_customers(merged, delivered_customers(accepted, DEFAULT_AS_OF))
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)


def test_sales_merge_replaces_whole_orders(spark):
    target = spark.createDataFrame(
        [("SO1", "OLD", "1", 20240101, None, None, 5, 1, 5)] * 2 + [("SO9", "KEEP", "1", 20240101, None, None, 5, 1, 5)],
        RAW_SCHEMAS["crm_sales_detail"],
    )
    delivered = accepted_rows(classify_lines(lines(spark)), "crm_sales_detail")
    merged = merge_sales(target, delivered)
    keys = sorted((r.sls_order_num, r.sls_prd_key) for r in merged.collect())
    assert keys == [("SO1", "PR-1"), ("SO9", "KEEP")]


def test_bronze_load_writes_tables_and_quarantine(spark, tmp_path, tiny_dir):
    from ridgeline.plans.ingest import load_bronze
    from ridgeline.sources.raw import read_extract_lines
    from ridgeline.sources.storage import Warehouse

    wh = Warehouse(spark, str(tmp_path / "wh"))
    lines = read_extract_lines(spark, tiny_dir)
    counts = {r.table_name: (r.rows_loaded, r.rows_rejected) for r in load_bronze(wh, lines, "0001").collect()}
    assert sum(rejected for _, rejected in counts.values()) == wh.read("bronze", "quarantine").count()
    for table, (loaded, _) in counts.items():
        assert wh.read("bronze", table).count() == loaded
        assert wh.read("bronze", table).columns == list(spark.createDataFrame([], RAW_SCHEMAS[table]).columns)
    audit = wh.audit().filter("layer = 'bronze'").count()
    assert audit == 7


def test_files_in_a_folder_load_like_delivered_lines(spark, tmp_path):
    files = {}
    for _, path, _, line in LINES:
        files.setdefault(path, []).append(line)
    for path, content in files.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text("\n".join(content) + "\n")
    rows = [(n, p, k + 1, line) for n, (p, content) in enumerate(files.items()) for k, line in enumerate(content)]
    delivered = spark.createDataFrame(rows, "line_id bigint, file_path string, line_no bigint, line string")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")  # several blocks a file
    try:
        read = read_line_files(spark, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)

    def found(df, *columns):
        return sorted((r.file_path.rsplit("/", 1)[-1], *(r[c] for c in columns)) for r in df.collect())

    assert found(read, "line_no", "line") == found(delivered, "line_no", "line")
    assert found(quarantine_bad_lines(read), "line_no", "reason") == found(quarantine_bad_lines(delivered), "line_no", "reason")
    assert found(csv_bulk_load(read), "line_no", "sls_order_num") == found(csv_bulk_load(delivered), "line_no", "sls_order_num")
