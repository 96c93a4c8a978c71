"""Streams stopped and restarted part way give the batch result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ridgeline.plans import silver
from ridgeline.plans.ingest import load_counts
from ridgeline.runtime import DEFAULT_AS_OF
from ridgeline.sources.delimited import classify_lines
from ridgeline.sources.raw import read_extract_lines, read_raw
from ridgeline.sources.storage import Warehouse
from ridgeline.streaming import delivery, sales
from tests.rowcompare import canonical


def rows(df):
    return canonical(df.toPandas())


def split_into(df, folder, parts):
    """Write ``df`` as ``parts`` files into ``folder``, one write per part."""
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    writes = []
    for p in range(parts):
        writes.append(tagged.filter(F.col("_part") == p).drop("_part").coalesce(1))
    return writes


@pytest.fixture()
def raw_sales(spark, tiny_dir):
    base = read_raw(spark, tiny_dir, "crm_sales_detail")
    # Made-up late lines: old order dates arriving last, plus exact repeats.
    late = spark.createDataFrame(
        [("SO-LATE", "PR-LATE", "1", 20190105, 20190110, 20190115, 30, 3, 10)] * 2, base.schema
    )
    return base.unionByName(late).unionByName(base.limit(25))


def run_in_two_halves(spark, raw_sales, folder, start):
    parts = split_into(raw_sales, folder, 4)
    for p in parts[:2]:
        p.write.mode("append").parquet(folder)
    start(sales.sales_stream(spark, folder, max_files=1)).awaitTermination()
    for p in parts[2:]:
        p.write.mode("append").parquet(folder)
    start(sales.sales_stream(spark, folder, max_files=1)).awaitTermination()


def test_silver_stream_restart(spark, raw_sales, tmp_path):
    paths = sales.StreamPaths(str(tmp_path / "out"), str(tmp_path / "ckpt"))
    run_in_two_halves(spark, raw_sales, str(tmp_path / "in"), lambda s: sales.start_silver_sales(s, paths))
    expected = silver.silver_sales(raw_sales, DEFAULT_AS_OF).drop("dwh_create_date")
    assert rows(spark.read.parquet(paths.output)) == rows(expected)


def test_dedup_stream_restart(spark, raw_sales, tmp_path):
    paths = sales.StreamPaths(str(tmp_path / "out"), str(tmp_path / "ckpt"))
    run_in_two_halves(spark, raw_sales, str(tmp_path / "in"), lambda s: sales.start_dedup_sales(s, paths))
    assert rows(spark.read.parquet(paths.output)) == rows(raw_sales.distinct())


def test_daily_totals_stream_restart_keeps_late_lines(spark, raw_sales, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    paths = sales.StreamPaths(str(tmp_path / "out"), str(tmp_path / "ckpt"))
    run_in_two_halves(spark, raw_sales, str(tmp_path / "in"), lambda s: sales.start_daily_sales(s, wh, paths))
    expected = sales.daily_totals(raw_sales)
    got = sales.read_daily_sales(wh)
    assert rows(got) == rows(expected)
    late = got.filter(F.col("order_date") == "2019-01-05").collect()
    assert late and late[0].lines >= 2


def test_fact_stream_matches_batch_fact(spark, raw_sales, tiny_dir, tmp_path):
    from ridgeline.plans import gold

    wh = Warehouse(spark, str(tmp_path / "wh"))
    dim_c, dim_p = sales.static_dimensions(spark, tiny_dir, wh)
    paths = sales.StreamPaths(str(tmp_path / "out"), str(tmp_path / "ckpt"))
    run_in_two_halves(spark, raw_sales, str(tmp_path / "in"), lambda s: sales.start_fact_sales(s, dim_c, dim_p, paths))
    expected = gold.fact_sales(silver.silver_sales(raw_sales, DEFAULT_AS_OF), dim_c, dim_p)
    assert rows(spark.read.parquet(paths.output)) == rows(expected)


def test_delivery_stream_survives_a_failed_batch(spark, tiny_dir, tmp_path, monkeypatch):
    lines = read_extract_lines(spark, tiny_dir)
    folder = str(tmp_path / "in")
    parts = split_into(lines, folder, 3)
    for p in parts:
        p.write.mode("append").parquet(folder)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    paths = sales.StreamPaths(str(tmp_path / "out"), str(tmp_path / "ckpt"))

    real_write = Warehouse.write
    calls = {"n": 0}

    def failing_write(self, df, layer, name, run_id):
        calls["n"] += 1
        if calls["n"] == 4:
            raise RuntimeError("executor lost (simulated)")
        return real_write(self, df, layer, name, run_id)

    monkeypatch.setattr(Warehouse, "write", failing_write)
    with pytest.raises(Exception):
        delivery.start_delivery_ingest(delivery.lines_stream(spark, folder, max_files=1), wh, paths).awaitTermination()
    monkeypatch.setattr(Warehouse, "write", real_write)
    delivery.start_delivery_ingest(delivery.lines_stream(spark, folder, max_files=1), wh, paths).awaitTermination()
    expected = load_counts(classify_lines(lines))
    assert rows(delivery.ingest_counts(wh)) == rows(expected)
