"""Streaming jobs run to completion over a source folder.

Each job starts its stream with an available-now trigger (every row present
is processed, in as many micro-batches as the source is split into), waits
for it to finish, and returns what the sink holds.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from ridgeline.runtime import scratch_path
from ridgeline.sources.storage import Warehouse
from ridgeline.streaming import delivery, sales


def _paths(spark: SparkSession, label: str) -> tuple[Warehouse, sales.StreamPaths]:
    root = scratch_path(spark, label)
    return Warehouse(spark, root), sales.StreamPaths(f"{root}/output", f"{root}/_checkpoint")


def _sales_path(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/crm_sales_detail.parquet"


def stream_silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed sales lines written by the streaming silver load."""
    _, paths = _paths(spark, "stream-silver-sales")
    sales.start_silver_sales(sales.sales_stream(spark, _sales_path(source_dir)), paths).awaitTermination()
    return spark.read.parquet(paths.output)


def maintain_streamed_sales(spark: SparkSession, sales_path: str, merge_every: int = 8) -> DataFrame:
    """Cleansed sales lines stored file by file, with their small parts merged
    every ``merge_every`` files and at the end."""
    wh, paths = _paths(spark, "stored-sales")
    stream = sales.sales_stream(spark, sales_path, max_files=1)
    sales.start_stored_sales(stream, wh, paths, merge_every=merge_every).awaitTermination()
    sales.maintain_stored_sales(wh, time.monotonic())
    return sales.read_stored_sales(wh)


def stream_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact rows appended by the streaming fact load."""
    wh, paths = _paths(spark, "stream-fact-sales")
    dim_c, dim_p = sales.static_dimensions(spark, source_dir, wh)
    stream = sales.sales_stream(spark, _sales_path(source_dir))
    sales.start_fact_sales(stream, dim_c, dim_p, paths).awaitTermination()
    return spark.read.parquet(paths.output)


def stream_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-day totals kept by the streaming aggregation."""
    wh, paths = _paths(spark, "stream-daily-sales")
    sales.start_daily_sales(sales.sales_stream(spark, _sales_path(source_dir)), wh, paths).awaitTermination()
    return sales.read_daily_sales(wh)


def stream_dedup_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw sales lines passed on by the streaming de-duplication."""
    _, paths = _paths(spark, "stream-dedup-sales")
    sales.start_dedup_sales(sales.sales_stream(spark, _sales_path(source_dir)), paths).awaitTermination()
    return spark.read.parquet(paths.output)


def stream_delivery_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded and rejected lines per table after streaming the delivery."""
    wh, paths = _paths(spark, "stream-delivery")
    lines = delivery.lines_stream(spark, f"{source_dir.rstrip('/')}/extract_lines.parquet")
    delivery.start_delivery_ingest(lines, wh, paths).awaitTermination()
    return delivery.ingest_counts(wh)
