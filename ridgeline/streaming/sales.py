"""Streaming jobs over arriving sales lines."""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridgeline.plans import gold, silver
from ridgeline.plans.gold import FACT_COLUMNS, resolve_sales
from ridgeline.plans.silver import clean_sales_columns
from ridgeline.runtime import DEFAULT_AS_OF
from ridgeline.sources.raw import read_raw_tables
from ridgeline.sources.schemas import GOLD_SCHEMAS, RAW_SCHEMAS, SILVER_SCHEMAS
from ridgeline.sources.storage import Warehouse

SILVER_SALES_COLUMNS = [
    "sls_order_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
    "sls_sales", "sls_quantity", "sls_price",
]
STORED_SALES_SCHEMA = SILVER_SCHEMAS["crm_sales_detail"].rsplit(",", 1)[0]  # without the load time
DAILY_SCHEMA = "order_date date, lines bigint, quantity bigint, revenue bigint"


@dataclass(frozen=True)
class StreamPaths:
    """Where a stream keeps its output and its progress."""

    output: str
    checkpoint: str


#: Files read per micro-batch unless the caller says otherwise, so that a
#: large backlog is processed in bounded batches (every file is still read).
FILES_PER_BATCH = 1000


def stream_source(spark: SparkSession, path: str, ddl: str, max_files: int | None = None) -> DataFrame:
    """A stream of Parquet rows under ``path`` (a folder, or one file),
    read ``max_files`` files per micro-batch (default ``FILES_PER_BATCH``)."""
    wh = Warehouse(spark, path)
    if not wh.is_dir(path):
        head, _, name = path.rstrip("/").rpartition("/")
        path = f"{head}/[{name[0]}]{name[1:]}"
    reader = spark.readStream.schema(ddl).option("maxFilesPerTrigger", max_files or FILES_PER_BATCH)
    return reader.parquet(path)


def sales_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Raw sales lines as a stream."""
    return stream_source(spark, path, RAW_SCHEMAS["crm_sales_detail"], max_files)


def _file_sink(df: DataFrame, paths: StreamPaths, name: str, once: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", paths.checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start(paths.output)


def start_silver_sales(sales: DataFrame, paths: StreamPaths, once: bool = True) -> StreamingQuery:
    """Clean each arriving line by the silver rules and append it to the
    silver sales table (a file sink: each micro-batch commits once)."""
    return _file_sink(sales.select(*clean_sales_columns(sales)), paths, "silver_sales_stream", once)


def start_fact_sales(
    sales: DataFrame, dim_cust: DataFrame, dim_prod: DataFrame, paths: StreamPaths, once: bool = True
) -> StreamingQuery:
    """Resolve arriving lines against fixed dimensions (a stream-static left
    join) and append them to the sales fact."""
    cleaned = sales.select(*clean_sales_columns(sales))
    fact = resolve_sales(cleaned, dim_cust, dim_prod).select(
        F.col("sls_order_num").alias("order_number"),
        "customer_key",
        "product_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )
    return _file_sink(fact.select(*FACT_COLUMNS), paths, "fact_sales_stream", once)


def start_dedup_sales(sales: DataFrame, paths: StreamPaths, once: bool = True) -> StreamingQuery:
    """Pass each distinct raw line on once, however late its repeat arrives.

    The state holds every distinct line seen; on a large deployment run it
    with the RocksDB state store provider so the state lives on local disk
    with checkpointed snapshots rather than in executor memory."""
    return _file_sink(sales.dropDuplicates(sales.columns), paths, "dedup_sales_stream", once)


def start_stored_sales(
    sales: DataFrame, wh: Warehouse, paths: StreamPaths, once: bool = True, table: str = "crm_sales_detail", merge_every: int = 100
) -> StreamingQuery:
    """Append cleaned lines to a stored table, one part per micro-batch.

    Every ``merge_every`` batches the parts are merged into few files.  A batch
    that is replayed after a stop is stored already and passes without a write.
    """
    merged_at = [float("-inf")]

    def store(batch: DataFrame, batch_id: int) -> None:
        run = f"{batch_id:012d}"
        # batches follow one another, and a merged part bears the last of its batches
        if all(v["run"] < run for v in wh.versions("stream", table)):
            result = wh.write(batch, "stream", table, run)
            if result.status != "success":
                raise RuntimeError(result.error)
        if (batch_id + 1) % merge_every == 0:
            merged_at[0] = maintain_stored_sales(wh, merged_at[0], table)

    return (
        sales.select(*clean_sales_columns(sales))
        .writeStream.option("checkpointLocation", paths.checkpoint)
        .queryName("stored_sales_stream")
        .foreachBatch(store)
        .trigger(**({"availableNow": True} if once else {"processingTime": "10 seconds"}))
        .start()
    )


def maintain_stored_sales(wh: Warehouse, before: float, table: str = "crm_sales_detail") -> float:
    """Merge the parts of a streamed table and remove those replaced before the
    monotonic time ``before``.  Returns the time of this call, which the next one
    takes: so queries that read the old parts have until then to finish."""
    now = time.monotonic()
    wh.merge_parts("stream", table, STORED_SALES_SCHEMA)
    wh.remove_retired("stream", table, before)
    return now


def read_stored_sales(wh: Warehouse, table: str = "crm_sales_detail") -> DataFrame:
    """All lines that the stream has stored so far."""
    return wh.read_all_runs("stream", table, STORED_SALES_SCHEMA)


def daily_totals(sales: DataFrame) -> DataFrame:
    """Per-day totals of cleaned lines (lines without an order date left out)."""
    cleaned = sales.select(*clean_sales_columns(sales))
    return (
        cleaned.filter(F.col("sls_order_dt").isNotNull())
        .groupBy(F.col("sls_order_dt").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("sls_quantity"), F.lit(0)).cast("bigint").alias("quantity"),
            F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("bigint").alias("revenue"),
        )
    )


def start_daily_sales(
    sales: DataFrame, wh: Warehouse, paths: StreamPaths, once: bool = True, table: str = "daily_sales"
) -> StreamingQuery:
    """Keep per-day totals current.

    The running totals are streaming state (one row per day, so the state is
    bounded by the calendar, and no watermark is needed to keep late lines).
    After each micro-batch the complete totals are stored as a new version
    of ``table``, switched in only when fully written; a replayed batch
    writes the same totals again."""

    def store(batch: DataFrame, batch_id: int) -> None:
        result = wh.write(batch, "stream", table, f"{batch_id:012d}")
        if result.status != "success":
            raise RuntimeError(result.error)

    return (
        daily_totals(sales)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", paths.checkpoint)
        .queryName("daily_sales_stream")
        .foreachBatch(store)
        .trigger(**({"availableNow": True} if once else {"processingTime": "10 seconds"}))
        .start()
    )


def read_daily_sales(wh: Warehouse, table: str = "daily_sales") -> DataFrame:
    """The stored per-day totals (latest complete version)."""
    if wh.current_path("stream", table) is None:
        return wh.spark.createDataFrame([], DAILY_SCHEMA)
    return wh.read("stream", table, schema=DAILY_SCHEMA)


def static_dimensions(spark: SparkSession, source_dir: str, wh: Warehouse, as_of: dt.datetime = DEFAULT_AS_OF):
    """Both dimensions built once from the raw tables and stored, for a
    stream to join against."""
    s = silver.build_silver(read_raw_tables(spark, source_dir), as_of)
    dims = {
        "dim_customers": gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]),
        "dim_products": gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"]),
    }
    for name, df in dims.items():
        if wh.current_path("gold", name) is None:
            result = wh.write(df, "gold", name, "static")
            if result.status != "success":
                raise RuntimeError(result.error)
    return (
        wh.read("gold", "dim_customers", schema=GOLD_SCHEMAS["dim_customers"]),
        wh.read("gold", "dim_products", schema=GOLD_SCHEMAS["dim_products"]),
    )
