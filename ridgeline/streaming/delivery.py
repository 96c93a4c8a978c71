"""Streaming ingest of delivered extract lines into bronze and the quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridgeline.sources.delimited import accepted_rows, classify_lines
from ridgeline.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from ridgeline.sources.storage import Warehouse
from ridgeline.streaming.sales import StreamPaths, stream_source

LINES_SCHEMA = "line_id bigint, file_path string, line_no bigint, line string"
QUARANTINE_SCHEMA = "line_id bigint, file_path string, line_no bigint, line string, reason string, table_name string"
LAYER = "bronze_stream"


def lines_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Delivered extract lines as a stream."""
    return stream_source(spark, path, LINES_SCHEMA, max_files)


def start_delivery_ingest(lines: DataFrame, wh: Warehouse, paths: StreamPaths, once: bool = True) -> StreamingQuery:
    """Classify each micro-batch of lines and append accepted rows to the six
    bronze tables and rejected lines to the quarantine.

    Each table gets one part per batch id; a batch replayed after a restart
    writes its parts again and readers take one committed copy per batch, so
    no line is lost or counted twice."""

    def store(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch).persist()
        try:
            run = f"{batch_id:012d}"
            outputs = {t: accepted_rows(classified, t) for t in RAW_TABLES}
            outputs["quarantine"] = classified.filter(F.col("reason").isNotNull()).select(
                "line_id", "file_path", "line_no", "line", "reason", "table_name"
            )
            for name, df in outputs.items():
                result = wh.write(df, LAYER, name, run)
                if result.status != "success":
                    raise RuntimeError(result.error)
        finally:
            classified.unpersist()

    return (
        lines.writeStream.option("checkpointLocation", paths.checkpoint)
        .queryName("delivery_ingest_stream")
        .foreachBatch(store)
        .trigger(**({"availableNow": True} if once else {"processingTime": "10 seconds"}))
        .start()
    )


def bronze_stream_table(wh: Warehouse, table: str) -> DataFrame:
    """All rows appended to a streamed bronze table."""
    return wh.read_all_runs(LAYER, table, RAW_SCHEMAS[table])


def quarantine(wh: Warehouse) -> DataFrame:
    """All lines appended to the streamed quarantine."""
    return wh.read_all_runs(LAYER, "quarantine", QUARANTINE_SCHEMA)


def ingest_counts(wh: Warehouse) -> DataFrame:
    """Loaded and rejected lines per bronze table so far."""
    spark = wh.spark
    loaded = None
    for t in RAW_TABLES:
        part = bronze_stream_table(wh, t).agg(F.count(F.lit(1)).alias("rows_loaded")).select(
            F.lit(t).alias("table_name"), "rows_loaded"
        )
        loaded = part if loaded is None else loaded.unionByName(part)
    rejected = quarantine(wh).groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_rejected"))
    tables = spark.createDataFrame([(t,) for t in RAW_TABLES], "table_name string")
    return (
        tables.join(loaded, "table_name", "left")
        .join(rejected, "table_name", "left")
        .select(
            "table_name",
            F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
            F.coalesce(F.col("rows_rejected"), F.lit(0)).cast("bigint").alias("rows_rejected"),
        )
    )
