"""Read the six raw extract tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.sources.schemas import RAW_SCHEMAS, RAW_TABLES, struct


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the columns of ``ddl`` by name, in its order, cast to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in struct(ddl).fields])


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw extract table, read with its declared schema (no schema
    inference pass over the files)."""
    ddl = RAW_SCHEMAS[name]
    df = spark.read.schema(ddl).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    return conform(df, ddl)


def read_raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All six raw extract tables, keyed by table name."""
    return {name: read_raw(spark, source_dir, name) for name in RAW_TABLES}


def read_extract_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivered text lines of the extracts (one row per line)."""
    ddl = "line_id bigint, file_path string, line_no bigint, line string"
    return spark.read.schema(ddl).parquet(f"{source_dir.rstrip('/')}/extract_lines.parquet").select(
        F.col("line_id").cast("bigint"),
        F.col("file_path").cast("string"),
        F.col("line_no").cast("bigint"),
        F.col("line").cast("string"),
    )
