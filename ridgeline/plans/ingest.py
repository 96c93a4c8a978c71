"""Bronze ingest of delivered extract lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.plans.refresh import load_layer, raise_on_failure
from ridgeline.sources.delimited import accepted_rows, classify_lines, extract_table, named_extract, read_line_files, rejected_lines
from ridgeline.sources.schemas import RAW_TABLES
from ridgeline.sources.storage import Warehouse, WriteResult


def csv_bulk_load(lines: DataFrame) -> DataFrame:
    """Accepted lines of all files whose name starts like that of the sales
    detail extract, as typed rows with their file and line number."""
    return accepted_rows(classify_lines(lines, extract_table(F.col("file_path"))), "crm_sales_detail", keep=("file_path", "line_no"))


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Every rejected delivered line with the reason."""
    return rejected_lines(classify_lines(lines))


def load_counts(classified: DataFrame) -> DataFrame:
    """Accepted and rejected lines per target table (all six tables listed)."""
    counts = classified.groupBy("table_name").agg(
        F.count(F.when(F.col("reason").isNull(), True)).alias("rows_loaded"),
        F.count(F.when(F.col("reason").isNotNull(), True)).alias("rows_rejected"),
    )
    spark = classified.sparkSession
    tables = spark.createDataFrame([(t,) for t in RAW_TABLES], "table_name string")
    return tables.join(counts, "table_name", "left").select(
        "table_name",
        F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce(F.col("rows_rejected"), F.lit(0)).cast("bigint").alias("rows_rejected"),
    )


def load_bronze(wh: Warehouse, lines: DataFrame, run_id: str) -> DataFrame:
    """Full load of the six bronze tables from delivered lines.

    The lines are classified once and the result is staged as a stored
    table; each bronze table and the quarantine are then written from the
    stage (each write a new version, audited; a failed write keeps the
    previous version).  Returns rows loaded and rejected per table.
    """
    return load_counts(load_classified(wh, classify_lines(lines), run_id))


def load_folder(wh: Warehouse, folder: str, run_id: str) -> DataFrame:
    """Full load of the six bronze tables from the files under ``folder``.

    Returns ``file_path, table_name, rows_loaded, rows_rejected`` of every file
    that has a line; all lines of a file named like no extract are rejected.
    """
    lines = read_line_files(wh.spark, folder)
    staged = load_classified(wh, classify_lines(lines), run_id)
    counts = staged.groupBy("file_path").agg(F.count(F.when(F.col("reason").isNull(), 1)).alias("_good"), F.count("reason").alias("_bad"))
    return lines.select("file_path").distinct().join(counts, "file_path", "left").select(
        "file_path",
        named_extract(F.col("file_path")).alias("table_name"),
        F.coalesce("_good", F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce("_bad", F.lit(0)).cast("bigint").alias("rows_rejected"),
    )


def load_classified(wh: Warehouse, classified: DataFrame, run_id: str) -> DataFrame:
    """Store classified lines, load the bronze tables and the quarantine from
    them, and return them."""
    raise_on_failure(load_layer(wh, "staging", {"extract_lines": classified}, run_id))
    staged = wh.read("staging", "extract_lines", run_id)
    tables = {t: accepted_rows(staged, t) for t in RAW_TABLES}
    tables["quarantine"] = rejected_lines(staged)
    raise_on_failure(load_layer(wh, "bronze", tables, run_id))
    return staged


def load_within_limit(wh: Warehouse, lines: DataFrame, run_id: str, max_errors: int = 10) -> DataFrame:
    """Load delivered lines, but no table with a file of more than ``max_errors``
    rejected lines.

    The tables load in order.  The first without a file, or with a file over the
    limit, fails and the rest are skipped; these keep their earlier rows.  The
    limit is checked before any table changes.  Rejected lines go to the
    quarantine in any case.  Returns per table ``table_name, status, row_count,
    worst_file_errors``.
    """
    raise_on_failure(load_layer(wh, "staging", {"extract_lines": classify_lines(lines)}, run_id))
    staged = wh.read("staging", "extract_lines", run_id)
    raise_on_failure(load_layer(wh, "bronze", {"quarantine": rejected_lines(staged)}, run_id))

    # headers and empty lines are not staged, so files are taken from the delivery
    files = lines.select("file_path").distinct().withColumn("table_name", named_extract(F.col("file_path"))).filter("table_name is not null")
    errors = staged.filter("reason is not null").groupBy("file_path").agg(F.count(F.lit(1)).alias("errors"))
    worst = files.join(errors, "file_path", "left").groupBy("table_name").agg(F.max(F.struct(F.coalesce("errors", F.lit(0)).alias("errors"), "file_path")).alias("worst"))
    found = {r["table_name"]: r["worst"] for r in worst.collect()}

    problem, rows = None, []
    for name in RAW_TABLES:
        errors, file = found.get(name, (0, None))
        status = "skipped" if problem else "success"
        if not problem and (file is None or errors > max_errors):
            problem, status = f"{file} has {errors} bad lines, more than {max_errors}" if file else "no file was delivered", "failed"
        if status == "success":
            result = load_layer(wh, "bronze", {name: accepted_rows(staged, name)}, run_id)
            raise_on_failure(result)
            count = result[0].row_count if result else wh.versions("bronze", name)[-1]["rows"]
        else:
            count = wh.carry_over("bronze", name, run_id)
            wh.append_audit(run_id, [WriteResult("bronze", name, status, None, None, problem if status == "failed" else None)])
        rows.append((name, status, count, errors))
    return wh.spark.createDataFrame(rows, "table_name string, status string, row_count bigint, worst_file_errors bigint")
