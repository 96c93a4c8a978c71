"""Delivered extract lines: split by position, validate, bind to typed columns.

Each delivered file starts with a header line; fields are separated by every
comma (quotes are ordinary characters) and bind by position to the columns
of the target table; an empty field is null.  A data line is rejected when

* its field count differs from the target's (``field_count``),
* an integer field is not an optionally signed digit string that fits the
  column (``bad_integer``; any space makes it invalid),
* a date is not a valid ``yyyy-MM-dd``, a timestamp may add `` HH:mm:ss``
  (``bad_date``),
* a field is longer than 50 characters (``too_long``).

All lines of a file that fits no extract are rejected (``unknown_file``).
The reason names the leftmost failing field; a field that is both too long
and unparsable counts as unparsable.  Whether a line is a header depends only
on its line number, never on arrival order, so the rules apply to any batch
of lines on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, TimestampNTZType

from ridgeline.operators.joins import checked_broadcast
from ridgeline.runtime import stored
from ridgeline.sources.schemas import EXTRACT_FILES, MAX_TEXT_LENGTH, RAW_SCHEMAS, struct

_INTEGER = r"^[+-]?[0-9]+\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def read_line_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files under ``folder`` as a delivery: ``line_id,
    file_path, line_no, line``, with paths relative to ``folder``.

    Only a line feed ends a line.  Large files are read in blocks by many tasks.  Lines are numbered within
    their block, and the lines of the blocks before it are added.  The lines are
    stored once, so that a second reading cannot number them differently.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath()
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = stored(
        spark.read.text(folder, recursiveFileLookup=True, lineSep="\n").select(
            F.monotonically_increasing_id().alias("line_id"),
            F.ltrim(F.substring_index(path, root, -1), F.lit("/")).alias("file_path"),
            F.col("_metadata.file_block_start").alias("_rl_block"),
            F.col("value").alias("line"),
        )
    )
    block = ["file_path", "_rl_block"]
    earlier = Window.partitionBy("file_path").orderBy("_rl_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lines.groupBy(*block)
        .agg(F.min("line_id").alias("_rl_first"), F.count(F.lit(1)).alias("_rl_lines"))
        .withColumn("_rl_before", F.coalesce(F.sum("_rl_lines").over(earlier), F.lit(0)))
    )
    number = F.col("line_id") - F.col("_rl_first") + F.col("_rl_before") + 1
    return lines.join(checked_broadcast(blocks), block).select("line_id", "file_path", number.alias("line_no"), "line")


def extract_table(file_path: Column) -> Column:
    """Target table of a delivered file: the one whose extract its name starts
    with; unknown files give null."""
    name = F.substring_index(file_path, "/", -1)
    expr = None
    for file_stem, table in EXTRACT_FILES.items():
        cond = name.startswith(file_stem)
        expr = F.when(cond, F.lit(table)) if expr is None else expr.when(cond, F.lit(table))
    return expr


def named_extract(file_path: Column) -> Column:
    """Target table of a file that bears exactly the name of an extract, with or
    without a number (``cust_info.csv``, ``cust_info_0000.csv``); else null."""
    name = F.regexp_extract(file_path, r"([^/]*?)(_[0-9]+)?\.csv$", 1)
    return F.element_at(F.create_map(*[F.lit(v) for pair in EXTRACT_FILES.items() for v in pair]), name)


def _field(i: int) -> Column:
    return F.nullif(F.try_element_at(F.col("fields"), F.lit(i + 1)), F.lit(""))


def _type_code(data_type) -> str:
    if isinstance(data_type, IntegerType):
        return "int"
    if isinstance(data_type, LongType):
        return "bigint"
    if isinstance(data_type, DateType):
        return "date"
    if isinstance(data_type, TimestampNTZType):
        return "timestamp"
    return "text"


def _field_problem(value: Column, code: Column) -> Column:
    """Problem of one field given its type code, or null when it binds."""
    v = F.nullif(value, F.lit(""))
    bad_int = ~v.rlike(_INTEGER) | (
        F.when(code == "int", v.try_cast("int").isNull()).otherwise(v.try_cast("bigint").isNull())
    )
    bad_date = ~v.rlike(_DATE) | v.try_cast("date").isNull()
    bad_ts = ~v.rlike(_TIMESTAMP) | v.try_cast("timestamp_ntz").isNull()
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(code.isin("int", "bigint") & bad_int, F.lit("bad_integer"))
        .when((code == "date") & bad_date, F.lit("bad_date"))
        .when((code == "timestamp") & bad_ts, F.lit("bad_date"))
        .when(F.length(v) > MAX_TEXT_LENGTH, F.lit("too_long"))
    )


def type_codes(table: str) -> list[str]:
    """Type code of each field of ``table``, in file order."""
    return [_type_code(f.dataType) for f in struct(RAW_SCHEMAS[table]).fields]


def rejection_reason(codes: Column) -> Column:
    """Why a split line is rejected given its target's field type codes, or
    null when it is accepted.  One rule serves every table, so the generated
    code stays small."""
    problems = F.transform(
        F.arrays_zip(F.col("fields").alias("v"), codes.alias("t")),
        lambda x: _field_problem(x["v"], x["t"]),
    )
    first = F.try_element_at(F.filter(problems, lambda p: p.isNotNull()), F.lit(1))
    return F.when(F.size("fields") != F.size(codes), F.lit("field_count")).otherwise(first)


def typed_columns(table: str) -> list[Column]:
    """The accepted fields of a split line bound to ``table``'s typed columns."""
    out = []
    for i, f in enumerate(struct(RAW_SCHEMAS[table]).fields):
        value = _field(i)
        if isinstance(f.dataType, (IntegerType, LongType)):
            typed = value.try_cast(f.dataType)
        elif isinstance(f.dataType, DateType):
            typed = value.try_cast("date")
        elif isinstance(f.dataType, TimestampNTZType):
            typed = value.try_cast("timestamp_ntz")
        else:
            typed = value
        out.append(typed.alias(f.name))
    return out


def classify_lines(lines: DataFrame, table: Column | None = None) -> DataFrame:
    """Data lines of known extracts with ``table_name``, their split
    ``fields`` and the rejection ``reason`` (null when accepted).

    Header lines (line 1 of a file) and empty lines are left out.  Lines of a
    file that fits no extract have no table and the reason ``unknown_file``.
    ``table`` tells the target of a line, by default ``named_extract``.
    """
    data = (
        lines.withColumn("table_name", named_extract(F.col("file_path")) if table is None else table)
        .filter((F.col("line_no") != 1) & (F.col("line") != ""))
        .withColumn("fields", F.split(F.col("line"), ",", -1))
    )
    codes = None
    for t in RAW_SCHEMAS:
        cond = F.col("table_name") == F.lit(t)
        spec = F.array(*[F.lit(c) for c in type_codes(t)])
        codes = F.when(cond, spec) if codes is None else codes.when(cond, spec)
    reason = F.when(F.col("table_name").isNull(), F.lit("unknown_file")).otherwise(rejection_reason(codes))
    return data.withColumn("reason", reason)


def accepted_rows(classified: DataFrame, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of the accepted lines of ``table`` (plus ``keep`` columns)."""
    rows = classified.filter((F.col("table_name") == F.lit(table)) & F.col("reason").isNull())
    return rows.select(*keep, *typed_columns(table))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines with their reason."""
    return classified.filter(F.col("reason").isNotNull()).select("line_id", "file_path", "line_no", "line", "reason")
