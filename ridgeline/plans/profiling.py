"""Profiling of the raw tables: nulls, blanks, distinct values, repeated rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ridgeline.functions import decode_codes, decode_synonyms, int_to_date
from ridgeline.plans import silver


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: rows, nulls, blanks, distinct values.

    The values of each column are counted on their own, from a scan of that
    column alone; equal values are combined before they are shuffled.
    """

    def lines(condition: Column | None = None) -> Column:
        counted = F.col("_rl_n") if condition is None else F.when(condition, F.col("_rl_n"))
        return F.coalesce(F.sum(counted), F.lit(0)).cast("bigint")

    value = F.col("_rl_value")
    parts = []
    for field in df.schema.fields:
        blank = F.trim(value) == "" if isinstance(field.dataType, StringType) else F.lit(False)
        values = df.groupBy(F.col(field.name).alias("_rl_value")).agg(F.count(F.lit(1)).alias("_rl_n"))
        profile = values.agg(
            lines().alias("rows"),
            lines(value.isNull()).alias("nulls"),
            lines(blank).alias("blanks"),
            F.count(value).alias("distinct_values"),
        )
        parts.append(profile.select(F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def column_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Column profile of every table."""
    return reduce(DataFrame.unionByName, [column_profile(n, df) for n, df in tables.items()])


def duplicate_rows(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows and repeated rows of one table (null equals null)."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rl_n"))
    return per_row.agg(
        F.sum("_rl_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).select(
        F.lit(name).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        "distinct_rows",
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
    )


def duplicate_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Repeated-row counts of every table."""
    return reduce(DataFrame.unionByName, [duplicate_rows(n, df) for n, df in tables.items()])


def cleansing_losses(raw: Mapping[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """Raw codes and dates that cleansing turns into unknown or null.

    Returns ``table_name, column_name, raw_value, row_count``.  Values that are
    missing to begin with (null, blank, a sales date of 0) are no loss.
    """
    rules = {
        "crm_cust_info": {
            "cst_marital_status": lambda c: decode_codes(c, silver.MARITAL_STATUS, "Unknown") == "Unknown",
            "cst_gndr": lambda c: decode_codes(c, silver.CRM_GENDER, "Unknown") == "Unknown",
        },
        "crm_prd_info": {"prd_line": lambda c: decode_codes(c, silver.PRODUCT_LINE, "unknown") == "unknown"},
        "erp_cust_az12": {
            "gen": lambda c: decode_synonyms(c, silver.ERP_GENDER, "Unknown") == "Unknown",
            "bdate": lambda c: silver.plausible_birthdate(c, as_of).isNull(),
        },
        "crm_sales_detail": dict.fromkeys(("sls_order_dt", "sls_ship_dt", "sls_due_dt"), lambda c: (c != 0) & int_to_date(c).isNull()),
    }
    parts = []
    for table, columns in rules.items():
        lost = [
            F.struct(F.lit(name).alias("column_name"), F.when(unknown(F.col(name)), F.col(name).cast("string")).alias("raw_value"))
            for name, unknown in columns.items()
        ]
        values = raw[table].select(F.inline(F.array(*lost))).filter(F.trim("raw_value") != "")
        parts.append(values.groupBy(F.lit(table).alias("table_name"), "column_name", "raw_value").agg(F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionByName, parts)
