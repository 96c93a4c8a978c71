"""Customer version history (type-2 slowly changing dimension).

The silver customer table keeps one version per customer id.  This table
keeps every distinct version, cleansed by the same rules, with the range of
dates in which it was valid: from its create date to the day before the
next version's create date.  The last version is open (``valid_to`` null) and
the only current one; an earlier version is open too when the next has no date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.operators import validity_end_date
from ridgeline.plans.silver import CRM_GENDER, MARITAL_STATUS
from ridgeline.functions import decode_codes


def customer_version_history(raw_customers: DataFrame) -> DataFrame:
    """Every distinct cleansed version of each customer id with its validity range."""
    versions = (
        raw_customers.filter(F.col("cst_id").isNotNull())
        .select(
            "cst_id",
            "cst_key",
            F.trim("cst_firstname").alias("cst_firstname"),
            F.trim("cst_lastname").alias("cst_lastname"),
            decode_codes(F.col("cst_marital_status"), MARITAL_STATUS, "Unknown").alias("cst_marital_status"),
            decode_codes(F.col("cst_gndr"), CRM_GENDER, "Unknown").alias("cst_gndr"),
            F.col("cst_create_date").alias("valid_from"),
        )
        .distinct()
    )
    order = [F.col(c).asc_nulls_first() for c in (
        "valid_from", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")]
    return validity_end_date(versions, F.col("cst_id"), order, F.col("valid_from"), "valid_to", last="is_current")
