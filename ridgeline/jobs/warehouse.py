"""Silver and gold table jobs over a folder of raw tables (as of 2025-01-01)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ridgeline.plans import gold, silver, similar_people
from ridgeline.runtime import DEFAULT_AS_OF
from ridgeline.sources.raw import read_raw


class SilverTables(Mapping):
    """The six silver tables, keyed by raw table name.  Each is read and built
    when it is first asked for, so a job opens only the tables it uses."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.datetime):
        self._source = spark, source_dir, as_of
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            spark, source_dir, as_of = self._source
            self._built[name] = silver.SILVER_BUILDS[name](read_raw(spark, source_dir, name), as_of)
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(silver.SILVER_BUILDS)

    def __len__(self) -> int:
        return len(silver.SILVER_BUILDS)


def silver_tables(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> Mapping[str, DataFrame]:
    """The six silver tables, keyed by raw table name."""
    return SilverTables(spark, source_dir, as_of)


def gold_tables(
    spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, carry: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """The three gold tables, the fact with the dimension columns named in
    ``carry``.  The dimensions are numbered eagerly."""
    return gold.build_gold(silver_tables(spark, source_dir, as_of), carry)


def sales_with(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """The sales fact with the named dimension columns."""
    return gold_tables(spark, source_dir, carry=columns)["fact_sales"]


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed customer master, one row per customer id."""
    return silver.silver_customers(read_raw(spark, source_dir, "crm_cust_info"), DEFAULT_AS_OF)


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed product versions with rebuilt end dates."""
    return silver.silver_products(read_raw(spark, source_dir, "crm_prd_info"), DEFAULT_AS_OF)


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed sales lines."""
    return silver.silver_sales(read_raw(spark, source_dir, "crm_sales_detail"), DEFAULT_AS_OF)


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product categories with a load time."""
    return silver.silver_categories(read_raw(spark, source_dir, "erp_px_cat_g1v2"), DEFAULT_AS_OF)


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed customer locations."""
    return silver.silver_locations(read_raw(spark, source_dir, "erp_loc_a101"), DEFAULT_AS_OF)


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed customer demographics."""
    return silver.silver_demographics(read_raw(spark, source_dir, "erp_cust_az12"), DEFAULT_AS_OF)


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with surrogate keys."""
    s = silver_tables(spark, source_dir)
    return gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def customer_as_of(spark: SparkSession, source_dir: str, as_of_date: dt.date = dt.date(2022, 6, 30)) -> DataFrame:
    """Customer dimension as it stood on ``as_of_date``."""
    s = silver_tables(spark, source_dir)
    customers = silver.customers_as_of(read_raw(spark, source_dir, "crm_cust_info"), as_of_date, DEFAULT_AS_OF)
    return gold.dim_customers(customers, s["erp_cust_az12"], s["erp_loc_a101"])


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with surrogate keys."""
    s = silver_tables(spark, source_dir)
    return gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact with customer and product keys."""
    return gold_tables(spark, source_dir)["fact_sales"]


def probable_duplicate_customers(spark: SparkSession, source_dir: str, max_edits: int = 2) -> DataFrame:
    """Customer ids that probably name one person."""
    return similar_people.probable_duplicate_customers(dim_customers(spark, source_dir), max_edits)
