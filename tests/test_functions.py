"""Cleansing rules on hand-made values (edge cases of each rule)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridgeline.functions import (
    decode_synonyms,
    has_leading_spaces,
    int_to_date,
    read_integer,
    repair_amount,
    repair_price,
    standardize_values,
    strip_prefix,
)
from ridgeline.plans.silver import COUNTRY, CRM_GENDER, ERP_GENDER, PRODUCT_LINE
from ridgeline.functions import decode_codes

REPAIRS = [
    # amount, quantity, price -> amount out, price out
    (20, 2, 10, 20, 10),
    (None, 2, 10, 20, 10),
    (-20, 2, 10, 20, 10),
    (25, 2, 10, 20, 10),
    (20, 2, -10, 20, 10),
    (20, 2, None, 20, 10),
    (50, 2, -10, 20, 25),
    (25, 2, None, 25, 12),
    (20, 2, 0, 0, 10),
    (-7, 2, None, None, -3),
    (None, 2, -10, 20, None),
    (20, 0, None, 20, None),
    (20, None, 10, 20, 10),
]


def test_amount_and_price_repair_read_raw_values(spark):
    df = spark.createDataFrame([r[:3] for r in REPAIRS], "s int, q int, p int")
    s, q, p = F.col("s"), F.col("q"), F.col("p")
    got = df.select(repair_amount(s, q, p).alias("a"), repair_price(s, q, p).alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [(r[3], r[4]) for r in REPAIRS]


def test_int_to_date_reads_only_real_eight_digit_dates(spark):
    rows = [(20240229,), (0,), (1234,), (-1234567,), (202401011,), (None,), (20240231,)]
    df = spark.createDataFrame(rows, "d int")
    got = [r[0] for r in df.select(int_to_date(F.col("d"))).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None]


def test_strict_int_to_date_fails_on_impossible_dates(spark):
    df = spark.createDataFrame([(20240231,)], "d int")
    with pytest.raises(Exception, match="impossible"):
        df.select(int_to_date(F.col("d"), strict=True)).collect()


def test_strip_prefix_once_and_case_insensitive(spark):
    df = spark.createDataFrame([("NASCU1",), ("nasCU1",), ("CU1",), ("NASNAS1",), (" NAS1",), (None,)], "c string")
    got = [r[0] for r in df.select(strip_prefix(F.col("c"), "NAS")).collect()]
    assert got == ["CU1", "CU1", "CU1", "NAS1", " NAS1", None]


def test_code_maps(spark):
    df = spark.createDataFrame([(" f",), ("Male",), (None,), ("S",), (" s",), ("T",)], "c string")
    gender = [r[0] for r in df.select(decode_codes(F.col("c"), CRM_GENDER, "Unknown")).collect()]
    assert gender[:3] == ["Female", "Unknown", "Unknown"]
    line = [r[0] for r in df.select(decode_codes(F.col("c"), PRODUCT_LINE, "unknown")).collect()]
    assert line[3:] == ["Other Sales", "Other Sales", "unknown"]


def test_erp_gender_synonyms(spark):
    df = spark.createDataFrame([(" male ",), ("",), (None,), ("female",), ("X",)], "c string")
    got = [r[0] for r in df.select(decode_synonyms(F.col("c"), ERP_GENDER, "Unknown")).collect()]
    assert got == ["Male", "Unknown", "Unknown", "Female", "Unknown"]


def test_country_standardization(spark):
    df = spark.createDataFrame([("de",), (" USA ",), (" ",), (None,), (" Peru ",), ("US",)], "c string")
    got = [r[0] for r in df.select(standardize_values(F.col("c"), COUNTRY, "Unknown")).collect()]
    assert got == ["Germany", "United States", "Unknown", "Unknown", "Peru", "United States"]


def test_leading_spaces_ignore_trailing_ones(spark):
    df = spark.createDataFrame([(" a",), ("a ",), (" ",), (None,), ("\ta",)], "c string")
    got = [r[0] for r in df.select(has_leading_spaces(F.col("c"))).collect()]
    assert got == [True, False, False, None, False]


def test_read_integer(spark):
    values = [" 007", "7", "+7", "-7", "", "N/A", None, "7.0", "1 2", "99999999999999999999", "7\n"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(read_integer(F.col("c"))).collect()]
    assert got == [7, 7, 7, -7, None, None, None, None, None, None, None]


def test_load_time_ignores_the_session_time_zone(spark):
    from ridgeline.plans.silver import load_time

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        value = spark.range(1).select(load_time(dt.datetime(2025, 1, 1))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert value == dt.datetime(2025, 1, 1)
