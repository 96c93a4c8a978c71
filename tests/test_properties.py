"""Property tests: column rules against plain-Python statements of the same
rules, and numbering invariants, on generated values."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridgeline.functions import int_to_date, read_integer, repair_amount, repair_price
from ridgeline.operators import consecutive_numbers

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def py_int_to_date(v):
    if v is None or not 10000000 <= v <= 99999999:
        return None
    try:
        return dt.datetime.strptime(str(v), "%Y%m%d").date()
    except ValueError:
        return None


def py_read_integer(v):
    if v is None:
        return None
    t = v.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    n = int(t)
    return n if -(2**63) <= n < 2**63 else None


def py_repair(s, q, p):
    expected = None if p is None or q is None else abs(p) * q
    bad = s is None or s <= 0 or (expected is not None and s != expected)
    amount = expected if bad else s
    if p is None or p <= 0:
        price = None if s is None or not q else int(s / q)
    else:
        price = p
    return amount, price


dates = st.one_of(st.none(), st.integers(-30000000, 300000000), st.integers(19000101, 20991231))
texts = st.one_of(
    st.none(),
    st.from_regex(r"\A *[+-]?0*[0-9]{1,22} *\Z"),
    st.text(alphabet=" 0123456789+-aN/.\t", max_size=8),
)
small = st.one_of(st.none(), st.integers(-50, 50))


@SETTINGS
@given(st.lists(dates, min_size=1, max_size=40))
def test_int_to_date_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d int")
    assert [r[0] for r in df.select(int_to_date(F.col("d"))).collect()] == [py_int_to_date(v) for v in values]


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=40))
def test_read_integer_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    assert [r[0] for r in df.select(read_integer(F.col("c"))).collect()] == [py_read_integer(v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(small, small, small), min_size=1, max_size=40))
def test_amount_and_price_repair_match_python(spark, rows):
    df = spark.createDataFrame(rows, "s int, q int, p int")
    s, q, p = F.col("s"), F.col("q"), F.col("p")
    got = [(r[0], r[1]) for r in df.select(repair_amount(s, q, p), repair_price(s, q, p)).collect()]
    assert got == [py_repair(*r) for r in rows]


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.sampled_from(["a", "b", None])), min_size=1, max_size=60),
       st.integers(1, 6))
def test_numbering_is_a_permutation_of_one_to_n(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, v string").repartition(parts)
    out = consecutive_numbers(df, [F.col("k").asc_nulls_first()], "n").collect()
    assert sorted(r.n for r in out) == list(range(1, len(rows) + 1))
    by_n = sorted(out, key=lambda r: r.n)
    keys = [(r.k is not None, r.k or 0) for r in by_n]
    assert keys == sorted(keys)


def py_reason(fields_line: str, types: list[str]):
    """The line rules stated plainly: field count, then the leftmost field
    that does not bind (unparsable before too long)."""
    fields = fields_line.split(",")
    if len(fields) != len(types):
        return "field_count"
    for value, t in zip(fields, types):
        if value == "":
            continue
        if t in ("int", "bigint"):
            ok = re.fullmatch(r"[+-]?[0-9]+", value) is not None
            if ok:
                n = int(value)
                ok = -(2**31) <= n < 2**31 if t == "int" else -(2**63) <= n < 2**63
            if not ok:
                return "bad_integer"
        if t == "date":
            try:
                ok = re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value) and dt.date.fromisoformat(value)
            except ValueError:
                ok = False
            if not ok:
                return "bad_date"
        if len(value) > 50:
            return "too_long"
    return None


field_values = st.one_of(
    st.just(""),
    st.from_regex(r"\A[+-]?[0-9]{1,12}\Z"),
    st.from_regex(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\Z"),
    st.text(alphabet="abc -+09/", min_size=1, max_size=6),
    st.text(alphabet="xyz", min_size=51, max_size=53),
)


@SETTINGS
@given(st.lists(st.lists(field_values, min_size=2, max_size=4), min_size=1, max_size=30))
def test_line_rules_match_python(spark, lines):
    from ridgeline.sources.delimited import classify_lines
    from ridgeline.sources.delimited import type_codes

    # Made-up delivered lines of the location and demographics extracts.
    rows = []
    for i, fields in enumerate(lines):
        path = "source_erp/CUST_AZ12_0001.csv" if i % 2 else "source_erp/LOC_A101_0001.csv"
        rows.append((i, path, i + 2, ",".join(fields)))
    df = spark.createDataFrame(rows, "line_id bigint, file_path string, line_no bigint, line string")
    got = {r.line_id: r.reason for r in classify_lines(df).collect()}
    for line_id, path, _, line in rows:
        if line == "":
            assert line_id not in got
            continue
        table = "erp_cust_az12" if "CUST_AZ12" in path else "erp_loc_a101"
        assert got[line_id] == py_reason(line, type_codes(table)), line


@SETTINGS
@given(st.lists(st.lists(field_values, min_size=8, max_size=10), min_size=1, max_size=30))
def test_sales_line_integer_rules_match_python(spark, lines):
    from ridgeline.sources.delimited import classify_lines, type_codes

    # Made-up delivered sales lines.
    rows = [(i, "source_crm/sales_details_0002.csv", i + 2, ",".join(f)) for i, f in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id bigint, file_path string, line_no bigint, line string")
    got = {r.line_id: r.reason for r in classify_lines(df).collect()}
    codes = type_codes("crm_sales_detail")
    for line_id, _, _, line in rows:
        if line:
            assert got[line_id] == py_reason(line, codes), line
