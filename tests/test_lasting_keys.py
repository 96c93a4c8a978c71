"""Keys that outlive a run, and people registered twice."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ridgeline.functions import read_integer, text_key
from ridgeline.jobs import pipeline, warehouse
from ridgeline.plans import delivery
from ridgeline.plans.gold import fact_sales
from ridgeline.plans.lasting_keys import KEYED, extend_keys, lasting_keys, publish_sales
from ridgeline.plans.similar_people import neighbouring_names, probable_duplicate_customers, similar_names
from ridgeline.runtime import DEFAULT_AS_OF
from ridgeline.sources.raw import read_extract_lines
from ridgeline.sources.schemas import SILVER_SCHEMAS
from ridgeline.sources.storage import new_run_id


def keys_of(wh, name):
    return {value: key for key, value in lasting_keys(wh, name).collect()}


def test_keys_stay_and_new_ones_follow(spark, odd_dir):
    wh, first = pipeline._silver_run(spark, odd_dir)
    extend_keys(wh, first)
    customers, products = keys_of(wh, "customers"), keys_of(wh, "products")
    ids = {r[0] for r in wh.read("silver", "crm_cust_info", first).select("cst_id").collect()} - {None}
    numbers = {r[0] for r in wh.read("silver", "crm_prd_info", first).select(text_key(F.col("prd_key"))).collect()} - {None}
    assert customers == {v: k for k, v in enumerate(sorted(ids), 1)}
    assert products == {v: k for k, v in enumerate(sorted(numbers, key=str.encode), 1)}

    lines = read_extract_lines(spark, odd_dir)
    for again in (False, True):
        run_id = new_run_id()
        delivery.deliver_bronze(wh, lines, run_id)
        delivery.refresh_silver(wh, run_id, DEFAULT_AS_OF)
        fact = publish_sales(wh, run_id)
        grown = keys_of(wh, "customers")
        if again:
            assert grown == known
        known = grown
        assert known.items() >= customers.items()
        added = sorted(set(known) - set(customers))
        assert added and [known[v] for v in added] == list(range(len(customers) + 1, len(known) + 1))

    products = keys_of(wh, "products")
    sales = wh.read("silver", "crm_sales_detail", run_id).select(
        "sls_order_num", read_integer(F.col("sls_cust_id")), text_key(F.col("sls_prd_key")), "sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"
    )
    expected = [(r[0], known.get(r[1]), products.get(r[2]), *r[3:]) for r in sales.collect()]
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in fact.collect())


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def expected_pairs(rows, max_edits):
    by_date, best = defaultdict(set), {}
    for r in rows:
        if r.customer_id is not None and r.birthdate and (r.first_name or "").strip(" ") and (r.last_name or "").strip(" "):
            by_date[r.birthdate].add((r.customer_id, f"{r.first_name.strip(' ')} {r.last_name.strip(' ')}".lower()))
    for people in by_date.values():
        for (a, x), (b, y) in combinations(sorted(people), 2):
            if a != b and abs(len(x) - len(y)) <= max_edits and (d := distance(x, y)) <= max_edits:
                best[a, b] = min(d, best.get((a, b), d))
    return sorted((*ids, d) for ids, d in best.items())


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_similar_people_match_all_comparisons(spark, max_edits):
    names = ["Anna Berg", "ANNA BERG ", "Ana Berg", "Anna Bergh", "Hanna Borg", "Zoë Ng", "Zoe Ng", "Bo Li", "Bo Le", "B L", "L B", "\U0001f642 Li", " Li", "Anna"]
    rows = [  # made up for the test: one common birth date, some others, ids with two rows
        (k % 19 if k % 23 else None, n.rpartition(" ")[0] or None, n.rpartition(" ")[2], f"19{70 + k // 40}-01-01" if k % 11 else None)
        for k, n in enumerate(names * 5)
    ]
    dim = spark.createDataFrame(rows, "customer_id bigint, first_name string, last_name string, birthdate string").withColumn("birthdate", F.col("birthdate").cast("date"))
    got = sorted(map(tuple, probable_duplicate_customers(dim, max_edits).collect()))
    assert got == expected_pairs(dim.collect(), max_edits) != []


def test_names_of_crowded_dates_pair_as_those_of_others(spark):
    names = spark.range(40).selectExpr("date'1970-01-01' as birthdate", "concat('Bo L', hex(id)) as name")
    few, crowded = similar_names(names, 1), similar_names(names, 1, crowded_names=5)
    assert sorted(map(tuple, few.collect())) == sorted(map(tuple, crowded.select(few.columns).collect())) != []


def test_shortened_names_are_never_broadcast(spark):
    names = spark.range(40).selectExpr("date'1970-01-01' as birthdate", "concat('Bo L', hex(id)) as name")
    plan = neighbouring_names(names, 2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_similar_people_of_the_stored_customers(spark, odd_dir):
    got = warehouse.probable_duplicate_customers(spark, odd_dir)
    assert got.dtypes == [("customer_id", "bigint"), ("other_customer_id", "bigint"), ("edits", "int")]
    assert sorted(map(tuple, got.collect())) == expected_pairs(warehouse.dim_customers(spark, odd_dir).collect(), 2)


def test_sales_find_their_product_before_the_larger_join_to_customers(spark):
    sales = spark.createDataFrame([], SILVER_SCHEMAS["crm_sales_detail"])
    customers, products = (spark.createDataFrame([], KEYED[name].schema) for name in ("customers", "products"))
    plan = fact_sales(sales, customers, products)._jdf.queryExecution().analyzed().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert ["_rl_cust_id" in line for line in joins] == [True, False]  # the last join comes first
