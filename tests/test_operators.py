"""Distributed numbering, ranking and connected components against
brute-force answers on small made-up tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ridgeline.operators import consecutive_numbers, joins
from ridgeline.operators.graph import connected_components
from ridgeline.operators.ranking import with_rank
from ridgeline.plans.identity import identity_graph
from ridgeline.sources.schemas import RAW_SCHEMAS


def test_numbering_is_consecutive_and_follows_the_order(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, 1, 2, 3, 4]), rng.choice(["a", "b", None])) for _ in range(300)]
    df = spark.createDataFrame(rows, "k int, v string").repartition(7)
    out = consecutive_numbers(df, [F.col("k").asc_nulls_first()], "n").collect()
    assert sorted(r.n for r in out) == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    got = [(r.k, r.v) for r in sorted(out, key=lambda r: r.n)]
    assert got == expected


def test_numbering_ignores_input_partitioning(spark):
    rows = [(i % 13, f"x{i % 5}") for i in range(200)]
    a = consecutive_numbers(spark.createDataFrame(rows, "k int, v string").repartition(1), [F.col("k")], "n")
    b = consecutive_numbers(spark.createDataFrame(rows, "k int, v string").repartition(9), [F.col("k")], "n")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_numbering_expands_large_copy_groups_in_chunks(spark):
    rows = [(1, "same")] * 57 + [(0, "first"), (2, "last")]
    out = consecutive_numbers(spark.createDataFrame(rows, "k int, v string"), [F.col("k")], "n", chunk_rows=5)
    got = sorted((r.n, r.k) for r in out.collect())
    assert [n for n, _ in got] == list(range(1, 60))
    assert got[0] == (1, 0) and got[-1] == (59, 2) and all(k == 1 for _, k in got[1:-1])


def test_competition_ranks_match_brute_force(spark):
    rng = random.Random(5)
    values = [rng.randint(0, 20) for _ in range(150)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    out = {r.id: r.r for r in with_rank(df, "v", F.col("v").desc(), "r").collect()}
    for i, v in enumerate(values):
        assert out[i] == 1 + sum(1 for w in values if w > v)


def test_connected_components_match_brute_force(spark):
    rng = random.Random(11)
    ids = [f"n{i:03d}" for i in range(80)]
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(50)]
    # A long chain as well, to exercise many rounds.
    edges += [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(30)]
    ids += [f"c{i:02d}" for i in range(31)]
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    expected = {}
    for i in ids:
        expected.setdefault(find(i), []).append(i)
    expected_label = {i: min(members) for members in expected.values() for i in members}
    nodes = spark.createDataFrame([(i,) for i in ids], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.component for r in connected_components(nodes, e).collect()}
    assert got == expected_label


def test_spread_join_matches_plain_left_join_with_hot_keys(spark):
    from ridgeline.operators.skew import left_join_spread

    left = spark.createDataFrame([(i, f"k{i % 4}" if i % 9 else None) for i in range(40)], "id int, k string")
    right_rows = [("k0", j) for j in range(37)] + [("k2", 3)] * 23 + [("k1", 1), ("k1", 2), ("k9", 5), (None, 7)]
    right = spark.createDataFrame(right_rows, "rk string, v int")
    plain = left.join(right, left["k"] == right["rk"], "left")
    spread = left_join_spread(left, F.col("k"), right, "rk", limit=5)
    assert sorted(map(tuple, spread.select("id", "k", "rk", "v").collect()), key=repr) == sorted(
        map(tuple, plain.select("id", "k", "rk", "v").collect()), key=repr
    )


def test_hot_key_end_dates_match_the_window(spark):
    import datetime as dt

    from pyspark.sql import Window

    from ridgeline.operators.history import validity_end_date

    rng = random.Random(2)
    rows = [(rng.choice(["hot", None] * 4 + ["a", "b"]), dt.datetime(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 40)), i % 3)
            for i in range(120)]
    df = spark.createDataFrame(rows, "k string, start timestamp_ntz, v int")
    order = [F.col("start").asc_nulls_first(), F.col("v").asc_nulls_first(), F.col("k").asc_nulls_first()]
    got = validity_end_date(df, F.col("k"), order, F.col("start"), "end", hot_limit=10)
    w = Window.partitionBy("k").orderBy(*order)
    expected = df.withColumn("end", F.date_sub(F.lead("start").over(w).cast("date"), 1))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_several_ranks_in_one_pass_match_brute_force(spark):
    from ridgeline.operators.ranking import competition_ranks

    rng = random.Random(8)
    rows = [(i, rng.randint(0, 9), rng.randint(-5, 5)) for i in range(120)]
    df = spark.createDataFrame(rows, "id int, a int, b bigint")
    out, n = competition_ranks(df, {"ra": ("a", True), "rb": ("b", False)})
    got = {r.id: (r.ra, r.rb) for r in out.collect()}
    assert n == len(rows)
    for i, a, b in rows:
        assert got[i] == (1 + sum(1 for _, x, _ in rows if x < a), 1 + sum(1 for _, _, y in rows if y > b))


def test_product_pairs_count_every_order(spark):
    from itertools import combinations

    from ridgeline.plans.reports import product_pairs_in_orders

    rng = random.Random(4)
    products = [f"P{i:02d}" for i in range(30)]
    weights = [1.0 / (i + 1) for i in range(30)]
    rows = []
    for o in range(300):
        for _ in range(rng.randint(1, 6)):
            rows.append((f"SO{o}", rng.choices(products, weights)[0] + rng.choice(["", " "]), "1"))
    sales = spark.createDataFrame(rows, "sls_order_num string, sls_prd_key string, sls_cust_id string")
    baskets = {}
    for o, p, _ in rows:
        baskets.setdefault(o, set()).add(p.rstrip().upper())
    counts = {}
    for items in baskets.values():
        for a, b in combinations(sorted(items), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    result = product_pairs_in_orders(sales, k=20)
    got = [(r.product_a, r.product_b, r.orders) for r in result.collect()]
    assert got == [(a, b, n) for (a, b), n in expected]


def test_identity_links_do_not_read_the_sales_lines_again(spark):
    names = ("crm_cust_info", "erp_cust_az12", "erp_loc_a101", "crm_sales_detail")
    _, edges = identity_graph(*[spark.createDataFrame([], RAW_SCHEMAS[n]) for n in names])
    assert "sls_cust_id" not in edges._jdf.queryExecution().analyzed().toString()


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_large_key_sets_leave_most_rows_out_of_the_join(spark, monkeypatch, how):
    rows = spark.range(20_000).selectExpr("if(id % 10 = 0, null, concat('K', id % 9000)) as k", "id")
    keys = spark.range(0, 9_500, 25).selectExpr("concat('K', id) as key").union(spark.createDataFrame([(None,)], "key string"))
    expected = sorted(r.id for r in rows.join(F.broadcast(keys), F.col("k") == F.col("key"), how).collect())
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 10)
    near, far = joins.possible_matches(rows, F.col("k"), keys, keys.count())
    assert near.count() + far.count() == 20_000 and near.count() < 3_000
    assert sorted(r.id for r in joins.rows_with_keys(rows, F.col("k"), keys, how).collect()) == expected
    assert sorted(r.id for r in joins.rows_with_keys(rows, F.col("id"), keys.selectExpr("cast(substring(key, 2) as int)"), "left_semi").collect()) == list(range(0, 9_500, 25))


def test_orphans_are_found_without_joining_the_fact_to_the_tables(spark):
    fact = spark.createDataFrame([(1, 1, "a"), (1, 1, "a"), (2, 9, "b"), (None, 1, "c"), (8, None, "d")], "c bigint, p bigint, v string")
    tables = [spark.createDataFrame([(k,) for k in keys], "k bigint") for keys in ([1, 2], [1, 2])]
    found = joins.orphan_rows(fact, [("c", tables[0], "k", "dc"), ("p", tables[1], "k", "dp")])
    assert sorted(map(tuple, found.collect()), key=str) == [(2, 9, "b", 2, None), (8, None, "d", None, None), (None, 1, "c", None, 1)]
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
