"""Business reports over the star schema and the silver tables.

A report by a customer or product attribute takes a sales fact that carries the
attribute as a column (``gold.fact_sales(..., carry=[...])``).

Sums of amounts and quantities ignore nulls; where a report promises 0 for a
group without values the sum is coalesced, elsewhere it stays null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.functions import month_start, read_integer, text_key
from ridgeline.operators.ranking import competition_ranks
from ridgeline.runtime import stored


def _sum0(c: str | Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def sales_by_month(fact: DataFrame) -> DataFrame:
    """Orders, lines, units and revenue per month of order date."""
    return fact.groupBy(month_start(F.col("order_date")).alias("order_month")).agg(
        F.countDistinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        _sum0("quantity").alias("quantity"),
        _sum0("sales_amount").alias("revenue"),
    )


def revenue_by_category(fact: DataFrame) -> DataFrame:
    """Lines, units and revenue per category and subcategory."""
    return fact.groupBy("category", "subcategory").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        _sum0("sales_amount").alias("revenue"),
    )


def top_products_by_revenue(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product numbers with the highest revenue, ranked 1..k."""
    per_number = fact.filter(F.col("product_key").isNotNull()).groupBy("product_number").agg(
        _sum0("sales_amount").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
    )
    order = [F.col("revenue").desc(), F.col("product_number").asc_nulls_first()]
    top = per_number.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "product_number", "revenue", "quantity"
    )


def customer_order_summary(fact: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """First and last order, orders, lines and revenue per customer key."""
    per_key = (
        fact.filter(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.countDistinct("order_number").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            _sum0("sales_amount").alias("revenue"),
        )
    )
    return per_key.join(dim_cust.select("customer_key", "customer_id"), "customer_key", "left").select(
        "customer_key", "customer_id", "first_order_date", "last_order_date", "orders", "lines", "revenue"
    )


def sales_by_country(fact: DataFrame) -> DataFrame:
    """Customers, orders and revenue per customer country."""
    return fact.groupBy("country").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("order_number").alias("orders"),
        _sum0("sales_amount").alias("revenue"),
    )


def customer_orders(fact: DataFrame) -> DataFrame:
    """Fact rows with a customer and an order date."""
    return fact.filter(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())


def new_customers_by_month(fact: DataFrame) -> DataFrame:
    """Customers per month of their first order."""
    firsts = customer_orders(fact).groupBy("customer_id").agg(F.min("order_date").alias("first"))
    return firsts.groupBy(month_start(F.col("first")).alias("first_order_month")).agg(
        F.countDistinct("customer_id").alias("new_customers")
    )


def repeat_purchase_rate(fact: DataFrame) -> DataFrame:
    """Per order year: active customers, those who ordered in an earlier
    year, and their share."""
    years = (
        customer_orders(fact)
        .select("customer_id", F.year("order_date").alias("order_year"))
        .distinct()
    )
    first = years.groupBy("customer_id").agg(F.min("order_year").alias("_rl_first"))
    flagged = years.join(first, "customer_id")
    return (
        flagged.groupBy("order_year")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.count(F.when(F.col("_rl_first") < F.col("order_year"), True)).alias("returning_customers"),
        )
        .withColumn("returning_share", F.col("returning_customers") / F.col("active_customers"))
    )


def order_totals(sales: DataFrame) -> DataFrame:
    """Lines, units, amount and distinct products per sales order."""
    return sales.groupBy(F.col("sls_order_num").alias("order_number")).agg(
        F.min("sls_order_dt").alias("order_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("sls_quantity").cast("bigint").alias("units"),
        _sum0("sls_sales").alias("amount"),
        F.countDistinct(text_key(F.col("sls_prd_key"))).alias("distinct_products"),
    )


def shipping_lead_times(sales: DataFrame) -> DataFrame:
    """Per order month: lines, mean days to ship, late and unshipped lines."""
    ship, due, order = F.col("sls_ship_dt"), F.col("sls_due_dt"), F.col("sls_order_dt")
    return (
        sales.filter(order.isNotNull())
        .groupBy(month_start(order).alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg(F.datediff(ship, order)).alias("avg_ship_days"),
            F.count(F.when(ship > due, True)).alias("late_lines"),
            F.count(F.when(ship.isNull(), True)).alias("missing_ship"),
        )
    )


def product_sales_as_of_version(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each sale matched to the product version valid on its order date
    (an equi-join on the product number plus a date-range condition),
    summarised per product version.

    Sales are summed per product and day first, so a product on very many
    lines brings one row per day to the join."""
    s = (
        sales.filter(F.col("sls_order_dt").isNotNull())
        .groupBy(text_key(F.col("sls_prd_key")).alias("_rl_key"), "sls_order_dt")
        .agg(
            F.count(F.lit(1)).alias("_rl_lines"),
            F.sum("sls_sales").alias("_rl_sales"),
            F.sum("sls_quantity").alias("_rl_quantity"),
        )
    )
    p = products.select(
        text_key(F.col("prd_key")).alias("_rl_pkey"), "prd_id", "prd_key", "prd_cost", "prd_start_dt", "prd_end_dt"
    )
    cond = (
        (s["_rl_key"] == p["_rl_pkey"])
        & (p["prd_start_dt"] <= s["sls_order_dt"])
        & (p["prd_end_dt"].isNull() | (s["sls_order_dt"] <= p["prd_end_dt"]))
    )
    matched = s.join(p, cond)
    cost = F.col("prd_cost").cast("bigint") * F.col("_rl_quantity")
    return (
        matched.groupBy("prd_id")
        .agg(
            F.min("prd_key").alias("product_number"),
            F.sum("_rl_lines").alias("lines"),
            F.sum("_rl_sales").cast("bigint").alias("revenue"),
            F.sum(cost).cast("bigint").alias("cost_total"),
        )
        .withColumn("margin", F.col("revenue") - F.col("cost_total"))
    )


def product_cost_history(products: DataFrame) -> DataFrame:
    """Versions, start range, cost range and open versions per product number."""
    return products.groupBy(F.col("prd_key").alias("product_number")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("prd_start_dt").alias("first_start"),
        F.max("prd_start_dt").alias("last_start"),
        F.min("prd_cost").alias("min_cost"),
        F.max("prd_cost").alias("max_cost"),
        F.count(F.when(F.col("prd_end_dt").isNull(), True)).alias("current_versions"),
    )


def age_in_years(birthdate: Column, as_of: dt.date) -> Column:
    """Whole years completed between ``birthdate`` and ``as_of``."""
    before_birthday = (as_of.month * 100 + as_of.day) < (F.month(birthdate) * 100 + F.dayofmonth(birthdate))
    return F.lit(as_of.year) - F.year(birthdate) - F.when(before_birthday, 1).otherwise(0)


def age_band(birthdate: Column, as_of: dt.date) -> Column:
    """Age band label at ``as_of``; ``unknown`` without a birth date."""
    age = age_in_years(birthdate, as_of)
    return (
        F.when(birthdate.isNull(), "unknown")
        .when(age < 25, "under_25")
        .when(age < 35, "25_34")
        .when(age < 45, "35_44")
        .when(age < 55, "45_54")
        .when(age < 65, "55_64")
        .otherwise("65_plus")
    )


def customer_age_bands(fact: DataFrame, dim_cust: DataFrame, as_of: dt.date) -> DataFrame:
    """Customers and revenue per age band at ``as_of``."""
    band = age_band(F.col("birthdate"), as_of).alias("age_band")
    customers = dim_cust.groupBy(band).agg(F.countDistinct("customer_id").alias("customers"))
    revenue = (
        fact.filter(F.col("customer_key").isNotNull())
        .groupBy(band)
        .agg(F.sum("sales_amount").alias("_rl_revenue"))
    )
    return customers.join(revenue, "age_band", "left").select(
        "age_band", "customers", F.coalesce(F.col("_rl_revenue"), F.lit(0)).cast("bigint").alias("revenue")
    )


def customer_profile_mix(dim_cust: DataFrame) -> DataFrame:
    """Dimension rows per gender and marital status."""
    return dim_cust.groupBy("gender", "marital_status").agg(F.count(F.lit(1)).alias("customers"))


def customer_values(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Recency (days), frequency (orders) and monetary value per ordering
    customer.  Stored once, as ranking and model fitting read it many times."""
    return stored(
        customer_orders(fact)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.countDistinct("order_number").alias("frequency"),
            _sum0("sales_amount").alias("monetary"),
        )
    )


def rfm_scores(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Recency, frequency and monetary value per ordering customer, each
    scored 1..5 from its competition rank in best-first order."""
    ranked, n = competition_ranks(
        customer_values(fact, as_of),
        {"_rl_r": ("recency_days", True), "_rl_f": ("frequency", False), "_rl_m": ("monetary", False)},
    )

    def score(rank: str) -> Column:
        return (F.lit(5) - F.floor(F.lit(5) * (F.col(rank) - 1) / F.lit(max(n, 1)))).cast("int")

    return ranked.select(
        "customer_id",
        F.col("recency_days").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
        score("_rl_r").alias("r_score"),
        score("_rl_f").alias("f_score"),
        score("_rl_m").alias("m_score"),
    )


def _category_revenue(fact: DataFrame, period: Column, name: str) -> DataFrame:
    return fact.filter(F.col("order_date").isNotNull()).groupBy("category", period.alias(name)).agg(_sum0("sales_amount").alias("revenue"))


def category_yearly_growth(fact: DataFrame) -> DataFrame:
    """Revenue per category and year with the previous year's revenue and growth."""
    yearly = _category_revenue(fact, F.year("order_date"), "order_year")
    prev = yearly.select(
        F.col("category").alias("_rl_cat"),
        (F.col("order_year") + 1).alias("_rl_year"),
        F.col("revenue").alias("prev_revenue"),
    )
    joined = yearly.join(
        prev, yearly["category"].eqNullSafe(prev["_rl_cat"]) & (yearly["order_year"] == prev["_rl_year"]), "left"
    )
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"),
    )
    return joined.select("category", "order_year", "revenue", "prev_revenue", growth.alias("growth"))


def monthly_running_revenue(fact: DataFrame) -> DataFrame:
    """Monthly revenue per category with its running total."""
    monthly = _category_revenue(fact, month_start(F.col("order_date")), "order_month")
    w = Window.partitionBy("category").orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("running_revenue", F.sum("revenue").over(w).cast("bigint"))


def _lines_per_key(rows: DataFrame, key: Column, *cols: str) -> DataFrame:
    """Rows per key, so that a join to look the key up sees each key once."""
    return rows.groupBy(key.alias("_rl_key"), *cols).agg(F.count(F.lit(1)).alias("_rl_lines"))


def key_match_rates(silver: dict[str, DataFrame], dim_cust: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """How many customers and sales lines resolve across the sources."""
    cust, sales = silver["crm_cust_info"], silver["crm_sales_detail"]
    ckey = text_key(F.col("cst_key"))
    demo = silver["erp_cust_az12"].select(text_key(F.col("cid")).alias("_rl_k")).distinct()
    loc = silver["erp_loc_a101"].select(text_key(F.col("cid")).alias("_rl_k")).distinct()
    cust_ids = dim_cust.select(F.col("customer_id").alias("_rl_id")).distinct()
    prod_keys = dim_prod.select(text_key(F.col("product_number")).alias("_rl_p")).distinct()

    def total(name: str, rows: DataFrame) -> DataFrame:
        return rows.agg(F.count(F.lit(1)).alias("value")).select(F.lit(name).alias("metric"), "value")

    def matched(name: str, rows: DataFrame, key: Column, known: DataFrame) -> DataFrame:
        found = _lines_per_key(rows, key).join(known, F.col("_rl_key") == F.col(known.columns[0]), "left_semi")
        return found.agg(_sum0("_rl_lines").alias("value")).select(F.lit(name).alias("metric"), "value")

    parts = [
        total("customers", cust),
        matched("customers_with_demographics", cust, ckey, demo),
        matched("customers_with_location", cust, ckey, loc),
        total("sales_lines", sales),
        matched("lines_with_customer", sales, read_integer(F.col("sls_cust_id")), cust_ids),
        matched("lines_with_product", sales, text_key(F.col("sls_prd_key")), prod_keys),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmatched_sales_keys(sales: DataFrame, dim_cust: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """Raw sales keys that resolve to no dimension row, with line counts."""
    prod_keys = dim_prod.select(text_key(F.col("product_number")).alias("_rl_p")).distinct()
    cust_ids = dim_cust.select(F.col("customer_id").alias("_rl_id")).distinct()

    def unmatched(kind: str, column: str, key: Column, known: DataFrame) -> DataFrame:
        missing = _lines_per_key(sales, key, column).join(known, F.col("_rl_key") == F.col(known.columns[0]), "left_anti")
        return missing.select(F.lit(kind).alias("key_type"), F.col(column).alias("key_value"), F.col("_rl_lines").alias("lines"))

    products = unmatched("product", "sls_prd_key", text_key(F.col("sls_prd_key")), prod_keys)
    return products.unionByName(unmatched("customer", "sls_cust_id", read_integer(F.col("sls_cust_id")), cust_ids))


def _pair_counts(items: DataFrame) -> DataFrame:
    a, b = items.alias("a"), items.alias("b")
    pairs = a.join(b, (F.col("a._rl_order") == F.col("b._rl_order")) & (F.col("a.item") < F.col("b.item")))
    return pairs.groupBy(F.col("a.item").alias("product_a"), F.col("b.item").alias("product_b")).agg(
        F.count(F.lit(1)).alias("orders")
    )


def _top_pairs(counts: DataFrame, k: int) -> DataFrame:
    return counts.orderBy(F.col("orders").desc(), "product_a", "product_b").limit(k)


def product_pairs_in_orders(sales: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` product pairs bought together in the most orders.

    Pairs are formed by a self-join on the order number, so an order with
    ``m`` distinct products yields ``m * (m - 1) / 2`` pairs.  A very large
    order is a skewed join key that adaptive execution splits over tasks; pair
    counts aggregate partially before the shuffle and the top ``k`` is taken
    per partition first.
    """
    items = (
        sales.filter(F.col("sls_prd_key").isNotNull())
        .select(F.col("sls_order_num").alias("_rl_order"), text_key(F.col("sls_prd_key")).alias("item"))
        .distinct()
    )
    return _top_pairs(_pair_counts(items), k)


def sales_by_product_line(fact: DataFrame) -> DataFrame:
    """Lines, units and revenue per product line and month of order date."""
    return fact.filter(F.col("order_date").isNotNull()).groupBy("product_line", month_start(F.col("order_date")).alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        _sum0("quantity").alias("quantity"),
        _sum0("sales_amount").alias("revenue"),
    )


def overcounted_orders(sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Orders with more fact rows than cleansed sales lines, with both counts
    and amounts: their lines match several customer or product rows, which
    inflates every total over the fact."""
    lines = sales.select(F.col("sls_order_num").alias("order_number"), F.col("sls_sales").alias("value"), F.lit(False).alias("in_fact"))
    rows = fact.select("order_number", F.col("sales_amount").alias("value"), F.lit(True).alias("in_fact"))
    in_fact = F.col("in_fact")
    return (
        lines.unionByName(rows)
        .groupBy("order_number")
        .agg(
            F.count(F.when(~in_fact, True)).alias("lines"),
            F.count(F.when(in_fact, True)).alias("fact_rows"),
            _sum0(F.when(~in_fact, F.col("value"))).alias("amount"),
            _sum0(F.when(in_fact, F.col("value"))).alias("fact_amount"),
        )
        .filter(F.col("fact_rows") > F.col("lines"))
    )


def late_shipments_by_product(sales: DataFrame) -> DataFrame:
    """Per product number: cleansed sales lines with both ship and due date,
    lines shipped after their due date, their share, and the mean days late of
    those.  Every line counts once."""
    late = F.col("sls_ship_dt") > F.col("sls_due_dt")
    return (
        sales.filter(F.col("sls_ship_dt").isNotNull() & F.col("sls_due_dt").isNotNull())
        .groupBy(text_key(F.col("sls_prd_key")).alias("product_number"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(late, True)).alias("late_lines"),
            F.avg(F.when(late, F.datediff("sls_ship_dt", "sls_due_dt"))).alias("avg_days_late"),
        )
        .withColumn("late_share", F.col("late_lines") / F.col("lines"))
    )
