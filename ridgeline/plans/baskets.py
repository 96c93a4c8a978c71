"""Frequent product sets in sales orders (FP-Growth)."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.functions import text_key
from ridgeline.operators import checked_broadcast
from ridgeline.runtime import stored


def frequent_product_sets(raw_sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Every product set contained in at least ``share`` of all orders.

    A product of a frequent set is frequent itself, so rare products are
    dropped before the products of an order are gathered: a basket holds
    ``1 / share`` times the mean number of products an order at most, however
    many lines share its order number.  Spark ML's parallel FP-Growth then
    mines the sets; the threshold is applied exactly on the integer counts.
    """
    pairs = stored(raw_sales.select(F.col("sls_order_num").alias("order"), text_key(F.col("sls_prd_key")).alias("item")).distinct())
    n = pairs.select("order").distinct().count()
    min_orders = math.ceil(round(share * n, 9))
    items = pairs.filter(F.col("item").isNotNull())
    frequent = items.groupBy("item").agg(F.count(F.lit(1)).alias("_orders")).filter(F.col("_orders") >= min_orders).select("item")
    baskets = stored(items.join(checked_broadcast(frequent), "item", "left_semi").groupBy("order").agg(F.collect_list("item").alias("items")))
    left = baskets.count()
    if left == 0:
        return baskets.sparkSession.createDataFrame([], "items array<string>, size int, orders bigint")
    sets = FPGrowth(itemsCol="items", minSupport=max(min_orders - 0.5, 0.5) / left).fit(baskets).freqItemsets
    return sets.filter(F.col("freq") >= min_orders).select(
        F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"), F.col("freq").cast("bigint").alias("orders")
    )
