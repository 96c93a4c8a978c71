"""Customer identity resolution across the CRM, ERP and sales sources.

Every distinct raw identifier spelling is a node ``source:value``.  A CRM
row links its id and its number; a CRM number links every ERP customer
number with the same normalized form; a sales customer id that reads as an
integer links the CRM id of that integer.  Connected components are the
real customers; each is named by its binary-smallest node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions import read_integer, strip_prefix
from ridgeline.operators.graph import connected_components
from ridgeline.runtime import stored


def normalized_customer_number(c: Column) -> Column:
    """Trim spaces, upper-case, drop one leading NAS, drop every dash."""
    return F.replace(strip_prefix(F.upper(F.trim(c)), "NAS"), F.lit("-"), F.lit(""))


def _nodes(df: DataFrame, source: str, value: Column) -> DataFrame:
    v = value.alias("value")
    return (
        df.select(F.lit(source).alias("source"), v)
        .filter(F.col("value").isNotNull() & (F.trim(F.col("value")) != ""))
        .distinct()
        .withColumn("id", F.concat(F.col("source"), F.lit(":"), F.col("value")))
    )


def identity_graph(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame, sales: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Nodes ``(source, value, id)`` and edges ``(src, dst)`` of the identity graph."""
    crm_id = _nodes(customers, "crm_id", F.col("cst_id").cast("string"))
    crm_key = _nodes(customers, "crm_key", F.col("cst_key"))
    erp_demo = _nodes(demographics, "erp_demo", F.col("cid"))
    erp_loc = _nodes(locations, "erp_loc", F.col("cid"))
    sales_ids = stored(_nodes(sales, "sales", F.col("sls_cust_id")))  # few values of a large table, used three times
    nodes = crm_id.unionByName(crm_key).unionByName(erp_demo).unionByName(erp_loc).unionByName(sales_ids)

    def node_id(source: str, value: Column) -> Column:
        return F.concat(F.lit(f"{source}:"), value)

    row_links = customers.filter(
        F.col("cst_id").isNotNull() & F.col("cst_key").isNotNull() & (F.trim(F.col("cst_key")) != "")
    ).select(
        node_id("crm_id", F.col("cst_id").cast("string")).alias("src"), node_id("crm_key", F.col("cst_key")).alias("dst")
    )

    # Numbers sharing a normalized form are joined through the group's
    # smallest node (a star, not all pairs), when the group holds both a CRM
    # number and an ERP number.
    numbers = crm_key.unionByName(erp_demo).unionByName(erp_loc).withColumn(
        "_rl_norm", normalized_customer_number(F.col("value"))
    )
    groups = (
        numbers.groupBy("_rl_norm")
        .agg(
            F.min("id").alias("_rl_hub"),
            F.count(F.when(F.col("source") == "crm_key", True)).alias("_rl_crm"),
            F.count(F.when(F.col("source") != "crm_key", True)).alias("_rl_erp"),
        )
        .filter((F.col("_rl_crm") > 0) & (F.col("_rl_erp") > 0))
    )
    number_links = numbers.join(groups, "_rl_norm").select(F.col("id").alias("src"), F.col("_rl_hub").alias("dst"))

    sales_links = (
        sales_ids.withColumn("_rl_int", read_integer(F.col("value")))
        .filter(F.col("_rl_int").isNotNull())
        .select(F.col("id").alias("src"), node_id("crm_id", F.col("_rl_int").cast("string")).alias("dst"))
        .join(crm_id.select(F.col("id").alias("dst")), "dst")
        .select("src", "dst")
    )
    edges = row_links.unionByName(number_links).unionByName(sales_links)
    return nodes, edges


def customer_identity_clusters(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame, sales: DataFrame
) -> DataFrame:
    """One row per identifier node: source, value, cluster."""
    nodes, edges = identity_graph(customers, demographics, locations, sales)
    components = connected_components(nodes.select("id"), edges)
    return nodes.join(components, "id").select("source", "value", F.col("component").alias("cluster"))
