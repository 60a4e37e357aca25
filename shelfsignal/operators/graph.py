"""Connected components and the product families derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    trim,
    when,
)

from shelfsignal.functions.text import ascii_upper, empty_to_null
from shelfsignal.operators.joins import broadcast_if_small
from shelfsignal.storage.scratch import delete_materialized, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two node columns. Implements the alternating star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). A chain converges in a logarithmic number
    of iterations, the edge count never grows, and a high-degree node's neighbours are never
    collected in a single task.
    """
    links = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    links = materialize(links.filter("node <> root").distinct())
    while not _is_star_forest(links):
        for step in (_large_star, _small_star):
            previous, links = links, materialize(step(links))
            delete_materialized(previous)
    return links


def _get_min_neighbours(links: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = links.groupBy(col("node").alias("_of")).agg(
        F.min("root").alias("least")
    )
    return broadcast_if_small(min_neighbours.withColumnRenamed("_of", join_key))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    return links.join(_get_min_neighbours(links, "root"), "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        links.join(_get_min_neighbours(links, "node"), "node")
        .select(source_node.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    return (
        links.selectExpr("stack(2, node, true, root, false) AS (member, points)")
        .groupBy("member")
        .agg((bool_or("points") & (count("*") > 1)).alias("is_unsettled"))
        .filter("is_unsettled")
        .isEmpty()
    )


def product_families(sales: DataFrame) -> DataFrame:
    """Group UPCs that are transitively connected by a shared numeric value or description.

    UPCs sharing a match key are linked to the smallest of them rather than pairwise, so a
    description shared by a million UPCs produces only a million edges.
    """
    match_keys = array(
        concat(lit("number "), col("upc_int").cast("string")),
        concat(lit("text "), empty_to_null(ascii_upper(trim("product")))),
    )
    products = sales.select("upc_no", "upc_int", "product").distinct()
    upc_keys = materialize(
        products.select("upc_no", explode(match_keys).alias("trait"))
    )
    min_upcs = upc_keys.groupBy("trait").agg(F.min("upc_no").alias("leader"))
    edges = upc_keys.join(broadcast_if_small(min_upcs), "trait").select(
        "upc_no", "leader"
    )

    members = connected_components(edges).toDF("upc_no", "family_upc")
    sizes = members.groupBy("family_upc").agg((count("*") + 1).alias("family_size"))
    return (
        upc_keys.select("upc_no")
        .distinct()
        .join(members, "upc_no", "left")
        .withColumn("family_upc", coalesce("family_upc", "upc_no"))
        .join(broadcast_if_small(sizes), "family_upc", "left")
        .select(
            "upc_no", "family_upc", coalesce("family_size", lit(1)).alias("family_size")
        )
    )
