"""UPC matching across dropped leading zeros and relaunches, giving each product one price series.

This is stricter than ``graph.product_families``, whose transitive description matching also links
different sizes of a product. Combining their prices would produce false promotions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, greatest, struct, trim

from shelfsignal.functions.text import ascii_upper, empty_to_null
from shelfsignal.operators.graph import connected_components
from shelfsignal.operators.joins import broadcast_if_small
from shelfsignal.storage.scratch import materialize, materialize_result

_PACK_COLUMNS = ("item_size", "item_unit", "pack_qty")


def map_upcs_to_family(
    sales: DataFrame, products: DataFrame, weeks: DataFrame
) -> DataFrame:
    """Replace each ``upc_no`` in the sales with the minimum UPC of its product family.

    UPCs are in the same family if they are numerically equal or one is a relaunch of the other:
    they share a description and a known size and pack, and one first sells after the other's last
    business week. Ambiguous matches with multiple successors or predecessors are not linked.
    """
    upc_mapping = materialize_result(
        sales.sparkSession, lambda: _build_family_mapping(sales, products, weeks)
    )
    joined = sales.join(broadcast_if_small(upc_mapping), "upc_no", "left")
    return joined.withColumn("upc_no", coalesce("family_upc", "upc_no")).select(
        *sales.columns
    )


def _build_family_mapping(
    sales: DataFrame, products: DataFrame, weeks: DataFrame
) -> DataFrame:
    """Map each ``upc_no`` to ``family_upc``, its family's minimum UPC, omitting self-mappings."""
    business_weeks = broadcast_if_small(
        weeks.selectExpr("week_end_date", "week_end_date AS week")
    )
    sales_ranges = materialize(
        sales.filter("upc_int IS NOT NULL")
        .join(business_weeks, "week_end_date", "left")
        .groupBy("upc_no", "upc_int", "product")
        .agg(F.min("week").alias("first"), F.max("week").alias("last"))
    )
    active_periods = sales_ranges.groupBy("upc_int").agg(
        F.min("upc_no").alias("code"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    pack_sizes = (
        products.dropna(subset=_PACK_COLUMNS)
        .groupBy("upc_int")
        .agg(
            F.min(struct(*_PACK_COLUMNS)).alias("pack"),
            F.max(struct(*_PACK_COLUMNS)).alias("other"),
        )
        .filter("pack = other")
    )
    descriptions = sales_ranges.select(
        "upc_int", empty_to_null(ascii_upper(trim("product"))).alias("text")
    )
    candidates = (
        descriptions.distinct()
        .join(active_periods, "upc_int")
        .join(pack_sizes, "upc_int")
        .dropna()
    )
    components = connected_components(_find_predecessors(candidates)).toDF(
        "code", "root"
    )
    return (
        sales_ranges.select("upc_no", "upc_int")
        .distinct()
        .join(active_periods.join(components, "code", "left"), "upc_int")
        .selectExpr("upc_no", "coalesce(root, code) AS family_upc")
        .filter("upc_no <> family_upc")
    )


def _find_predecessors(candidates: DataFrame) -> DataFrame:
    """Pair each ``code`` with its ``predecessor``, using a window with one row per launch week."""
    launches = candidates.groupBy("text", "pack", "first").agg(
        expr("if(count(*) = 1, min(code), NULL) AS code"), F.max("last").alias("last")
    )
    launch_window = Window.partitionBy("text", "pack").orderBy("first")
    preceding_window = launch_window.rowsBetween(Window.unboundedPreceding, -1)
    edges = (
        launches.withColumn(
            "latest", F.max(struct("last", "code")).over(preceding_window)
        )
        .filter("latest.last < first")
        .selectExpr("code", "latest.code AS predecessor")
        .dropna()
        .distinct()
    )
    degrees = [
        count("*").over(Window.partitionBy(endpoint)) for endpoint in edges.columns
    ]
    return (
        edges.withColumn("rivals", greatest(*degrees))
        .filter("rivals = 1")
        .drop("rivals")
    )
