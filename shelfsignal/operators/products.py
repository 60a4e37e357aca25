"""Product dimension staging and detection of sales with missing product data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    row_number,
    when,
)

from shelfsignal.functions.arithmetic import total
from shelfsignal.functions.text_formats import UPC
from shelfsignal.operators.joins import broadcast_if_small

VALID_PRODUCT_CONDITION = UPC.is_readable("upc")
STAGED_PRODUCT_COLUMNS = (
    "product",
    "upc",
    f"{UPC.cast('upc')} AS upc_int",
    "vendor",
    "brand",
    "category",
    "subcategory",
    "item_size",
    "item_unit",
    "pack_qty",
)


def stage_products(master: DataFrame) -> DataFrame:
    """Select master rows whose UPC is numeric or missing, and add the numeric ``upc_int``."""
    return master.filter(VALID_PRODUCT_CONDITION).selectExpr(*STAGED_PRODUCT_COLUMNS)


def get_rejected_products(master: DataFrame) -> DataFrame:
    """Return the master rows that ``stage_products`` filters out."""
    return master.filter(f"NOT {VALID_PRODUCT_CONDITION}")


def get_product_attributes(master: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``upc_no`` with the minimum of each column, to prevent join fan-out."""
    return master.groupBy(col("upc").alias("upc_no")).agg(
        *(F.min(name).alias(name) for name in columns)
    )


def _count_null_brands(master: DataFrame) -> DataFrame:
    return master.groupBy(col("upc").alias("upc_no")).agg(
        count_if(col("brand").isNull()).alias("brandless_rows")
    )


def find_sales_without_product(sales: DataFrame, master: DataFrame) -> DataFrame:
    """Return sales whose UPC string is not in the master, plus one row per null-brand match.

    The master is pre-aggregated to a count per UPC, so duplicates cannot cause join fan-out.
    """
    return (
        sales.join(broadcast_if_small(_count_null_brands(master)), "upc_no", "left")
        .withColumn("copies", coalesce("brandless_rows", lit(1)).cast("int"))
        .filter("copies > 0")
        .select(
            "product",
            "upc_no",
            "retail_group",
            explode(array_repeat(lit(None).cast("string"), "copies")).alias("brand"),
        )
    )


def build_steward_worklist(sales: DataFrame, master: DataFrame) -> DataFrame:
    """Build one row per UPC from ``find_sales_without_product``, with the reason and sales impact.

    ``reason`` is ``no_brand`` if the master has the UPC, ``format`` if it has the same number
    in a different format (the ``suggested_upc``), and otherwise ``unknown``.
    """
    per_retailer = sales.groupBy("upc_no", "upc_int", "retail_group").agg(
        count("*").alias("row_count"),
        total("dollar_sales").alias("dollar_sales"),
        F.min("week_end_date").alias("first_week"),
        F.max("week_end_date").alias("last_week"),
    )
    measures = {
        "row_count": F.sum("row_count"),
        "retailer_count": count("retail_group"),
        "dollar_sales": F.sum("dollar_sales"),
        "first_week": F.min("first_week"),
        "last_week": F.max("last_week"),
    }
    per_upc = per_retailer.groupBy("upc_no", "upc_int").agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    # At most one format variant equals the sold UPC, so the first two suffice for a suggestion.
    variant_rank = row_number().over(Window.partitionBy("upc_int").orderBy("upc"))
    upc_variants = (
        stage_products(master)
        .select("upc_int", "upc")
        .distinct()
        .withColumn("place", variant_rank)
        .filter("place <= 2")
        .groupBy("upc_int")
        .agg(array(F.min("upc"), F.max("upc")).alias("spellings"))
    )
    reason = (
        when(col("brandless_rows").isNotNull(), "no_brand")
        .when(col("suggested_upc").isNotNull(), "format")
        .otherwise("unknown")
    )
    return (
        per_upc.join(_count_null_brands(master), "upc_no", "left")
        .filter("brandless_rows IS NULL OR brandless_rows > 0")
        .join(upc_variants, "upc_int", "left")
        .withColumn(
            "suggested_upc", array_min(array_remove("spellings", col("upc_no")))
        )
        .select("upc_no", reason.alias("reason"), "suggested_upc", *measures)
    )
