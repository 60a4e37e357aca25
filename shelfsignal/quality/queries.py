"""Data quality queries for raw tables and marts. Each can run on a directory of raw tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, expr, isnotnull, lit

from shelfsignal.feeds import FCL, LCL, PFG
from shelfsignal.functions.dates import add_periods
from shelfsignal.functions.timestamps import timestamp_or_now, today
from shelfsignal.operators.promotions import PROMO_KEY, SERIES_KEY
from shelfsignal.operators.reshape import cast_decimals_to_double, union_by_name
from shelfsignal.operators.sales import stage_sales, get_dedup_key
from shelfsignal.plans.marts import Marts
from shelfsignal.quality import checks
from shelfsignal.quality.accounting import reconcile_loads
from shelfsignal.sources.inputs import Inputs, read_table
from shelfsignal.storage.scratch import materialize

_SALES_KEY = ("retail_group", "store_id", "upc_no", "week_end_date")


def reconcile_loads_to_promo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load's rows, dollars and units from the raw tables to the promotion mart."""
    marts = Marts.open(spark, data_dir)
    return cast_decimals_to_double(
        reconcile_loads(marts.inputs.raw_sales(), marts.stores, marts.weeks)
    )


def check_source_freshness(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    warn_hours: float = 24,
    error_hours: float = 48,
) -> DataFrame:
    """Return the last load's age and freshness status for each raw sales table and store list."""
    inputs = Inputs.open(spark, data_dir)
    last_load = F.max("loaded_at").alias("last_loaded_at")
    sales = [
        raw.agg(lit(feed.sales_table).alias("source_name"), last_load)
        for feed, raw in inputs.raw_sales().items()
    ]
    source_name = expr("concat('raw_', feed, '_stores') AS source_name")
    stores = inputs.table("raw_stores").groupBy(source_name).agg(last_load)
    return checks.add_freshness_status(
        union_by_name([*sales, stores]), now, warn_hours, error_hours
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales rows with a null store, week, dollars or units, once per null column."""
    required = ("store_id", "week_end_date", "dollar_sales", "unit_sales")
    sales = Marts.open(spark, data_dir).sales
    violations = checks.find_failing_columns(
        sales, {name: isnotnull(name) for name in required}
    )
    return violations.select(*_SALES_KEY, "column_name")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate raw row IDs, which indicate repeated loads or corrections."""
    raw_tables = Inputs.open(spark, data_dir).raw_sales().values()
    return checks.find_duplicate_values(
        union_by_name(raw.select("unique_id") for raw in raw_tables), "unique_id"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return promotion types in the FCL feed that are not in the accepted list."""
    accepted = ("Regular", "Flyer", "Price Cut", "Member's Deal", "Clearance")
    raw = read_table(spark, data_dir, FCL.sales_table)
    return checks.find_unaccepted_values(raw, "promotion_type_name", accepted)


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return LCL sales rows where promoted units exceed total units."""
    sales = stage_sales(read_table(spark, data_dir, LCL.sales_table), LCL)
    violations = checks.find_failing_rows(sales, expr("promo_unit_sales <= unit_sales"))
    return violations.select(*_SALES_KEY, "unit_sales", "promo_unit_sales")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan keys between sales and the store and product dimensions, in both directions."""
    marts = Marts.open(spark, data_dir)
    sales_keys = marts.sales.selectExpr(
        "stack(2, 'stores', unique_store_id, 'product', upc_no) AS (dimension, orphan_key)"
    )
    store_keys = marts.stores.selectExpr(
        "'stores' AS dimension", "unique_store_id AS orphan_key"
    )
    dimension_keys = store_keys.union(marts.product.selectExpr("'product'", "upc"))
    direction = "if(count_b = 0, 'sales_to_' || dimension, dimension || '_to_sales')"
    return (
        checks.compare_row_counts(
            sales_keys, dimension_keys, ["dimension", "orphan_key"]
        )
        .filter("orphan_key IS NOT NULL AND (count_a = 0 OR count_b = 0)")
        .selectExpr(
            f"{direction} AS relationship",
            "orphan_key",
            "count_a + count_b AS row_count",
        )
    )


def check_relationships_where(
    spark: SparkSession, data_dir: str, since: datetime | None = None
) -> DataFrame:
    """Return PFG sales with no active store, loaded from ``since`` on (default: the last year)."""
    inputs = Inputs.open(spark, data_dir)
    start = (
        timestamp_or_now(since)
        if since
        else current_timestamp() - expr("INTERVAL 1 YEAR")
    )
    recent_sales = inputs.table(PFG.sales_table).filter(col("loaded_at") >= start)
    active_stores = inputs.table("raw_stores").filter(
        f"feed = '{PFG.code}' AND store_status = 'ACTIVE'"
    )
    orphans = checks.find_orphan_rows(
        recent_sales, PFG.store, active_stores, "store_no"
    )
    return orphans.select(PFG.store, PFG.upc, "week_end_date", "loaded_at")


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate retailer, store, UPC and week combinations in the sales mart."""
    return checks.find_duplicate_keys(Marts.open(spark, data_dir).sales, _SALES_KEY)


def check_equal_rowcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weeks where the store join drops or duplicates a retailer's sales rows."""
    marts = Marts.open(spark, data_dir)
    keys = ["retail_group", "week_end_date"]
    per_store = marts.sales.groupBy(*keys, "unique_store_id").agg(
        count("*").alias("row_weight")
    )
    before_join = materialize(per_store)
    after_join = before_join.join(
        marts.stores.select("unique_store_id"), "unique_store_id"
    )
    return checks.find_row_count_mismatches(before_join, after_join, keys)


def check_fewer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with at least as many promotion rows as underlying sales rows."""
    marts = Marts.open(spark, data_dir)
    violations = checks.find_fewer_rows_violations(
        marts.promo_figures, marts.sales, ["retail_group", "upc_no"]
    )
    return violations.withColumnsRenamed(
        {"count_a": "promo_rows", "count_b": "sales_rows"}
    )


def find_promotion_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Diff an incrementally refreshed promotion table (side a) against a full rebuild (side b)."""
    columns = (*PROMO_KEY, "dollar_sales", "unit_sales", "pct_off", "is_promo_week")
    return cast_decimals_to_double(
        checks.find_set_differences(stored, rebuilt, columns, precision=2)
    )


def check_cardinality_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return UPCs whose LCL row count changes after deduplication.

    Deduplication keeps one row per key, so counting distinct keys gives the same result.
    """
    raw = read_table(spark, data_dir, LCL.sales_table)
    keys = raw.select(*get_dedup_key(LCL)).distinct()
    return checks.find_frequency_differences(
        raw, keys, LCL.upc, sides=("raw", "deduplicated")
    )


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales rows with units outside 0 to 1,000 or non-positive dollar sales."""
    conditions = {
        "unit_sales": checks.is_within("unit_sales", 0, 1000),
        "dollar_sales": checks.is_within("dollar_sales", 0, inclusive=False),
    }
    bad_value = (
        "double(if(column_name = 'unit_sales', unit_sales, dollar_sales)) AS bad_value"
    )
    violations = checks.find_failing_columns(
        Marts.open(spark, data_dir).sales, conditions
    )
    return violations.selectExpr(*_SALES_KEY, "column_name", bad_value)


def check_not_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return placeholder promotion types found in the FCL feed."""
    raw = read_table(spark, data_dir, FCL.sales_table)
    return checks.find_forbidden_values(
        raw, "promotion_type_name", ("TEST", "Unknown", "Void")
    )


def check_at_least_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return LCL store and product pairs where ``promo_units`` is always null."""
    raw = read_table(spark, data_dir, LCL.sales_table)
    return checks.find_all_null_groups(raw, "promo_units", [LCL.store, LCL.upc])


def check_not_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return series with a constant price, for which promotions cannot be detected."""
    promo = Marts.open(spark, data_dir).promo_figures
    constant_series = checks.find_constant_groups(promo, "avg_price", SERIES_KEY)
    return cast_decimals_to_double(
        constant_series.withColumnRenamed("row_count", "week_count")
    )


def check_not_empty_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return FCL rows with blank, non-null store attributes, once per blank column."""
    columns = ("store_name", "address", "city", "province", "postal_code")
    raw = read_table(spark, data_dir, FCL.sales_table)
    violations = checks.find_failing_columns(
        raw, {name: checks.is_not_blank(name) for name in columns}
    )
    return violations.select(FCL.store, FCL.upc, "week_end_date", "column_name")


def check_not_null_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products where fewer than 95% of LCL rows have non-null ``promo_sales``."""
    raw = read_table(spark, data_dir, LCL.sales_table)
    return checks.find_not_null_proportion_violations(
        raw, "promo_sales", at_least=0.95, group_by=[LCL.upc]
    )


def check_recency(
    spark: SparkSession, data_dir: str, now: datetime | None = None, days: int = 28
) -> DataFrame:
    """Return products that a retailer has not reported in the last ``days`` days."""
    sales = Marts.open(spark, data_dir).sales
    threshold = add_periods(today(now=now), "day", -days)
    return checks.find_stale_groups(
        sales, col("week_end_date"), threshold, ["retail_group", "upc_no"]
    )


def check_sequential_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps in weekly series, which make a 14-row window span more than 14 weeks."""
    weeks = Marts.open(spark, data_dir).promo_figures.select(*PROMO_KEY, "week_index")
    return checks.find_sequence_breaks(weeks, "week_index", group_by=SERIES_KEY)


def check_exclusive_ranges(
    spark: SparkSession, data_dir: str, gaps: str = "required"
) -> DataFrame:
    """Return product descriptions whose date range overlaps the next for that retailer and UPC."""
    item_key = ["retail_group", "upc_no"]
    week_column = "week_end_date"
    ranges = (
        Marts.open(spark, data_dir)
        .sales.groupBy(*item_key, "product")
        .agg(
            F.min(week_column).alias("lower_bound"),
            F.max(week_column).alias("upper_bound"),
        )
        .filter("lower_bound IS NOT NULL")
    )
    return checks.find_range_violations(
        ranges,
        "lower_bound",
        "upper_bound",
        group_by=item_key,
        gaps=gaps,
        zero_length_allowed=True,
        tie_break=["product"],
        slice_by=col("lower_bound"),
    )
