"""Scheduled jobs: full and incremental builds, late-arriving sales backfills and store reloads.

Each job is safe to rerun after an interruption. A table being replaced stays readable until its
replacement is complete.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from shelfsignal.feeds import STORE_LIST_FEEDS, Feed
from shelfsignal.operators.products import get_rejected_products
from shelfsignal.operators.reshape import union_by_name
from shelfsignal.operators.sales import get_rejected_sales
from shelfsignal.plans.catalog import DEFAULT_PREFIX, keeping_catalog
from shelfsignal.plans.history import fingerprint, update_opening_prices
from shelfsignal.plans.incremental import (
    backfill_promotion_table,
    merge_promotion_tables,
    refresh_promotion_table,
    restate_banners,
)
from shelfsignal.plans.loads import load_stores
from shelfsignal.plans.marts import CALENDAR_SPAN, Marts
from shelfsignal.quality.rules import failure_counts
from shelfsignal.quality.suites import ALL_RULES, feed_tables
from shelfsignal.session import run_concurrently, using_defaults
from shelfsignal.sources.inputs import Inputs
from shelfsignal.storage.scratch import scratch_scope
from shelfsignal.storage.table import StagedVersion, Table, publish
from shelfsignal.storage.warehouse import MART_LAYOUTS, Warehouse
from shelfsignal.streaming.ingest import ingest_sales

_DOWNSTREAM_MARTS = ("promo", "product_missing")
_RAW_FILES = "_raw_files"
# Use small splits: each task sorts its sales, which take over 10x their on-disk size in memory.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}


class InvalidSalesError(ValueError):
    """Raised in strict mode when a raw sales value cannot be parsed."""


def quarantine_sales(
    warehouse: Warehouse, inputs: Inputs, strict: bool = False
) -> DataFrame:
    """Write invalid raw sales to ``sales_rejects``. With ``strict``, raise if there are any."""
    table = warehouse.audit("sales_rejects")
    table.overwrite(get_rejected_sales(inputs.raw_sales()))
    rejects = table.read()
    if strict and (reject := rejects.first()):
        raise InvalidSalesError(
            f"{reject.feed}: {reject.raw_value!r} is no valid {reject.field_name}; "
            f"all such values are in {table.folder.uri}"
        )
    return rejects


def quarantine_products(warehouse: Warehouse, inputs: Inputs) -> None:
    """Write product master rows with an unparseable UPC to ``product_rejects``."""
    warehouse.audit("product_rejects").overwrite(
        get_rejected_products(inputs.table("product_master"))
    )


def publish_marts(
    warehouse: Warehouse, marts: Marts, names: Sequence[str], strict: bool = False
) -> None:
    """Publish the named marts together and quarantine their invalid raw rows.

    With ``strict``, an invalid sales row fails the job and nothing is published.
    """

    def stage_mart(name: str, dependencies: Mapping[str, DataFrame]) -> StagedVersion:
        version = warehouse.mart(name).draft(marts.building_on(dependencies)[name])
        if name == "sales":
            (version.folder / _RAW_FILES).write_text(_raw_fingerprint(marts.inputs))
        return version

    upstream = [name for name in names if name not in _DOWNSTREAM_MARTS]
    jobs = [partial(stage_mart, name, {}) for name in upstream]
    if "sales" in names:
        jobs.append(partial(quarantine_sales, warehouse, marts.inputs, strict))
    if "product" in names:
        jobs.append(partial(quarantine_products, warehouse, marts.inputs))
    with scratch_scope(warehouse.spark):
        with using_defaults(warehouse.spark, _SMALL_SPLIT_SETTINGS):
            staged = run_concurrently(warehouse.spark, jobs)[: len(upstream)]
        if downstream := [name for name in names if name in _DOWNSTREAM_MARTS]:
            upstream_dfs = {
                name: version.read()
                for name, version in zip(upstream, staged, strict=True)
            }
            staged += run_concurrently(
                warehouse.spark,
                (partial(stage_mart, n, upstream_dfs) for n in downstream),
            )
    publish(*staged)


def full_build(
    warehouse: Warehouse,
    history_dir: str | None = None,
    strict: bool = False,
    calendar_span: tuple[date, date] = CALENDAR_SPAN,
    catalog_prefix: str | None = DEFAULT_PREFIX,
) -> None:
    """Build all six marts from the raw tables, publish them together, and run data quality tests.

    Raw tables are read from the warehouse and from ``history_dir``, which is saved for later runs.
    Failure counts are written to ``test_results`` and do not block publishing.
    """
    marts = Marts(_open_inputs(warehouse, history_dir), calendar_span=calendar_span)
    with keeping_catalog(warehouse, catalog_prefix):
        publish_marts(warehouse, marts, list(MART_LAYOUTS), strict)
    post_publish_jobs = [
        partial(run_declared_tests, warehouse),
        partial(update_opening_prices, warehouse.mart("promo")),
        *(
            partial(table.overwrite, retailer_marts.promo)
            for table, retailer_marts in _get_retailer_tables(warehouse)
        ),
    ]
    run_concurrently(warehouse.spark, post_publish_jobs)
    _clear_changed_banners(warehouse)


def incremental_build(
    warehouse: Warehouse,
    history_dir: str | None = None,
    strict: bool = False,
    calendar_span: tuple[date, date] = CALENDAR_SPAN,
    catalog_prefix: str | None = None,
) -> None:
    """Rebuild five marts, refresh and merge the per-retailer promotion tables, and run all tests.

    Each retailer's table refreshes that retailer's last 16 weeks, and the ``promo`` mart the
    calendar's last 16 weeks. Missing tables are built in full.
    """
    rebuilt_marts = Marts(
        _open_inputs(warehouse, history_dir), calendar_span=calendar_span
    )
    with keeping_catalog(warehouse, catalog_prefix):
        publish_marts(
            warehouse, rebuilt_marts, [n for n in MART_LAYOUTS if n != "promo"], strict
        )
        marts = Marts.of(warehouse)
        tables = {name: warehouse.retailer_promo(name) for name in marts.retailers}
        refresh_jobs = [
            partial(refresh_promotion_table, table, marts.of_retailer(name))
            for name, table in tables.items()
        ]
        run_concurrently(warehouse.spark, refresh_jobs)
        sources = [table.read() for table in tables.values()] or [rebuilt_marts.promo]
        merge_promotion_tables(warehouse.mart("promo"), sources, marts.calendar)
    run_declared_tests(warehouse)


def run_weekly_pipeline(
    warehouse: Warehouse,
    landing_dir: str,
    history_dir: str | None = None,
    loaded_at: datetime | None = None,
    catch_up: bool = False,
    catalog_prefix: str | None = None,
) -> None:
    """Ingest new sales files, rebuild the sales and stores marts, and refresh promotions.

    Ingestion is idempotent: each file is loaded only once across reruns.
    """
    ingest_sales(warehouse, landing_dir, loaded_at=loaded_at).awaitTermination()
    with keeping_catalog(warehouse, catalog_prefix):
        publish_marts(
            warehouse, Marts(_open_inputs(warehouse, history_dir)), ["sales", "stores"]
        )
        refresh_promotion_table(
            warehouse.mart("promo"), Marts.of(warehouse), catch_up=catch_up
        )


def backfill(warehouse: Warehouse, loaded_from: datetime) -> DataFrame:
    """Backfill promotions for sales loaded at or after ``loaded_from``, and return the changes.

    Only the affected weeks of the sales mart are read. The mart is rebuilt first if any data has
    been loaded since it was published.
    """
    inputs = Inputs.of(warehouse)
    fingerprint_path = warehouse.mart("sales").folder / _RAW_FILES
    with keeping_catalog(warehouse):
        if (
            not fingerprint_path.exists()
            or fingerprint_path.read_text() != _raw_fingerprint(inputs)
        ):
            publish_marts(warehouse, Marts(inputs), ["sales", "stores"])
        return _repair_promotions(
            warehouse, partial(backfill_promotion_table, loaded_from=loaded_from)
        )


def reload_stores(
    warehouse: Warehouse,
    landing_dir: str,
    feeds: Sequence[Feed] = STORE_LIST_FEEDS,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Load new store lists, publish the stores, restate promotions, and return the changed rows.

    Every banner that gained or lost a store is restated over its full history, even if the change
    came from an earlier load.
    """
    load_stores(warehouse, landing_dir, feeds, loaded_at)
    with keeping_catalog(warehouse):
        publish_marts(warehouse, Marts(Inputs.of(warehouse)), ["stores"])
        banners = warehouse.changed_banners().read()
        changes = _repair_promotions(
            warehouse, partial(restate_banners, banners=banners)
        )
    _clear_changed_banners(warehouse)
    return changes


def run_declared_tests(warehouse: Warehouse) -> None:
    """Run all mart and feed data quality tests and write failure counts to ``test_results``."""
    marts = Marts.of(warehouse)
    tables = {name: marts[name] for name in MART_LAYOUTS} | feed_tables(marts.inputs)
    warehouse.audit("test_results").overwrite(failure_counts(tables, ALL_RULES))


def summarize_release(warehouse: Warehouse) -> DataFrame:
    """Return each published mart's ``row_count`` and, where applicable, total ``dollar_sales``."""

    def summarize_mart(name: str) -> DataFrame:
        df = warehouse.mart(name).read()
        total_expr = (
            "coalesce(sum(dollar_sales), 0)" if "dollar_sales" in df.columns else "NULL"
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"double({total_expr}) AS dollar_sales",
        )

    return union_by_name(map(summarize_mart, MART_LAYOUTS))


def _open_inputs(warehouse: Warehouse, history_dir: str | None) -> Inputs:
    if history_dir:
        warehouse.attach_history(history_dir)
    return Inputs.of(warehouse)


def _get_retailer_tables(warehouse: Warehouse) -> list[tuple[Table, Marts]]:
    """Return each existing per-retailer promotion table paired with that retailer's marts."""
    marts = Marts.of(warehouse)
    tables = {name: warehouse.retailer_promo(name) for name in marts.retailers}
    return [
        (table, marts.of_retailer(name))
        for name, table in tables.items()
        if table.exists()
    ]


def _repair_promotions(
    warehouse: Warehouse, repair_fn: Callable[[Table, Marts], DataFrame]
) -> DataFrame:
    """Apply ``repair_fn`` to the promotion mart and return the changed rows.

    Per-retailer tables are also repaired; otherwise the next incremental build would revert the fix.
    """
    targets = [
        (warehouse.mart("promo"), Marts.of(warehouse)),
        *_get_retailer_tables(warehouse),
    ]
    return run_concurrently(
        warehouse.spark, (partial(repair_fn, *target) for target in targets)
    )[0]


def _raw_fingerprint(inputs: Inputs) -> str:
    return fingerprint(
        file for raw_df in inputs.raw_sales().values() for file in raw_df.inputFiles()
    )


def _clear_changed_banners(warehouse: Warehouse) -> None:
    if (table := warehouse.changed_banners()).exists():
        table.overwrite(table.read().limit(0))
