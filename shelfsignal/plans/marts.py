"""The six marts as DataFrames, either derived from the raw tables or read from a warehouse."""

from __future__ import annotations

from calendar import WEDNESDAY
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shelfsignal.feeds import FEEDS, Feed
from shelfsignal.operators.calendars import (
    build_business_calendar,
    date_spine,
    build_week_lookup,
)
from shelfsignal.operators.products import find_sales_without_product, stage_products
from shelfsignal.operators.promotions import (
    DEFAULT_PROMO_RULE,
    PromoRule,
    detect_promotions,
    detect_promotions_then_and_now,
)
from shelfsignal.operators.refresh import get_latest_weeks
from shelfsignal.operators.reshape import union_by_name
from shelfsignal.operators.sales import conform_sales, raw_week_end_date
from shelfsignal.operators.stores import (
    classify_channel,
    conform_stores,
    flag_existing_stores,
)
from shelfsignal.plans.history import get_latest_stored_weeks
from shelfsignal.sources.inputs import Inputs
from shelfsignal.storage.table import Table
from shelfsignal.storage.warehouse import Warehouse

# The days that the calendar covers by default; the end is excluded.
CALENDAR_SPAN = (date(2020, 1, 1), date(2025, 12, 31))


def _mart(derive: Callable[[Marts], DataFrame]) -> cached_property:
    """An attribute that derives the mart of its name, unless that is given or stored."""

    @wraps(derive)
    def stored_or_derived(marts: Marts) -> DataFrame:
        if derive.__name__ in marts.given:
            return marts.given[derive.__name__]
        table = marts.stored(derive.__name__)
        return table.read() if table else derive(marts)

    return cached_property(stored_or_derived)


@dataclass
class Marts:
    """How each mart follows from the raw tables and from other marts.

    The attributes are lazy, so a report on top of them is optimized as one plan.
    """

    inputs: Inputs
    feeds: Sequence[Feed] = FEEDS
    rule: PromoRule = DEFAULT_PROMO_RULE
    calendar_span: tuple[date, date] = CALENDAR_SPAN
    warehouse: Warehouse | None = None
    given: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def derive(
        cls, spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
    ) -> Marts:
        """The marts as they follow from the raw tables now."""
        return cls(Inputs.open(spark, data_dir), feeds)

    @classmethod
    def of(cls, warehouse: Warehouse) -> Marts:
        """The published marts of a warehouse. Those that it lacks are derived."""
        return cls(Inputs.of(warehouse), warehouse=warehouse)

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Marts:
        """The published marts of a warehouse; derived ones for a plain folder of raw tables."""
        warehouse = Warehouse.at(spark, data_dir)
        return cls.of(warehouse) if warehouse.exists() else cls.derive(spark, data_dir)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def stored(self, name: str) -> Table | None:
        """The published table of a mart, if there is one."""
        table = self.warehouse and self.warehouse.mart(name)
        return table if table and table.exists() else None

    def building_on(self, given: Mapping[str, DataFrame]) -> Marts:
        """The marts with some of them put in place, and the others worked out anew."""
        return replace(self, given={**self.given, **given})

    def of_retailer(self, retail_group: str) -> Marts:
        """The marts with one retailer's sales, stores and promotions."""
        is_own = col("retail_group") == retail_group
        names = (
            ["sales", "stores", "promo"]
            if self.stored("promo")
            else ["sales", "stores"]
        )
        return self.building_on({name: self[name].filter(is_own) for name in names})

    def sales_in(self, weeks: Sequence[date]) -> DataFrame:
        """The sales of these week ends. Other partitions are not read, nor other raw rows typed."""
        sales = self.sales
        if table := self.stored("sales"):
            ends = [
                week + timedelta((WEDNESDAY - week.weekday()) % 7) for week in weeks
            ]
            sales = table.read(col(table.layout.partition_by).isin(ends))
            sales = sales.filter(col("retail_group").isin(self.retailers))
        elif "sales" not in self.given:
            raw = self.inputs.raw_sales(self.feeds)
            due = {
                feed: raw[feed].filter(raw_week_end_date(feed).isin(list(weeks)))
                for feed in raw
            }
            return conform_sales(due)
        return sales.filter(col("week_end_date").isin(list(weeks)))

    def latest_sales(self) -> dict[str, date]:
        """Each retailer's latest sales date. The sales are searched from their end."""
        if table := self.stored("sales"):
            return get_latest_stored_weeks(table, self.retailers)
        if "sales" in self.given:
            return get_latest_weeks(self.sales)
        dates = union_by_name(
            raw.select("retail_group", "week_end_date")
            .distinct()
            .withColumn(
                "week_end_date",
                expr(feed.date_format.cast_if_readable("week_end_date")),
            )
            for feed, raw in self.inputs.raw_sales(self.feeds).items()
        )
        stated = dict(
            dates.groupBy("retail_group").agg(F.max("week_end_date")).collect()
        )
        found = get_latest_weeks(
            self.sales_in([week for week in stated.values() if week])
        )
        is_confirmed = all(found.get(name) == week for name, week in stated.items())
        return found if is_confirmed else get_latest_weeks(self.sales)

    def detected_promotions(self) -> DataFrame:
        """The promotion rows as they follow from the sales and stores, whatever is stored."""
        return detect_promotions(self.sales, self.stores, self.weeks, self.rule)

    def promo_then_and_now(
        self, loaded_before: datetime
    ) -> AbstractContextManager[tuple[DataFrame, DataFrame]]:
        """``promo`` from the sales loaded before an instant, and from all, for a ``with`` block.

        Both follow from one pass over the raw tables, whatever is given or stored.
        """
        was_known = col("loaded_at") < loaded_before
        earlier = Marts(self.inputs.where_sales(was_known), self.feeds)
        stores = flag_existing_stores(
            earlier.stores, Marts(self.inputs, self.feeds).stores
        )
        sales = conform_sales(self.inputs.raw_sales(self.feeds), "loaded_at")
        sales = sales.withColumn("was_known", was_known)
        return detect_promotions_then_and_now(sales, stores, self.weeks, self.rule)

    @_mart
    def sales(self) -> DataFrame:
        """Typed sales per store, UPC and week."""
        return conform_sales(self.inputs.raw_sales(self.feeds))

    @_mart
    def stores(self) -> DataFrame:
        """Every retailer's stores, with banner and channel."""
        unlisted = self.inputs.raw_sales(
            [feed for feed in self.feeds if not feed.store_list]
        )
        stores = conform_stores(self.inputs.table("raw_stores"), unlisted)
        return classify_channel(stores, self.inputs.table("discount_banners"))

    @_mart
    def product(self) -> DataFrame:
        """The product dimension."""
        return stage_products(self.inputs.table("product_master"))

    @_mart
    def product_missing(self) -> DataFrame:
        """Sales whose UPC has no product or no brand."""
        return find_sales_without_product(
            self.sales, self.inputs.table("product_master")
        )

    @_mart
    def calendar(self) -> DataFrame:
        """One row per day, with its business week."""
        return build_business_calendar(
            date_spine(self.inputs.spark, *self.calendar_span), self.weeks
        )

    @_mart
    def promo(self) -> DataFrame:
        """Price, regular price and promotion depth per banner, UPC and week."""
        return self.detected_promotions()

    @cached_property
    def promo_figures(self) -> DataFrame:
        """``promo`` without the descriptions, which are the costliest column to derive."""
        if self.stored("promo"):
            return self.promo.drop("product")
        return detect_promotions(
            self.sales.drop("product"), self.stores, self.weeks, self.rule
        )

    @cached_property
    def retailers(self) -> list[str]:
        """The retailers that have stores."""
        return sorted(
            name for (name,) in self.stores.select("retail_group").distinct().collect()
        )

    @cached_property
    def weeks(self) -> DataFrame:
        """The number and index of each business week."""
        return build_week_lookup(self.inputs.table("business_weeks"))
