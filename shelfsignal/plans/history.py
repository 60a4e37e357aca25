"""Historical lookups that let incremental jobs avoid a full table scan.

A price window can span gaps of any length, so the prices before a cutoff may be in any partition.
Each promotion table therefore has a sidecar table of *opening prices*: a snapshot of each series'
latest prices before each quarter. Snapshots are tagged with a fingerprint of their source files, so
any write invalidates the affected quarters, which are recomputed when next needed.
"""

import hashlib
import re
from collections import defaultdict
from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    sort_array,
    struct,
)

from shelfsignal.operators.promotions import (
    PROMO_KEY,
    SERIES_KEY,
    DEFAULT_PROMO_RULE,
    PromoRule,
)
from shelfsignal.operators.refresh import Cutoffs, get_latest_weeks
from shelfsignal.storage.table import Layout, Table

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_SEARCH_GROWTH_FACTOR = 4


def fingerprint(file_names: Iterable[str]) -> str:
    """Hash file names. Spark never reuses a file name, so the digest changes with every write."""
    return hashlib.sha256("\n".join(sorted(file_names)).encode()).hexdigest()


def get_latest_stored_weeks(
    table: Table, retailers: Collection[str]
) -> dict[str, date]:
    """Return the latest week for each given retailer in a table partitioned by week.

    Scans partitions newest first, in exponentially growing batches, until every retailer is found.
    """
    weeks = [
        date.fromisoformat(name)
        for name in table.partitions()
        if re.fullmatch(_DATE_PATTERN, name)
    ]
    latest_weeks, batch_size = {}, _SEARCH_GROWTH_FACTOR
    while weeks and (
        missing_retailers := [name for name in retailers if name not in latest_weeks]
    ):
        batch_df = table.read(col(table.layout.partition_by).isin(weeks[-batch_size:]))
        latest_weeks |= get_latest_weeks(
            batch_df.filter(col("retail_group").isin(missing_retailers))
        )
        weeks = weeks[:-batch_size]
        batch_size = batch_size * _SEARCH_GROWTH_FACTOR
    return latest_weeks


def read_lookback_prices(
    table: Table, cutoffs: Cutoffs, rule: PromoRule = DEFAULT_PROMO_RULE
) -> DataFrame:
    """Read the stored lookback prices needed for weeks from the cutoffs onward, regardless of age.

    For each retailer, reads one quarter's opening prices and less than a quarter of weekly data.
    """
    cutoffs = {retailer: cutoff for retailer, cutoff in cutoffs.items() if cutoff}
    fingerprints = update_opening_prices(
        table, rule, max(cutoffs.values(), default=date.min)
    )
    week = col("week_end_date")
    weekly_filter = opening_filter = lit(False)
    for retailer, cutoff in cutoffs.items():
        if quarter := max(
            (start for start in fingerprints if start <= cutoff), default=None
        ):
            retailer_filter = col("retail_group") == retailer
            weekly_filter |= retailer_filter & (week >= quarter) & (week < cutoff)
            opening_filter |= retailer_filter & _matches_quarter_fingerprint(
                quarter, fingerprints
            )
    return _read_prices(table, weekly_filter, opening_filter)


def update_opening_prices(
    table: Table, rule: PromoRule = DEFAULT_PROMO_RULE, through: date = date.max
) -> dict[date, str]:
    """Refresh the opening prices through the given date and return each quarter's fingerprint.

    Stale quarters are recomputed incrementally from the last valid quarter before them.
    """
    fingerprints = {
        start: digest
        for start, digest in _get_quarter_fingerprints(table, rule)
        if start <= through
    }
    opening_table = _opening_prices_table(table)
    manifest = opening_table.path / "_sources"
    stored_fingerprints = manifest.read_text().split() if manifest.exists() else []
    quarters = list(fingerprints)
    stale = [
        start
        for start in quarters[1:]
        if fingerprints[start] not in stored_fingerprints
    ]
    if not stale:
        return fingerprints

    base = quarters[quarters.index(stale[0]) - 1]
    week = col("week_end_date")
    prices_df = _read_prices(
        table,
        (week >= base) & (week < stale[-1]),
        _matches_quarter_fingerprint(base, fingerprints),
    )
    sorted_prices = sort_array(
        collect_list(struct("week_end_date", "avg_price")), asc=False
    )
    fingerprint_map = map_from_arrays(
        lit(stale), lit([fingerprints[start] for start in stale])
    )
    lookback_sql = f"slice(filter(prices, price -> price.week_end_date < quarter), 1, {rule.periods - 1})"
    manifest.write_text(
        " ".join(fingerprints[start] for start in quarters if start not in stale)
    )
    opening_table.replace_partitions(
        prices_df.groupBy(*SERIES_KEY)
        .agg(sorted_prices.alias("prices"))
        .select("*", explode(fingerprint_map).alias("quarter", "source"))
        .withColumn("prices", expr(lookback_sql))
        .filter("size(prices) > 0")
    )
    manifest.write_text(" ".join(fingerprints.values()))
    return fingerprints


def _opening_prices_table(table: Table) -> Table:
    return Table(
        table.path / "_opening_prices",
        Layout(partition_by="quarter", sort_by=SERIES_KEY),
    )


def _get_quarter_fingerprints(
    table: Table, rule: PromoRule
) -> Iterable[tuple[date, str]]:
    """Yield the start date of each non-empty quarter and a fingerprint of all earlier files."""
    files_by_quarter = defaultdict(list)
    for path in table.read().inputFiles():
        relative_path = "/".join(path.split("/")[-2:])
        week = date.fromisoformat(re.search(_DATE_PATTERN, relative_path)[0])
        files_by_quarter[date(week.year, week.month - (week.month - 1) % 3, 1)].append(
            relative_path
        )
    digest = str(rule.periods)
    for quarter in sorted(files_by_quarter):
        yield quarter, fingerprint([digest, str(quarter)])
        digest = fingerprint([digest, *files_by_quarter[quarter]])


def _matches_quarter_fingerprint(
    quarter: date, fingerprints: dict[date, str]
) -> Column:
    return (col("quarter") == quarter) & (col("source") == fingerprints[quarter])


def _read_prices(
    table: Table, weekly_filter: Column, opening_filter: Column
) -> DataFrame:
    """Union the table's filtered weekly prices with its filtered opening prices, if any."""
    weekly_df = table.read(weekly_filter).select(*PROMO_KEY, "avg_price")
    opening_table = _opening_prices_table(table)
    if not opening_table.exists():
        return weekly_df
    return weekly_df.unionByName(
        opening_table.read(opening_filter).select(*SERIES_KEY, inline("prices"))
    )
