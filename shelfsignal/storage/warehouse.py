"""The warehouse directory layout that the jobs write to.

::

    raw/      ingested sales files, store lists and lookups
    marts/    published tables
    audit/    rejected rows and files, bad week markers, late rows and test results
    state/    stream checkpoints, per-retailer promotion tables, summaries and models
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

from pyspark.sql import SparkSession

from shelfsignal.feeds import Feed
from shelfsignal.functions.dates import business_week_end_sql
from shelfsignal.functions.text_formats import UPC
from shelfsignal.operators.promotions import JOIN_KEY, SERIES_KEY
from shelfsignal.operators.sales import store_key_exprs
from shelfsignal.storage.paths import SharedPath
from shelfsignal.storage.scratch import new_scratch_path
from shelfsignal.storage.table import Layout, Table

_HISTORY_POINTER = "_history"
_LANDING = "_landing"

PROMO_LAYOUT = Layout(key=JOIN_KEY, partition_by="week_end_date", sort_by=SERIES_KEY)

# Partition by business week so that misdated sales do not create one partition per day.
SALES_LAYOUT = Layout(
    partition_by="business_week",
    partition_value=business_week_end_sql("week_end_date"),
    sort_by=("retail_group", "upc_no"),
    derived=(
        ("upc_int", UPC.cast("upc_no")),
        *store_key_exprs("store_id", "upc_no").items(),
    ),
    alike_by="upc_no",
    gather_by="trunc(business_week, 'month')",
)

MART_LAYOUTS = {
    "sales": SALES_LAYOUT,
    "stores": Layout(),
    "product": Layout(),
    "product_missing": Layout(),
    "calendar": Layout(cluster_by=("week_end_date", "date")),
    "promo": PROMO_LAYOUT,
}


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables under one root directory."""

    root: SharedPath

    @classmethod
    def at(cls, spark: SparkSession, root_dir: str | None) -> Warehouse:
        """Open the warehouse at ``root_dir``, or a temporary one in scratch space if ``None``."""
        root = (
            new_scratch_path(spark) if root_dir is None else SharedPath(spark, root_dir)
        )
        return cls(root.absolute())

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read and write the tables."""
        return self.root.spark

    def exists(self) -> bool:
        """Return whether any data has been loaded or a history directory attached."""
        return (self.root / "raw").exists()

    def attach_history(self, history_dir: str) -> None:
        """Register a directory of historical raw tables as part of the raw layer.

        Its tables are read in place and are never copied or modified.
        """
        (self.root / "raw" / _HISTORY_POINTER).write_text(
            SharedPath(self.spark, history_dir).absolute().uri
        )

    def history_dir(self) -> str | None:
        """Return the attached directory of historical raw tables, if any."""
        pointer_file = self.root / "raw" / _HISTORY_POINTER
        return pointer_file.read_text() if pointer_file.exists() else None

    def note_landing(self, file_type: str, landing_dir: SharedPath) -> None:
        """Record the landing directory from which a feed's files of this type were last loaded."""
        (self.root / "raw" / _LANDING / file_type / landing_dir.name).write_text(
            landing_dir.absolute().uri
        )

    def landing_folders(self, file_type: str) -> list[SharedPath]:
        """Return the recorded landing directories that still exist."""
        pointer_files = (self.root / "raw" / _LANDING / file_type).files()
        landing_dirs = {
            SharedPath(self.spark, file.read_text()) for file in pointer_files
        }
        return [path for path in landing_dirs if path.uri and path.exists()]

    def raw_sales(self, feed: Feed) -> Table:
        """Return a feed's raw sales table, partitioned by source file."""
        return Table(
            self.root / "raw" / feed.sales_table, Layout(partition_by="file_name")
        )

    def raw(self, name: str) -> Table:
        """Return a raw store list or lookup table."""
        return Table(self.root / "raw" / name)

    def raw_names(self) -> list[str]:
        """Return the names of the raw tables loaded into this warehouse."""
        names = (
            name for name in (self.root / "raw").names() if not name.startswith("_")
        )
        return [name for name in names if self.raw(name).exists()]

    def mart(self, name: str) -> Table:
        """Return a published mart table."""
        return Table(self.root / "marts" / name, MART_LAYOUTS[name])

    def retailer_promo(self, retail_group: str) -> Table:
        """Return a retailer's promotion table. A checksum suffix avoids name collisions."""
        words = re.findall("[a-z0-9]+", retail_group.lower())
        checksum = f"{zlib.crc32(retail_group.encode()):08x}"
        return self.state("_".join(["promo", *words, checksum]), PROMO_LAYOUT)

    def changed_banners(self) -> Table:
        """Return the table of banners with store changes since their last full promotion build."""
        return self.state("changed_banners")

    def audit(self, name: str, layout: Layout = Layout()) -> Table:
        """Return an audit table of rejected records, late rows or test results."""
        return Table(self.root / "audit" / name, layout)

    def state(self, name: str, layout: Layout = Layout()) -> Table:
        """Return a table that persists a job's state between runs."""
        return Table(self.root / "state" / name, layout)

    def checkpoint(self, stream_name: str) -> SharedPath:
        """Return a stream's checkpoint location."""
        return self.root / "state" / "checkpoints" / stream_name
