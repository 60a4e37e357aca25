"""Table discovery by name. Patterns are case-insensitive and use ``%`` as a wildcard."""

import re

from pyspark.sql import DataFrame, SparkSession

from shelfsignal.functions.text import sql_name
from shelfsignal.sources.inputs import Inputs
from shelfsignal.storage.paths import SharedPath
from shelfsignal.storage.warehouse import Warehouse

_SUFFIX = ".parquet"


def _matches(name: str, pattern: str, exclude: str = "") -> bool:
    def matches_like(like_pattern: str) -> bool:
        return bool(
            re.fullmatch(
                ".*".join(map(re.escape, like_pattern.split("%"))), name, re.IGNORECASE
            )
        )

    return matches_like(pattern) and not matches_like(exclude)


def find_folder_tables(
    spark: SparkSession, folder: str, pattern: str, exclude: str = ""
) -> dict[str, DataFrame]:
    """Return matching raw tables from a folder or a warehouse and its history, keyed by name."""
    warehouse = Warehouse.at(spark, folder)
    inputs = Inputs.open(spark, folder)
    entries = SharedPath(spark, warehouse.history_dir() or folder).names()
    names = {
        entry.removesuffix(_SUFFIX) for entry in entries if entry.endswith(_SUFFIX)
    }
    names = sorted(names.union(warehouse.raw_names()))
    return {
        name: inputs.table(name) for name in names if _matches(name, pattern, exclude)
    }


def find_catalog_tables(
    spark: SparkSession, namespace_pattern: str, pattern: str, exclude: str = ""
) -> dict[str, DataFrame]:
    """Return matching tables and views from matching namespaces, keyed by ``namespace.name``."""
    namespaces = [database.name for database in spark.catalog.listDatabases()]
    return {
        f"{namespace}.{table.name}": spark.table(
            f"{sql_name(namespace)}.{sql_name(table.name)}"
        )
        for namespace in namespaces
        if _matches(namespace, namespace_pattern)
        for table in spark.catalog.listTables(namespace)
        if not table.isTemporary and _matches(table.name, pattern, exclude)
    }
