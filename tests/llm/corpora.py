"""Synthetic corpus generators and helpers shared by the brute-force reference implementations."""

import random
import re
from collections.abc import Hashable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "id key member n count size row root group label load tile line lines removed start end kind "
    "kept score target copies n_removed n_words component_id item_id grade payload digest"
).split()


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words of 1 to 20 characters, including stop words and non-ASCII letters."""
    return [
        (
            rng.choice(("the", "of", "a", "und"))
            if rng.random() < 0.3
            else "".join(
                rng.choices(
                    "abcdefghiklmnoprstuéß", k=rng.choice((3, 4, 5, 7, 8, 9, 20))
                )
            )
        )
        for _ in range(num_words)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy with ``num_edits`` randomly chosen words replaced."""
    edit_indices = set(rng.sample(range(len(words)), num_edits))
    return [
        f"x{rng.randrange(10**4)}" if i in edit_indices else word
        for i, word in enumerate(words)
    ]


def make_corpus(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return spark.createDataFrame(
        list(texts.items()), "doc_id long, text string"
    ).coalesce(3)


def make_dirty_input(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add duplicate rows, copies with null keys, and columns with conflicting names."""
    duplicates = df.filter(col(key) % 3 == 0)
    df = df.union(duplicates).union(duplicates.withColumn(key, lit(None).cast("long")))
    conflicting_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.sparkSession.createDataFrame(
        df.withColumns(conflicting_columns).toArrow()
    ).coalesce(3)


def collect_by_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect ``columns`` into a dict keyed by the DataFrame's first column, which must be unique."""
    rows = df.collect()
    values_by_id = {row[0]: tuple(row[name] for name in columns) for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(component) for node, component in components.items()}
