"""Weighted source mixing by systematic sampling, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shelfsignal.llm.tables import deduplicate_by_key, stored
from shelfsignal.llm.words import WORD_PATTERN
from shelfsignal.operators.joins import broadcast_if_small, join_null_safe

# Decimal sums are exact, so results do not depend on partitioning.
_DECIMAL_TYPE = "decimal(27, 12)"
_OFFSET_STEPS = 10**9


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize the ``doc_id``, ``source`` and word count (``size``) of each document.

    Null text has size 0, and long texts are not truncated. Rows with a null id are dropped, ids
    are deduplicated, and other columns are ignored.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    docs = deduplicate_by_key(docs.select("doc_id", "text", "source"))
    return stored(docs.select("doc_id", "source", word_count.alias("size")))


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""
    sources = sizes.select("source").distinct().withColumn("one", lit(1))
    ranked = _with_prefix_sums(sources, [], [asc_nulls_last("source")], ["one"])
    weight = lit([float(weight) for weight in weight_cycle])[
        col("one_before") % len(weight_cycle)
    ]
    return ranked.select("source", weight.alias("weight"))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, volume: float = 1.0, max_epochs: float = 2.0
) -> DataFrame:
    """Allocate a budget of ``volume`` times the corpus word count across sources by ``weight``.

    Each source is capped at ``max_epochs`` times its size; the excess is redistributed by weight.
    Returns ``source``, ``source_size`` and ``target``. Null is treated as a regular source. Sources
    without a positive weight get a target of 0, and a source listed twice uses its maximum weight.
    """
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = join_null_safe(source_sizes, positive_weights, ["source"], "left")
    sources = stored(sources.withColumn("weight", col("weight").cast(_DECIMAL_TYPE)))
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    # Water-filling: sources reach their caps in this order. For each source, assume all earlier ones
    # are capped and compute the remaining words per unit of weight. The actual rate is the maximum.
    saturation_order = [col("source_size") / col("weight"), col("source")]
    cumulative = _with_prefix_sums(
        sources.filter("weight > 0"), [], saturation_order, ["source_size", "weight"]
    )
    remaining_words = volume * (total_words or 0) - max_epochs * col(
        "source_size_before"
    )
    remaining_weight = (lit(total_weight) - col("weight_before")).cast("double")
    words_per_weight = (
        cumulative.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    uncapped_target = words_per_weight * coalesce(
        col("weight").cast("double"), lit(0.0)
    )
    target = least(uncapped_target, max_epochs * col("source_size"))
    return sources.select("source", "source_size", target.alias("target"))


def sample_systematically(
    sizes: DataFrame, targets: DataFrame, seed: int = 0
) -> DataFrame:
    """Compute the number of ``copies`` to sample per document and their word count (``taken``).

    A document's expected copy count is its source's ``target / source_size``. Expected counts are
    accumulated per source from a single random offset, and a document is sampled once for each
    integer its interval crosses. Documents are ordered by size, then id, so each source deviates
    from its target by less than its longest document. Documents with no words are never sampled.
    Empty input produces an empty result.
    """
    expected_copies = when(
        col("size") > 0, try_divide("target", "source_size")
    ).otherwise(0)
    docs = join_null_safe(sizes, broadcast_if_small(targets), ["source"])
    docs = docs.withColumn("expected", expected_copies.cast(_DECIMAL_TYPE))
    cumulative = _with_prefix_sums(
        docs, ["source"], [col("size"), col("doc_id")], ["expected"]
    )
    offset = pmod(xxhash64("source", lit(seed)), lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    start = (
        col("expected_before").cast(_DECIMAL_TYPE) + offset.cast(_DECIMAL_TYPE)
    ) % 1
    copies = floor(start + col("expected")).cast("long")
    return cumulative.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
    )


def replicate_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate documents according to ``plan``, adding or overwriting a 1-based ``copy_no``."""
    copy_counts = broadcast_if_small(
        plan.filter("copies > 0").select("doc_id", "copies")
    )
    return (
        deduplicate_by_key(docs.drop("copy_no"))
        .select("doc_id", struct("*").alias("row"))
        .join(copy_counts, "doc_id")
        .select("row.*", explode(sequence(lit(1), "copies")).alias("copy_no"))
    )


def _with_prefix_sums(
    df: DataFrame, keys: list[str], order_cols: list[Column], value_cols: list[str]
) -> DataFrame:
    """Add an exclusive prefix sum ``<column>_before`` for each value column, grouped by ``keys``.

    ``order_cols`` must define a total order. Rows are evenly range-partitioned, so one key may span
    many tasks. Each partition's running sums are offset by the totals of the preceding partitions.
    """
    partitioned = df.repartitionByRange(*keys, *order_cols)
    partitioned = stored(partitioned.withColumn("part", spark_partition_id()))
    preceding_frame = Window.unboundedPreceding, -1
    across_partitions = (
        Window.partitionBy(*keys).orderBy("part").rowsBetween(*preceding_frame)
    )
    within_partition = (
        Window.partitionBy("part", *keys)
        .orderBy(*order_cols)
        .rowsBetween(*preceding_frame)
    )
    partition_offsets = partitioned.groupBy("part", *keys).agg(
        *(
            F.sum(F.sum(column)).over(across_partitions).alias(f"{column}_before")
            for column in value_cols
        )
    )
    prefix_sums = {
        f"{column}_before": zeroifnull(f"{column}_before")
        + coalesce(F.sum(column).over(within_partition), lit(0))
        for column in value_cols
    }
    joined = join_null_safe(
        partitioned, broadcast_if_small(partition_offsets), ["part", *keys]
    )
    return joined.withColumns(prefix_sums).drop("part")
