"""Suggest product master matches for unknown UPCs based on retailer descriptions.

Descriptions are tokenized into sets of words, weighted by inverse document frequency (IDF) in the
master, and compared using weighted Jaccard similarity: intersection weight over union weight.

Prefix filtering finds the exact top matches without a cross join. With words sorted rarest first,
the intersection of two sets lies in their suffixes starting at the first shared word, so suffixes
with enough weight are joined on their first word. A high threshold limits the join keys to the
rarest words, and it is lowered only for descriptions that still have too few matches.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    log,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    upper,
    xxhash64,
)

from shelfsignal.operators.joins import broadcast_if_small
from shelfsignal.operators.products import stage_products
from shelfsignal.operators.reshape import deduplicate, union_by_name
from shelfsignal.storage.scratch import materialize, materialize_result

# A word is a pack count such as 12X, a number, or a run of letters; so 6X355ML is three words.
_WORD_PATTERN = r"[0-9]+(?:\.[0-9]+|X)?|\p{L}+"
_MIN_ABBREVIATION_LENGTH = 3
# Abbreviations are joined on a prefix of this length, then compared in full.
_LOOKUP_PREFIX_LENGTH = 7
_EARLY_THRESHOLDS = (0.75, 0.5)
_SUFFIXES_PER_BLOCK = 1024
# Enough digits for the IDF weight at any product count that fits in a long.
_WEIGHT_DIGITS = 5


def _explode_words(text_col: str) -> Column:
    return explode(
        array_distinct(regexp_extract_all(upper(text_col), lit(_WORD_PATTERN), 0))
    )


def _fixed_point_idf(doc_freq: Column, products: int) -> Column:
    """Return the IDF scaled to an integer, so that sums do not depend on row order."""
    return F.round(1000 * log(1 + products / doc_freq)).cast("long")


def _word_variants_sql(max_position: int | str) -> str:
    """Build SQL for an array of ``word``, ``consonants`` and single-deletion variants.

    Each variant drops one character of ``consonants``, at a zero-based index from 1 to
    ``max_position``.
    """
    deletion = "left(consonants, i) || substr(consonants, i + 2)"
    return f"concat(array(word, consonants), transform(sequence(1, {max_position}), i -> {deletion}))"


def _resolve_abbreviations(raw_words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Map each ``written`` word to a master ``word`` by exact match, truncation or contraction.

    Contractions drop the vowels and at most one more letter, e.g. SPKL for SPARKLING. Words of one
    or two letters, such as units, are not treated as abbreviations. Exact matches take precedence
    over abbreviations, and common words over rare ones.
    """
    consonants = "left(word, 1) || translate(substr(word, 2), 'AEIOU', '')"
    lengths = f"sequence({_MIN_ABBREVIATION_LENGTH}, {_LOOKUP_PREFIX_LENGTH})"
    to_prefixes = f"stem -> transform({lengths}, n -> left(stem, n))"
    prefixes = f"flatten(transform({_word_variants_sql(_LOOKUP_PREFIX_LENGTH)}, {to_prefixes}))"
    prefixes = f"filter({prefixes}, form -> length(form) >= {_MIN_ABBREVIATION_LENGTH} AND word >= 'A')"
    prefix_index = vocabulary.selectExpr("*", f"{consonants} AS consonants").selectExpr(
        "*",
        f"explode(array_union(array(left(word, {_LOOKUP_PREFIX_LENGTH})), {prefixes})) AS opening",
    )
    is_abbreviation = f"exists({_word_variants_sql('length(written)')}, stem -> startswith(stem, written))"
    candidates = (
        raw_words.withColumn("opening", expr(f"left(written, {_LOOKUP_PREFIX_LENGTH})"))
        .join(prefix_index, "opening")
        .filter(f"written = word OR word >= 'A' AND {is_abbreviation}")
        .select("written", "word", "weight")
    )
    return deduplicate(
        candidates, ["written"], [expr("written <> word"), "weight", "word"]
    )


def _build_weighted_word_sets(words: DataFrame, *key_cols: str) -> DataFrame:
    """Collect each text's ``words``, sorted rarest first, and its ``total`` weight.

    Each word is prefixed with its zero-padded weight, because Spark intersects string arrays by
    hashing. A null (out-of-vocabulary) ``word`` contributes only to the total.
    """
    encoded_word = expr(f"lpad(string(weight), {_WEIGHT_DIGITS}, '0') || word")
    sorted_words = sort_array(collect_list(encoded_word), asc=False).alias("words")
    return materialize(
        words.groupBy(*key_cols).agg(sorted_words, F.sum("weight").alias("total"))
    )


def _total_weight_sql(words: str) -> str:
    return f"aggregate({words}, 0L, (so_far, entry) -> so_far + int(left(entry, {_WEIGHT_DIGITS})))"


def _candidate_suffixes(word_sets: DataFrame, threshold: float) -> DataFrame:
    """Return each suffix (``tail``) that could meet the threshold, its first word and weight."""
    return (
        word_sets.selectExpr("*", "posexplode(words) AS (place, word)")
        .withColumn("tail", expr("slice(words, place + 1, size(words))"))
        .withColumn("reach", expr(_total_weight_sql("tail")))
        .filter(col("reach") / col("total") >= threshold)
        .drop("words", "place")
    )


def _skew_join_on_word(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on ``word``, salting both sides to spread hot keys across tasks."""

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("word").agg(
            ceil(F.count("*") / _SUFFIXES_PER_BLOCK).alias(output_col)
        )

    block_counts = broadcast_if_small(
        count_blocks(left, "rows").join(count_blocks(right, "columns"), "word")
    )

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return df.join(block_counts, "word").select(
            *df.columns,
            pmod(xxhash64(*df.columns), salt_col).alias(salt_col),
            explode(sequence(lit(0), col(replica_col) - 1)).alias(replica_col),
        )

    join_keys = ["word", "rows", "columns"]
    return add_salt(left, "rows", "columns").join(
        add_salt(right, "columns", "rows"), join_keys
    )


def _find_top_matches(
    descriptions: DataFrame, products: DataFrame, count: int, threshold: float
) -> DataFrame:
    """Return the top ``count`` products per description that meet the similarity threshold.

    Among products sharing a suffix, only the ``count`` with the lowest total weight can qualify.
    """
    min_weight_texts = (
        _candidate_suffixes(products, threshold)
        .groupBy("word", "tail", "reach", "upc")
        .agg(F.min(struct("total", "product")).alias("text"))
    )
    product_suffixes = _top_n_per_key(
        min_weight_texts, "tail", ["text.total", "upc"], count
    ).selectExpr(
        "word", "upc", "text.product", "struct(tail, reach, text.total) AS offer"
    )

    def jaccard(overlap: str) -> Column:
        return expr(f"{overlap} / (total + offer.total - {overlap})")

    # A pair joins once per shared suffix start. The first shared word gives the full intersection.
    candidates = (
        _skew_join_on_word(
            _candidate_suffixes(descriptions, threshold), materialize(product_suffixes)
        )
        .filter(jaccard("least(reach, offer.reach)") >= threshold)
        .withColumn(
            "shared", expr(_total_weight_sql("array_intersect(tail, offer.tail)"))
        )
        .withColumn("similarity", jaccard("shared"))
        .filter(col("similarity") >= threshold)
        .groupBy("description", "upc")
        .agg(_best_matching_text())
        .select("description", "upc", "closest.*")
    )
    return _top_n_per_key(candidates, "description", [desc("similarity"), "upc"], count)


def _top_n_per_key(
    df: DataFrame, key: str, order_by: list[Column | str], count: int
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("match_rank", rank).filter(col("match_rank") <= count)


def _best_matching_text() -> Column:
    return F.max(struct("similarity", "product")).alias("closest")


def find_similar_products(
    descriptions: DataFrame, products: DataFrame, count: int, least_similarity: float
) -> DataFrame:
    """Return the top ``count`` UPCs for each ``description``, with their ``similarity``.

    Both inputs must be deduplicated. A UPC with several ``product`` texts is scored by the best
    matching one.
    """
    product_count = products.count()
    product_words = products.select(
        "upc", "product", _explode_words("product").alias("word")
    )
    weight = _fixed_point_idf(F.count("*"), product_count).alias("weight")
    vocabulary = materialize(product_words.groupBy("word").agg(weight))
    weighted_words = product_words.join(broadcast_if_small(vocabulary), "word")
    product_sets = _build_weighted_word_sets(weighted_words, "upc", "product")

    raw_words = descriptions.select(
        "description", _explode_words("description").alias("written")
    )
    word_lookup = materialize(
        _resolve_abbreviations(raw_words.select("written").distinct(), vocabulary)
    )
    pending_sets = _build_weighted_word_sets(
        raw_words.join(broadcast_if_small(word_lookup), "written", "left")
        .groupBy("description", "word", coalesce("word", "written"))
        .agg(
            coalesce(F.max("weight"), _fixed_point_idf(lit(1), product_count)).alias(
                "weight"
            )
        ),
        "description",
    )

    def search(threshold: float) -> DataFrame:
        compute = partial(
            _find_top_matches, pending_sets, product_sets, count, threshold
        )
        return materialize_result(products.sparkSession, compute)

    results = []
    for threshold in (t for t in _EARLY_THRESHOLDS if t > least_similarity):
        matches = search(threshold)
        completed = matches.filter(col("match_rank") == count).select("description")
        results.append(matches.join(completed, "description", "left_semi"))
        pending_sets = pending_sets.join(completed, "description", "left_anti")
    return union_by_name([*results, search(least_similarity)])


def suggest_products(
    sales: DataFrame, master: DataFrame, count: int = 3, least_similarity: float = 0.25
) -> DataFrame:
    """Suggest products, ranked from 1, for each sold UPC missing from the master.

    Products whose UPC differs only in padding (``same_number``) rank first, followed by those most
    similar to any of the UPC's descriptions. A UPC with no match, most likely a new product, gets
    one row with a null suggestion.
    """
    if not 0 < least_similarity <= 1:
        raise ValueError("the least similarity must be above 0 and at most 1")
    unmatched = materialize(
        sales.selectExpr("upc_no", "upc_int", "product AS description")
        .distinct()
        .join(master.selectExpr("upc AS upc_no"), "upc_no", "left_anti")
    )
    staged_products = stage_products(master).filter("upc_int IS NOT NULL")
    products = materialize(
        staged_products.select("upc", "upc_int", "product").distinct()
    )
    descriptions = unmatched.select("description").distinct()
    similar_products = find_similar_products(
        descriptions, products, count, least_similarity
    )

    upcs = unmatched.groupBy("upc_no", "upc_int").agg(
        F.min("description").alias("description")
    )
    match_cols = ("upc_no", "upc", "product")
    text_matches = unmatched.join(similar_products, "description").select(
        *match_cols, "similarity"
    )
    numeric_matches = upcs.join(products, "upc_int").selectExpr(
        *match_cols, "true AS same_number"
    )
    candidates = (
        text_matches.unionByName(numeric_matches, allowMissingColumns=True)
        .groupBy("upc_no", "upc")
        .agg((F.count("same_number") > 0).alias("same_number"), _best_matching_text())
        .select("upc_no", "upc", "same_number", "closest.*")
    )
    rank_order = [desc("same_number"), desc("similarity"), "upc"]
    ranked = _top_n_per_key(candidates, "upc_no", rank_order, count)
    return upcs.join(ranked, "upc_no", "left").selectExpr(
        "upc_no",
        "description",
        "bigint(match_rank) AS match_rank",
        "upc AS suggested_upc",
        "product AS suggested_product",
        "same_number",
        "similarity",
    )
