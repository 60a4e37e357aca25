"""Predict a product's category from its description."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    count,
    desc,
    explode,
    expr,
    lit,
    log,
    regexp_extract_all,
    size,
    struct,
)

from shelfsignal.functions.text import ascii_upper
from shelfsignal.operators.joins import broadcast_if_small
from shelfsignal.operators.products import get_product_attributes
from shelfsignal.storage.scratch import materialize

_SMOOTHING = 0.02


def _tokenize_product() -> Column:
    words = regexp_extract_all(ascii_upper("product"), lit(r"\p{L}+"), 0)
    return array_distinct(words)


def _fixed_point_log(value: Column | str) -> Column:
    """Return the logarithm as a fixed-point integer, so that sums are order-independent."""
    return F.round(log(value) * 10**6).cast("long")


def classify_descriptions(products: DataFrame, product_master: DataFrame) -> DataFrame:
    """Add a ``predicted_category`` per ``product`` using naive Bayes trained on the product master.

    The model is a table of word counts, so it scales to any number of categories. Each description
    gets the most likely category that shares a word with it, falling back to the most frequent one.
    """
    labelled = product_master.filter("product IS NOT NULL AND category IS NOT NULL")
    training_words = labelled.select(
        "category", explode(_tokenize_product()).alias("word")
    )
    log_weight = _fixed_point_log(1 + count("*") / _SMOOTHING).alias("evidence")
    word_weights = materialize(
        training_words.groupBy("word", "category").agg(log_weight)
    )
    vocabulary = materialize(word_weights.select("word").distinct())
    smoothed_total = F.sum(size(_tokenize_product())) + _SMOOTHING * max(
        vocabulary.count(), 1
    )
    categories = materialize(
        labelled.groupBy("category").agg(
            _fixed_point_log(count("*")).alias("prior"),
            _fixed_point_log(_SMOOTHING / smoothed_total).alias("per_word"),
        )
    )
    most_frequent = categories.orderBy(desc("prior"), "category").first()

    products = materialize(products)
    product_words = (
        products.select("product")
        .distinct()
        .withColumn("word", explode(_tokenize_product()))
    )
    known_word_counts = (
        product_words.join(broadcast_if_small(vocabulary), "word")
        .groupBy("product")
        .count()
    )
    score = expr("prior + evidence + count * per_word")
    predictions = (
        product_words.join(broadcast_if_small(word_weights), "word")
        .groupBy("product", "category")
        .agg(F.sum("evidence").alias("evidence"))
        .join(known_word_counts, "product")
        .join(broadcast_if_small(categories), "category")
        .groupBy("product")
        .agg(F.min(struct(-score, "category"))["category"].alias("predicted_category"))
    )
    predicted = coalesce(
        "predicted_category", lit(most_frequent and most_frequent.category)
    )
    joined = products.join(predictions, "product", "left")
    return joined.select(*products.columns, predicted.alias("predicted_category"))


def suggest_categories(sales: DataFrame, product_master: DataFrame) -> DataFrame:
    """Return the known category (if any) and predicted category per sold UPC and description."""
    known = get_product_attributes(product_master, "category").withColumnRenamed(
        "category", "known_category"
    )
    products = (
        sales.select("upc_no", "product").distinct().join(known, "upc_no", "left")
    )
    return classify_descriptions(products, product_master)
