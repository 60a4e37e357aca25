"""Cluster series by promotion frequency and discount depth."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, lit

from shelfsignal.operators.joins import broadcast_if_small
from shelfsignal.operators.promotions import SERIES_KEY
from shelfsignal.storage.scratch import materialize

_GRID_STEPS = 1000
_NUM_GRID_PARTITIONS = 4
_SEED = 7


def compute_promotion_features(promo: DataFrame, min_weeks: int = 14) -> DataFrame:
    """Compute each series' promotion frequency and mean discount depth, both in [0, 1].

    Series with fewer than ``min_weeks`` weeks are excluded.
    """
    depth = "if(is_promo_week AND pct_off IS NOT NULL, least(greatest(pct_off, 0), 1), NULL)"
    return (
        promo.groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("weeks"),
            expr("count_if(is_promo_week) / count(*) AS promo_frequency"),
            expr(
                f"coalesce(try_divide(double(sum({depth})), count({depth})), 0) AS mean_depth"
            ),
        )
        .filter(col("weeks") >= min_weeks)
        .drop("weeks")
    )


def cluster_promotion_features(features: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add each series' k-means ``segment`` and its centroid, the mean of the segment's members.

    The features lie in the unit square, so k-means is fitted on a fine grid weighted by point
    counts. The grid's size is bounded regardless of the number of series, and its fixed row order
    makes the fit reproducible.
    """
    features = materialize(features)
    cell = array(
        *(F.round(col(c) * _GRID_STEPS) for c in ("promo_frequency", "mean_depth"))
    )
    counts = features.groupBy(cell.alias("cell")).count()
    num_clusters = min(num_clusters, counts.count())
    if num_clusters < 2:
        clustered = features.withColumn("segment", lit(0))
    else:
        grid = counts.repartition(_NUM_GRID_PARTITIONS, "cell").sortWithinPartitions(
            "cell"
        )
        k_means = KMeans(
            k=num_clusters, seed=_SEED, tol=0.1, maxIter=300, weightCol="count"
        )
        model = k_means.fit(grid.withColumn("features", array_to_vector("cell")))
        points = features.withColumn("features", array_to_vector(cell))
        clustered = model.setPredictionCol("segment").transform(points)
    centroids = clustered.groupBy("segment").agg(
        F.round(avg("promo_frequency"), 9).alias("centre_frequency"),
        F.round(avg("mean_depth"), 9).alias("centre_depth"),
    )
    return clustered.join(broadcast_if_small(centroids), "segment").select(
        *features.columns,
        col("segment").cast("long"),
        "centre_frequency",
        "centre_depth",
    )
