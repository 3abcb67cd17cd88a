"""Cluster airports by their departure delay rates at different times of day."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    when,
)

from blocktime.concurrency import run_concurrently
from blocktime.functions.measures import DELAY_THRESHOLD_MINUTES
from blocktime.storage.scratch import checkpoint

# Time-of-day bands, based on scheduled departure time.
TIME_OF_DAY_BANDS = {
    "morning": "crs_dep_time < 1000",
    "midday": "crs_dep_time BETWEEN 1000 AND 1399",
    "afternoon": "crs_dep_time BETWEEN 1400 AND 1799",
    "evening": "crs_dep_time >= 1800",
}

# k-means can converge to a poor local optimum, so keep the best of several restarts.
_KMEANS_RESTARTS = 4


def build_congestion_profiles(flights: DataFrame, min_flights: int = 100) -> DataFrame:
    """Compute per-band departure delay rates for origins with ``min_flights`` or more. Empty bands use the origin's overall rate."""
    is_delayed = (col("dep_delay") >= DELAY_THRESHOLD_MINUTES).cast("int")
    delay_rates = [
        coalesce(avg(when(expr(predicate), is_delayed)), avg(is_delayed)).alias(band)
        for band, predicate in TIME_OF_DAY_BANDS.items()
    ]
    valid_df = flights.dropna(subset=["origin", "crs_dep_time", "dep_delay"])
    return (
        valid_df.groupBy("origin")
        .agg(count("*").alias("flights"), *delay_rates)
        .where(col("flights") >= min_flights)
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a ``cluster_id`` using k-means on the delay rates. Clusters are numbered from least to most delayed."""
    features_df = checkpoint(
        profiles.withColumn("features", array_to_vector(array(*TIME_OF_DAY_BANDS)))
    )
    # MLlib needs at least two distinct points to fit a model.
    if len(features_df.select(*TIME_OF_DAY_BANDS).distinct().take(2)) < 2:
        return features_df.drop("features").withColumn("cluster_id", lit(0))
    fit_tasks = (
        partial(KMeans(k=num_clusters, seed=seed).fit, features_df)
        for seed in range(_KMEANS_RESTARTS)
    )
    best_model = min(
        run_concurrently(profiles.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    delay_scores = [center.sum() for center in best_model.clusterCenters()]
    cluster_order = lit(sorted(range(len(delay_scores)), key=delay_scores.__getitem__))
    cluster_id = array_position(cluster_order, col("prediction")).cast("int") - 1
    return best_model.transform(features_df).select(
        *profiles.columns, cluster_id.alias("cluster_id")
    )
