"""K-means clustering of places by their 24-hour popularity profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.analytics.dashboard import filter_scored_hours
from footfall.operators.day_rows import per_hour
from footfall.session import materialize
from footfall.sources import tables
from footfall.sources.warehouse import Warehouse


def build_day_profiles(mart: DataFrame) -> DataFrame:
    """Return each place's ``profile`` of 24 hourly mean index values, excluding places with a missing hour."""
    hourly_means = (
        filter_scored_hours(mart)
        .groupBy("place_id", "base_hour")
        .agg(F.avg("popularity_index").alias("mean_index"))
    )
    profiles = hourly_means.groupBy("place_id").agg(
        per_hour("max(if(base_hour = {hour}, mean_index, NULL))").alias("profile")
    )
    return profiles.filter(F.forall("profile", F.isnotnull))


def cluster_places(
    warehouse: Warehouse, mart: DataFrame, k: int = 5, seed: int = 7
) -> DataFrame:
    """Assign each place to one of at most ``k`` clusters using k-means, and store the centroids.

    A centroid is the mean profile of its cluster. ``centre_distance`` is a place's Euclidean distance from it.
    """
    profiles = materialize(build_day_profiles(mart), "day-profiles")
    if profiles.isEmpty():
        assignments = profiles.withColumn("cluster_id", F.lit(0))
    else:
        # The default block solver fails if there are fewer distinct profiles than clusters.
        k_means = KMeans(
            k=k,
            seed=seed,
            maxIter=100,
            tol=0.01,
            solver="row",
            predictionCol="cluster_id",
        )
        features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))
        assignments = k_means.fit(features_df).transform(features_df)

    cluster_means = assignments.groupBy("cluster_id").agg(
        F.count("*").alias("n_places"), per_hour("avg(profile[{hour}])").alias("centre")
    )
    centroids = warehouse.store(tables.PATTERN_CENTRES, cluster_means)

    def array_sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    squared_diffs = F.zip_with(
        "profile", "centre", lambda value, mean: F.pow(value - mean, 2)
    )
    return assignments.join(centroids, "cluster_id").select(
        "place_id",
        (array_sum(F.col("profile")) / 24).alias("profile_mean"),
        "cluster_id",
        F.sqrt(array_sum(squared_diffs)).alias("centre_distance"),
    )
