"""K-means clustering of pickup zones by hourly demand profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.schema import PICKUP
from cabstand.scratch import materialize
from cabstand.session import map_concurrently

HOURS = range(24)
_ZONES_PER_TASK = 100_000


def hourly_profiles(trips: DataFrame, min_trips: int = 24) -> DataFrame:
    """Return `trip_count` and `profile` (the share of trips in each hour) for each zone with at least `min_trips`."""
    hourly_shares = ", ".join(
        f"sum(if(hour = {hour}, count, 0)) / sum(count)" for hour in HOURS
    )
    return materialize(
        trips.groupBy("pulocationid", F.hour(PICKUP).alias("hour"))
        .count()
        .groupBy("pulocationid")
        .agg(
            F.sum("count").alias("trip_count"),
            F.expr(f"array({hourly_shares}) AS profile"),
        )
        .filter(f"trip_count >= {min_trips}")
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, restarts: int
) -> DataFrame:
    """Add `prediction` from the best of several k-means restarts, each run to convergence."""
    num_zones, num_distinct_profiles = profiles.agg(
        F.count("*"), F.count_distinct("profile")
    ).first()
    num_clusters = min(num_clusters, num_distinct_profiles)
    if num_clusters < 2:
        return profiles.withColumn("prediction", F.lit(0))
    # Seeded k-means picks initial centroids by position, so reproducibility requires fixed partitioning and row order.
    features_df = (
        profiles.repartition(num_zones // _ZONES_PER_TASK + 1, "pulocationid")
        .sortWithinPartitions("pulocationid")
        .withColumn("features", array_to_vector(F.col("profile")))
    )

    def fit_kmeans(seed: int) -> tuple[int, float, int, KMeansModel]:
        model = KMeans(k=num_clusters, seed=seed, tol=1e-12, maxIter=1000).fit(
            features_df
        )
        return (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
            seed,
            model,
        )

    return min(map_concurrently(profiles.sparkSession, fit_kmeans, range(restarts)))[
        -1
    ].transform(features_df)


def train(
    profiles: DataFrame, path: str, num_clusters: int = 4, restarts: int = 8
) -> None:
    """Fit clusters and save each one's `mean_profile`, number of `zones` and `cluster_id` (its lowest zone ID)."""
    mean_profile = F.expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in HOURS)}) AS mean_profile"
    )
    (
        _assign_clusters(profiles, num_clusters, restarts)
        .groupBy("prediction")
        .agg(
            F.min("pulocationid").alias("cluster_id"),
            F.count("*").alias("zones"),
            mean_profile,
        )
        .drop("prediction")
        .write.parquet(path)
    )


def predict(profiles: DataFrame, path: str) -> DataFrame:
    """Add the `cluster_id` of the nearest saved centroid and the `squared_distance` to it."""
    clusters_df = profiles.sparkSession.read.parquet(path)
    centroids = clusters_df.agg(
        F.collect_list(F.struct("cluster_id", "mean_profile"))
    ).scalar()
    distance_expr = "aggregate(zip_with(profile, mean.mean_profile, (a, b) -> (a - b) * (a - b)), 0D, (sum, d) -> sum + d)"
    nearest_expr = f"array_min(transform(means, mean -> struct({distance_expr} AS squared_distance, mean.cluster_id)))"
    return (
        profiles.withColumn("means", centroids)
        .withColumn("nearest", F.expr(nearest_expr))
        .select(*profiles.columns, "nearest.cluster_id", "nearest.squared_distance")
    )
