"""Cluster pickup zones by their hourly demand profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, expr, get, lit, sqrt, zip_with

from rainfare.sources.scratch import materialize

_MAX_STARTS = 10


def zone_profiles(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Compute `nb_trips`, `peak_hour` and `profile` (24 hourly shares) per pickup zone with at least `min_trips`."""
    counts = (
        trips.filter("pu_location_id IS NOT NULL")
        .groupBy("pu_location_id", "pickup_hour")
        .count()
    )
    zones = counts.groupBy("pu_location_id").agg(
        F.sum("count").alias("nb_trips"),
        expr("min_by(pickup_hour, struct(-count, pickup_hour)) AS peak_hour"),
        expr("map_from_entries(collect_list(struct(pickup_hour, count))) AS per_hour"),
    )
    return zones.filter(col("nb_trips") >= min_trips).selectExpr(
        "pu_location_id",
        "nb_trips",
        "peak_hour",
        "transform(sequence(0, 23), hour -> coalesce(try_element_at(per_hour, hour), 0) / nb_trips) AS profile",
    )


def cluster_zones(
    trips: DataFrame, num_clusters: int = 4, min_trips: int = 30, seed: int = 42
) -> DataFrame:
    """Cluster `zone_profiles` with k-means and return each zone's `cluster_id` and distance to its centroid.

    No cluster is empty, unless there are fewer distinct profiles than clusters.
    """
    profiles = materialize(zone_profiles(trips, min_trips))
    zone_columns = ["pu_location_id", "nb_trips", "peak_hour"]
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return profiles.selectExpr(
            *zone_columns, "0 AS cluster_id", "0D AS centre_distance"
        )
    features = profiles.withColumn("features", array_to_vector("profile"))
    model = _fit_without_empty_clusters(features, num_clusters, seed)
    centroids = array(*map(lit, model.clusterCenters()))
    squared_diffs = zip_with(
        "profile", get(centroids, "cluster_id"), lambda a, b: (a - b) * (a - b)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return model.transform(features).select(
        *zone_columns, "cluster_id", distance.alias("centre_distance")
    )


def _fit_without_empty_clusters(
    features: DataFrame, num_clusters: int, base_seed: int
) -> KMeansModel:
    kmeans = KMeans(
        k=num_clusters, tol=1e-9, maxIter=300, solver="row", predictionCol="cluster_id"
    )
    for attempt in range(_MAX_STARTS):
        model = (
            kmeans.setSeed(base_seed + attempt).setInitSteps(2 + attempt).fit(features)
        )
        if len(model.clusterCenters()) == num_clusters and all(
            model.summary.clusterSizes
        ):
            return model
    raise RuntimeError(f"k-means left a cluster empty in each of {_MAX_STARTS} starts")
