"""Cluster sensors by their daily reading profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
)

from streetgauge.functions.clock import hour_of_day
from streetgauge.operators.rollups import aggregate_sensor_totals
from streetgauge.plans.staging import checkpoint


def daily_profiles(readings: DataFrame) -> DataFrame:
    """Return each sensor's 24 hourly means of unflagged readings, standardized to zero mean and unit variance.

    Sensors with a missing hour or a constant profile are excluded.
    """
    hourly_totals = aggregate_sensor_totals(
        readings.filter("NOT is_anomaly"), hour=hour_of_day("reading_at")
    )
    level = col("level")
    window = Window.partitionBy("sensor_id")
    return (
        hourly_totals.withColumn(
            "level", (col("value_sum") / col("reading_count")).cast("double")
        )
        .withColumn(
            "scaled",
            try_divide(level - avg(level).over(window), stddev_pop(level).over(window)),
        )
        .groupBy("sensor_id")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            count("scaled").alias("hours"),
            sort_array(collect_list(struct("hour", "scaled")))["scaled"].alias(
                "profile"
            ),
        )
        .filter("hours = 24")
        .drop("hours")
    )


def profile_clusters(
    readings: DataFrame, cluster_count: int = 4, run_count: int = 2
) -> DataFrame:
    """Assign each profile to one of at most ``cluster_count`` k-means clusters, keeping the best of ``run_count`` runs.

    ``centre_distance`` is the Euclidean distance from the sensor's profile to its cluster centroid.
    """
    profiles = checkpoint(daily_profiles(readings)).withColumn(
        "features", array_to_vector("profile")
    )
    cluster_count = profiles.select("profile").distinct().limit(cluster_count).count()
    if cluster_count < 2:
        clustered_df = profiles.withColumn("cluster_id", lit(0))
    else:
        kmeans = KMeans(k=cluster_count, maxIter=100, predictionCol="cluster_id")
        models = [kmeans.setSeed(seed).fit(profiles) for seed in range(run_count)]
        clustered_df = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(profiles)

    centroids = clustered_df.groupBy("cluster_id").agg(
        expr(
            f"array({', '.join(f'avg(profile[{hour}])' for hour in range(24))})"
        ).alias("centre")
    )
    squared_distance_sql = " + ".join(
        f"pow(profile[{hour}] - centre[{hour}], 2)" for hour in range(24)
    )
    # Safe to broadcast: there are at most `cluster_count` centroids.
    return clustered_df.join(broadcast(centroids), "cluster_id").selectExpr(
        "sensor_id",
        "reading_count",
        "cluster_id",
        f"sqrt({squared_distance_sql}) AS centre_distance",
    )
