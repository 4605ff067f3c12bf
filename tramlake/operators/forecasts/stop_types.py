"""K-means clustering of stops by boarding pattern, such as morning, evening or all-day."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, count_distinct, expr, lit

from tramlake.functions.clock import hour_of_day
from tramlake.functions.statuses import is_counted_ticket
from tramlake.plans.concurrent import run_concurrently
from tramlake.plans.lineage import materialize
from tramlake.sources.tables import Tables

DEFAULT_NUM_CLUSTERS = 6
MIN_BOARDINGS = 20
SEEDS = (1, 2, 3)
STOPS_PER_TASK = 200_000
HOURS = range(24)


def build_boarding_profiles(
    tables: Tables, min_boardings: int = MIN_BOARDINGS
) -> DataFrame:
    """Return the boarding count and its distribution by trip start hour for each `stop_id`.

    Stops with fewer than `min_boardings` boardings are excluded.
    """
    trips = tables["trip"].select("trip_id", hour_of_day("start_time").alias("hour"))
    shares_sql = ", ".join(f"count_if(hour = {hour}) / count(*)" for hour in HOURS)
    return (
        tables["ticket"]
        .filter(is_counted_ticket())
        .join(trips.filter(col("hour").between(HOURS[0], HOURS[-1])), "trip_id")
        .groupBy(col("start_stop_id").alias("stop_id"))
        .agg(count("*").alias("boardings"), expr(f"array({shares_sql}) AS profile"))
        .filter(col("boardings") >= min_boardings)
        .join(tables["stops"], "stop_id", "left_semi")
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Add each profile's `cluster_id` and its Euclidean distance from the cluster centroid."""
    profiles = materialize(profiles)
    num_stops, num_distinct = profiles.agg(
        count("*"), count_distinct("profile")
    ).first()
    if min(num_clusters, num_distinct) < 2:
        clustered = profiles.withColumn("cluster_id", lit(0))
    else:
        clustered = _fit_best_kmeans(
            profiles, min(num_clusters, num_distinct), num_stops // STOPS_PER_TASK + 2
        )

    means_sql = ", ".join(f"avg(profile[{hour}])" for hour in HOURS)
    squared_distance_sql = " + ".join(
        f"pow(profile[{hour}] - centre[{hour}], 2)" for hour in HOURS
    )
    centroids = clustered.groupBy("cluster_id").agg(
        expr(f"array({means_sql}) AS centre")
    )
    return clustered.join(
        broadcast(centroids), "cluster_id"
    ).selectExpr(  # Broadcast one row per cluster
        *clustered.columns, f"sqrt({squared_distance_sql}) AS centre_distance"
    )


def _fit_best_kmeans(
    profiles: DataFrame, num_clusters: int, num_partitions: int
) -> DataFrame:
    """Fit once per seed and apply the lowest-cost model, as one run can hit a poor local optimum."""
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    # Seeded initialization depends on partitioning and row order, so make both deterministic.
    training_df = features_df.repartition(
        num_partitions, "stop_id"
    ).sortWithinPartitions("stop_id")
    estimators = [
        KMeans(k=num_clusters, seed=seed, predictionCol="cluster_id") for seed in SEEDS
    ]
    models = run_concurrently(
        profiles.sparkSession,
        [partial(kmeans.fit, training_df) for kmeans in estimators],
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    return best_model.transform(features_df).drop("features")
