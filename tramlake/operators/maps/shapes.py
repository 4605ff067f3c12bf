"""Route polylines for the map."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    concat,
    count,
    isnotnull,
    lit,
    md5,
    sort_array,
    struct,
    transform,
    when,
)

from tramlake.functions.labels import recommend_service_action
from tramlake.functions.numbers import zero_if_null, stable_mean, stable_sum
from tramlake.operators.olap.fact import fact_transport
from tramlake.operators.views.dimensions import get_route_names
from tramlake.sources.tables import Tables

SAMPLE_SIZE = 300
SAMPLE_SEED = 42


def shape_points(tables: Tables) -> DataFrame:
    """Return all points with a non-null shape ID, sequence and coordinates, regardless of route."""
    points = tables.filled(
        "shape_points", "shape_id", "shape_pt_sequence", "shape_pt_lat", "shape_pt_lon"
    )
    return points.selectExpr(
        "shape_id",
        "shape_pt_sequence AS sequence",
        "cast(shape_pt_lat AS double) AS lat",
        "cast(shape_pt_lon AS double) AS lon",
    )


def build_polylines(points: DataFrame) -> DataFrame:
    """Collect each shape's [latitude, longitude] pairs, ordered by sequence.

    Each polyline is one document, so this is the only place that must collect an entire group
    into a single row.
    """
    sorted_points = sort_array(collect_list(struct("sequence", "lat", "lon")))
    return points.groupBy("shape_id").agg(
        count("*").alias("point_count"),
        transform(sorted_points, lambda point: array(point.lat, point.lon)).alias(
            "points"
        ),
    )


def sample_shapes(
    tables: Tables, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return polylines for `size` shapes, sampled deterministically using a seeded hash."""
    points = shape_points(tables)
    sample_hash = md5(concat(lit(str(seed)), "shape_id"))
    sampled_ids = (
        points.select("shape_id")
        .distinct()
        .orderBy(sample_hash, "shape_id")
        .limit(size)
    )
    return build_polylines(points.join(sampled_ids, "shape_id", "left_semi"))


def with_shape_usage(shapes: DataFrame, tables: Tables) -> DataFrame:
    """Add each shape's trip count and the known route with the lowest ID among its trips."""
    trip_counts = tables["trip"].groupBy("shape_id", "route_id").count()
    known_route = when(isnotnull("route_name"), struct("route_id", "route_name"))
    usage = (
        trip_counts.join(get_route_names(tables), "route_id", "left")
        .groupBy("shape_id")
        .agg(F.min(known_route).alias("route"), F.sum("count").alias("trips"))
    )
    return shapes.join(usage, "shape_id", "left").selectExpr(
        *shapes.columns,
        "route.route_id",
        "coalesce(route.route_name, 'Route ' || shape_id) AS route_name",
        "coalesce(trips, 0) AS trip_count",
    )


def route_layer(tables: Tables, fact: DataFrame | None = None) -> DataFrame:
    """Build a polyline per shape with its route, mean occupancy, mean delay and recommendation.

    If a precomputed trip `fact` table is given, no log tables are read.
    """
    if fact is None:
        trips = fact_transport(tables, corrected=True, also=("shape_id",))
    else:
        trips = fact.join(tables.filled("trip", "shape_id"), "trip_id")
    service_metrics = trips.groupBy("shape_id").agg(
        stable_mean(stable_sum("avg_occupancy_pct"), count("*")).alias("occupancy"),
        stable_mean(stable_sum("avg_delay_min"), count("*")).alias("delay"),
    )
    occupancy = zero_if_null("occupancy")
    delay = zero_if_null("delay")
    return (
        with_shape_usage(build_polylines(shape_points(tables)), tables)
        .join(service_metrics, "shape_id", "left")
        .select(
            "shape_id",
            "route_id",
            "route_name",
            "trip_count",
            "points",
            recommend_service_action(occupancy, delay).alias("recommendation"),
            F.round(occupancy, 1).alias("avg_occupancy"),
            F.round(delay, 1).alias("avg_delay"),
        )
    )
