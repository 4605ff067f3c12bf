"""Journey analytics: origin-destination flows, route shifts and distinct rider counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    xxhash64,
)

from tramlake.functions.clock import day_type
from tramlake.functions.numbers import MONEY_TYPE
from tramlake.functions.statuses import is_counted_ticket
from tramlake.operators.olap.ride_shift import aggregate_by_slot, get_trip_slots
from tramlake.plans.joins import lookup
from tramlake.plans.lineage import materialize
from tramlake.plans.ordering import partition_groups
from tramlake.sources.tables import Tables

# HLL sketches with 2^14 registers have a standard error of 0.8% and are exact for small groups.
HLL_PRECISION_BITS = 14


def origin_destination_matrix(tables: Tables) -> DataFrame:
    """Return journeys, riders and revenue by known stop pair and day type, ranked per origin."""
    journeys = tables["ticket"].filter(is_counted_ticket())
    for role in ("start_stop", "end_stop"):
        stop_keys = tables.keys("stop").toDF(f"{role}_id", f"{role}_vt")
        journeys = journeys.join(stop_keys, stop_keys.columns, "left_semi")
    group_keys = ["from_stop_id", "to_stop_id", "day_type"]
    trips = tables["trip"].select("trip_id", day_type("trip_date").alias("day_type"))
    od_pairs = materialize(
        journeys.join(trips, "trip_id")
        .withColumnsRenamed(
            {"start_stop_id": "from_stop_id", "end_stop_id": "to_stop_id"}
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("journeys"),
            count_distinct("passenger_id").alias("riders"),
            F.sum("price").cast(MONEY_TYPE).alias("revenue"),
        )
    )
    ranked = (
        partition_groups(od_pairs, ["from_stop_id", "day_type"])
        .order_by(desc("journeys"), "to_stop_id")
        .look_back(sums={"busier": lit(1)})
        .with_total("outflow", col("journeys"))
    )
    return ranked.rows.selectExpr(
        *od_pairs.columns,
        "journeys / outflow AS share",
        "cast(busier + 1 AS int) AS destination_rank",
    )


def ride_shift_destinations(tables: Tables) -> DataFrame:
    """Count rides taken while the usual route was delayed, by usual and alternative route.

    A passenger's usual route is their most frequent one, with ties broken by the lowest route id.
    """
    rides = (
        tables["ticket"]
        .filter(is_counted_ticket())
        .join(get_trip_slots(tables), "trip_id")
    )
    usual_routes = (
        rides.groupBy("passenger_id", "route_id")
        .agg(count("*").alias("rides"))
        .groupBy("passenger_id")
        .agg(expr("min_by(route_id, struct(-rides, route_id)) AS usual_route_id"))
    )
    delayed_slots = (
        aggregate_by_slot(tables)
        .filter("delayed")
        .withColumnRenamed("route_id", "usual_route_id")
    )
    route_keys = ["usual_route_id", "taken_route_id"]
    return (
        lookup(rides, usual_routes, ["passenger_id"], "inner")
        .withColumnRenamed("route_id", "taken_route_id")
        .filter("taken_route_id != usual_route_id")
        .transform(
            lookup, delayed_slots, ["usual_route_id", "trip_date", "hour_of_day"]
        )
        .groupBy(*route_keys, "passenger_id")
        .agg(count("*").alias("rides"), count("delayed").alias("shifted"))
        .groupBy(*route_keys)
        .agg(
            F.sum("shifted").alias("shifted_rides"),
            count_if(col("shifted") > 0).alias("shifted_passengers"),
            F.sum("rides").alias("all_rides"),
        )
        .filter("shifted_passengers > 0")
    )


def approx_distinct_riders(tables: Tables) -> DataFrame:
    """Return exact ticket counts and approximate distinct riders, cubed by route and month.

    HLL sketches are built once per route and month, then merged to compute the subtotals.
    """
    trips = tables["trip"].withColumn("month_start", trunc("trip_date", "month"))
    # Hash the id first, because the sketch would otherwise skip empty ids.
    rider_hash = xxhash64("passenger_id")
    return (
        tables["ticket"]
        .filter(is_counted_ticket())
        .join(trips.filter("month_start IS NOT NULL"), "trip_id")
        .groupBy("route_id", "month_start")
        .agg(
            count("*").alias("tickets"),
            hll_sketch_agg(rider_hash, HLL_PRECISION_BITS).alias("sketch"),
        )
        .cube("route_id", "month_start")
        .agg(
            grouping_id().alias("grouping_id"),
            F.sum("tickets").alias("tickets"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("riders"),
        )
        .select("grouping_id", "route_id", "month_start", "tickets", "riders")
    )
