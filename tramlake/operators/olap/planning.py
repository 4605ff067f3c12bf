"""Service planning metrics: required trip frequency and complaint rates by service quality."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, count

from tramlake.functions import labels
from tramlake.functions.clock import day_type, hour_of_day, second_of_day, today
from tramlake.functions.numbers import zero_if_null, ratio, stable_mean, stable_sum
from tramlake.functions.statuses import is_operated_trip
from tramlake.operators.olap.fact import fact_transport, aggregate_loads_by_trip
from tramlake.operators.views.dimensions import get_vehicle_capacities, get_route_names
from tramlake.sources.tables import Tables

# The highest mean occupancy that does not trigger a recommendation for more frequent service.
TARGET_OCCUPANCY_PCT = labels.CROWDING_LEVELS["RECOMMENDED"]


def frequency_plan(
    tables: Tables, target_pct: float = TARGET_OCCUPANCY_PCT
) -> DataFrame:
    """Calculate the daily trips needed for each route, day type and hour above target occupancy.

    Assumes riders are evenly distributed across trips at current capacity. Unlike in the cubes,
    trips without load measurements are excluded from the mean rather than treated as empty.
    """
    group_cols = ["route_id", "day_type", "hour_of_day"]
    occupancy = ratio(col("load_sum") * 100, col("load_values") * col("capacity"))
    daily_df = (
        tables["trip"]
        .filter(is_operated_trip())
        .filter("trip_date IS NOT NULL AND start_time IS NOT NULL")
        .withColumns(
            {
                "day_type": day_type("trip_date"),
                "hour_of_day": hour_of_day("start_time"),
            }
        )
        .join(get_vehicle_capacities(tables), "vehicle_id", "left")
        .join(aggregate_loads_by_trip(tables), "trip_id", "left")
        .groupBy(*group_cols, "trip_date")
        .agg(
            count("*").alias("trips"),
            count(occupancy).alias("counted"),
            stable_sum(occupancy).alias("occupancy_sum"),
        )
    )
    hourly_df = daily_df.groupBy(*group_cols).agg(
        count("*").alias("service_days"),
        avg("trips").alias("trips_per_day"),
        F.sum("counted").alias("counted_trips"),
        stable_mean(F.sum("occupancy_sum"), F.sum("counted")).alias("avg_occupancy"),
    )
    # Round before ceil so that floating-point error cannot add an extra trip.
    required_trips = ceil(
        F.round(col("trips_per_day") * col("avg_occupancy") / target_pct, 9)
    )
    return (
        hourly_df.filter(col("avg_occupancy") > target_pct)
        .join(get_route_names(tables), "route_id")
        .select(
            "route_id",
            "route_name",
            *hourly_df.columns[1:],
            required_trips.alias("needed_trips_per_day")
        )
    )


def complaint_rates(tables: Tables, as_of: datetime) -> DataFrame:
    """Aggregate trips, riders, complaints and the rate per 1000 riders by route and service quality.

    A trip's `service` is CANCELLED, or otherwise LATE, CROWDED, LATE_AND_CROWDED or NORMAL based on
    the cube thresholds. Trips scheduled to start after `as_of` are excluded.
    """
    is_late = col("avg_delay_min") > labels.DELAYED_MINUTES
    is_crowded = col("avg_occupancy_pct") > labels.OVERCROWDED_PCT
    service_conditions = {
        "CANCELLED": col("trip_status") == "CANCELLED",
        "LATE_AND_CROWDED": is_late & is_crowded,
        "LATE": is_late,
        "CROWDED": is_crowded,
    }
    trip_date = col("trip_date")
    starts_later = col("start_time") > second_of_day(as_of)
    is_future = (trip_date > today(as_of)) | (
        (trip_date == today(as_of)) & starts_later
    )
    filtered_tables = tables.replace(
        trip=tables["trip"].filter(~is_future.eqNullSafe(True))
    )
    complaint_counts_df = (
        tables.filled("complaints", "trip_id").groupBy("trip_id").count()
    )
    return (
        fact_transport(filtered_tables, corrected=True)
        .join(complaint_counts_df, "trip_id", "left")
        .groupBy(
            "route_id",
            "route_name",
            labels.first_match(service_conditions, "NORMAL").alias("service"),
        )
        .agg(
            count("*").alias("trips"),
            F.sum("passengers").alias("riders"),
            zero_if_null(F.sum("count")).alias("complaints"),
        )
        .withColumn("per_1000_riders", ratio(col("complaints") * 1000, col("riders")))
    )
