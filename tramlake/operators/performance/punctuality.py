"""Punctuality metrics: headways, schedule adherence and delay percentiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    avg,
    col,
    count,
    grouping_id,
    lag,
    make_dt_interval,
    percentile_approx,
)

from tramlake.functions.clock import hour_of_day, seconds_between, service_second
from tramlake.functions.statuses import is_operated_trip
from tramlake.plans.joins import union_all
from tramlake.plans.ordering import partition_groups
from tramlake.sources.tables import Tables

VISIT_KEY = ["trip_id", "stop_id"]
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def stop_headways(tables: Tables) -> DataFrame:
    """Calculate scheduled headway statistics per route, direction, stop and date.

    Departure times are deduplicated first, so each window partition has at most one row per second
    of the service day.
    """
    group_cols = ["route_id", "direction_id", "stop_id", "trip_date"]
    trips_df = tables["trip"].filter(is_operated_trip()).filter("trip_date IS NOT NULL")
    previous_departure = lag("leaves").over(
        Window.partitionBy(*group_cols).orderBy("leaves")
    )
    return (
        tables.filled("stop_time", "trip_id", "stop_id", "departure_time")
        .join(trips_df, "trip_id")
        .select(
            *group_cols, service_second("departure_time", "start_time").alias("leaves")
        )
        .distinct()
        .withColumn("gap", col("leaves") - previous_departure)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("departures"),
            F.min("gap").alias("min_headway_s"),
            avg("gap").alias("avg_headway_s"),
            F.max("gap").alias("max_headway_s"),
        )
        .filter("departures > 1")
    )


def get_observed_arrivals(tables: Tables) -> DataFrame:
    """Return `scheduled_at` and the earliest GPS timestamp (`at`) for each dated trip and stop."""
    scheduled_at = col("trip_date").cast("timestamp_ntz") + make_dt_interval(
        secs=service_second("arrival_time", "start_time")
    )
    scheduled_df = (
        tables.filled("stop_time", *VISIT_KEY, "arrival_time")
        .join(tables["trip"].filter("trip_date IS NOT NULL"), "trip_id")
        .groupBy(*VISIT_KEY)
        .agg(F.min(scheduled_at).alias("scheduled_at"))
    )
    observed_df = (
        tables["vehicle_log"]
        .groupBy("trip_id", col("current_stop_id").alias("stop_id"))
        .agg(F.min("recorded_at").alias("at"))
    )
    return scheduled_df.join(observed_df, VISIT_KEY, "left")


def gps_schedule_adherence(tables: Tables) -> DataFrame:
    """Compare scheduled and GPS arrival times per dated trip and stop, with the reported delay.

    The delay comes from the trip's latest report at or before the observed arrival. This as-of join
    unions and sorts reports and arrivals per trip to avoid a pairwise join.
    """
    delay_reports_df = (
        tables["delay_log"]
        .filter("reported_time IS NOT NULL")
        .selectExpr(
            "trip_id",
            "reported_time AS at",
            "delay_id",
            "struct(delay_minutes) AS report",
        )
    )
    trip_ids_df = (
        tables["stop_time"].select("trip_id").union(delay_reports_df.select("trip_id"))
    )
    events_df = union_all([get_observed_arrivals(tables), delay_reports_df])
    return (
        partition_groups(events_df, ["trip_id"], sized_as=trip_ids_df)
        .order_by(asc_nulls_first("at"), asc_nulls_last("delay_id"), "stop_id")
        .look_back(lasts={"latest": col("report")})
        .rows.filter("delay_id IS NULL")
        .select(
            *VISIT_KEY,
            "scheduled_at",
            col("at").alias("observed_at"),
            seconds_between("scheduled_at", "at").alias("deviation_s"),
            col("latest.delay_minutes").alias("reported_delay_minutes"),
        )
    )


def approx_delay_percentiles(tables: Tables) -> DataFrame:
    """Estimate reported delay percentiles per route and start hour, per route and overall."""
    trips_df = tables["trip"].withColumn("hour_of_day", hour_of_day("start_time"))
    percentiles = percentile_approx(
        "delay_minutes", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        tables.filled("delay_log", "trip_id", "delay_minutes")
        .join(trips_df, "trip_id")
        .rollup("route_id", "hour_of_day")
        .agg(
            grouping_id().alias("grouping_id"),
            count("*").alias("reports"),
            *[percentiles[i].alias(name) for i, name in enumerate(QUANTILES)],
            F.max("delay_minutes").alias("max_delay"),
        )
        .select(
            "grouping_id", "route_id", "hour_of_day", "reports", *QUANTILES, "max_delay"
        )
    )
