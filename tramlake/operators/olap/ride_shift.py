"""Detect ridership drops on delayed routes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from tramlake.functions.clock import hour_of_day
from tramlake.functions.labels import DELAYED_MINUTES
from tramlake.functions.numbers import zero_if_null, percentage, ratio
from tramlake.operators.olap.fact import (
    aggregate_delays_by_trip,
    aggregate_sales_by_trip,
)
from tramlake.operators.views.dimensions import get_route_names
from tramlake.sources.tables import Tables

# A slot more than this many passengers below its baseline is flagged as a probable shift.
SHIFT_PASSENGER_THRESHOLD = 20

SLOT_KEY = ["route_id", "trip_date", "hour_of_day"]


def get_trip_slots(tables: Tables) -> DataFrame:
    """Return the route, date and start hour of each trip with a non-null date and start time."""
    trips_df = tables["trip"].filter("trip_date IS NOT NULL AND start_time IS NOT NULL")
    return trips_df.select(
        "trip_id",
        "route_id",
        "trip_date",
        hour_of_day("start_time").alias("hour_of_day"),
    )


def aggregate_by_slot(tables: Tables) -> DataFrame:
    """Compute each slot's ticket count, mean delay across all reports, and `delayed` flag."""
    return (
        get_trip_slots(tables)
        .join(aggregate_sales_by_trip(tables), "trip_id", "left")
        .join(aggregate_delays_by_trip(tables), "trip_id", "left")
        .groupBy(*SLOT_KEY)
        .agg(
            ratio(F.sum("delay_sum"), F.sum("delay_values")).alias("avg_delay"),
            zero_if_null(F.sum("tickets")).alias("actual_passengers"),
        )
        .withColumn("delayed", zero_if_null("avg_delay") > DELAYED_MINUTES)
    )


def ride_shift_detection(tables: Tables, corrected: bool = False) -> DataFrame:
    """Compare each delayed slot's ridership with the baseline for its route and hour.

    By default the baseline is the mean over delayed slots, despite the column name
    `avg_passengers_no_delay`. With `corrected`, it is the mean over non-delayed slots.
    """
    in_baseline = ~col("delayed") if corrected else col("delayed")
    actual_passengers = col("actual_passengers")

    def apply_route_hour_window(agg_expr: Column) -> Column:
        # There is one slot per route, hour and date, so the number of dates bounds partition size.
        return agg_expr.over(Window.partitionBy("route_id", "hour_of_day"))

    baseline_slots = col("baseline_slots")
    baseline_passengers = col("baseline_passengers")
    scaled_shortfall = baseline_passengers - actual_passengers * baseline_slots
    return (
        aggregate_by_slot(tables)
        .withColumns(
            {
                "baseline_slots": apply_route_hour_window(count_if(in_baseline)),
                "baseline_passengers": apply_route_hour_window(
                    F.sum(when(in_baseline, actual_passengers))
                ),
            }
        )
        .filter("delayed")
        .join(get_route_names(tables), "route_id")
        .select(
            *SLOT_KEY,
            "route_name",
            "avg_delay",
            actual_passengers,
            ratio(baseline_passengers, baseline_slots).alias("avg_passengers_no_delay"),
            percentage(scaled_shortfall, baseline_passengers).alias(
                "passenger_drop_pct"
            ),
            when(
                scaled_shortfall > baseline_slots * SHIFT_PASSENGER_THRESHOLD,
                "PROBABLE_SHIFT",
            )
            .otherwise("NORMAL")
            .alias("shift_status"),
        )
    )
