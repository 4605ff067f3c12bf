"""The time dimension and the trip fact table."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_format,
    expr,
    greatest,
    lit,
    month,
    quarter,
    rpad,
    year,
)

from tramlake.functions.clock import day_type, hour_of_day, time_slot
from tramlake.functions.numbers import at_least_one, zero_if_null, ratio
from tramlake.functions.statuses import is_counted_ticket
from tramlake.operators.views.dimensions import get_route_names
from tramlake.sources.tables import Tables

CALENDAR_START = date(2024, 1, 1)
CALENDAR_END = date(2026, 12, 31)
MONTH_NAME_WIDTH = 9
REVENUE_TYPE = "decimal(28,2)"


def dim_time(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Generate one row per hour from midnight on `start` to midnight on `end`, inclusive.

    Hours come from an integer range rather than timestamps, so every day has 24 in any time zone.
    """
    hours = spark.range((end - start).days * 24 + 1, numPartitions=1).select(
        date_add(lit(start), expr("cast(id div 24 AS int)")).alias("date_key"),
        expr("cast(id % 24 AS int) AS hour_of_day"),
    )
    return hours.select(
        "date_key",
        year("date_key").alias("year"),
        month("date_key").alias("month"),
        rpad(date_format("date_key", "MMMM"), MONTH_NAME_WIDTH, " ").alias(
            "month_name"
        ),
        quarter("date_key").alias("quarter"),
        "hour_of_day",
        day_type("date_key").alias("day_type"),
        time_slot(col("hour_of_day")).alias("time_slot"),
    )


def aggregate_sales_by_trip(tables: Tables) -> DataFrame:
    """Return the number (`tickets`) and total price (`fares`) of counted tickets per trip."""
    sales = tables["ticket"].filter(is_counted_ticket())
    return sales.groupBy("trip_id").agg(
        count("*").alias("tickets"), F.sum("price").alias("fares")
    )


def aggregate_delays_by_trip(tables: Tables) -> DataFrame:
    """Aggregate reported delay minutes per trip: row count, non-null count and sum."""
    return (
        tables["delay_log"]
        .groupBy("trip_id")
        .agg(
            count("*").alias("delay_rows"),
            count("delay_minutes").alias("delay_values"),
            F.sum("delay_minutes").alias("delay_sum"),
        )
    )


def aggregate_loads_by_trip(tables: Tables) -> DataFrame:
    """Aggregate logged passenger counts per trip: row count, non-null count, sum, min and max."""
    return (
        tables["capacity_log"]
        .groupBy("trip_id")
        .agg(
            count("*").alias("load_rows"),
            count("passenger_count").alias("load_values"),
            F.sum("passenger_count").alias("load_sum"),
            F.min("passenger_count").alias("load_min"),
            F.max("passenger_count").alias("load_max"),
        )
    )


def fact_transport(
    tables: Tables, corrected: bool = False, also: tuple[str, ...] = ()
) -> DataFrame:
    """Return ridership, delay and occupancy for each trip with a known route and vehicle.

    By default, passengers, revenue and total delay include the fan-out from joining a trip's
    tickets, delay reports and passenger counts, to match existing reports. That join is never
    performed: each table is aggregated separately and the sums are multiplied by the other tables'
    row counts. With `corrected`, each source row counts once.

    Missing delay and occupancy default to 0, and missing revenue stays null. `also` lists
    additional trip columns to include.
    """

    def apply_fanout(total_col: str, *count_cols: str) -> Column:
        value = col(total_col)
        for count_col in () if corrected else count_cols:
            value = value * at_least_one(count_col)
        return value

    def occupancy_pct(load_col: str, reading_count: Column) -> Column:
        return ratio(col(load_col).cast("long") * 100, reading_count * col("capacity"))

    # With an invalid negative capacity, the minimum load gives the highest occupancy.
    peak_occupancy = greatest(
        occupancy_pct("load_max", lit(1)), occupancy_pct("load_min", lit(1))
    )
    return (
        tables["trip"]
        .join(get_route_names(tables), "route_id")
        .join(tables["vehicle"].select("vehicle_id", "capacity"), "vehicle_id")
        .join(aggregate_sales_by_trip(tables), "trip_id", "left")
        .join(aggregate_delays_by_trip(tables), "trip_id", "left")
        .join(aggregate_loads_by_trip(tables), "trip_id", "left")
        .select(
            "trip_id",
            "route_id",
            "route_name",
            "vehicle_id",
            "driver_id",
            "trip_date",
            month("trip_date").alias("month"),
            year("trip_date").alias("year"),
            hour_of_day("start_time").alias("hour_of_day"),
            day_type("trip_date").alias("day_type"),
            time_slot(hour_of_day("start_time")).alias("time_slot"),
            col("status").alias("trip_status"),
            zero_if_null(apply_fanout("tickets", "delay_rows", "load_rows")).alias(
                "passengers"
            ),
            apply_fanout("fares", "delay_rows", "load_rows")
            .cast(REVENUE_TYPE)
            .alias("revenue"),
            zero_if_null(apply_fanout("delay_sum", "tickets", "load_rows")).alias(
                "total_delay_min"
            ),
            zero_if_null(ratio(col("delay_sum"), col("delay_values"))).alias(
                "avg_delay_min"
            ),
            zero_if_null(occupancy_pct("load_sum", col("load_values"))).alias(
                "avg_occupancy_pct"
            ),
            zero_if_null(peak_occupancy).alias("max_occupancy_pct"),
            *also,
        )
    )
