"""Cube and rollup aggregations of the trip fact table, and recommendations derived from them.

A dimension aggregated away in a subtotal is null, like a missing value; `grouping_id` distinguishes
the two. Averages are unweighted means of per-trip means. Every summary first pre-aggregates the
fact table to its base cells, so that grouping sets expand those cells instead of individual trips.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping_id

from tramlake.functions import labels
from tramlake.functions.numbers import percentage, stable_mean, stable_sum
from tramlake.operators.olap.fact import REVENUE_TYPE
from tramlake.plans.cubes import Cube, powerset
from tramlake.plans.joins import lookup, spread

CUBE = Cube(
    (
        "route_name",
        "month",
        "year",
        "hour_of_day",
        "day_type",
        "time_slot",
        "trip_status",
    )
)
MISMATCH_DIMENSIONS = ("route_name", "hour_of_day", "day_type")
CROWDING_DIMENSIONS = ("route_name", "month", "hour_of_day", "day_type", "time_slot")


def _aggregate_base_cells(
    fact_df: DataFrame,
    dimensions: Sequence[str],
    total: Callable[[Column], Column] = stable_sum,
) -> DataFrame:
    """Aggregate trips by `dimensions` into measures that merge by sum, or by max for `max_*`."""
    delay = col("avg_delay_min")
    occupancy = col("avg_occupancy_pct")
    return fact_df.groupBy(*dimensions).agg(
        count("*").alias("total_trips"),
        F.sum("passengers").alias("total_passengers"),
        F.sum("revenue").alias("total_revenue"),
        total(delay).alias("delay_sum"),
        total(occupancy).alias("occupancy_sum"),
        count_if(delay > labels.DELAYED_MINUTES).alias("delayed_trips"),
        count_if(occupancy > labels.OVERCROWDED_PCT).alias("overcrowded_trips"),
        count_if(occupancy > labels.OVER_CAPACITY_PCT).alias("over_capacity_trips"),
        F.max("total_delay_min").alias("max_delay_min"),
        F.max("max_occupancy_pct").alias("max_occupancy_pct"),
    )


def _merge_measures(cells_df: DataFrame, dimensions: Sequence[str]) -> list[Column]:
    measure_names = [name for name in cells_df.columns if name not in dimensions]
    return [
        (F.max if m.startswith("max_") else F.sum)(m).alias(m) for m in measure_names
    ]


def _rollup(fact_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    cells_df = _aggregate_base_cells(fact_df, dimensions)
    return cells_df.rollup(*dimensions).agg(
        grouping_id().alias("grouping_id"), *_merge_measures(cells_df, dimensions)
    )


def _mean_per_trip(total: str) -> Column:
    return stable_mean(col(total), col("total_trips"))


def transport_cube(fact_df: DataFrame) -> DataFrame:
    """Aggregate trips, ridership, revenue, delay and occupancy over all 128 grouping sets.

    The number of cells per route is bounded by the calendar and the set of statuses, regardless of
    trip count. Cells are therefore repartitioned by route once, and then expanded over the other
    six dimensions without a shuffle.
    """
    # No threshold is applied to these means, so they do not need fixed-point summation.
    cells_df = _aggregate_base_cells(fact_df, CUBE.dimensions, total=F.sum)
    measures = _merge_measures(cells_df, CUBE.dimensions)
    cells_df = spread(
        CUBE.step(cells_df, powerset("route_name"), measures), "route_name"
    )

    # The hour determines the time slot, so when grouping by hour, adding the slot has no effect.
    time_rollups = [(), ("hour_of_day",), ("hour_of_day", "time_slot")]
    rollup_sets = [
        time + rest
        for time in time_rollups
        for rest in powerset("month", "trip_status")
    ]
    cells_df = CUBE.step(
        CUBE.step(cells_df, rollup_sets, measures),
        powerset("day_type", "year"),
        measures,
    )
    has_hour = f"grouping_id & {CUBE.bits('hour_of_day')} = 0"
    return CUBE.copy(cells_df, {(): "true", ("time_slot",): has_hour}).selectExpr(
        "grouping_id",
        *CUBE.dimensions,
        "total_trips",
        "total_passengers",
        f"cast(total_revenue AS {REVENUE_TYPE}) AS total_revenue",
        "delay_sum / total_trips AS avg_delay_min",
        "max_delay_min",
        "occupancy_sum / total_trips AS avg_occupancy_pct",
        "max_occupancy_pct",
        "overcrowded_trips",
        "delayed_trips",
    )


def schedule_mismatch(fact_df: DataFrame) -> DataFrame:
    """Summarize delays by route, hour and day type, with subtotals and a schedule status."""
    return (
        _rollup(fact_df, MISMATCH_DIMENSIONS)
        .select(
            "grouping_id",
            *MISMATCH_DIMENSIONS,
            "total_trips",
            _mean_per_trip("delay_sum").alias("avg_delay"),
            col("max_delay_min").alias("max_delay"),
            col("delayed_trips").alias("chronic_delay_trips"),
            percentage(col("delayed_trips"), col("total_trips"))
            .cast("decimal(5,2)")
            .alias("chronic_delay_pct"),
        )
        .withColumn(
            "schedule_status",
            labels.label_by_threshold(col("avg_delay"), labels.SCHEDULE_LEVELS),
        )
    )


def overcrowding_analysis(fact_df: DataFrame) -> DataFrame:
    """Summarize occupancy by route, month, hour and day type, with subtotals and recommendations."""
    return (
        _rollup(fact_df, CROWDING_DIMENSIONS)
        .select(
            "grouping_id",
            *CROWDING_DIMENSIONS,
            _mean_per_trip("occupancy_sum").alias("avg_occupancy"),
            col("max_occupancy_pct").alias("peak_occupancy"),
            "total_trips",
            "overcrowded_trips",
            "over_capacity_trips",
        )
        .withColumn(
            "recommendation",
            labels.label_by_threshold(col("avg_occupancy"), labels.CROWDING_LEVELS),
        )
    )


def optimization_recommendations(
    crowding_df: DataFrame, mismatch_df: DataFrame
) -> DataFrame:
    """Recommend an action for each route, month, hour and day type that is crowded or delayed.

    The crowding rollup has these dimensions both with and without the time slot, so each result
    appears at `grouping_id` 0 and again at 1. Delay is averaged over all months.
    """
    occupancy = col("avg_occupancy")
    delay = col("avg_delay")
    delays_df = mismatch_df.select(*MISMATCH_DIMENSIONS, "avg_delay", "schedule_status")
    return (
        lookup(crowding_df, delays_df, MISMATCH_DIMENSIONS, "inner")
        .filter("recommendation != 'OK' OR schedule_status != 'OK'")
        .select(
            "route_name",
            "month",
            "hour_of_day",
            "day_type",
            "grouping_id",
            occupancy,
            col("recommendation").alias("occupancy_recommendation"),
            col("schedule_status").alias("delay_recommendation"),
            delay,
            labels.recommend_service_action(occupancy, delay).alias(
                "final_recommendation"
            ),
        )
    )
