"""Planned and observed running times between consecutive stops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, when

from tramlake.functions.clock import day_type, hour_of_day, seconds_between, time_slot
from tramlake.operators.performance.punctuality import get_observed_arrivals
from tramlake.plans.joins import lookup
from tramlake.plans.lineage import materialize
from tramlake.plans.ordering import partition_groups
from tramlake.sources.tables import Tables

SEGMENT_KEY = ["route_id", "day_type", "time_slot", "from_stop_id", "to_stop_id"]


def segment_running_times(tables: Tables) -> DataFrame:
    """Compute leg counts and exact median durations per route, day type, time slot and stop pair.

    Medians come from the cumulative counts of a duration histogram, so a high-volume segment's
    durations never have to fit in one task's memory.
    """
    unpivot_expr = "stack(2, true, planned_s, false, observed_s) AS (planned, seconds)"
    histogram_df = materialize(
        get_observed_legs(tables)
        .selectExpr(*SEGMENT_KEY, "observed_s > planned_s AS slow", unpivot_expr)
        .groupBy(*SEGMENT_KEY, "planned", "seconds")
        .agg(count("*").alias("legs"), count_if("slow").alias("slow_legs"))
    )
    is_planned = col("planned")
    leg_count = col("legs")
    preceding_count = col("before")

    def compute_median(condition: Column) -> Column:
        is_median_bin = col("total").between(
            2 * preceding_count, 2 * (preceding_count + leg_count)
        )
        return avg(when(condition & is_median_bin, col("seconds")))

    return (
        partition_groups(histogram_df, [*SEGMENT_KEY, "planned"])
        .order_by("seconds")
        .look_back(sums={"before": leg_count})
        .with_total("total", leg_count)
        .rows.groupBy(*SEGMENT_KEY)
        .agg(
            F.max("total").alias("legs"),
            F.sum(when(is_planned, col("slow_legs"))).alias("slow_legs"),
            compute_median(is_planned).alias("median_planned_s"),
            compute_median(~is_planned).alias("median_observed_s"),
        )
    )


def get_observed_legs(tables: Tables) -> DataFrame:
    """Return planned and observed durations between consecutive stops recorded in order by GPS."""
    trips_df = tables["trip"].select(
        "trip_id",
        "route_id",
        day_type("trip_date").alias("day_type"),
        time_slot(hour_of_day("start_time")).alias("time_slot"),
    )
    legs_df = (
        partition_groups(
            get_observed_arrivals(tables), ["trip_id"], sized_as=tables["stop_time"]
        )
        .order_by("scheduled_at", "stop_id")
        .look_back(lasts={"previous": struct("stop_id", "scheduled_at", "at")})
        .rows.filter("at > previous.at")
        .select(
            "trip_id",
            col("previous.stop_id").alias("from_stop_id"),
            col("stop_id").alias("to_stop_id"),
            seconds_between("previous.scheduled_at", "scheduled_at").alias("planned_s"),
            seconds_between("previous.at", "at").alias("observed_s"),
        )
    )
    return lookup(legs_df, trips_df, ["trip_id"], "inner")
