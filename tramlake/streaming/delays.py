"""Join delay reports to passenger counts recorded within a time tolerance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, struct

from tramlake.functions.clock import day_label, time_bucket
from tramlake.plans.concurrent import run_concurrently
from tramlake.plans.joins import salted_join
from tramlake.sources.revision import Revision
from tramlake.streaming.feed import collect_day_labels

DELAY_LOADS_TABLE = "delay_loads"
HISTORY_TABLE = "delay_load_history"
JOIN_TOLERANCE_MINUTES = 5

JOIN_TOLERANCE_INTERVAL = f"INTERVAL {JOIN_TOLERANCE_MINUTES} MINUTES"


def union_timestamped_events(delays: DataFrame, counts: DataFrame) -> DataFrame:
    """Union delays and counts into one event stream, dropping events without a timestamp."""
    delays = delays.selectExpr(
        "true", "delay_id", "trip_id", "reported_time", "delay_minutes"
    )
    counts = counts.selectExpr(
        "false", "capacity_log_id", "trip_id", "recorded_time", "passenger_count"
    )
    events = delays.union(counts).toDF("is_delay", "id", "trip_id", "at", "value")
    return events.filter("at IS NOT NULL")


def fold_pairs(events: DataFrame, revision: Revision) -> None:
    """Append new delay/count pairs. Each is emitted once, when its second event arrives."""
    store, draft = revision.store, revision.draft
    # To avoid duplicates, new delays join to all counts, but new counts only to earlier batches' delays.
    left, right = events.filter("is_delay"), events.filter("NOT is_delay")
    if HISTORY_TABLE in store:
        days = collect_day_labels(
            events, f"at - {JOIN_TOLERANCE_INTERVAL}", f"at + {JOIN_TOLERANCE_INTERVAL}"
        )
        left, right = events, right.unionByName(store.read(HISTORY_TABLE, days))
    run_concurrently(
        store.spark,
        [
            lambda: draft.append(
                DELAY_LOADS_TABLE, join_events_within_tolerance(left, right)
            ),
            lambda: draft.write_slices(HISTORY_TABLE, events, day_label(col("at"))),
        ],
    )


def join_events_within_tolerance(events: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join events to candidates of the opposite type on the same trip within the time tolerance.

    The join key includes a time bucket to avoid a Cartesian product of a busy trip's rows.
    """
    first_bucket = time_bucket(
        f"at - {JOIN_TOLERANCE_INTERVAL}", 2 * JOIN_TOLERANCE_MINUTES
    )
    left = events.select(
        "trip_id",
        "is_delay",
        explode(array(first_bucket, first_bucket + 1)).alias("stretch"),
        struct("id", "at", "value").alias("own"),
    )
    right = candidates.select(
        "trip_id",
        expr("NOT is_delay AS is_delay"),
        time_bucket("at", 2 * JOIN_TOLERANCE_MINUTES).alias("stretch"),
        struct("id", "at", "value").alias("other"),
    )
    return (
        salted_join(left, right, ["trip_id", "is_delay", "stretch"])
        .filter(
            f"other.at BETWEEN own.at - {JOIN_TOLERANCE_INTERVAL} AND own.at + {JOIN_TOLERANCE_INTERVAL}"
        )
        .selectExpr(
            "*", "if(is_delay, own, other) AS delay", "if(is_delay, other, own) AS load"
        )
        .selectExpr(
            "delay.id AS delay_id",
            "load.id AS capacity_log_id",
            "trip_id",
            "delay.at AS reported_time",
            "load.at AS recorded_time",
            "delay.value AS delay_minutes",
            "load.value AS passenger_count",
            "cast(delay.value AS bigint) * load.value AS passenger_minutes",
        )
    )
