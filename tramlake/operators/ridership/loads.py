"""Passenger load along each trip, derived from the start and end stops of its tickets.

To avoid joining tickets to stop times, the two are unioned, partitioned by trip and sorted three
times: to find each boarding stop, to find each alighting stop, and to compute the running load.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    isnull,
    struct,
    when,
)

from tramlake.functions.numbers import ratio
from tramlake.functions.statuses import is_counted_ticket
from tramlake.operators.views.dimensions import get_vehicle_capacities
from tramlake.plans.joins import union_all
from tramlake.plans.ordering import PartitionedGroups, partition_groups
from tramlake.sources.tables import Tables

STOP_TIME_ORDER = ["stop_sequence", "stop_time_id"]


def segment_load_profile(tables: Tables) -> DataFrame:
    """Return boardings, alightings, load and load percentage per stop time of a known trip.

    A rider boards at the trip's first visit to the ticket's start stop and alights at the first
    subsequent visit to its end stop. Tickets missing either match are ignored.
    """
    stop_times = tables.filled("stop_time", "trip_id", "stop_id", "stop_sequence")
    stop_times = stop_times.select(
        "trip_id", "stop_id", struct(*STOP_TIME_ORDER).alias("at")
    )
    tickets = (
        tables["ticket"]
        .filter(is_counted_ticket())
        .selectExpr("trip_id", "start_stop_id AS stop_id", "end_stop_id AS bound_for")
        .dropna()
    )
    journeys = tickets.groupBy(*tickets.columns).agg(count("*").alias("riders"))
    trip_groups = partition_groups(
        union_all([stop_times, journeys]), ["trip_id"], union_all([stop_times, tickets])
    )
    with_boardings = _with_next_stop_time(trip_groups).transform(_retarget_to_end_stop)
    per_stop_time = _with_next_stop_time(with_boardings).transform(
        _count_boardings_and_alightings
    )

    net_boardings = col("boardings") - col("alightings")
    on_board = col("arriving") + net_boardings
    return (
        per_stop_time.order_by(*STOP_TIME_ORDER)
        .look_back(sums={"arriving": net_boardings})
        .rows.join(
            tables["trip"].join(get_vehicle_capacities(tables), "vehicle_id", "left"),
            "trip_id",
        )
        .select(
            "stop_time_id",
            "trip_id",
            "stop_id",
            "boardings",
            "alightings",
            on_board.alias("on_board"),
            ratio(on_board * 100, col("capacity")).alias("load_pct"),
        )
    )


def _with_next_stop_time(trip_groups: PartitionedGroups) -> PartitionedGroups:
    """Add `next`, the first stop time after `at` for each ticket's `stop_id`.

    Unmatched tickets are dropped. Stop time rows (null `bound_for`) are always kept. A null `at`
    is treated as earlier than every stop time.
    """
    stop_time = when(isnull("bound_for"), struct("stop_id", "at"))
    return (
        trip_groups.order_by(
            "stop_id", desc_nulls_last("at"), asc_nulls_last("bound_for")
        )
        .look_back(lasts={"next": stop_time})
        .transform(
            lambda rows: rows.filter("bound_for IS NULL OR next.stop_id = stop_id")
        )
    )


def _retarget_to_end_stop(rows: DataFrame) -> DataFrame:
    """Set each ticket's `at` to its boarding stop time and its `stop_id` to its end stop."""
    updates = {
        "stop_id": coalesce("bound_for", "stop_id"),
        "at": coalesce("at", "next.at"),
    }
    return rows.withColumns(updates).drop("next")


def _count_boardings_and_alightings(rows: DataFrame) -> DataFrame:
    """Count the riders boarding (`at`) and alighting (`next.at`) at each stop time."""
    endpoints_sql = "if(bound_for IS NULL, array(at), array(at, next.at))"
    return (
        rows.selectExpr("*", f"posexplode({endpoints_sql}) AS (leg, call)")
        .select("*", "call.*")
        .groupBy("trip_id", *STOP_TIME_ORDER)
        .agg(
            expr("max(if(bound_for IS NULL, stop_id, NULL)) AS stop_id"),
            expr("sum(if(leg = 0, coalesce(riders, 0), 0)) AS boardings"),
            expr("sum(if(leg = 1, riders, 0)) AS alightings"),
        )
    )
