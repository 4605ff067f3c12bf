"""Earliest arrival time at each stop on a single day's timetable.

As in RAPTOR, each round finds the trips that can be boarded at a stop whose arrival time has just
improved, and scans them to the end. The number of rounds therefore grows with a journey's transfers
rather than its stops (Delling, Pajor and Werneck, Transportation Science 49(3), 2015).
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, struct

from tramlake.functions.clock import SECONDS_PER_HOUR
from tramlake.functions.statuses import is_operated_trip
from tramlake.operators.network.components import at_known_stops, get_distinct_stop_ids
from tramlake.plans.joins import union_all
from tramlake.plans.lineage import checkpoint_iteration, materialize
from tramlake.plans.ordering import partition_groups
from tramlake.sources.tables import Tables

DEFAULT_START_SECONDS = 6 * SECONDS_PER_HOUR

log = logging.getLogger(__name__)


def earliest_arrival(
    tables: Tables,
    service_date: date,
    origin: str | None = None,
    start: int = DEFAULT_START_SECONDS,
) -> DataFrame:
    """Return the earliest arrival at each stop ID reachable from `origin`.

    `start` is the earliest departure, in seconds since midnight. Transfers take no time and walking
    is not modeled. `origin` defaults to the stop with the most departures, with ties broken by
    lowest ID.
    """
    connections = materialize(build_timetable_connections(tables, service_date))
    if origin is None:
        departures = connections.groupBy("from_stop_id").count()
        busiest_stop = departures.orderBy(desc("count"), "from_stop_id").first()
        origin = busiest_stop.from_stop_id if busiest_stop else None

    arrivals = (
        get_distinct_stop_ids(tables)
        .filter(col("stop_id") == origin)
        .select(
            "stop_id", lit(start).alias("arrival_time"), lit(True).alias("improved")
        )
    )
    while improved_count := arrivals.filter("improved").count():
        log.info(
            "riding on from %d stops that were reached earlier than before",
            improved_count,
        )
        arrivals = checkpoint_iteration(
            arrivals, _relax_arrival_times(arrivals, connections)
        )
    return arrivals.select(
        "stop_id",
        lit(origin).cast("string").alias("origin_stop_id"),
        "arrival_time",
        (col("arrival_time") - start).alias("travel_s"),
    )


def build_timetable_connections(tables: Tables, service_date: date) -> DataFrame:
    """Build the connections between consecutive stops of the trips operated on `service_date`.

    Connections with a negative travel time are dropped. Within a `trip_id` and `run`, times are
    non-decreasing when ordered by `place`. A dropped connection, or a stop time whose departure
    precedes its arrival, starts a new run.
    """
    trips = tables["trip"].filter(
        is_operated_trip() & (col("trip_date") == lit(service_date))
    )
    stop_times = tables.filled(
        "stop_time",
        "trip_id",
        "stop_id",
        "stop_sequence",
        "arrival_time",
        "departure_time",
    ).join(trips, "trip_id", "left_semi")
    starts_new_run = expr(
        "before.departure_time NOT BETWEEN before.arrival_time AND arrival_time"
    )
    return (
        partition_groups(
            materialize(at_known_stops(stop_times, tables, "stop_id")), ["trip_id"]
        )
        .order_by("stop_sequence", "stop_time_id")
        .look_back(
            lasts={"before": struct("stop_id", "arrival_time", "departure_time")}
        )
        .look_back(sums={"place": lit(1), "breaks": starts_new_run.cast("int")})
        .rows.filter("arrival_time >= before.departure_time")
        .select(
            "trip_id",
            (col("breaks") + starts_new_run.cast("int")).alias("run"),
            "place",
            col("before.stop_id").alias("from_stop_id"),
            col("before.departure_time").alias("leaves"),
            "stop_id",
            col("arrival_time").alias("arrives"),
        )
    )


def _relax_arrival_times(arrivals: DataFrame, connections: DataFrame) -> DataFrame:
    frontier = arrivals.filter("improved").selectExpr(
        "stop_id AS from_stop_id", "arrival_time"
    )
    # Materialize so Spark can tell when this is small enough to broadcast, which avoids shuffling
    # the connections.
    boardings = materialize(
        connections.join(frontier, "from_stop_id")
        .filter("leaves >= arrival_time")
        .groupBy("trip_id", "run")
        .agg(F.min("place").alias("boarded_at"))
    )
    candidates = connections.join(boardings, ["trip_id", "run"]).filter(
        "place >= boarded_at"
    )
    return (
        union_all([candidates.select("stop_id", "arrives"), arrivals])
        .groupBy("stop_id")
        .agg(F.min("arrival_time").alias("known"), F.min("arrives").alias("offered"))
        .selectExpr(
            "stop_id",
            "least(known, offered) AS arrival_time",
            "least(known, offered) IS DISTINCT FROM known AS improved",
        )
    )
