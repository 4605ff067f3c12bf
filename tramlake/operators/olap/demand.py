"""Demand cube by stop and time, used to identify underserved stops.

The cube has stop dimensions (ID and name) and time dimensions (month, hour and day type).
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, month, when

from tramlake.functions.clock import day_type, hour_of_day
from tramlake.functions.labels import demand_status
from tramlake.functions.numbers import at_least_one, zero_if_null, ratio
from tramlake.functions.statuses import is_counted_ticket
from tramlake.operators.olap.fact import aggregate_loads_by_trip
from tramlake.plans.cubes import Cube, powerset
from tramlake.plans.joins import lookup, union_all
from tramlake.plans.lineage import materialize
from tramlake.plans.ordering import partition_groups
from tramlake.sources.tables import Tables

STOP_DIMENSIONS = ("stop_id", "stop_name")
DIMENSIONS = (*STOP_DIMENSIONS, "month", "hour_of_day", "day_type")
MEASURES = ("boardings", "load_sum", "load_values")
CUBE = Cube(DIMENSIONS)
NO_ID = CUBE.bits("stop_id")
NO_NAME = CUBE.bits("stop_name")


def stop_demand(
    tables: Tables, corrected: bool = False, required_dims: Collection[str] = ()
) -> DataFrame:
    """Aggregate trips, boardings and mean load over all 32 grouping sets of `DIMENSIONS`.

    By default, a stop time counts at every platform of its stop ID, with all of its trip's tickets
    and loads. With `corrected`, it counts only at its own platform, with the tickets that start
    there and the loads recorded there. Subtotals that roll up any of `required_dims` are skipped.
    """

    def get_rollups(*dimensions: str) -> list[tuple[str, ...]]:
        return powerset(
            *[dimension for dimension in dimensions if dimension not in required_dims]
        )

    grouping_ids = [
        CUBE.bits(*rollup)
        for rollup in get_rollups(*STOP_DIMENSIONS)
        if rollup != STOP_DIMENSIONS
    ]
    visits = (_compute_boarding_demand if corrected else _compute_through_demand)(
        tables, grouping_ids
    )
    agg_exprs = [F.sum(name).alias(name) for name in MEASURES]

    def add_trip_subtotals(df: DataFrame) -> DataFrame:
        if STOP_DIMENSIONS in get_rollups(*STOP_DIMENSIONS):
            df = CUBE.copy(df, {(): "true", STOP_DIMENSIONS: "grouping_id = 0"})
            df = df.withColumn("stands_for", expr("if(grouping_id = 0, stands_for, 0)"))
        return CUBE.step(
            df, get_rollups("hour_of_day"), agg_exprs, within=["stands_for", "trip_id"]
        )

    # Distinct trip counts are not additive across stops or hours, so compute those subtotals per
    # trip. Partition by trip first, so the expanded rows need no shuffle unless the trip is skewed.
    by_trip = partition_groups(visits, ["trip_id"], sized_as=tables["stop_time"])
    cells = (
        by_trip.transform(add_trip_subtotals)
        .rows.groupBy("grouping_id", "stands_for", *DIMENSIONS)
        .agg(count("*").alias("trips"), *agg_exprs)
    )

    # Each trip has one month and day type, so counts are additive across those dimensions. The
    # calendar bounds the number of cells per stop, so it is safe to repartition by stop first.
    by_stop = cells.repartition(
        by_trip.tasks, *(["stop_id"] if "stop_id" in required_dims else STOP_DIMENSIONS)
    )
    agg_exprs.append(F.sum("trips").alias("trips"))
    cells = CUBE.step(
        by_stop, get_rollups("month", "day_type"), agg_exprs, within=["stands_for"]
    )

    implied_rollups = {
        (dimension,): f"stands_for & {CUBE.bits(dimension)} > 0"
        for dimension in STOP_DIMENSIONS
    }
    trips = col("trips")
    boardings = zero_if_null("boardings")
    avg_load = ratio(col("load_sum"), col("load_values"))
    return CUBE.copy(cells, {(): "true", **implied_rollups}).select(
        "grouping_id",
        *DIMENSIONS,
        trips.alias("total_trips_through"),
        boardings.alias("total_boardings"),
        avg_load.alias("avg_passengers_at_stop"),
        demand_status(trips, boardings, avg_load).alias("demand_status"),
    )


def _compute_through_demand(tables: Tables, grouping_ids: list[int]) -> DataFrame:
    """Attribute a trip's tickets and loads to each stop time and stop group, once per platform.

    The measures match a cross join of the trip's tickets, regardless of status, with its passenger
    counts. They are computed from per-trip totals without performing that join.
    """
    ticket_counts = tables["ticket"].groupBy("trip_id").agg(count("*").alias("tickets"))
    trip_totals = (
        _get_trip_calendar(tables)
        .join(ticket_counts, "trip_id", "left")
        .join(aggregate_loads_by_trip(tables), "trip_id", "left")
        .select(
            "trip_id",
            "month",
            "day_type",
            (col("tickets") * at_least_one("load_rows")).alias("boardings"),
            (col("load_sum").cast("double") * at_least_one("tickets")).alias(
                "load_sum"
            ),
            (col("load_values") * at_least_one("tickets")).alias("load_values"),
        )
    )
    stop_times = _expand_to_stop_groups(
        _get_stop_times_with_hour(tables), tables, ["stop_id"], grouping_ids
    )
    visits = lookup(stop_times, trip_totals, ["trip_id"], "inner")
    return visits.withColumns({name: col(name) * col("platforms") for name in MEASURES})


def _compute_boarding_demand(tables: Tables, grouping_ids: list[int]) -> DataFrame:
    """Attribute a trip's demand at each platform to the hour of its first stop time there.

    Every stop time is also included as a row with null measures.
    """
    platform_keys = ["stop_id", "stop_vt"]
    visit_keys = ["trip_id", *platform_keys]
    stop_times = _get_stop_times_with_hour(tables)
    sort_key_sql = "struct(stop_sequence IS NULL, stop_sequence, stop_time_id, hour_of_day) AS call"
    tickets = tables["ticket"].filter(is_counted_ticket())
    events = [
        stop_times.selectExpr(*visit_keys, sort_key_sql),
        tickets.selectExpr(
            "trip_id",
            "start_stop_id AS stop_id",
            "start_stop_vt AS stop_vt",
            "1 AS boarded",
        ),
        tables["capacity_log"].select(*visit_keys, "passenger_count"),
    ]
    demand = (
        union_all(events)
        .groupBy(*visit_keys)
        .agg(
            F.min("call").alias("first"),
            count("boarded").alias("boardings"),
            F.sum("passenger_count").alias("load_sum"),
            count("passenger_count").alias("load_values"),
        )
        .filter("first IS NOT NULL AND boardings + load_values > 0")
        .select(*visit_keys, "first.hour_of_day", *MEASURES)
    )
    visits = union_all([demand, stop_times.select(*visit_keys, "hour_of_day")])
    return _expand_to_stop_groups(visits, tables, platform_keys, grouping_ids).join(
        _get_trip_calendar(tables), "trip_id"
    )


def _expand_to_stop_groups(
    visits: DataFrame, tables: Tables, join_keys: list[str], grouping_ids: list[int]
) -> DataFrame:
    """Expand each visit to one row per matching stop group, with its `platforms` count in each.

    Most stop IDs and names map one-to-one, so their subtotals would duplicate the cells of the
    (ID, name) pair. These get no group of their own; their grouping ID is recorded in the pair's
    `stands_for` bitmask instead.
    """
    platforms = tables["stops"].selectExpr(
        "stop_id", "vehicle_type_id AS stop_vt", "stop_name"
    )
    ids = platforms.groupBy("stop_id").agg(
        expr("min(stop_name) = max(stop_name) AS one_name")
    )
    names = platforms.groupBy("stop_name").agg(
        expr("min(stop_id) = max(stop_id) AS one_id")
    )
    is_redundant = expr(f"level = {NO_NAME} AND one_name OR level = {NO_ID} AND one_id")
    stop_groups = (
        lookup(lookup(platforms, ids, ["stop_id"]), names, ["stop_name"])
        .withColumn("level", explode(lit(grouping_ids)))
        .withColumn(
            "grouping_id", when(is_redundant, 0).otherwise(col("level")).cast("long")
        )
        .groupBy(
            *join_keys,
            "grouping_id",
            expr(f"if(grouping_id & {NO_NAME} = 0, stop_name, NULL) AS stop_name"),
        )
        .agg(
            expr("count_if(level = grouping_id) AS platforms"),
            expr("bit_or(level - grouping_id) AS stands_for"),
        )
    )
    # Without size statistics for the groups, Spark may broadcast the visits and join in one task.
    expanded = visits.join(materialize(stop_groups), join_keys)
    return expanded.withColumn(
        "stop_id", expr(f"if(grouping_id & {NO_ID} = 0, stop_id, NULL)")
    )


def _get_stop_times_with_hour(tables: Tables) -> DataFrame:
    return tables["stop_time"].withColumn("hour_of_day", hour_of_day("departure_time"))


def _get_trip_calendar(tables: Tables) -> DataFrame:
    return tables["trip"].select(
        "trip_id",
        month("trip_date").alias("month"),
        day_type("trip_date").alias("day_type"),
    )
