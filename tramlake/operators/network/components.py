"""Connected components of the network: groups of stops linked by trips or transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramlake.functions.statuses import is_operated_trip
from tramlake.plans.components import connected_components
from tramlake.plans.joins import lookup
from tramlake.sources.tables import Tables


def get_distinct_stop_ids(tables: Tables) -> DataFrame:
    """Return the network's nodes: the distinct `stop_id` values across all vehicle types."""
    return tables["stops"].select("stop_id").distinct()


def at_known_stops(rows: DataFrame, tables: Tables, *columns: str) -> DataFrame:
    """Filter to the rows where every column in `columns` references an existing stop ID."""
    for column in columns:
        rows = lookup(
            rows, get_distinct_stop_ids(tables).toDF(column), [column], "left_semi"
        )
    return rows


def network_components(tables: Tables) -> DataFrame:
    """Return each stop's component ID (the lowest stop ID in the component) and component size."""
    operated_trips = tables["trip"].filter(is_operated_trip())
    stop_times = at_known_stops(tables["stop_time"], tables, "stop_id")
    # Linking a trip's stops to one hub gives the same components as linking every pair of them.
    hubs = stop_times.groupBy("trip_id").agg(F.min("stop_id").alias("hub"))
    trip_edges = lookup(
        stop_times,
        hubs.join(operated_trips, "trip_id", "left_semi"),
        ["trip_id"],
        "inner",
    )
    transfers = at_known_stops(
        tables.filled("transfers", "to_stop_id"), tables, "to_stop_id"
    )
    edges = trip_edges.select("stop_id", "hub").union(
        transfers.select("stop_id", "to_stop_id")
    )
    components = connected_components(get_distinct_stop_ids(tables), edges)
    return components.toDF("stop_id", "component_id", "component_size")
