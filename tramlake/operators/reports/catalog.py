"""Registry of reports and operational views, used for snapshots and Spark SQL."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tramlake.model.schema import FEEDS, LISTS, TABLES
from tramlake.operators.reports import management
from tramlake.operators.views import passengers, service
from tramlake.sources.folders import Folder
from tramlake.sources.store import Store, active_streams
from tramlake.sources.tables import Tables, open_tables

VIEW_PREFIX = "vw_"
SNAPSHOT_PREFIX = "mv_"

# The column summed as each report snapshot's control total, used to reconcile refreshes.
CONTROL_COLUMNS = {
    "trip_delays": "total_delay_records",
    "revenue_by_route": "tickets_sold",
    "passenger_complaints": "total_complaints",
    "vehicle_occupancy_stats": "records",
    "fuel_consumption": "total_refuels",
}


def reports(as_of: datetime) -> dict[str, Callable[[Tables], DataFrame]]:
    """Return the management report builders, keyed by name."""
    return {
        "trip_delays": management.trip_delays,
        "revenue_by_route": management.revenue_by_route,
        "passenger_complaints": management.passenger_complaints,
        "vehicle_occupancy_stats": management.vehicle_occupancy_stats,
        "fuel_consumption": partial(management.fuel_consumption, as_of=as_of),
    }


def get_operational_views(as_of: datetime) -> dict[str, Callable[[Tables], DataFrame]]:
    """Return the trip, staff, vehicle and ticket view builders, keyed by name."""
    return {
        "active_trips": service.active_trips,
        "route_timetable": service.route_timetable,
        "vehicle_current_location": service.vehicle_current_location,
        "staff_schedule": service.staff_schedule,
        "upcoming_trips_by_stop": partial(service.upcoming_trips_by_stop, as_of=as_of),
        "ticket_details": passengers.ticket_details,
        "tickets_basic": passengers.tickets_basic,
        "passenger_notifications": passengers.passenger_notifications,
        "passenger_active_passes": partial(
            passengers.passenger_active_passes, as_of=as_of
        ),
    }


def follow_folder(spark: SparkSession, input_dir: str, as_of: datetime) -> list[str]:
    """Call `register_views` now and whenever this application publishes to `input_dir`."""
    view_names = register_views(open_tables(spark, input_dir), as_of)
    path = Folder(spark, input_dir).path
    active_streams[spark] = path, partial(follow_folder, spark, path, as_of)
    return view_names


def refresh_views(spark: SparkSession) -> None:
    """Refresh the session's views to pick up versions published by other applications."""
    _, refresh = active_streams[spark]
    refresh()


def register_views(tables: Tables, as_of: datetime) -> list[str]:
    """Register tables, nested lists and `vw_<name>` views as temp views; return the `vw_*` names.

    Views are not materialized and read the same relations as the registered tables. Rows added with
    INSERT INTO are visible immediately; externally added files require REFRESH TABLE.
    """
    active_streams.pop(tables.spark, None)
    table_dfs = {name: tables[name] for name in (*TABLES, *LISTS)}
    for name, df in table_dfs.items():
        df.createOrReplaceTempView(name)
    registered_tables = Tables.of(
        **{n: df for n, df in table_dfs.items() if not tables.is_nested(n)}
    )
    view_builders = get_operational_views(as_of) | reports(as_of)
    for name, build_view in view_builders.items():
        build_view(registered_tables).createOrReplaceTempView(VIEW_PREFIX + name)
    return [VIEW_PREFIX + name for name in view_builders]


def register_snapshots(store: Store) -> None:
    """Register the store's current report and cube snapshots as `mv_<name>` temp views."""
    for name in store.locations.keys() - {*TABLES, *LISTS, *FEEDS}:
        store.read(name).createOrReplaceTempView(SNAPSHOT_PREFIX + name)
