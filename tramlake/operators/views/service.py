"""Transit service views: trips, timetables, departure boards, rosters and vehicle positions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc

from tramlake.functions.clock import second_of_day, today
from tramlake.functions.statuses import is_active_trip
from tramlake.functions.text import full_name
from tramlake.operators.views.dimensions import (
    driver_info,
    get_vehicle_registrations,
    get_route_names,
    stop_info,
    vehicle_info,
    with_stop_name,
)
from tramlake.plans.joins import first_per_group
from tramlake.sources.tables import Tables


def active_trips(tables: Tables) -> DataFrame:
    """Return scheduled and running trips on any date with a matching route, vehicle and driver."""
    return (
        tables["trip"]
        .filter(is_active_trip())
        .join(get_route_names(tables), "route_id")
        .join(vehicle_info(tables), "vehicle_id")
        .join(driver_info(tables), "driver_id")
        .selectExpr(
            "trip_id",
            "trip_date",
            "start_time",
            "end_time",
            "status",
            "trip_headsign",
            "route_id",
            "route_name",
            "vehicle_id",
            "registration_number",
            "model AS vehicle_model",
            "vehicle_type",
            "driver_name",
            "license_number",
        )
    )


def route_timetable(tables: Tables) -> DataFrame:
    """Return stop times with a matching stop and route, ordered by route, trip and sequence."""
    trips = tables["trip"].select("trip_id", "route_id", "trip_date", "direction_id")
    stops = stop_info(tables).withColumnRenamed("vehicle_type_id", "stop_vt")
    return (
        tables["stop_time"]
        .join(trips.join(get_route_names(tables), "route_id"), "trip_id")
        .join(stops, ["stop_id", "stop_vt"])
        .orderBy("route_id", "trip_id", asc_nulls_last("stop_sequence"), "stop_time_id")
        .select(
            "route_id",
            "route_name",
            "trip_id",
            "trip_date",
            "direction_id",
            "stop_id",
            "stop_name",
            "latitude",
            "longitude",
            "stop_sequence",
            "arrival_time",
            "departure_time",
            "zone_name",
        )
    )


def get_remaining_departures(tables: Tables, as_of: datetime) -> DataFrame:
    """Return the stop times of today's active trips from `as_of` on, joined to trip and route."""
    trips = tables["trip"].filter(is_active_trip() & (col("trip_date") == today(as_of)))
    stop_times = tables["stop_time"].filter(
        col("departure_time") >= second_of_day(as_of)
    )
    return stop_times.drop("vehicle_type_id").join(
        trips.join(get_route_names(tables), "route_id"), "trip_id"
    )


def upcoming_trips_by_stop(tables: Tables, as_of: datetime) -> DataFrame:
    """Return each stop's departure board for the rest of today, ordered by stop and time.

    A departure appears once for every platform that shares its stop ID. `same_type` flags the
    platform that matches the stop time's vehicle type, so filtering on it removes the duplicates.
    """
    platforms = stop_info(tables).withColumnRenamed("vehicle_type_id", "platform_vt")
    return (
        get_remaining_departures(tables, as_of)
        .join(get_vehicle_registrations(tables), "vehicle_id")
        .join(platforms, "stop_id")
        .join(
            tables.codes("vehicle_type", vehicle_type="code_name"),
            "vehicle_type_id",
            "left",
        )
        .orderBy("stop_id", "departure_time", "stop_time_id")
        .selectExpr(
            "stop_id",
            "stop_name",
            "latitude",
            "longitude",
            "zone_name",
            "route_id",
            "route_name",
            "trip_id",
            "trip_date",
            "trip_headsign",
            "direction_id",
            "stop_sequence",
            "arrival_time",
            "departure_time",
            "vehicle_type",
            "registration_number",
            "status AS trip_status",
            f"(departure_time - {second_of_day(as_of)}) / 60 AS minutes_until_departure",
            "stop_vt <=> platform_vt AS same_type",
        )
    )


def staff_schedule(tables: Tables) -> DataFrame:
    """Return driver and conductor roster entries with a matching shift, trip, route and vehicle.

    Start and end times come from the shift definition, not from the roster entry.
    """
    person_cols = ["person_role", "first_name", "last_name", "phone"]
    roster = tables.entries(
        "schedules", "trip_id", "shift_id", "schedule_date", of_owner=person_cols
    )
    shifts = tables.codes(
        "shift", shift_name="code_name", shift_from="start_time", shift_to="end_time"
    )
    return (
        roster.filter("person_role IN ('DRIVER', 'CONDUCTOR')")
        .join(shifts, "shift_id")
        .join(tables["trip"].select("trip_id", "route_id", "vehicle_id"), "trip_id")
        .join(get_route_names(tables), "route_id")
        .join(get_vehicle_registrations(tables), "vehicle_id")
        .select(
            col("person_role").alias("role"),
            "schedule_date",
            full_name().alias("staff_name"),
            "phone",
            "shift_name",
            "shift_from",
            "shift_to",
            "trip_id",
            "route_name",
            "registration_number",
        )
    )


def get_latest_gps_fixes(gps_fixes: DataFrame, *keys: str) -> DataFrame:
    """Return the latest GPS fix per key, breaking timestamp ties by highest `vehicle_log_id`."""
    return first_per_group(
        gps_fixes, keys, [desc("recorded_at"), desc("vehicle_log_id")]
    )


def get_latest_positions(tables: Tables) -> DataFrame:
    """Return each vehicle's latest GPS fix among those with a matching trip and route.

    The feed is first deduplicated to one row per vehicle and trip to reduce the join input.
    """
    trips = (
        tables["trip"]
        .select("trip_id", "route_id")
        .join(get_route_names(tables), "route_id")
    )
    latest_per_trip = get_latest_gps_fixes(
        tables["vehicle_log"], "vehicle_id", "trip_id"
    )
    return get_latest_gps_fixes(latest_per_trip.join(trips, "trip_id"), "vehicle_id")


def enrich_positions(
    positions: DataFrame, tables: Tables, also: tuple[str, ...] = ()
) -> DataFrame:
    """Add vehicle details and stop names to `get_latest_positions`, dropping unmatched vehicles."""
    enriched = positions.join(vehicle_info(tables), "vehicle_id")
    for stop_role in ("current_stop", "next_stop"):
        enriched = with_stop_name(enriched, tables, stop_role, name=stop_role)
    return enriched.select(
        "vehicle_id",
        "registration_number",
        "vehicle_type",
        "vehicle_status",
        "trip_id",
        "route_name",
        "latitude",
        "longitude",
        "speed_kmh",
        "occupancy_status",
        "congestion_level",
        "current_stop",
        "next_stop",
        "distance_to_next_stop_m",
        "recorded_at",
        *also,
    )


def vehicle_current_location(tables: Tables) -> DataFrame:
    """Return each vehicle's last known position, with its route and its current and next stop."""
    return enrich_positions(get_latest_positions(tables), tables)
