"""Vehicle, driver, stop and route dimensions used by the views and reports."""

from pyspark.sql import DataFrame

from tramlake.functions.text import full_name
from tramlake.sources.tables import Tables


def vehicle_info(tables: Tables) -> DataFrame:
    """Return each vehicle with its type name, which is null if the type is unknown."""
    vehicle_types = tables.codes("vehicle_type", vehicle_type="code_name")
    return (
        tables["vehicle"]
        .join(vehicle_types, "vehicle_type_id", "left")
        .selectExpr(
            "vehicle_id",
            "registration_number",
            "model",
            "vehicle_type",
            "status AS vehicle_status",
        )
    )


def driver_info(tables: Tables) -> DataFrame:
    """Return each driver's id, full name and licence number."""
    drivers = tables.people("DRIVER")
    return drivers.select(
        "driver_id", full_name().alias("driver_name"), "license_number"
    )


def stop_info(tables: Tables) -> DataFrame:
    """Return each stop with its coordinates and zone name, which is null if the zone is unknown."""
    return (
        tables["stops"]
        .join(tables.codes("zone", zone_name="code_name"), "zone_id", "left")
        .select(
            "stop_id",
            "vehicle_type_id",
            "stop_name",
            "latitude",
            "longitude",
            "zone_name",
        )
    )


def get_route_names(tables: Tables) -> DataFrame:
    """Return each route's id and name."""
    return tables["route"].select("route_id", "route_name")


def get_vehicle_registrations(tables: Tables) -> DataFrame:
    """Return each vehicle's id and registration number."""
    return tables["vehicle"].select("vehicle_id", "registration_number")


def get_vehicle_capacities(tables: Tables) -> DataFrame:
    """Return the id and capacity of each vehicle with a positive capacity."""
    return tables["vehicle"].filter("capacity > 0").select("vehicle_id", "capacity")


def with_stop_name(rows: DataFrame, tables: Tables, role: str, name: str) -> DataFrame:
    """Add the stop name as column `name` using a left join on `<role>_id` and `<role>_vt`."""
    stops = tables["stops"].selectExpr(
        f"stop_id AS {role}_id", f"vehicle_type_id AS {role}_vt", f"stop_name AS {name}"
    )
    return rows.join(stops, [f"{role}_id", f"{role}_vt"], "left")
