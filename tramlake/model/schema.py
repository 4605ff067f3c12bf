"""Schemas for the twelve tables in a transit operator's extract and their nested child lists.

Timestamps have no time zone. Times of day are integer seconds since midnight. Stops have a
composite key of stop id and vehicle type; referencing tables name the latter `*_vt`.
"""

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table definition: column DDL (excluding child lists), key and other non-null columns.

    `copies` marks a feed that may deliver duplicate rows.
    """

    columns: str
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    copies: bool = False


@dataclass(frozen=True)
class ChildList:
    """A child table that may be nested in its parent, `owner`, as an array of `fields` structs.

    `key` is expected to be unique, but no job relies on that.
    """

    owner: str
    fields: str
    key: tuple[str, ...]


TABLES = {
    "code_list": Table(
        """code_id bigint, kind string, code_name string, price decimal(8,2),
        percentage decimal(5,2), valid_from date, valid_to date, start_time int, end_time int""",
        key=("code_id", "kind"),
    ),
    "stops": Table(
        """stop_id string, stop_name string, latitude decimal(10,7), longitude decimal(10,7),
        zone_id bigint, vehicle_type_id bigint""",
        key=("stop_id", "vehicle_type_id"),
        required=("stop_name", "latitude", "longitude"),
    ),
    "route": Table(
        """route_id string, agency_id bigint, start_stop_id string, start_stop_vt bigint,
        end_stop_id string, end_stop_vt bigint, route_name string, distance_km decimal(8,2),
        estimated_duration int, vehicle_type_id bigint""",
        key=("route_id",),
        required=("agency_id", "route_name"),
    ),
    "vehicle": Table(
        """vehicle_id string, vehicle_type_id bigint, registration_number string, model string,
        manufacturer string, capacity int, year_of_manufacture int, status string""",
        key=("vehicle_id",),
        required=("vehicle_type_id", "registration_number"),
    ),
    "person": Table(
        """person_id string, person_role string, first_name string, last_name string,
        email string, phone string, date_of_birth date, registration_date date,
        passenger_type string, status string, license_number string""",
        key=("person_id",),
        required=("person_role", "first_name", "last_name"),
    ),
    "trip": Table(
        """trip_id string, route_id string, vehicle_id string, driver_id string, shape_id string,
        trip_headsign string, start_time int, end_time int, direction_id int,
        wheelchair_accessible int, trip_date date, status string, vehicle_type_id bigint""",
        key=("trip_id",),
        required=("route_id", "vehicle_id", "driver_id"),
    ),
    "stop_time": Table(
        """stop_time_id string, trip_id string, stop_id string, stop_vt bigint, arrival_time int,
        departure_time int, stop_sequence int, shape_dist_traveled decimal(8,2),
        vehicle_type_id bigint""",
        key=("stop_time_id",),
        required=("trip_id", "stop_id"),
    ),
    "ticket": Table(
        """ticket_id string, passenger_id string, trip_id string, ticket_type_id bigint,
        fare_rule_id bigint, discount_id bigint, start_stop_id string, start_stop_vt bigint,
        end_stop_id string, end_stop_vt bigint, purchase_date date, price decimal(8,2),
        status string""",
        key=("ticket_id",),
        required=("passenger_id", "trip_id", "ticket_type_id"),
    ),
    "delay_log": Table(
        """delay_id bigint, trip_id string, stop_id string, stop_vt bigint, delay_minutes int,
        delay_reason string, reported_time timestamp_ntz""",
        key=("delay_id",),
        required=("trip_id",),
    ),
    "capacity_log": Table(
        """capacity_log_id bigint, trip_id string, vehicle_id string, stop_id string,
        stop_vt bigint, passenger_count int, recorded_time timestamp_ntz""",
        key=("capacity_log_id",),
        required=("trip_id", "vehicle_id"),
    ),
    "vehicle_log": Table(
        """vehicle_log_id bigint, vehicle_id string, trip_id string, latitude decimal(10,7),
        longitude decimal(10,7), speed_kmh decimal(6,2), heading decimal(5,2),
        recorded_at timestamp_ntz, occupancy_status string, congestion_level string,
        current_stop_id string, current_stop_vt bigint, next_stop_id string, next_stop_vt bigint,
        distance_to_next_stop_m decimal(8,2)""",
        key=("vehicle_log_id",),
        required=("vehicle_id", "trip_id", "latitude", "longitude", "recorded_at"),
        copies=True,
    ),
    "request_log": Table(
        """request_id bigint, request_type string, requested_at timestamp_ntz, trip_id string,
        route_id string, vehicle_id string, driver_id string, officer_id string,
        passenger_id string, ticket_id string, stop_id string, new_stop_id string,
        stop_vt bigint, ticket_type_id bigint, fare_rule_id bigint, discount_id bigint,
        shift_id bigint, trip_date date, schedule_date date, expiry_date date, start_time int,
        end_time int, delay_minutes int, shift_start timestamp_ntz, shift_end timestamp_ntz,
        headsign string, reason string, payload string""",
        key=("request_id",),
        required=("request_type",),
        copies=True,
    ),
}

LISTS = {
    "transfers": ChildList(
        "stops",
        "to_stop_id string, to_stop_vt bigint",
        key=("stop_id", "vehicle_type_id", "to_stop_id", "to_stop_vt"),
    ),
    "shape_points": ChildList(
        "route",
        """shape_id string, shape_pt_sequence int, shape_pt_lat decimal(10,7),
        shape_pt_lon decimal(10,7)""",
        key=("shape_id", "shape_pt_sequence"),
    ),
    "fuel_logs": ChildList(
        "vehicle",
        """fuel_log_id bigint, fuel_amount decimal(8,2), fuel_cost decimal(10,2), fuel_date date,
        mileage decimal(10,2)""",
        key=("fuel_log_id",),
    ),
    "passes": ChildList(
        "person",
        """pass_id string, zone_id bigint, pass_type string, start_date date, end_date date,
        price decimal(8,2), status string""",
        key=("pass_id",),
    ),
    "discounts": ChildList(
        "person",
        """passenger_discount_id bigint, discount_id bigint, officer_id string,
        assigned_date date, expiry_date date, status string""",
        key=("passenger_discount_id",),
    ),
    "complaints": ChildList(
        "person",
        """complaint_id bigint, trip_id string, complaint_text string, complaint_date date,
        status string""",
        key=("complaint_id",),
    ),
    "notifications": ChildList(
        "person",
        """notification_id bigint, trip_id string, delay_log_id bigint, message string,
        notification_type string, sent_time timestamp_ntz, status string""",
        key=("notification_id",),
    ),
    "schedules": ChildList(
        "person",
        """schedule_id bigint, trip_id string, shift_id bigint, shift_start timestamp_ntz,
        shift_end timestamp_ntz, schedule_date date""",
        key=("schedule_id",),
    ),
    "payments": ChildList(
        "ticket",
        """payment_id string, amount decimal(10,2), payment_method string,
        payment_date timestamp_ntz, payment_status string, transaction_reference string""",
        key=("payment_id",),
    ),
}

# Optional feeds alongside the tables: tickets from sales devices, and key deletes and updates.
FEEDS = {
    "ticket_feed": f"""feed_id bigint, {TABLES["ticket"].columns},
        payments array<struct<{LISTS["payments"].fields}>>, omitted array<string>""",
    "key_request": """key_request_id bigint, action string, entity string, old_id string,
        new_id string, to_stop_id string, old_code bigint, new_code bigint, old_no bigint,
        new_no bigint, stop_vt bigint, to_stop_vt bigint""",
}

# Tables and child lists with an auto-increment surrogate key.
SERIAL = (
    "delay_log",
    "capacity_log",
    "vehicle_log",
    "fuel_logs",
    "discounts",
    "complaints",
    "notifications",
    "schedules",
)

# The request log columns used by each request type.
REQUEST_ARGUMENTS = {
    "add_trip": "trip_id route_id vehicle_id driver_id trip_date start_time end_time headsign",
    "buy_ticket": "ticket_id passenger_id trip_id ticket_type_id fare_rule_id discount_id",
    "report_delay": "trip_id stop_id stop_vt delay_minutes reason",
    "assign_discount": "passenger_id discount_id officer_id expiry_date",
    "complete_trip": "trip_id",
    "refund_ticket": "ticket_id",
    "schedule_driver": "driver_id trip_id shift_id schedule_date shift_start shift_end",
    "cancel_trip": "trip_id reason",
    "delete_trip": "trip_id",
    "delete_vehicle": "vehicle_id",
    "delete_stop": "stop_id stop_vt",
    "rename_stop": "stop_id stop_vt new_stop_id",
    "find_departures": "stop_id",
    "check_pass": "passenger_id",
    "quote_price": "fare_rule_id discount_id",
    "import_passenger": "payload",
    "import_pass": "payload",
    "import_fuel": "payload",
}


def get_source_table(name: str) -> str:
    """Return the extract table that contains the rows of a table or child list."""
    return LISTS[name].owner if name in LISTS else name


def get_table_key(name: str) -> tuple[str, ...]:
    """Return the key columns of a table, or of a child list's parent table."""
    return TABLES[get_source_table(name)].key


def get_record_key(name: str) -> tuple[str, ...]:
    """Return the columns expected to uniquely identify a table row or child list entry."""
    return LISTS[name].key if name in LISTS else TABLES[name].key


def get_full_key(name: str) -> tuple[str, ...]:
    """Return a table's key, or a child list's parent key combined with its own key."""
    return tuple(dict.fromkeys((*get_table_key(name), *get_record_key(name))))


def allows_duplicates(name: str) -> bool:
    """Return whether rows that share a key are duplicate deliveries of the same row."""
    return name in TABLES and TABLES[name].copies


def column_types(name: str) -> dict[str, str]:
    """Return column types for a table (lists last), or for a child list's parent key and fields."""
    table_types = _parse_column_types(TABLES[get_source_table(name)].columns)
    if name in LISTS:
        return {
            column: table_types[column] for column in get_table_key(name)
        } | _parse_column_types(LISTS[name].fields)
    return table_types | {child: list_type(child) for child in get_child_lists(name)}


def get_child_lists(name: str) -> list[str]:
    """Return the names of the child lists nested in a table."""
    return [child for child, definition in LISTS.items() if definition.owner == name]


def list_type(name: str, *fields: str) -> str:
    """Return a child list's array type as DDL, optionally limited to the given fields."""
    types = _parse_column_types(LISTS[name].fields)
    return (
        f"array<struct<{to_ddl({field: types[field] for field in fields or types})}>>"
    )


def to_ddl(types: dict[str, str]) -> str:
    """Format a column-to-type mapping as a Spark DDL schema string."""
    return ", ".join(f"{column} {sql_type}" for column, sql_type in types.items())


def _parse_column_types(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in re.split(r",\s+", ddl))
