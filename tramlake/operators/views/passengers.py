"""Views of passenger tickets, passes and notifications."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff

from tramlake.functions.clock import today
from tramlake.functions.statuses import is_current_pass
from tramlake.functions.text import full_name
from tramlake.operators.views.dimensions import get_route_names, with_stop_name
from tramlake.sources.tables import Tables


def get_passenger_names(tables: Tables) -> DataFrame:
    """Return each passenger's id and full name."""
    return tables.people("PASSENGER").select(
        "passenger_id", full_name().alias("passenger_name")
    )


def get_passenger_entries(tables: Tables, array_name: str, *fields: str) -> DataFrame:
    """Return one row per element of a passenger array, with `passenger_id` and `passenger_name`."""
    return (
        tables.entries(
            array_name, *fields, of_owner=["person_role", "first_name", "last_name"]
        )
        .filter("person_role = 'PASSENGER'")
        .withColumns({"passenger_id": col("person_id"), "passenger_name": full_name()})
        .drop("person_id", "person_role", "first_name", "last_name")
    )


def _join_ticket_types(tables: Tables) -> DataFrame:
    ticket_types = tables.codes("ticket_type", ticket_type="code_name")
    return tables["ticket"].join(ticket_types, "ticket_type_id")


def tickets_basic(tables: Tables) -> DataFrame:
    """Return tickets of a known type with the type name. Expiry rules are not applied on read."""
    return _join_ticket_types(tables).select(
        "ticket_id",
        "passenger_id",
        "trip_id",
        "ticket_type",
        "price",
        "status",
        "purchase_date",
    )


def ticket_details(tables: Tables) -> DataFrame:
    """Return tickets with a known passenger and type, left-joined to discount, route and stops."""
    discounts = tables.codes(
        "discount", discount_name="code_name", discount_percentage="percentage"
    )
    trips = (
        tables["trip"]
        .select("trip_id", "route_id")
        .join(get_route_names(tables), "route_id")
    )
    return (
        _join_ticket_types(tables)
        .join(get_passenger_names(tables), "passenger_id")
        .join(trips, "trip_id", "left")
        .transform(with_stop_name, tables, "start_stop", "from_stop")
        .transform(with_stop_name, tables, "end_stop", "to_stop")
        .join(discounts, "discount_id", "left")
        .select(
            "ticket_id",
            "passenger_name",
            "ticket_type",
            "price",
            "discount_name",
            "discount_percentage",
            "route_name",
            "from_stop",
            "to_stop",
            "purchase_date",
            "status",
        )
    )


def passenger_notifications(tables: Tables) -> DataFrame:
    """Return all passenger notifications with the recipient's name."""
    columns = ["notification_type", "message", "status", "sent_time"]
    notifications = get_passenger_entries(tables, "notifications", *columns)
    return notifications.select("passenger_id", "passenger_name", *columns)


def passenger_active_passes(tables: Tables, as_of: datetime) -> DataFrame:
    """Return ACTIVE passes ending on or after the `as_of` date, with zone and days remaining."""
    return (
        get_passenger_entries(tables, "passes")
        .filter(is_current_pass(today(as_of)))
        .join(tables.codes("zone", zone_name="code_name"), "zone_id", "left")
        .select(
            "pass_id",
            "passenger_id",
            "passenger_name",
            "pass_type",
            "zone_name",
            "start_date",
            "end_date",
            datediff("end_date", today(as_of)).alias("days_remaining"),
            "status",
            "price",
        )
    )
