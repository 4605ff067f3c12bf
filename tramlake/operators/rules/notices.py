"""Trip delay and cancellation notifications for passengers with valid tickets."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tramlake.functions.statuses import is_valid_ticket
from tramlake.functions.text import fill_template
from tramlake.operators.rules.defaults import apply_defaults
from tramlake.plans.joins import salted_join, lookup
from tramlake.sources.tables import Tables


@dataclass(frozen=True)
class NotificationTemplates:
    """Message templates. If a placeholder is null, the notification is queued without a message.

    A delay reported through a request triggers two notifications: one for the request and one for
    its delay log row. Set `logged_delay` to None to suppress the second.
    """

    reported_delay: str = (
        "Your trip is delayed by {delay_minutes} min. Reason: {reason}"
    )
    logged_delay: str | None = "The trip is {delay_minutes} min. late. Reason: {reason}"
    cancellation: str = "Your trip has been cancelled. Reason: {reason}"


NOTIFICATION_COLUMNS = (
    "passenger_id",
    "trip_id",
    "message",
    "notification_type",
    "status",
    "sent_time",
)


def get_affected_tickets(tickets: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return VALID tickets for the trips in `alerts`. With few trips, the rest are not shuffled."""
    trip_ids = alerts.select("trip_id").distinct()
    return lookup(tickets.filter(is_valid_ticket()), trip_ids, ["trip_id"], "left_semi")


def get_ticket_holders(tables: Tables, alerts: DataFrame) -> DataFrame:
    """Return the distinct (`trip_id`, `passenger_id`) pairs of the affected VALID tickets."""
    tickets = get_affected_tickets(tables["ticket"], alerts)
    return tickets.select("trip_id", "passenger_id").distinct()


def build_notifications(
    alerts: DataFrame, recipients: DataFrame, as_of: datetime
) -> DataFrame:
    """Build a PENDING notification per alert and recipient, joined on `trip_id`."""
    return apply_defaults(
        salted_join(alerts, recipients, ["trip_id"]), "notifications", as_of
    )


def delay_notifications(
    delays: DataFrame,
    tables: Tables,
    as_of: datetime,
    template: str = NotificationTemplates.logged_delay,
) -> DataFrame:
    """Build a notification per delay log row and passenger with a valid ticket for the trip."""
    alerts = delays.withColumnRenamed("delay_reason", "reason").select(
        col("delay_id").alias("delay_log_id"),
        "trip_id",
        fill_template(template).alias("message"),
        lit("DELAY").alias("notification_type"),
    )
    notifications = build_notifications(
        alerts, get_ticket_holders(tables, alerts), as_of
    )
    return notifications.select("delay_log_id", *NOTIFICATION_COLUMNS)
