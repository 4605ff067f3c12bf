"""Build a batch's notifications for the passengers holding a ticket as of each request."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, stack, when

from tramlake.functions.text import fill_template
from tramlake.operators.changes.batch import Batch
from tramlake.operators.changes.sales import get_ticket_lifecycles
from tramlake.operators.rules.defaults import next_id
from tramlake.operators.rules.notices import (
    get_affected_tickets,
    build_notifications,
    get_ticket_holders,
)
from tramlake.plans.joins import union_all
from tramlake.plans.lineage import materialize
from tramlake.plans.ordering import partition_groups, number_rows
from tramlake.sources.tables import Tables

TICKET_REQUEST_TYPES = frozenset({"buy_ticket", "complete_trip", "refund_ticket"})
MIN_REQUEST_ID = -(2**63)
MAX_REQUEST_ID = 2**63 - 1


def queued_notices(batch: Batch) -> DataFrame:
    """Return the new `notifications` entries, each with the `request_id` that triggered it."""
    announcements = _build_announcements(batch)
    if TICKET_REQUEST_TYPES.isdisjoint(batch.accepted):
        notifications = build_notifications(
            announcements, get_ticket_holders(batch.tables, announcements), batch.as_of
        )
    else:
        notifications = build_notifications(
            announcements, _get_holder_intervals(batch, announcements), batch.as_of
        )
        notifications = notifications.filter("request_id BETWEEN since AND until").drop(
            "since", "until"
        )
    numbered = number_rows(
        notifications,
        ["request_id", "turn", "passenger_id"],
        "notification_id",
        start=next_id(batch.tables, "notifications", "notification_id"),
    )
    return numbered.drop("turn").withColumnRenamed("passenger_id", "person_id")


def get_request_notifications(tables: Tables) -> DataFrame:
    """Return the stored notifications triggered by requests, each with its `request_id`."""
    notifications = tables["notifications"]
    if "request_id" not in notifications.columns:
        notifications = notifications.withColumn("request_id", lit(None).cast("long"))
    return notifications.filter("request_id IS NOT NULL")


def _build_announcements(batch: Batch) -> DataFrame:
    specs = [
        ("report_delay", "DELAY", "delay_id", batch.wording.logged_delay),
        ("report_delay", "DELAY", "delay_id", batch.wording.reported_delay),
        (
            "cancel_trip",
            "CANCELLATION",
            "cast(NULL AS bigint)",
            batch.wording.cancellation,
        ),
    ]
    return union_all(
        batch.accepted[request_type].select(
            "request_id",
            lit(sort_order).alias("turn"),
            "trip_id",
            expr(delay_id_expr).alias("delay_log_id"),
            fill_template(template).alias("message"),
            lit(notification_type).alias("notification_type"),
        )
        for sort_order, (
            request_type,
            notification_type,
            delay_id_expr,
            template,
        ) in enumerate(specs)
        if template is not None and request_type in batch.accepted
    )


def _get_holder_intervals(batch: Batch, announcements: DataFrame) -> DataFrame:
    """Return request id intervals in which a passenger holds a valid ticket for an announced trip.

    Overlapping intervals are merged so that a request matches each passenger at most once.
    """
    start_id = coalesce("bought_by", lit(MIN_REQUEST_ID))
    end_id = coalesce("used_by", "refunded_by", lit(MAX_REQUEST_ID))
    holder_key = ["trip_id", "passenger_id"]
    ticket_deltas = materialize(
        get_affected_tickets(get_ticket_lifecycles(batch), announcements)
        .select(
            *holder_key,
            stack(lit(2), start_id, lit(1), end_id, lit(-1)).alias("at", "change")
        )
        .groupBy(*holder_key, "at")
        .agg(F.sum("change").alias("change"))
    )
    return (
        partition_groups(ticket_deltas, holder_key)
        .order_by("at")
        .look_back(sums={"held": col("change")})
        .look_back(lasts={"since": when(col("held") == 0, col("at"))})
        .rows.filter("held + change = 0")
        .selectExpr(*holder_key, "since", "at AS until")
    )
