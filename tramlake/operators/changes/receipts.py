"""Build receipts: the result details recorded alongside each request's outcome."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from tramlake.functions.numbers import zero_if_null
from tramlake.functions.statuses import is_accepted
from tramlake.functions.text import fill_template
from tramlake.operators.changes.batch import Batch
from tramlake.operators.changes.sales import get_ticket_lifecycles
from tramlake.operators.changes.trips import added_trips, final_trips
from tramlake.operators.rules.defaults import apply_defaults
from tramlake.plans.joins import semi_join, lookup
from tramlake.sources.revision import ChangeSet


def build_receipts(
    request_type: str, validated: DataFrame, batch: Batch, changes: ChangeSet
) -> DataFrame:
    """Enrich validated requests of one type with the results of those that were accepted."""
    match request_type:
        case "add_trip":
            return nullify_unless_accepted(
                apply_defaults(validated, "trip", batch.as_of), "status"
            )
        case "buy_ticket":
            tickets = apply_defaults(validated, "ticket", batch.as_of)
            return nullify_unless_accepted(
                tickets, "status", "purchase_date", "corrected_price"
            )
        case "assign_discount":
            discounts = apply_defaults(validated, "discounts", batch.as_of)
            return nullify_unless_accepted(discounts, "assigned_date", "status")
        case "refund_ticket":
            return nullify_unless_accepted(
                validated, "passenger_id", "amount", "payments_refunded"
            )
        case "report_delay":
            return _with_notification_counts(
                validated, changes.appended["notifications"], batch
            )
        case "complete_trip":
            return _with_completion_details(validated, batch)
    return validated


def nullify_unless_accepted(df: DataFrame, *columns: str) -> DataFrame:
    """Set the given columns to null for rejected requests."""
    return df.withColumns(
        {column: when(is_accepted(), col(column)) for column in columns}
    )


def _with_notification_counts(
    validated: DataFrame, notifications: DataFrame, batch: Batch
) -> DataFrame:
    notifications_per_holder = 1 if batch.wording.logged_delay is None else 2
    with_counts = validated.join(
        notifications.groupBy("request_id").count(), "request_id", "left"
    ).select(
        *validated.columns,
        zero_if_null(expr(f"count div {notifications_per_holder}")).alias("holders"),
        zero_if_null("count").alias("notices"),
        fill_template(batch.wording.reported_delay).alias("message"),
    )
    return nullify_unless_accepted(with_counts, "holders", "notices", "message")


def _with_completion_details(validated: DataFrame, batch: Batch) -> DataFrame:
    used_counts = (
        get_ticket_lifecycles(batch).groupBy(col("used_by").alias("request_id")).count()
    )
    trips = semi_join(batch.tables["trip"], validated, "trip_id")
    if "add_trip" in batch.accepted:
        trips = trips.unionByName(added_trips(batch))
    trips = final_trips(trips, batch).selectExpr(
        "trip_id", "status AS trip_status", "end_time"
    )
    return lookup(
        validated.join(used_counts, "request_id", "left"), trips, ["trip_id"]
    ).select(
        *validated.columns,
        zero_if_null("count").alias("tickets_used"),
        "trip_status",
        "end_time",
    )
