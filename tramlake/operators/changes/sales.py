"""Sales requests: ticket purchases, refunds and discount assignments."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, transform, when

from tramlake.functions import checks
from tramlake.functions.clock import today
from tramlake.functions.numbers import zero_if_null
from tramlake.functions.statuses import is_valid_ticket
from tramlake.operators.changes.batch import (
    Batch,
    is_earlier_request,
    assign_outcome_once_per_key,
)
from tramlake.operators.enquiries.answers import with_prices
from tramlake.operators.rules.defaults import apply_defaults
from tramlake.operators.views.payments import get_tickets_with_payment_totals
from tramlake.plans.joins import (
    semi_join,
    flag_requested_keys,
    flag_existing_keys,
    union_all,
)
from tramlake.sources.revision import Patch, conform_to_schema


def judge_purchases(requests: DataFrame, batch: Batch) -> DataFrame:
    """Validate purchases and calculate fares, rejecting duplicate ids and unknown foreign keys.

    The trip's status is not checked, so even a cancelled trip can be booked.
    """
    tables = batch.tables
    flagged = flag_existing_keys(
        batch.with_trip_known(
            requests,
            id_taken=tables.keys("ticket"),
            passenger_known=tables.people("PASSENGER").select("passenger_id"),
        ),
        type_known=tables.codes("ticket_type"),
        fare_known=tables.codes("fare_rule"),
        discount_known=tables.codes("discount"),
    )
    rejection_rules = {
        "ID_TAKEN": col("id_taken"),
        "UNKNOWN_PASSENGER": ~col("passenger_known"),
        "UNKNOWN_TRIP": ~col("trip_known"),
        "BAD_VALUE": checks.bad_id("ticket_id"),
        "UNKNOWN_TICKET_TYPE": ~col("type_known"),
        "UNKNOWN_FARE_RULE": isnotnull("fare_rule_id") & ~col("fare_known"),
        "UNKNOWN_DISCOUNT": isnotnull("discount_id") & ~col("discount_known"),
    }
    validated = assign_outcome_once_per_key(
        flagged, rejection_rules, ["ticket_id"], repeat="ID_TAKEN"
    )
    priced = with_prices(
        validated.select(*requests.columns, "outcome"), tables, batch.as_of
    )
    return priced.drop("price")


def judge_refunds(requests: DataFrame, batch: Batch) -> DataFrame:
    """Validate refunds. The ticket must be VALID: already purchased and not yet used or refunded."""
    requested_tickets = semi_join(
        get_tickets_with_payment_totals(batch.tables), requests, "ticket_id"
    )
    valid_tickets = (
        _with_used_by(_append_purchased_tickets(requested_tickets, batch), batch)
        .filter(is_valid_ticket())
        .select(
            "ticket_id",
            "passenger_id",
            col("price").alias("amount"),
            zero_if_null("payment_count").alias("payments_refunded"),
            "bought_by",
            "used_by",
        )
    )
    is_issued = isnotnull("passenger_id") & (
        isnull("bought_by") | is_earlier_request("bought_by")
    )
    validated = assign_outcome_once_per_key(
        requests.join(valid_tickets, "ticket_id", "left"),
        {"NOT_VALID": ~is_issued | is_earlier_request("used_by")},
        ["ticket_id"],
        repeat="NOT_VALID",
    )
    refund_columns = ["passenger_id", "amount", "payments_refunded"]
    return validated.select(*requests.columns, "outcome", *refund_columns)


def judge_grants(requests: DataFrame, batch: Batch) -> DataFrame:
    """Validate discount assignments. Reject any the passenger already has ACTIVE, even if expired."""
    tables = batch.tables
    key_columns = ["passenger_id", "discount_id"]
    active_discounts = tables.filled("discounts", "discount_id", "status").filter(
        "status = 'ACTIVE'"
    )
    flagged = flag_requested_keys(
        requests,
        passenger_known=tables.people("PASSENGER").select("passenger_id"),
        discount_known=tables.codes("discount"),
        officer_known=tables.people("OFFICER").select("officer_id"),
        granted=active_discounts.drop("status").toDF(*key_columns).distinct(),
    )
    rejection_rules = {
        "UNKNOWN_PASSENGER": ~col("passenger_known"),
        "UNKNOWN_DISCOUNT": ~col("discount_known"),
        "UNKNOWN_OFFICER": ~col("officer_known"),
        "ALREADY_ACTIVE": col("granted"),
        "BAD_EXPIRY": col("expiry_date") < today(batch.as_of),
    }
    validated = assign_outcome_once_per_key(
        flagged, rejection_rules, key_columns, repeat="ALREADY_ACTIVE"
    )
    return validated.select(*requests.columns, "outcome")


def bought_tickets(batch: Batch) -> DataFrame:
    """Return the new `ticket` rows, with the purchase request id in `bought_by`.

    The rows have no stops or payments, and no price unless `batch.store_prices` is set.
    """
    new_rows = batch.accepted["buy_ticket"].withColumnRenamed("request_id", "bought_by")
    if batch.store_prices:
        new_rows = new_rows.withColumn("price", col("corrected_price"))
    new_rows = apply_defaults(
        new_rows.drop("outcome", "corrected_price"), "ticket", batch.as_of
    )
    return conform_to_schema(new_rows, batch.tables["ticket"])


def get_ticket_lifecycles(batch: Batch) -> DataFrame:
    """Return all tickets as issued, with `bought_by`, `used_by` and `refunded_by` request ids."""
    return _with_used_or_refunded_by(
        _append_purchased_tickets(batch.tables["ticket"], batch), batch
    )


def final_tickets(tickets: DataFrame, batch: Batch) -> DataFrame:
    """Apply the batch to `tickets`. A refund covers all the ticket's payments, even failed ones."""
    is_refunded = isnotnull("refunded_by")
    new_status = when(is_refunded, "REFUNDED").when(isnotnull("used_by"), "USED")
    refunded_payments = transform(
        "payments", lambda p: p.withField("payment_status", lit("REFUNDED"))
    )
    updates = {"status": new_status.otherwise(col("status"))}
    if "payments" in tickets.columns:
        updates["payments"] = when(is_refunded, refunded_payments).otherwise(
            col("payments")
        )
    return (
        _with_used_or_refunded_by(tickets, batch)
        .withColumns(updates)
        .select(*tickets.columns)
    )


def build_ticket_patch(batch: Batch) -> Patch:
    """Build the patch that marks existing tickets as used or refunded."""
    is_used_or_refunded = "used_by IS NOT NULL OR refunded_by IS NOT NULL"
    return Patch(
        lambda tickets: _with_used_or_refunded_by(tickets, batch).filter(
            is_used_or_refunded
        ),
        partial(final_tickets, batch=batch),
    )


def build_payment_patch(batch: Batch) -> Patch:
    """Build the patch that marks payments as refunded when they are stored in a separate table."""

    def with_refunded_by(payments: DataFrame) -> DataFrame:
        return batch.with_request(payments, "refund_ticket", "ticket_id", "refunded_by")

    new_status = expr("if(refunded_by IS NULL, payment_status, 'REFUNDED')")
    return Patch(
        lambda df: with_refunded_by(df).filter("refunded_by IS NOT NULL"),
        lambda df: with_refunded_by(df)
        .withColumn("payment_status", new_status)
        .select(*df.columns),
    )


def refunds(batch: Batch) -> DataFrame:
    """Return the refunds due. The amount is the ticket price, regardless of what was paid."""
    accepted = batch.accepted["refund_ticket"]
    return accepted.select("request_id", "ticket_id", "passenger_id", "amount")


def added_grants(batch: Batch) -> DataFrame:
    """Return the new `discounts` entries."""
    new_rows = batch.accepted["assign_discount"].drop("request_id", "outcome")
    new_rows = new_rows.withColumnRenamed("passenger_id", "person_id")
    return apply_defaults(new_rows, "discounts", batch.as_of)


def _append_purchased_tickets(existing: DataFrame, batch: Batch) -> DataFrame:
    return (
        union_all([existing, bought_tickets(batch)])
        if "buy_ticket" in batch.accepted
        else existing
    )


def _with_used_by(tickets: DataFrame, batch: Batch) -> DataFrame:
    """Add `used_by`, the id of the request that completed a valid ticket's trip after purchase."""
    if "bought_by" not in tickets.columns:
        tickets = tickets.withColumn("bought_by", lit(None).cast("long"))
    tickets = batch.with_request(tickets, "complete_trip", "trip_id", "used_by")
    is_valid_at_completion = is_valid_ticket() & expr(
        "bought_by IS NULL OR bought_by < used_by"
    )
    return tickets.withColumn("used_by", when(is_valid_at_completion, col("used_by")))


def _with_used_or_refunded_by(tickets: DataFrame, batch: Batch) -> DataFrame:
    with_usage = _with_used_by(tickets, batch)
    with_refunds = batch.with_request(
        with_usage, "refund_ticket", "ticket_id", "refunded_by"
    )
    return with_refunds.withColumn(
        "used_by", when(isnull("refunded_by"), col("used_by"))
    )
