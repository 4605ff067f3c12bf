"""Validate the feed of tickets and their payments from sales devices."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    bool_and,
    col,
    exists,
    length,
    size,
    when,
)

from tramlake.functions.labels import first_match
from tramlake.model.constraints import DEFAULTS, MAX_ID_LENGTH
from tramlake.operators.changes.admission import normalize_new_rows, check_new_rows
from tramlake.operators.changes.batch import assign_outcome
from tramlake.operators.rules.defaults import get_column_default
from tramlake.plans.joins import semi_join, lookup, union_all
from tramlake.plans.lineage import checkpoint_iteration, materialize
from tramlake.sources.tables import Tables

CLAIM_KEY = ["is_payment", "id"]


def validate_ticket_feed(feed: DataFrame, tables: Tables, as_of: datetime) -> DataFrame:
    """Return the normalized tickets with the outcome of inserting them in `request_id` order.

    A ticket and its payments are inserted atomically. In addition to the standard checks on new
    rows, a ticket is rejected as PAYMENT_ID_TAKEN if one of its payment ids already exists, was
    inserted by an earlier request, or is duplicated within the ticket.
    """
    defaults = {
        column: when(
            array_contains("omitted", column),
            get_column_default("ticket", column, as_of),
        ).otherwise(col(column))
        for column in DEFAULTS["ticket"]
    }
    tickets = normalize_new_rows(
        feed.withColumns(defaults).drop("omitted"), "ticket", tables, as_of
    )
    flagged, rejection_rules = check_new_rows(tickets, "ticket", tables, as_of)
    claims = _extract_id_claims(tickets)
    payment_claims = claims.filter("is_payment").withColumnRenamed("id", "payment_id")
    existing_ids = semi_join(
        tables.fields("payments", "payment_id"), payment_claims, "payment_id"
    )
    reuse_flags = semi_join(payment_claims, existing_ids, "payment_id").selectExpr(
        "request_id", "true AS reused"
    )
    flagged = materialize(flagged.join(reuse_flags.distinct(), "request_id", "left"))

    ids = array_compact("payments.payment_id")
    rejection_rules["TOO_LONG payments.payment_id"] = exists(
        ids, lambda x: length(x) > MAX_ID_LENGTH
    )
    rejection_rules["ID_TAKEN"] = rejection_rules.pop("ID_TAKEN")
    rejection_rules["PAYMENT_ID_TAKEN"] = col("reused") | (
        size(array_distinct(ids)) < size(ids)
    )
    accepted_claims = _resolve_id_claims(
        _extract_id_claims(flagged.filter(first_match(rejection_rules).isNull()))
    )
    conflicts = (
        claims.join(
            accepted_claims.withColumnRenamed("request_id", "holder"), CLAIM_KEY
        )
        .filter("holder < request_id")
        .groupBy("request_id")
        .agg(bool_and("is_payment").alias("lost_only_payments"))
    )
    rejection_rules["ID_TAKEN"] |= ~col("lost_only_payments")
    rejection_rules["PAYMENT_ID_TAKEN"] |= col("lost_only_payments")
    validated = assign_outcome(
        flagged.join(conflicts, "request_id", "left"), rejection_rules
    )
    return validated.select(*tickets.columns, "outcome")


def _extract_id_claims(tickets: DataFrame) -> DataFrame:
    """Return one row for each ticket id and payment id that a request would insert."""
    ticket_claims = tickets.selectExpr(
        "request_id", "false AS is_payment", "ticket_id AS id"
    )
    return ticket_claims.union(
        tickets.selectExpr("request_id", "true", "explode(payments.payment_id)")
    ).dropna()


def _resolve_id_claims(claims: DataFrame) -> DataFrame:
    """Resolve id conflicts in `request_id` order and return the claims of the accepted requests.

    Each iteration accepts the requests that are the earliest to claim all of their ids. Requests
    that conflict with them are rejected, which releases their other ids for the next iteration.
    The number of iterations depends on the longest chain of conflicts.
    """
    claims, accepted_dfs = materialize(claims), []
    while not accepted_dfs or not claims.isEmpty():
        earliest_claims = claims.groupBy(*CLAIM_KEY).agg(
            F.min("request_id").alias("first")
        )
        blocked_claims = lookup(claims, earliest_claims, CLAIM_KEY).filter(
            "first < request_id"
        )
        accepted_dfs.append(
            materialize(claims.join(blocked_claims, "request_id", "left_anti"))
        )
        resolved_claims = semi_join(claims, accepted_dfs[-1], *CLAIM_KEY)
        claims = checkpoint_iteration(
            claims, claims.join(resolved_claims, "request_id", "left_anti")
        )
    return union_all(accepted_dfs)
