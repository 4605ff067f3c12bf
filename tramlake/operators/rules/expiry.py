"""Ticket and pass expiry rules, applied by expiry jobs and imports but never on read."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_sub, when

from tramlake.functions.clock import today
from tramlake.functions.statuses import is_valid_ticket
from tramlake.sources.revision import Patch


def is_outdated_ticket(as_of: datetime) -> Column:
    """Match VALID tickets purchased more than one day before the `as_of` date."""
    return is_valid_ticket() & (col("purchase_date") < date_sub(today(as_of), 1))


def is_outdated_pass(as_of: datetime) -> Column:
    """Match ACTIVE passes that ended before the `as_of` date."""
    return (col("status") == "ACTIVE") & (col("end_date") < today(as_of))


def ticket_status(as_of: datetime) -> Column:
    """Return EXPIRED for an outdated ticket, otherwise its current status."""
    return when(is_outdated_ticket(as_of), "EXPIRED").otherwise(col("status"))


def pass_status(as_of: datetime) -> Column:
    """Return EXPIRED for an outdated pass, otherwise its current status."""
    return when(is_outdated_pass(as_of), "EXPIRED").otherwise(col("status"))


def expire_tickets(tickets: DataFrame, as_of: datetime) -> DataFrame:
    """Set the status of outdated tickets to EXPIRED."""
    return tickets.withColumn("status", ticket_status(as_of))


def expire_passes(passes: DataFrame, as_of: datetime) -> DataFrame:
    """Set the status of outdated passes to EXPIRED."""
    return passes.withColumn("status", pass_status(as_of))


def build_expiry_patches(as_of: datetime) -> dict[str, Patch]:
    """Build the patches that expire outdated tickets and passes, keyed by table name."""
    return {
        "ticket": Patch(
            lambda df: df.filter(is_outdated_ticket(as_of)),
            partial(expire_tickets, as_of=as_of),
        ),
        "passes": Patch(
            lambda df: df.filter(is_outdated_pass(as_of)),
            partial(expire_passes, as_of=as_of),
        ),
    }
