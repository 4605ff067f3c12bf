"""Status predicates. Comparisons are exact, so a misspelt value equals no known status."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

ACCEPTED = "ACCEPTED"


def is_active_trip() -> Column:
    """Match trips that are scheduled or in progress. DELAYED trips are not active."""
    return expr("status IN ('SCHEDULED', 'IN_PROGRESS')")


def is_operated_trip() -> Column:
    """Match trips that are not cancelled, including those with a null status."""
    return expr("status IS DISTINCT FROM 'CANCELLED'")


def is_counted_ticket() -> Column:
    """Match tickets that count towards ridership: status is not null, CANCELLED or REFUNDED."""
    return expr("status NOT IN ('CANCELLED', 'REFUNDED')")


def is_valid_ticket() -> Column:
    """Match tickets that can still be used or refunded."""
    return expr("status = 'VALID'")


def is_current_pass(as_of_date: Column) -> Column:
    """Match ACTIVE passes that end on or after `as_of_date`.

    The start date is ignored, and the end date must not be null.
    """
    return (col("status") == "ACTIVE") & (col("end_date") >= as_of_date)


def is_accepted() -> Column:
    """Match requests or rows that passed all validation checks."""
    return col("outcome") == ACCEPTED
