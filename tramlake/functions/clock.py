"""Date and time helpers. Jobs take an `as_of` timestamp instead of reading the system clock."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, floor, lit, trunc, weekday, when

from tramlake.functions.labels import first_match

# Snapshot timestamp of the standard extract.
EXTRACT_TIME = datetime(2024, 3, 15, 12)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
UNDATED = "undated"

# Inclusive hour range of each time slot; all other hours are OFF_PEAK.
TIME_SLOTS = {
    "MORNING_PEAK": (7, 9),
    "MIDDAY": (10, 15),
    "EVENING_PEAK": (16, 18),
    "EVENING": (19, 22),
}


def today(as_of: datetime) -> Column:
    """Return the date of `as_of` as a literal."""
    return lit(as_of.date())


def moment(as_of: datetime) -> Column:
    """Return `as_of` as a TIMESTAMP_NTZ literal, regardless of the host or session time zone."""
    return lit(as_of.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def second_of_day(as_of: datetime) -> int:
    """Return the time of `as_of` in seconds since midnight, the unit used by timetables."""
    return as_of.hour * SECONDS_PER_HOUR + as_of.minute * 60 + as_of.second


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed seconds, including fractions, between two TIMESTAMP_NTZ columns."""
    return (col(end_col) - col(start_col)).cast("decimal(20,6)").cast("double")


def time_bucket(timestamp_expr: str, bucket_minutes: int) -> Column:
    """Return the index of the fixed-width time bucket for a TIMESTAMP_NTZ SQL expression."""
    elapsed = f"{timestamp_expr} - TIMESTAMP_NTZ '0001-01-01 00:00'"
    return expr(f"({elapsed}) div INTERVAL {bucket_minutes} MINUTES")


def hour_of_day(seconds_col: str) -> Column:
    """Convert seconds since midnight to the hour of day."""
    return floor(col(seconds_col) / SECONDS_PER_HOUR).cast("int")


def service_second(seconds_col: str, trip_start_col: str) -> Column:
    """Return a stop time in seconds since midnight on the trip date.

    Times earlier than the trip's start roll over to the next day.
    """
    is_next_day = col(seconds_col) < col(trip_start_col)
    return col(seconds_col).cast("long") + when(is_next_day, SECONDS_PER_DAY).otherwise(
        0
    )


def day_type(date_col: str) -> Column:
    """Return WEEKEND for Saturday and Sunday, otherwise WORKDAY (including for null dates)."""
    return when(weekday(date_col) >= 5, "WEEKEND").otherwise("WORKDAY")


def time_slot(hour: Column) -> Column:
    """Map an hour to its time slot; a null hour maps to OFF_PEAK."""
    slot_conditions = {
        slot: hour.between(start, end) for slot, (start, end) in TIME_SLOTS.items()
    }
    return first_match(slot_conditions, otherwise="OFF_PEAK")


def week_label(timestamp: Column) -> Column:
    """Return the week start (Monday) of a date or timestamp as an ISO string; 'undated' if null."""
    return coalesce(trunc(timestamp.cast("date"), "week").cast("string"), lit(UNDATED))


def day_label(timestamp: Column) -> Column:
    """Return the date of a timestamp as an ISO string; 'undated' if null."""
    return coalesce(timestamp.cast("date").cast("string"), lit(UNDATED))
