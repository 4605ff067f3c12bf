"""Validation rules that set each row's `outcome` to ACCEPTED or a rejection reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, isnotnull, lit, when

from tramlake.functions.labels import first_match
from tramlake.functions.numbers import zero_if_null
from tramlake.functions.statuses import ACCEPTED, is_active_trip
from tramlake.plans.joins import semi_join, first_per_group
from tramlake.sources.tables import Tables


def get_vehicle_statuses(tables: Tables) -> DataFrame:
    """Return each vehicle's id and `vehicle_status`."""
    return tables["vehicle"].selectExpr("vehicle_id", "status AS vehicle_status")


def is_out_of_service() -> Column:
    """Match rows whose `vehicle_status` is neither null nor ACTIVE."""
    return col("vehicle_status") != "ACTIVE"


def screen_inactive_vehicles(trips: DataFrame, tables: Tables) -> DataFrame:
    """Reject trips whose vehicle is out of service. Trips with an unknown vehicle are accepted."""
    outcome = first_match({"VEHICLE_NOT_ACTIVE": is_out_of_service()}, ACCEPTED)
    return trips.join(get_vehicle_statuses(tables), "vehicle_id", "left").select(
        *trips.columns, "vehicle_status", outcome.alias("outcome")
    )


def screen_double_bookings(roster: DataFrame) -> DataFrame:
    """Accept the first entry per driver and date, ordered by `schedule_id`, then `trip_id`.

    The rest are marked DOUBLE_BOOKED regardless of shift times, including exact duplicates of the
    accepted entry. Entries with a null date are always accepted.
    """
    tie_breakers = dict.fromkeys(["schedule_id", "trip_id", *roster.columns])
    dated_entries = roster.filter("schedule_date IS NOT NULL")
    first_entries = first_per_group(
        dated_entries,
        ["driver_id", "schedule_date"],
        [asc_nulls_last(c) for c in tie_breakers],
    )
    accepted = first_entries.unionByName(roster.filter("schedule_date IS NULL"))
    return accepted.withColumn("outcome", lit(ACCEPTED)).unionByName(
        dated_entries.exceptAll(first_entries).withColumn(
            "outcome", lit("DOUBLE_BOOKED")
        )
    )


def screen_vehicle_deletes(delete_outcomes: DataFrame, tables: Tables) -> DataFrame:
    """Replace BLOCKED outcomes with a reason: ACTIVE_TRIPS (with the trip count) or IN_USE."""
    active_trips = semi_join(
        tables["trip"].filter(is_active_trip()), delete_outcomes, "vehicle_id"
    )
    active_trip_counts = active_trips.groupBy("vehicle_id").count()
    is_blocked = col("outcome") == "BLOCKED"
    reason = first_match({"ACTIVE_TRIPS": isnotnull("count")}, "IN_USE")
    return delete_outcomes.join(active_trip_counts, "vehicle_id", "left").select(
        "vehicle_id",
        when(is_blocked, reason).otherwise(col("outcome")).alias("outcome"),
        zero_if_null(when(is_blocked, col("count"))).alias("active_trips"),
    )
