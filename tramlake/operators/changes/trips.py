"""Dispatch requests: new trips, delays, cancellations, completions and driver scheduling."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from tramlake.functions import checks
from tramlake.functions.clock import second_of_day
from tramlake.functions.statuses import ACCEPTED
from tramlake.operators.changes.batch import (
    Batch,
    is_earlier_request,
    assign_outcome,
    assign_outcome_once_per_key,
)
from tramlake.operators.rules.defaults import apply_defaults
from tramlake.operators.rules.screens import is_out_of_service, get_vehicle_statuses
from tramlake.plans.joins import semi_join, flag_requested_keys, lookup, union_all
from tramlake.sources.revision import Patch, conform_to_schema

# The trip status that each request type sets, regardless of the previous status.
STATUS_BY_REQUEST_TYPE = {
    "report_delay": "DELAYED",
    "cancel_trip": "CANCELLED",
    "complete_trip": "COMPLETED",
}


def judge_new_trips(requests: DataFrame, batch: Batch) -> DataFrame:
    """Reject new trips with a duplicate id, an unknown foreign key or an out-of-service vehicle."""
    tables = batch.tables
    vehicles = semi_join(get_vehicle_statuses(tables), requests, "vehicle_id")
    vehicles = vehicles.withColumn("vehicle_known", lit(True))
    flagged = flag_requested_keys(
        requests.withColumn("trip_headsign", col("headsign")),
        id_taken=tables["trip"].select("trip_id"),
        route_known=tables["route"].select("route_id"),
        driver_known=tables.people("DRIVER").select("driver_id"),
    ).join(vehicles, "vehicle_id", "left")
    rejection_rules = {
        "ID_TAKEN": col("id_taken"),
        "UNKNOWN_ROUTE": ~col("route_known"),
        "UNKNOWN_VEHICLE": isnull("vehicle_known"),
        "UNKNOWN_DRIVER": ~col("driver_known"),
        "VEHICLE_NOT_ACTIVE": is_out_of_service(),
        "BAD_VALUE": checks.bad_id("trip_id")
        | checks.too_long("trip", "trip_headsign"),
    }
    validated = assign_outcome_once_per_key(
        flagged, rejection_rules, ["trip_id"], repeat="ID_TAKEN"
    )
    return validated.select(*requests.columns, "outcome")


def judge_delays(requests: DataFrame, batch: Batch) -> DataFrame:
    """Reject delay reports with an unknown trip, an unknown stop or negative minutes."""
    platforms = batch.tables["stops"].selectExpr(
        "stop_id", "vehicle_type_id AS stop_vt"
    )
    flagged = batch.with_trip_known(
        requests,
        stop_known=platforms.select("stop_id").distinct(),
        platform_known=platforms,
    )
    rejection_rules = {
        "UNKNOWN_TRIP": ~col("trip_known"),
        "UNKNOWN_STOP": ~col("stop_known"),
        "NEGATIVE_MINUTES": checks.out_of_range("delay_log", "delay_minutes"),
        "UNKNOWN_STOP_KEY": isnotnull("stop_vt") & ~col("platform_known"),
    }
    return assign_outcome(flagged, rejection_rules).select(*requests.columns, "outcome")


def judge_cancellations(requests: DataFrame, batch: Batch) -> DataFrame:
    """Accept all cancellations. A cancellation is a no-op if `trip_known` is false."""
    flagged = batch.with_trip_known(requests)
    return flagged.select(
        *requests.columns, "trip_known", lit(ACCEPTED).alias("outcome")
    )


def judge_completions(requests: DataFrame, batch: Batch) -> DataFrame:
    """Validate completions. The trip must still be IN_PROGRESS, not since delayed or cancelled."""
    in_progress_trips = (
        batch.tables["trip"].filter("status = 'IN_PROGRESS'").select("trip_id")
    )
    flagged = batch.with_trip_known(requests, running=in_progress_trips)
    rejection_rules = {
        "UNKNOWN_TRIP": ~col("trip_known"),
        "NOT_IN_PROGRESS": ~col("running"),
    }
    if STATUS_BY_REQUEST_TYPE.keys() & batch.accepted.keys():
        first_changes = (
            _get_status_changes(batch)
            .groupBy("trip_id")
            .agg(F.min("request_id").alias("ended_by"))
        )
        flagged = lookup(flagged, first_changes, ["trip_id"])
        rejection_rules["NOT_IN_PROGRESS"] |= is_earlier_request("ended_by")
    validated = assign_outcome_once_per_key(
        flagged, rejection_rules, ["trip_id"], repeat="NOT_IN_PROGRESS"
    )
    return validated.select(*requests.columns, "outcome")


def judge_duties(requests: DataFrame, batch: Batch) -> DataFrame:
    """Validate scheduling requests. The driver, trip and shift must exist.

    A driver can be scheduled only once per date, regardless of the hours.
    """
    tables = batch.tables
    key_columns = ["driver_id", "schedule_date"]
    flagged = batch.with_trip_known(
        requests,
        driver_known=tables.people("DRIVER").select("driver_id"),
        shift_known=tables.codes("shift"),
        on_duty=tables.filled("schedules", "schedule_date")
        .toDF(*key_columns)
        .distinct(),
    )
    rejection_rules = {
        "UNKNOWN_DRIVER": ~col("driver_known"),
        "UNKNOWN_TRIP": ~col("trip_known"),
        "UNKNOWN_SHIFT": ~col("shift_known"),
        "ALREADY_SCHEDULED": col("on_duty"),
        "BAD_PERIOD": checks.reversed_period("schedules", "shift_start"),
    }
    validated = assign_outcome_once_per_key(
        flagged, rejection_rules, key_columns, repeat="ALREADY_SCHEDULED"
    )
    return validated.select(*requests.columns, "outcome")


def added_trips(batch: Batch) -> DataFrame:
    """Return the new `trip` rows."""
    new_rows = batch.accepted["add_trip"].drop("request_id", "outcome")
    new_rows = apply_defaults(
        new_rows.withColumnRenamed("headsign", "trip_headsign"), "trip", batch.as_of
    )
    return conform_to_schema(new_rows, batch.tables["trip"])


def build_trip_patch(batch: Batch) -> Patch:
    """Build the patch that applies the batch's status changes to existing trips."""
    changes = _get_status_changes(batch)
    return Patch(
        lambda trips: semi_join(trips, changes, "trip_id"),
        partial(final_trips, batch=batch),
    )


def final_trips(trips: DataFrame, batch: Batch) -> DataFrame:
    """Apply each trip's latest status change, and set `end_time` if the batch completed it."""
    changes = _get_status_changes(batch)
    trip_updates = changes.groupBy("trip_id").agg(
        max_by("set_to", "request_id").alias("new_status"),
        bool_or(col("set_to") == "COMPLETED").alias("completed"),
    )
    end_time = when(col("completed"), second_of_day(batch.as_of)).otherwise(
        col("end_time")
    )
    return (
        trips.join(trip_updates, "trip_id", "left")
        .withColumns({"status": coalesce("new_status", "status"), "end_time": end_time})
        .select(*trips.columns)
    )


def logged_delays(batch: Batch) -> DataFrame:
    """Return the new `delay_log` rows."""
    new_rows = batch.accepted["report_delay"].drop("request_id", "outcome")
    new_rows = new_rows.withColumnRenamed("reason", "delay_reason")
    return apply_defaults(new_rows, "delay_log", batch.as_of)


def added_duties(batch: Batch) -> DataFrame:
    """Return the new `schedules` entries."""
    new_rows = batch.accepted["schedule_driver"].drop("request_id", "outcome")
    return new_rows.withColumnRenamed("driver_id", "person_id")


def _get_status_changes(batch: Batch) -> DataFrame:
    return union_all(
        batch.accepted[request_type].select(
            "trip_id", "request_id", lit(status).alias("set_to")
        )
        for request_type, status in STATUS_BY_REQUEST_TYPE.items()
        if request_type in batch.accepted
    )
