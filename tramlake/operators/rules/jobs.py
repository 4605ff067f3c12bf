"""Job entry points that apply the business rules to a directory of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tramlake.functions.clock import EXTRACT_TIME
from tramlake.functions.statuses import ACCEPTED
from tramlake.operators.rules import expiry, notices, screens
from tramlake.sources.revision import ChangeSet, Revision
from tramlake.sources.store import Store
from tramlake.sources.tables import open_tables


def expire_tickets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Expire outdated tickets, publish the changes and return the old and new statuses."""
    revision = Revision(spark, input_dir, output_dir)
    tickets = revision.tables["ticket"].withColumn("old_status", col("status"))
    updated_tickets = expiry.expire_tickets(tickets, as_of)
    revision.publish(
        ChangeSet({"ticket": expiry.build_expiry_patches(as_of)["ticket"]})
    )
    return updated_tickets.select("ticket_id", "purchase_date", "old_status", "status")


def expire_passes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Expire outdated passes, publish the changes and return the old and new statuses."""
    revision = Revision(spark, input_dir, output_dir)
    passes = revision.tables["passes"].withColumn("old_status", col("status"))
    updated_passes = expiry.expire_passes(passes, as_of)
    revision.publish(
        ChangeSet({"passes": expiry.build_expiry_patches(as_of)["passes"]})
    )
    return updated_passes.selectExpr(
        "person_id AS passenger_id", "pass_id", "end_date", "old_status", "status"
    )


def delay_notifications(
    spark: SparkSession, input_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Build a notification per logged delay and valid ticket holder, e.g. after an outage."""
    tables = open_tables(spark, input_dir)
    return notices.delay_notifications(tables["delay_log"], tables, as_of)


def screen_driver_double_booking(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate roster entries by driver and date.

    Publishes `accepted_roster` and `rejected_roster`, and returns every entry's outcome.
    """
    roster = (
        open_tables(spark, input_dir)
        .entries("schedules", of_owner=["person_role"])
        .filter("person_role = 'DRIVER'")
        .withColumnRenamed("person_id", "driver_id")
        .drop("person_role")
    )
    validated = _split_and_publish(
        screens.screen_double_bookings(roster), "roster", output_dir
    )
    return validated.select(
        "driver_id", "schedule_id", "trip_id", "schedule_date", "outcome"
    )


def screen_inactive_vehicles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reject trips assigned to an out-of-service vehicle.

    Publishes `accepted_trips` and `rejected_trips`, and returns every trip's outcome.
    """
    tables = open_tables(spark, input_dir)
    validated = screens.screen_inactive_vehicles(tables["trip"], tables)
    return _split_and_publish(validated, "trips", output_dir).select(
        "trip_id", "vehicle_id", "vehicle_status", "outcome"
    )


def _split_and_publish(
    validated: DataFrame, name: str, output_dir: str | None
) -> DataFrame:
    draft = Store(validated.sparkSession, output_dir).draft()
    stored = draft.sort_out(validated, ACCEPTED, f"accepted_{name}", f"rejected_{name}")
    draft.publish()
    return stored
