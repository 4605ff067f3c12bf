"""Validate an extract's trips and their child rows, recording a reason for each rejected row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tramlake.functions import checks
from tramlake.functions.labels import first_match
from tramlake.plans.joins import flag_existing_keys
from tramlake.plans.lineage import materialize
from tramlake.sources.tables import Tables

LOADED = "LOADED"
PARENT_TABLES = ("route", "vehicle", "person")
CHILD_TABLES = ("stop_time", "ticket", "delay_log", "capacity_log")


def validate_trips(tables: Tables) -> DataFrame:
    """Add an outcome to each trip: BAD_VALUE, NO_PARENT (route, vehicle or driver) or LOADED."""
    trips_df = tables["trip"]
    flagged_df = flag_existing_keys(
        trips_df,
        route_known=tables.keys("route"),
        vehicle_known=tables.keys("vehicle"),
        driver_known=tables.keys("driver").toDF("driver_id"),
    )
    rejection_rules = {
        "BAD_VALUE": _has_bad_value("trip"),
        "NO_PARENT": expr("NOT (route_known AND vehicle_known AND driver_known)"),
    }
    return flagged_df.select(
        *trips_df.columns, first_match(rejection_rules, LOADED).alias("outcome")
    )


def validate_child_rows(
    tables: Tables, table_name: str, validated_trips_df: DataFrame
) -> DataFrame:
    """Add an outcome to each child row: BAD_VALUE, NO_PARENT, PARENT_REJECTED or LOADED.

    The rows are joined only to missing or rejected trip ids. These are normally few enough to
    broadcast, which avoids shuffling the child table.
    """
    child_df = tables[table_name]
    invalid_trip_ids_df = materialize(
        child_df.select("trip_id")
        .distinct()
        .join(validated_trips_df, "trip_id", "left")
        .filter(~col("outcome").eqNullSafe(LOADED))
        .selectExpr("trip_id", "outcome IS NULL AS unknown")
    )
    rejection_rules = {
        "BAD_VALUE": _has_bad_value(table_name),
        "NO_PARENT": col("unknown"),
        "PARENT_REJECTED": ~col("unknown"),
    }
    return child_df.join(invalid_trip_ids_df, "trip_id", "left").select(
        *child_df.columns, first_match(rejection_rules, LOADED).alias("outcome")
    )


def _has_bad_value(table_name: str) -> Column:
    value_checks = checks.build_checks("NOT_ALLOWED", "OUT_OF_RANGE", only=[table_name])
    return checks.any_of(check.broken for check in value_checks)
