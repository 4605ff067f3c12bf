"""Parse and validate raw JSON records using their target tables' defaults and constraints."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    map_contains_key,
    when,
)

from tramlake.functions import checks
from tramlake.functions.payloads import (
    UNSIGNED_PATTERN,
    json_object,
    parse_date,
    parse_decimal,
)
from tramlake.model.constraints import PAST_DATES
from tramlake.operators.changes.batch import assign_outcome, assign_outcome_once_per_key
from tramlake.operators.rules.defaults import get_column_default
from tramlake.operators.rules.expiry import expire_passes
from tramlake.plans.joins import flag_requested_keys
from tramlake.plans.lineage import materialize
from tramlake.sources.tables import Tables

Parser = Callable[[Column], Column] | None

# The JSON fields of each record type, mapped to their parsers (None for plain strings).
PASSENGER_FIELDS: dict[str, Parser] = {
    "passenger_id": None,
    "first_name": None,
    "last_name": None,
    "email": None,
    "phone": None,
    "date_of_birth": parse_date,
    "registration_date": parse_date,
    "passenger_type": None,
}
FUEL_FIELDS: dict[str, Parser] = {
    "vehicle_id": None,
    "fuel_amount": partial(parse_decimal, decimal_type="decimal(8,2)"),
    "fuel_cost": partial(parse_decimal, decimal_type="decimal(10,2)"),
    "fuel_date": parse_date,
    "mileage": partial(parse_decimal, decimal_type="decimal(10,2)"),
}
PASS_FIELDS: dict[str, Parser] = {
    "pass_id": None,
    "passenger_id": None,
    "pass_type": None,
    "start_date": parse_date,
    "end_date": parse_date,
    "price": partial(
        parse_decimal, decimal_type="decimal(8,2)", pattern=UNSIGNED_PATTERN
    ),
    "status": None,
}


def parse_records(
    requests: DataFrame, record_type: str, fields: Mapping[str, Parser], as_of: datetime
) -> DataFrame:
    """Parse `payload` into typed columns. Missing keys get defaults; explicit nulls are preserved.

    `bad_json` flags payloads that are not JSON objects, and `unreadable` flags those with a value
    that fails to parse. The result is materialized to avoid reparsing it for each lookup.
    """
    # Using a generator (explode) stops Spark from reparsing the payload in each downstream condition.
    parsed = requests.withColumn("_object", explode(array(json_object(col("payload")))))
    extracted = parsed.withColumns(
        {
            key: when(map_contains_key("_object", key), col("_object")[key]).otherwise(
                get_column_default(record_type, key, as_of).cast("string")
            )
            for key in fields
        }
    )
    typed_columns = {key: parse(col(key)) for key, parse in fields.items() if parse}
    parse_failures = [
        isnotnull(key) & value.isNull() for key, value in typed_columns.items()
    ]
    error_flags = {
        "bad_json": isnull("_object"),
        "unreadable": checks.any_of(parse_failures),
    }
    return materialize(
        extracted.withColumns(typed_columns | error_flags).drop("_object")
    )


def validate_passengers(
    requests: DataFrame, tables: Tables, as_of: datetime
) -> DataFrame:
    """Validate passenger records, accepting the first valid record for each new id."""
    records = parse_records(requests, "passenger", PASSENGER_FIELDS, as_of)
    checked = flag_requested_keys(
        records.withColumn("person_id", col("passenger_id")),
        id_taken=tables["person"].select("person_id"),
    )
    required = ["person_id", "first_name", "last_name"]
    rejection_rules = {
        "BAD_JSON": col("bad_json"),
        "MISSING": checks.any_of(isnull(column) for column in required),
        "TOO_LONG": checks.any_of(
            checks.too_long("person", c) for c in [*required, "email"]
        ),
        "BAD_DATE": col("unreadable")
        | checks.any_of(
            checks.is_future_date(column, as_of) for column in PAST_DATES["person"]
        ),
        "BAD_EMAIL": checks.malformed("person", "email"),
        "BAD_PHONE": checks.malformed("person", "phone"),
        "BAD_TYPE": checks.not_allowed("person", "passenger_type"),
        "ID_TAKEN": col("id_taken"),
    }
    validated = assign_outcome_once_per_key(
        checked, rejection_rules, ["person_id"], repeat="ID_TAKEN"
    )
    return validated.select(*requests.columns, "outcome", *PASSENGER_FIELDS)


def validate_refuellings(
    requests: DataFrame, tables: Tables, as_of: datetime
) -> DataFrame:
    """Validate refuelling records. Numbers are rounded to two decimals before range checks."""
    checked = flag_requested_keys(
        parse_records(requests, "fuel_logs", FUEL_FIELDS, as_of),
        vehicle_known=tables["vehicle"].select("vehicle_id"),
    )
    range_checks = checks.build_checks("OUT_OF_RANGE", only=["fuel_logs"])
    rejection_rules = {
        "BAD_JSON": col("bad_json"),
        "BAD_VALUE": col("unreadable"),
        "OUT_OF_RANGE": checks.any_of(check.broken for check in range_checks),
        "UNKNOWN_VEHICLE": ~col("vehicle_known"),
    }
    return assign_outcome(checked, rejection_rules).select(
        *requests.columns, "outcome", *FUEL_FIELDS
    )


def validate_passes(requests: DataFrame, tables: Tables, as_of: datetime) -> DataFrame:
    """Validate passes and expire those that have ended. Accept the first valid one per new id."""
    checked = flag_requested_keys(
        expire_passes(parse_records(requests, "passes", PASS_FIELDS, as_of), as_of),
        passenger_known=tables.people("PASSENGER").select("passenger_id"),
        id_taken=tables.filled("passes", "pass_id").select("pass_id").distinct(),
    )
    violations = [
        col("unreadable"),
        checks.bad_id("pass_id"),
        checks.reversed_period("passes", "start_date"),
        checks.not_allowed("passes", "pass_type"),
        checks.not_allowed("passes", "status"),
    ]
    rejection_rules = {
        "BAD_JSON": col("bad_json"),
        "BAD_VALUE": checks.any_of(violations),
        "UNKNOWN_PASSENGER": ~col("passenger_known"),
        "ID_TAKEN": col("id_taken"),
    }
    validated = assign_outcome_once_per_key(
        checked, rejection_rules, ["pass_id"], repeat="ID_TAKEN"
    )
    return validated.select(*requests.columns, "outcome", *PASS_FIELDS)
