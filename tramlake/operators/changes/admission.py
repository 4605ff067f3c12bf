"""Validate typed rows against all declared constraints for insertion into a table or child list."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bool_or, col, expr, isnull

from tramlake.functions import checks
from tramlake.functions.statuses import is_accepted
from tramlake.model import schema
from tramlake.model.references import MAIN_REFERENCES, OTHER_REFERENCES
from tramlake.operators.changes.batch import assign_outcome_once_per_key
from tramlake.operators.rules.defaults import apply_defaults, assign_surrogate_keys
from tramlake.operators.rules.expiry import expire_passes, expire_tickets
from tramlake.operators.rules.screens import is_out_of_service, get_vehicle_statuses
from tramlake.plans.joins import semi_join, flag_requested_keys, flag_existing_keys
from tramlake.sources.revision import conform_to_schema
from tramlake.sources.tables import Tables

EXPIRY_HANDLERS = {"ticket": expire_tickets, "passes": expire_passes}

# Rows with lookup columns added, and rejection reasons mapped to conditions in priority order.
CheckedRows = tuple[DataFrame, dict[str, Column]]


def validate_new_rows(
    df: DataFrame, name: str, tables: Tables, as_of: datetime
) -> DataFrame:
    """Normalize and validate new rows for a table or child list, adding an `outcome` column.

    Omitted columns get their defaults, and outdated tickets and passes expire. A rejection reports
    the first violated rule and its column, e.g. "UNKNOWN trip_id" or "OUT_OF_RANGE payments.amount".
    Among valid rows with the same new key, the lowest `request_id` is ACCEPTED and the rest are
    ID_TAKEN. If a surrogate key column is omitted, accepted rows get the next ids in sequence.
    """
    key = schema.get_record_key(name)
    needs_surrogate_key = name in schema.SERIAL and key[0] not in df.columns
    df = normalize_new_rows(df, name, tables, as_of)
    checked, rejection_rules = check_new_rows(df, name, tables, as_of)
    if needs_surrogate_key:
        del rejection_rules[f"MISSING {key[0]}"]
    validated = assign_outcome_once_per_key(
        checked, rejection_rules, key, repeat="ID_TAKEN"
    )
    validated = validated.select(*df.columns, "outcome")
    if name == "schedules":
        validated = _reject_double_bookings(validated, tables)
    return (
        assign_surrogate_keys(validated, tables, name, *key)
        if needs_surrogate_key
        else validated
    )


def normalize_new_rows(
    df: DataFrame, name: str, tables: Tables, as_of: datetime
) -> DataFrame:
    """Apply defaults, conform the rows to the table schema and expire outdated records."""
    df = conform_to_schema(apply_defaults(df, name, as_of), tables[name])
    return EXPIRY_HANDLERS[name](df, as_of) if name in EXPIRY_HANDLERS else df


def check_new_rows(
    df: DataFrame, name: str, tables: Tables, as_of: datetime
) -> CheckedRows:
    """Check each row against declared constraints and stored tables, but not other new rows."""
    key = schema.get_record_key(name)
    required = (
        schema.get_table_key(name)
        if name in schema.LISTS
        else schema.TABLES[name].required
    )
    referenced_keys = get_referenced_keys(name, tables)
    if name in schema.LISTS:
        referenced_keys.append(tables.fields(schema.get_source_table(name)))
    checked, violations = _with_rule_checks(df, name, referenced_keys, as_of)
    rejection_rules = {
        f"MISSING {column}": isnull(column) for column in (*key, *required)
    } | violations

    for child in schema.get_child_lists(name):
        entries = df.selectExpr("request_id", f"inline(array_compact({child}))")
        entries, child_rules = _with_rule_checks(
            entries, child, get_referenced_keys(child, tables), as_of
        )
        if child_rules:
            violation_flags = array(
                *[bool_or(condition) for condition in child_rules.values()]
            )
            invalid_by_request = entries.filter(
                checks.any_of(child_rules.values())
            ).groupBy("request_id")
            checked = checked.join(
                invalid_by_request.agg(violation_flags.alias(f"{child}_faults")),
                "request_id",
                "left",
            )
            for index, reason in enumerate(child_rules):
                rejection_rules[reason.replace(" ", f" {child}.")] = col(
                    f"{child}_faults"
                )[index]

    if name == "trip":
        vehicles = semi_join(get_vehicle_statuses(tables), df, "vehicle_id")
        checked = checked.join(vehicles, "vehicle_id", "left")
        rejection_rules["VEHICLE_NOT_ACTIVE"] = is_out_of_service()
    existing_keys = semi_join(tables.filled(name, *key).select(*key), df).distinct()
    return flag_existing_keys(checked, id_taken=existing_keys), rejection_rules | {
        "ID_TAKEN": col("id_taken")
    }


def with_reference_checks(
    df: DataFrame, referenced_keys: Sequence[DataFrame]
) -> CheckedRows:
    """Add foreign key lookups and their rejection rules. A key with any null column passes."""
    keys_by_flag = {f"{keys.columns[0]}_known": keys for keys in referenced_keys}
    rejection_rules = {
        f"UNKNOWN {keys.columns[0]}": ~(
            checks.any_of(map(isnull, keys.columns)) | col(flag)
        )
        for flag, keys in keys_by_flag.items()
    }
    return flag_requested_keys(df, **keys_by_flag), rejection_rules


def get_referenced_keys(name: str, tables: Tables) -> list[DataFrame]:
    """Return the valid values of each foreign key, aliased to the referencing column names."""
    return [
        tables.keys(reference.target).toDF(*reference.columns)
        for reference in MAIN_REFERENCES + OTHER_REFERENCES
        if reference.table == name
    ]


def _with_rule_checks(
    df: DataFrame, name: str, referenced_keys: Sequence[DataFrame], as_of: datetime
) -> CheckedRows:
    constraints = checks.build_checks(as_of=as_of, only=[name])
    checked, reference_rules = with_reference_checks(df, referenced_keys)
    return (
        checked,
        {f"{check.rule} {check.column}": check.broken for check in constraints}
        | reference_rules,
    )


def _reject_double_bookings(validated: DataFrame, tables: Tables) -> DataFrame:
    """Reject otherwise accepted schedule entries whose driver is already on duty that day."""
    booking_key = ["person_id", "schedule_date"]
    checked = flag_requested_keys(
        validated.withColumns({"sound": is_accepted(), "so_far": col("outcome")}),
        drives=tables.keys("driver"),
        on_duty=tables.filled("schedules", "schedule_date").distinct(),
    )
    rejection_rules = {
        "EXEMPT": expr("NOT (sound AND drives)"),
        "DOUBLE_BOOKED": col("on_duty"),
    }
    return (
        assign_outcome_once_per_key(
            checked, rejection_rules, booking_key, repeat="DOUBLE_BOOKED"
        )
        .withColumn("outcome", expr("if(outcome = 'EXEMPT', so_far, outcome)"))
        .select(*validated.columns)
    )
