"""Jobs that audit a directory of tables and apply the deletes and renames in its request log.

The maintenance jobs publish all changed tables atomically, together with a ledger of processed
requests, so reruns are idempotent.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tramlake.functions.clock import EXTRACT_TIME
from tramlake.functions.numbers import zero_if_null
from tramlake.functions.statuses import is_accepted
from tramlake.model.references import ENTITIES, OTHER_REFERENCES
from tramlake.operators.integrity import audits, maintenance
from tramlake.operators.integrity.key_requests import apply_key_requests
from tramlake.operators.integrity.maintenance import DELETED
from tramlake.operators.integrity.upkeep import apply_maintenance
from tramlake.operators.rules.screens import screen_vehicle_deletes
from tramlake.plans.joins import lookup, union_all
from tramlake.plans.lineage import materialize
from tramlake.sources.revision import ChangeSet, Revision, get_ledger_table_name
from tramlake.sources.tables import Tables, open_tables


def audit_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find missing required values and strings that exceed their length limit."""
    return audits.audit_columns(open_tables(spark, input_dir))


def audit_primary_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate primary keys, distinguishing exact duplicates from conflicting versions."""
    return audits.audit_primary_keys(open_tables(spark, input_dir))


def audit_foreign_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find orphaned foreign keys among those that the views and reports rely on."""
    return audits.audit_foreign_keys(open_tables(spark, input_dir))


def audit_secondary_references(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find orphaned foreign keys to zones, vehicle types, discounts, shifts and delays."""
    return audits.audit_foreign_keys(open_tables(spark, input_dir), OTHER_REFERENCES)


def audit_formats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find malformed emails, phone numbers, licence numbers and registrations."""
    return audits.audit_formats(open_tables(spark, input_dir))


def audit_enums(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find statuses and types that are not among their allowed values."""
    return audits.audit_enums(open_tables(spark, input_dir))


def audit_ranges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find amounts, counts and percentages outside their allowed range."""
    return audits.audit_ranges(open_tables(spark, input_dir))


def audit_dates(
    spark: SparkSession, input_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Find periods that end before they start, and birth and registration dates in the future."""
    return audits.audit_dates(open_tables(spark, input_dir), as_of)


def delete_trips(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested trips and count the cascaded stop times, logs and roster entries.

    A trip with a ticket or complaint is BLOCKED. Notifications are kept, with references nulled.
    """
    tables_by_column = {
        "stop_times": "stop_time",
        "delay_rows": "delay_log",
        "capacity_rows": "capacity_log",
        "gps_rows": "vehicle_log",
        "roster_entries": "schedules",
        "notifications_cleared": "notifications",
    }
    return _apply_pending_deletes(
        Revision(spark, input_dir, output_dir),
        "trip",
        lambda validated_df, effects_df, _: _with_counts(
            validated_df, effects_df, "rows", tables_by_column
        ),
    )


def delete_stops(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested stops, and count the optional references set to null for each.

    A stop referenced by a timetable or a transfer is BLOCKED.
    """
    tables_by_column = {
        "route_refs": "route",
        "ticket_refs": "ticket",
        "delay_refs": "delay_log",
        "capacity_refs": "capacity_log",
        "gps_refs": "vehicle_log",
    }
    return _apply_pending_deletes(
        Revision(spark, input_dir, output_dir),
        "stop",
        lambda validated_df, effects_df, _: _with_counts(
            validated_df, effects_df, "references", tables_by_column
        ),
    ).withColumnRenamed("vehicle_type_id", "stop_vt")


def delete_vehicles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested vehicles, unless they have active trips or any other history."""
    return _apply_pending_deletes(
        Revision(spark, input_dir, output_dir),
        "vehicle",
        lambda validated_df, _, tables: screen_vehicle_deletes(validated_df, tables),
    )


def rename_stops(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the ids of the requested stops in every table, and count the references changed."""
    revision = Revision(spark, input_dir, output_dir)
    if revision.has_handled(["rename_stop"]):
        revision.publish()
        return revision.read(get_ledger_table_name("rename_stop"))

    key_columns = ENTITIES["stop"].key
    requests_df = revision.pending("rename_stop").withColumns(
        {"vehicle_type_id": col("stop_vt"), "new_vehicle_type_id": col("stop_vt")}
    )
    validated_df = materialize(
        maintenance.validate_key_changes(requests_df, "stop", revision.tables)
    )
    accepted_df = validated_df.filter(is_accepted())
    rewrite = maintenance.change_keys(accepted_df, "stop", revision.tables)
    reference_counts_df = rewrite.effects.groupBy(*key_columns).agg(
        F.sum("references").alias("changed")
    )
    outcomes_df = lookup(validated_df, reference_counts_df, key_columns).select(
        "request_id",
        "stop_id",
        "stop_vt",
        "new_stop_id",
        "outcome",
        zero_if_null(when(is_accepted(), col("changed"))).alias("references_changed"),
    )
    revision.publish(rewrite.edits, {"rename_stop": outcomes_df})
    return revision.read(get_ledger_table_name("rename_stop"))


def maintain_references_any_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete and re-key the rows listed in `key_request`, preserving referential integrity.

    Returns each request's outcome, with the number of rows that it changed in each table.
    """
    return apply_key_requests(Revision(spark, input_dir, output_dir))


def maintain_references(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    delete: Sequence[str] = (),
    rekey: Sequence[str] = (),
) -> DataFrame:
    """Delete, then re-key, rows of any tables, enforcing all RESTRICT, CASCADE and SET NULL rules.

    Each `delete` or `rekey` item has the form `entity=path`, such as `fare_rule=old_fares.parquet`.
    A `delete` file contains the entity's key columns. A `rekey` file also contains them prefixed
    with `new_`, and a `request_id` used to resolve conflicts.
    """

    def read_key_files(arguments: Sequence[str]) -> dict[str, DataFrame]:
        paths = dict(argument.split("=", 1) for argument in arguments)
        return {entity: spark.read.parquet(path) for entity, path in paths.items()}

    return apply_maintenance(
        Revision(spark, input_dir, output_dir),
        read_key_files(delete),
        read_key_files(rekey),
    )


def _apply_pending_deletes(
    revision: Revision,
    entity: str,
    build_report: Callable[[DataFrame, DataFrame, Tables], DataFrame],
) -> DataFrame:
    """Apply an entity's pending deletes, then publish a per-key report and the rejected keys.

    The report is cumulative across runs. A deleted key keeps its report row, and a rejected key is
    revalidated when it is requested again.
    """
    request_type = f"delete_{entity}"
    report_name = f"{entity}_deletions"
    if not revision.has_handled([request_type]):
        tables = revision.tables
        key_columns = list(ENTITIES[entity].key)
        is_deleted = col("outcome") == DELETED
        previous_reports = []
        requests_df = candidates_df = revision.pending(request_type).toDF(
            "request_id", *key_columns
        )
        if report_name in revision:
            candidates_df = requests_df.join(
                revision.read(report_name).filter(is_deleted), key_columns, "left_anti"
            )
            previous_reports = [
                revision.read(report_name).join(candidates_df, key_columns, "left_anti")
            ]
        validated_df = materialize(
            maintenance.validate_deletes(candidates_df, entity, tables)
        )
        rewrite = maintenance.delete_rows(
            validated_df.filter(is_deleted), entity, tables
        )
        report_df = union_all(
            [build_report(validated_df, rewrite.effects, tables), *previous_reports]
        )
        revision.write(
            rewrite.edits.beside(ChangeSet(reports={report_name: report_df}))
        )

        outcomes_df = revision.read(report_name).select(*key_columns, "outcome")
        ledger_entries = {
            get_ledger_table_name(request_type): requests_df.join(
                outcomes_df, key_columns, "left"
            )
        }
        revision.write(
            ChangeSet(
                {},
                ledger_entries,
                {f"refused_{report_name}": outcomes_df.filter(~is_deleted)},
            )
        )
    revision.publish()
    return revision.read(report_name)


def _with_counts(
    validated_df: DataFrame,
    effects_df: DataFrame,
    metric_column: str,
    tables_by_column: Mapping[str, str],
) -> DataFrame:
    key_columns = validated_df.columns[:-1]
    counts_df = effects_df.groupBy(*key_columns).agg(
        *[
            F.sum(when(col("table_name") == table, col(metric_column))).alias(column)
            for column, table in tables_by_column.items()
        ]
    )
    return validated_df.join(counts_df, key_columns, "left").fillna(
        0, list(tables_by_column)
    )
