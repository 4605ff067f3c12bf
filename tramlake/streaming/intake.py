"""Ingest delay reports, passenger counts and GPS records that carry sender-assigned ids."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct

from tramlake.functions import checks
from tramlake.functions.statuses import is_accepted
from tramlake.model.schema import get_record_key
from tramlake.operators.changes.admission import (
    get_referenced_keys,
    with_reference_checks,
)
from tramlake.operators.changes.batch import assign_outcome
from tramlake.operators.rules.defaults import next_id, number_accepted_rows
from tramlake.plans.concurrent import run_concurrently
from tramlake.plans.joins import union_all
from tramlake.plans.lineage import materialize
from tramlake.sources.revision import ChangeSet, Revision
from tramlake.streaming.ingest import get_quarantine_table_name
from tramlake.streaming.notices import build_notifications, build_delay_notices

LOG_TABLES = ("delay_log", "capacity_log", "vehicle_log")
INTAKE_TABLE = "log_intake"


def union_log_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """Union the log feeds into one stream with a struct column per log."""
    return union_all(
        feed.select(struct("*").alias(name)) for name, feed in feeds.items()
    )


def ingest_logs(batch: DataFrame, revision: Revision, as_of: datetime) -> None:
    """Append valid new rows with generated ids, along with notifications for the accepted delays."""
    validated_logs = run_concurrently(
        revision.spark,
        [partial(_validate_new_rows, batch, name, revision) for name in LOG_TABLES],
    )
    appends, audit_records = {}, []
    for name, validated in zip(LOG_TABLES, validated_logs):
        [key] = get_record_key(name)
        accepted = validated.filter(is_accepted()).withColumn(key, col("log_id"))
        appends[name] = accepted.drop("outcome", "log_id")
        appends[get_quarantine_table_name(name)] = validated.filter(
            ~is_accepted()
        ).drop("log_id")
        audit_columns = [
            f"'{name}' AS table_name",
            f"{key} AS source_id",
            "outcome",
            "log_id",
        ]
        audit_records.append(validated.selectExpr(*audit_columns))

    notifications = build_notifications(
        build_delay_notices(appends["delay_log"], revision, as_of), revision
    )
    counts = notifications.groupBy("delay_log_id").count().toDF("log_id", "notices")
    audit_records[0] = (
        audit_records[0]
        .join(counts, "log_id", "left")
        .select(*audit_records[0].columns, "notices")
    )
    appends |= {
        "notifications": notifications,
        INTAKE_TABLE: union_all(audit_records).fillna(0, ["notices"]),
    }
    revision.write(ChangeSet(appended=appends))


def _validate_new_rows(batch: DataFrame, name: str, revision: Revision) -> DataFrame:
    """Validate a log's rows with unseen source ids, adding `outcome` and, if accepted, `log_id`."""
    tables, [key] = revision.tables, get_record_key(name)
    rows = materialize(batch.filter(isnotnull(name)).select(f"{name}.*").distinct())
    if INTAKE_TABLE in revision.store:
        # Source ids increase, so this range filter lets Spark skip nearly all earlier audit records.
        in_range = col("source_id").between(*rows.agg(F.min(key), F.max(key)).first())
        processed = revision.store.read(INTAKE_TABLE).filter(
            (col("table_name") == name) & in_range
        )
        rows = materialize(
            rows.join(processed, col(key) == col("source_id"), "left_anti")
        )

    checked, unknown_references = with_reference_checks(
        rows, get_referenced_keys(name, tables)
    )
    rules = checks.build_checks("NOT_ALLOWED", "OUT_OF_RANGE", only=[name])
    rejection_conditions = {
        "BAD_VALUE": checks.any_of(rule.broken for rule in rules),
        "UNKNOWN_REFERENCE": checks.any_of(unknown_references.values()),
    }
    validated = materialize(
        assign_outcome(checked, rejection_conditions).select(*rows.columns, "outcome")
    )
    first_id = revision.next_id(name)
    if name == "delay_log" and first_id == 1:
        # Avoid reusing delay ids that existing notifications still reference.
        first_id = max(first_id, next_id(tables, "notifications", "delay_log_id"))
    return number_accepted_rows(validated, key, "log_id", first_id)
