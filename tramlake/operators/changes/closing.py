"""End-of-day processing: apply requests, expire outdated records, then refresh reports."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from tramlake.operators.changes.announcements import get_request_notifications
from tramlake.operators.changes.replay import VALIDATORS, apply_pending_requests
from tramlake.operators.olap.warehouse import write_snapshots
from tramlake.operators.reports.catalog import reports
from tramlake.operators.rules.expiry import build_expiry_patches
from tramlake.plans.concurrent import run_concurrently
from tramlake.sources.revision import ChangeSet, Revision

TICKET_STATUSES = ("VALID", "USED", "EXPIRED", "REFUNDED")


def close_day(revision: Revision, as_of: datetime) -> None:
    """Run requests, expiry and reports, each on the previous step's output, and publish once.

    Requests run first, so an old ticket can still trigger a notification, be used or be refunded
    before it expires.
    """
    apply_pending_requests(revision, VALIDATORS, as_of)
    revision.write(ChangeSet(build_expiry_patches(as_of)))
    tables, draft = revision.tables, revision.draft
    write_tasks = [
        partial(draft.replace, name, build(tables))
        for name, build in reports(as_of).items()
    ]
    watermarks, *_ = run_concurrently(
        revision.spark, [partial(write_snapshots, tables, draft), *write_tasks]
    )
    revision.marks |= watermarks
    revision.publish()


def summarize_trips(revision: Revision) -> DataFrame:
    """Return each trip's status, ticket counts by status, notification count and snapshot metrics."""
    tables = revision.tables
    counts = {
        f"{s.lower()}_tickets": count_if(col("status") == s) for s in TICKET_STATUSES
    }
    trips = tables["trip"].select("trip_id", "status", "end_time")
    for trip_metrics in (
        tables["ticket"]
        .groupBy("trip_id")
        .agg(*[expr.alias(name) for name, expr in counts.items()]),
        get_request_notifications(tables)
        .groupBy("trip_id")
        .agg(count("*").alias("notices")),
        revision.read("trip_delays").select("trip_id", "total_delay_records"),
        revision.read("fact_transport").select("trip_id", "passengers"),
    ):
        trips = trips.join(trip_metrics, "trip_id", "left")
    return trips.fillna(0, [*counts, "notices"])
