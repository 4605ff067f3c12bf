"""Apply any mix of dispatch and sales requests as a single batch."""

from collections.abc import Collection, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tramlake.functions.statuses import is_accepted
from tramlake.operators.changes import sales, trips
from tramlake.operators.changes.announcements import queued_notices
from tramlake.operators.changes.batch import Batch
from tramlake.operators.changes.receipts import build_receipts
from tramlake.operators.rules.defaults import assign_surrogate_keys
from tramlake.operators.rules.notices import NotificationTemplates
from tramlake.plans.concurrent import run_concurrently
from tramlake.plans.lineage import materialize
from tramlake.sources.revision import ChangeSet, Revision

# A request's outcome depends only on requests of the same type or of types in earlier stages, so
# four stages are enough to validate a log of any length and any interleaving.
VALIDATION_STAGES = (
    {"add_trip": trips.judge_new_trips, "assign_discount": sales.judge_grants},
    {
        "buy_ticket": sales.judge_purchases,
        "report_delay": trips.judge_delays,
        "schedule_driver": trips.judge_duties,
        "cancel_trip": trips.judge_cancellations,
    },
    {"complete_trip": trips.judge_completions},
    {"refund_ticket": sales.judge_refunds},
)
VALIDATORS = {
    request_type: validator
    for stage in VALIDATION_STAGES
    for request_type, validator in stage.items()
}

# Request types that need surrogate keys, mapped to the target table or list and its key column.
GENERATED_IDS = {
    "report_delay": ("delay_log", "delay_id"),
    "assign_discount": ("discounts", "passenger_discount_id"),
    "schedule_driver": ("schedules", "schedule_id"),
}


def apply_pending_requests(
    revision: Revision,
    request_types: Collection[str],
    as_of: datetime,
    store_prices: bool = False,
    single_notice: bool = False,
) -> None:
    """Apply the requests that no previous run has processed, and write the outcomes and changes."""
    if revision.has_handled(request_types):
        return
    templates = (
        NotificationTemplates(logged_delay=None)
        if single_notice
        else NotificationTemplates()
    )
    pending = run_concurrently(
        revision.spark, [partial(revision.pending, t) for t in request_types]
    )
    batch = Batch(revision.tables, as_of, store_prices, templates)
    outcomes, changes = apply_requests(dict(zip(request_types, pending)), batch)
    revision.write(changes, outcomes)


def apply_requests(
    requests: Mapping[str, DataFrame], batch: Batch
) -> tuple[dict[str, DataFrame], ChangeSet]:
    """Return the outcomes by request type and the change set for the accepted requests."""
    spark = batch.tables.spark
    validated: dict[str, DataFrame] = {}
    for stage in VALIDATION_STAGES:
        stage_types = [
            request_type for request_type in stage if request_type in requests
        ]
        outcomes = run_concurrently(
            spark,
            [partial(_validate_requests, t, requests[t], batch) for t in stage_types],
        )
        validated.update(zip(stage_types, outcomes))
        batch.accepted.update(
            {t: _filter_effective_requests(validated[t]) for t in stage_types}
        )
    changes = _build_edits(batch)
    return {
        t: build_receipts(t, df, batch, changes) for t, df in validated.items()
    }, changes


def _validate_requests(
    request_type: str, requests: DataFrame, batch: Batch
) -> DataFrame:
    """Validate requests and materialize the outcomes so that all derived tables are consistent."""
    validated = VALIDATORS[request_type](requests, batch)
    if request_type in GENERATED_IDS:
        return assign_surrogate_keys(
            validated, batch.tables, *GENERATED_IDS[request_type]
        )
    return materialize(validated)


def _filter_effective_requests(validated: DataFrame) -> DataFrame:
    return validated.filter(
        "trip_known" if "trip_known" in validated.columns else is_accepted()
    )


def _build_edits(batch: Batch) -> ChangeSet:
    """Build a change set that patches existing rows and appends new rows in their final state."""

    def has_any_type(*request_types: str) -> bool:
        return any(request_type in batch.accepted for request_type in request_types)

    changes = ChangeSet()
    if has_any_type(*trips.STATUS_BY_REQUEST_TYPE):
        changes.patched["trip"] = trips.build_trip_patch(batch)
    if has_any_type("complete_trip", "refund_ticket"):
        changes.patched["ticket"] = sales.build_ticket_patch(batch)
    if has_any_type("refund_ticket") and not batch.tables.is_nested("payments"):
        changes.patched["payments"] = sales.build_payment_patch(batch)

    for name, build_rows, request_types in (
        ("trip", trips.added_trips, ["add_trip"]),
        ("ticket", sales.bought_tickets, ["buy_ticket"]),
        ("delay_log", trips.logged_delays, ["report_delay"]),
        ("schedules", trips.added_duties, ["schedule_driver"]),
        ("discounts", sales.added_grants, ["assign_discount"]),
        ("refunds", sales.refunds, ["refund_ticket"]),
        ("notifications", queued_notices, ["report_delay", "cancel_trip"]),
    ):
        if has_any_type(*request_types):
            new_rows = build_rows(batch)
            if name in changes.patched:
                new_rows = changes.patched[name].apply(new_rows)
            changes.appended[name] = new_rows.drop("bought_by")
    return changes
