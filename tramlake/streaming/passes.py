"""Validate and ingest subscription passes as their import requests arrive."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tramlake.functions.statuses import is_accepted
from tramlake.operators.changes.imports import PASS_FIELDS, validate_passes
from tramlake.plans.joins import semi_join, union_all
from tramlake.plans.lineage import materialize
from tramlake.sources.revision import ChangeSet, Patch, Revision
from tramlake.sources.store import Store

ACCEPTED_PASSES_TABLE = "imported_passes"
QUARANTINE_TABLE = "pass_quarantine"


def filter_pass_requests(requests: DataFrame) -> DataFrame:
    """Return the id and payload of each pass import request."""
    return requests.filter("request_type = 'import_pass'").select(
        "request_id", "payload"
    )


def ingest_passes(requests: DataFrame, revision: Revision, as_of: datetime) -> None:
    """Append valid passes from new requests to `passes` and quarantine the other payloads.

    Conflicts on a pass id are resolved in favor of the valid request with the lowest `request_id`,
    regardless of arrival order. If that request arrives late, the previously accepted pass is
    quarantined. This is the only case in which existing data is rewritten.
    """
    store = revision.store
    tables = revision.tables
    changes = ChangeSet()
    new_requests, existing = requests.distinct(), None
    if ACCEPTED_PASSES_TABLE in store:
        existing = store.read(ACCEPTED_PASSES_TABLE)
        new_requests = new_requests.join(
            semi_join(read_pass_outcomes(store), new_requests, "request_id"),
            "request_id",
            "anti",
        )
        tables = tables.replace(
            passes=tables["passes"].join(existing, "pass_id", "left_anti")
        )
    validated = materialize(validate_passes(new_requests, tables, as_of))
    accepted = validated.filter(is_accepted())
    rejected = validated.filter(~is_accepted())
    if existing is not None:
        _, superseded = _resolve_pass_id_conflicts(existing, accepted)
        accepted, duplicates = _resolve_pass_id_conflicts(
            accepted, semi_join(existing, accepted, "pass_id")
        )
        rejected = union_all([rejected, duplicates, superseded])
        if not superseded.isEmpty():
            changes.patched["passes"] = delete_patch = Patch(
                lambda df: semi_join(df, superseded, "pass_id"),
                lambda df: df.join(superseded, "pass_id", "left_anti").select(
                    *df.columns
                ),
            )
            revision.draft.replace(ACCEPTED_PASSES_TABLE, delete_patch.apply(existing))
    changes.appended = {
        "passes": accepted.select(*PASS_FIELDS).withColumnRenamed(
            "passenger_id", "person_id"
        ),
        ACCEPTED_PASSES_TABLE: accepted,
        QUARANTINE_TABLE: rejected.select("request_id", "payload", "outcome"),
    }
    revision.write(changes)


def read_pass_outcomes(store: Store) -> DataFrame:
    """Read every processed request with its outcome and, if accepted, the stored pass."""
    processed = union_all(
        [store.read(ACCEPTED_PASSES_TABLE), store.read(QUARANTINE_TABLE)]
    )
    return processed.select("request_id", "outcome", *PASS_FIELDS)


def _resolve_pass_id_conflicts(
    passes: DataFrame, other_passes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split passes into (retained, rejected), rejecting those whose id is taken by a lower `request_id`."""
    joined = passes.join(
        other_passes.selectExpr("pass_id", "request_id AS rival"), "pass_id", "left"
    )
    retained = joined.filter("rival IS NULL OR rival > request_id").select(
        *passes.columns
    )
    return retained, joined.filter("rival < request_id").withColumn(
        "outcome", lit("ID_TAKEN")
    )
