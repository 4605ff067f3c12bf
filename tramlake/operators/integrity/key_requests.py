"""Apply `key_request`, the log of delete and re-key requests for any table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tramlake.model.references import CODE_KINDS, ENTITIES
from tramlake.model.schema import column_types
from tramlake.operators.integrity.upkeep import (
    LOG_TABLE,
    MaintenanceStep,
    apply_in_waves,
)
from tramlake.sources.revision import Revision

ACTIONS = {"DELETE": "delete", "REKEY": "rekey"}

# Entities keyed by their name in the log. Only entities in earlier levels can block a delete.
DEPENDENCY_LEVELS = (
    {
        "ticket.payments": "payment",
        "stops.transfers": "transfer",
        "route.shape_points": "shape",
        "vehicle.fuel_logs": "refuelling",
        "person.passes": "pass",
        "person.discounts": "grant",
        "person.complaints": "complaint",
        "person.notifications": "notification",
        "person.schedules": "roster_entry",
        "stop_time": "call",
        "delay_log": "delay",
        "capacity_log": "passenger_count",
        "vehicle_log": "position",
    },
    {"ticket": "ticket"},
    {"trip": "trip"},
    {"route": "route", "vehicle": "vehicle", "person": "person", "stops": "stop"},
    {kind: kind for kind in CODE_KINDS},
)

# Re-key parent rows after any step that changes their nested lists, and vehicle types after stops.
WAVES = {
    "DELETE": DEPENDENCY_LEVELS,
    "REKEY": (
        DEPENDENCY_LEVELS[0] | DEPENDENCY_LEVELS[2],
        DEPENDENCY_LEVELS[1] | DEPENDENCY_LEVELS[3],
        DEPENDENCY_LEVELS[4],
    ),
}


def apply_key_requests(revision: Revision) -> DataFrame:
    """Apply the requests that are not yet in the maintenance log, and return that log.

    Deletes run first, child rows before the parents they would block, so a ticket and its payments
    can be deleted in the same run. Key changes follow. Other actions and entities are UNSUPPORTED.
    """
    request_log_df = revision.tables["key_request"].distinct()
    requests_df = request_log_df.withColumn(
        "request", col("key_request_id").cast("string")
    )
    pending_df = revision.unhandled(requests_df, LOG_TABLE, "request")
    entity_names = [name for level in DEPENDENCY_LEVELS for name in level]
    is_supported = col("action").isin(*ACTIONS) & col("entity").isin(entity_names)
    requested_steps = set(
        pending_df.filter(is_supported).select("action", "entity").distinct().collect()
    )

    def build_step(action: str, name: str, entity: str) -> MaintenanceStep:
        step_requests_df = pending_df.filter(
            (col("action") == action) & (col("entity") == name)
        )
        columns = [
            "request",
            "key_request_id AS request_id",
            *_request_key_exprs(entity),
        ]
        return MaintenanceStep(
            ACTIONS[action], entity, step_requests_df.selectExpr(*columns)
        )

    waves = [
        [
            build_step(action, name, entity)
            for name, entity in wave.items()
            if (action, name) in requested_steps
        ]
        for action in ACTIONS
        for wave in WAVES[action]
    ]
    unsupported_df = pending_df.filter(~is_supported.eqNullSafe(True)).selectExpr(
        "request",
        "action",
        "entity",
        "'' AS row_key",
        "'UNSUPPORTED' AS outcome",
        "string(NULL) AS table_name",
        "0L AS rows_changed",
    )
    return apply_in_waves(revision, waves, [unsupported_df])


def _request_key_exprs(entity: str) -> list[str]:
    """Build SQL expressions that alias a request's old and new key to the entity's key columns."""
    entity_spec = ENTITIES[entity]
    first_column, *other_columns = entity_spec.key
    suffix = "id" if column_types(entity_spec.table)[first_column] == "string" else "no"
    suffix = "code" if entity in CODE_KINDS else suffix
    new_key_expr = "string(NULL)" if entity == "transfer" else f"new_{suffix}"
    unchanged_columns = zip(["stop_vt", "to_stop_id", "to_stop_vt"], other_columns)
    unchanged_exprs = [
        f"{source} AS {prefix}{column}"
        for source, column in unchanged_columns
        for prefix in ("", "new_")
    ]
    return [
        f"old_{suffix} AS {first_column}",
        f"{new_key_expr} AS new_{first_column}",
        *unchanged_exprs,
    ]
