"""Apply multiple deletes and key changes across entities in a single revision."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, struct, to_json

from tramlake.functions.numbers import zero_if_null
from tramlake.functions.statuses import ACCEPTED
from tramlake.model.references import ENTITIES
from tramlake.operators.integrity import maintenance
from tramlake.operators.integrity.backlog import PendingChanges
from tramlake.plans.concurrent import run_concurrently
from tramlake.plans.joins import union_all
from tramlake.plans.lineage import materialize
from tramlake.sources.revision import ChangeSet, Revision
from tramlake.sources.tables import Tables

LOG_TABLE = "maintenance_log"


class MaintenanceStep(NamedTuple):
    """Materialized requests to `delete` or `rekey` an entity, identified by a `request` string."""

    action: str
    entity: str
    requests: DataFrame


class _StepResult(NamedTuple):
    """A step, its validated requests, its rewrite, and the table changes that may affect rows."""

    step: MaintenanceStep
    judged: DataFrame
    rewrite: maintenance.Rewrite
    changes: Mapping[str, maintenance.TableChange]


def apply_maintenance(
    revision: Revision,
    deletes: Mapping[str, DataFrame],
    key_changes: Mapping[str, DataFrame],
) -> DataFrame:
    """Apply the deletes, then the key changes, both keyed by entity, and publish them together.

    Each step sees the results of the previous steps. A request is identified by its values,
    including any `request_id`, and requests that are already in the log are skipped.
    """
    step_args = [("delete", *item) for item in deletes.items()]
    step_args += [("rekey", *item) for item in key_changes.items()]
    if not step_args or not {*deletes, *key_changes} <= ENTITIES.keys():
        raise ValueError(
            f"give keys to delete or change for some of {', '.join(ENTITIES)}"
        )

    def build_step(action: str, entity: str, keys_df: DataFrame) -> MaintenanceStep:
        idempotency_key = concat_ws(" ", lit(action), lit(entity), to_json(struct("*")))
        requests_df = keys_df.distinct().withColumn("request", idempotency_key)
        return MaintenanceStep(
            action, entity, revision.unhandled(requests_df, LOG_TABLE, "request")
        )

    return apply_in_waves(revision, [[build_step(*args)] for args in step_args])


def apply_in_waves(
    revision: Revision,
    waves: Sequence[Sequence[MaintenanceStep]],
    rejected_entries: Sequence[DataFrame] = (),
) -> DataFrame:
    """Apply the waves in order and publish. A wave is a batch of steps that must be independent.

    A wave's steps are validated concurrently against the results of earlier waves. Each table is
    then rewritten once for all waves. The returned `maintenance_log` records every request's
    outcome and the number of rows it changed in each table.
    """
    spark, tables = revision.spark, revision.tables
    step_results: dict[str, _StepResult] = {}
    pending_by_table: dict[str, PendingChanges] = {}
    for wave in filter(None, waves):
        results = run_concurrently(
            spark, [partial(_evaluate_step, step, tables) for step in wave]
        )
        results_by_label = {
            f"_step_{n}": result for n, result in enumerate(results, len(step_results))
        }
        updated_tables = {}
        for name in dict.fromkeys(
            name for result in results for name in result.changes
        ):
            changes = {
                label: r.changes[name]
                for label, r in results_by_label.items()
                if name in r.changes
            }
            pending = pending_by_table.setdefault(name, PendingChanges(name, tables))
            updated_tables[name] = pending.add(changes, tables[name])
        step_results |= results_by_label
        tables = tables.replace(**updated_tables)

    write_results = run_concurrently(
        spark,
        [partial(pending.write, revision) for pending in pending_by_table.values()],
    )

    def build_step_log(label: str) -> DataFrame:
        affected_by_table = {
            name: by_label[label]
            for name, by_label in zip(pending_by_table, write_results)
            if label in by_label
        }
        return _build_log_entries(step_results[label], affected_by_table)

    log_entries = run_concurrently(
        spark, [partial(build_step_log, label) for label in step_results]
    )
    log_change_set = ChangeSet(
        appended={LOG_TABLE: union_all([*log_entries, *rejected_entries])}
    )
    retired_key_change_sets = [
        ChangeSet(appended=result.rewrite.retired) for result in step_results.values()
    ]
    revision.publish(reduce(ChangeSet.beside, retired_key_change_sets, log_change_set))
    return revision.read(LOG_TABLE)


def _is_successful() -> Column:
    return col("outcome").isin(ACCEPTED, maintenance.DELETED)


def _evaluate_step(step: MaintenanceStep, tables: Tables) -> _StepResult:
    action, entity, requests_df = step
    key_columns = list(ENTITIES[entity].key)
    if action == "delete":
        outcomes_df = materialize(
            maintenance.validate_deletes(requests_df, entity, tables)
        )
        rewrite = maintenance.delete_rows(
            outcomes_df.filter(_is_successful()), entity, tables
        )
        validated_df = requests_df.join(outcomes_df, key_columns, "left").fillna(
            "UNKNOWN", ["outcome"]
        )
    else:
        validated_df = materialize(
            maintenance.validate_key_changes(requests_df, entity, tables)
        )
        rewrite = maintenance.change_keys(
            validated_df.filter(_is_successful()), entity, tables
        )
    # Keep a list nested in its parent table unless one of its entries is affected.
    changes = {
        name: change
        for name, change in rewrite.changes.items()
        if not (tables.is_nested(name) and change.affected(tables[name]).isEmpty())
    }
    return _StepResult(step, validated_df, rewrite, changes)


def _build_log_entries(
    step_result: _StepResult, affected_by_table: Mapping[str, DataFrame]
) -> DataFrame:
    (action, entity, _), validated_df, rewrite, _ = step_result
    key_columns = list(ENTITIES[entity].key)
    effects_df = (
        rewrite.count(affected_by_table) if affected_by_table else rewrite.effects
    )
    entries_df = validated_df.withColumn("passed", _is_successful()).join(
        effects_df.withColumn("passed", lit(True)), [*key_columns, "passed"], "left"
    )
    return entries_df.select(
        "request",
        lit(action).alias("action"),
        lit(entity).alias("entity"),
        concat_ws("/", *key_columns).alias("row_key"),
        "outcome",
        "table_name",
        zero_if_null("rows").alias("rows_changed"),
    )
