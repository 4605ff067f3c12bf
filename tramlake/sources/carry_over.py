"""Merge a newer input into an output folder's tables.

Each table follows the latest input, except that local inserts, updates and deletes (those made by
this folder's jobs) take precedence. A journal per table tracks the keys of these rows. An entry in
a nested list is identified by its parent's key together with its own ID.

The source system is unaware of locally generated IDs and may assign them to other rows. On a
collision both rows are kept, and in top-level tables the local row is remapped to an unused ID.
"""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from tramlake.model.references import ENTITIES, references_to
from tramlake.model.schema import (
    LISTS,
    SERIAL,
    TABLES,
    get_full_key,
    get_source_table,
    get_record_key,
)
from tramlake.plans.concurrent import run_concurrently
from tramlake.plans.joins import semi_join, union_all
from tramlake.plans.lineage import materialize
from tramlake.sources.store import Draft, TableLocation, Store
from tramlake.sources.tables import Tables, fingerprint

# Keys in `Store.marks` for the input fingerprints and for tables not synced from the input.
INPUT_STATES_KEY = "origins"
INDEPENDENT_TABLES_KEY = "independent_tables"

# Foreign key columns that reference a table's generated IDs, outside the table and its journal.
GENERATED_ID_REFERENCES = {
    "delay_log": {"notifications": "delay_log_id", "report_delay_outcomes": "delay_id"}
}


class InputConflictError(RuntimeError):
    """Raised when an input cannot be merged with an output folder's existing data."""


def journal(name: str) -> str:
    """Return the name of the journal table, which holds each edited row's key and `added` flag."""
    return f"{name}_edits"


def retired_keys_table_name(entity: str) -> str:
    """Return the name of the table that holds an entity's deleted or replaced keys."""
    return f"retired_{entity}_keys"


def get_input_states(
    spark: SparkSession, inputs: Mapping[str, TableLocation]
) -> dict[str, str]:
    """Return the fingerprint of every input table and nested list."""
    fingerprints = {
        name: fingerprint(spark, [inputs[name]])
        for name in (*TABLES, *LISTS)
        if name in inputs
    }
    return {name: fingerprints[get_source_table(name)] for name in LISTS} | fingerprints


def merge_input_changes(
    store: Store, draft: Draft, inputs: Mapping[str, TableLocation]
) -> dict[str, str]:
    """Merge changed input tables into the store's copies and return the new input fingerprints."""
    spark = store.spark
    local_tables = store.written_here()
    old_states = store.marks.get(INPUT_STATES_KEY, {})
    new_states = get_input_states(spark, inputs)
    changed_tables = {
        name for name in new_states if new_states[name] != old_states.get(name)
    }
    changed_tables -= {"request_log", *store.marks.get(INDEPENDENT_TABLES_KEY, ())}
    stale_tables = changed_tables & local_tables.keys()
    if stale_tables and not old_states:
        raise InputConflictError(
            f"{store.folder.path} holds its own {min(stale_tables)}, of unknown origin; "
            "use that folder as the input too, or publish to a new one"
        )

    def read_local_edits(name: str) -> DataFrame:
        if name not in new_states:
            return store.read(name)
        return _join_journal_keys(
            local_tables[name].read(spark), name, store, "left_semi"
        )

    input_tables = Tables(spark, inputs)
    local_edits = {name: read_local_edits(name) for name in stale_tables}
    collisions = {
        name: _find_id_collisions(input_tables[name], local_edits[name], name, store)
        for name in stale_tables
    }
    for name in stale_tables & TABLES.keys() & {*SERIAL}:
        if not collisions[name].isEmpty():
            [id_col] = get_record_key(name)
            id_mapping = _allocate_unused_ids(
                collisions[name], [input_tables[name], local_edits[name]], id_col
            )
            id_cols = {
                name: id_col,
                journal(name): id_col,
                **GENERATED_ID_REFERENCES.get(name, {}),
            }
            for table in id_cols.keys() & local_tables.keys():
                local_edits[table] = _remap_ids(
                    local_edits.get(table, read_local_edits(table)),
                    id_cols[table],
                    id_mapping,
                )

    def merge_table(name: str) -> None:
        dfs = [local_edits[name]]
        if name in new_states:
            unedited = _join_journal_keys(input_tables[name], name, store, "left_anti")
            dfs += [
                unedited,
                _find_id_collisions(
                    input_tables[name], read_local_edits(name), name, store
                ),
            ]
        draft.refill(name, union_all(dfs))

    run_concurrently(spark, [partial(merge_table, name) for name in local_edits])
    if changed_tables:
        _check_no_retired_keys_used(
            store, Tables(spark, draft.locations), changed_tables
        )
    return new_states


def _join_journal_keys(
    df: DataFrame, name: str, store: Store, how: str, condition: str = "true"
) -> DataFrame:
    """Join `df` to the table's journal keys using null-safe equality."""
    join_key = struct(*get_full_key(name)).alias("_key")
    journal_table = journal(name)
    entries = (
        store.read(journal_table).filter(condition)
        if journal_table in store
        else df.limit(0)
    )
    return (
        df.select("*", join_key)
        .join(entries.select(join_key), "_key", how)
        .drop("_key")
    )


def _find_id_collisions(
    input_df: DataFrame, local_df: DataFrame, name: str, store: Store
) -> DataFrame:
    """Return input rows whose ID was also generated locally for a different row."""
    matched = _join_journal_keys(
        input_df, name, store, "left_semi", f"added AND {name in SERIAL}"
    )
    common_cols = [column for column in input_df.columns if column in local_df.columns]
    return matched.select(*common_cols).exceptAll(local_df.select(*common_cols))


def _allocate_unused_ids(
    collisions: DataFrame, existing_dfs: Collection[DataFrame], id_col: str
) -> DataFrame:
    max_id = (
        union_all(df.select(id_col) for df in existing_dfs)
        .agg(F.max(id_col))
        .first()[0]
    )
    offset = max_id + 1 - collisions.agg(F.min(id_col)).first()[0]
    id_mapping = collisions.selectExpr(
        f"{id_col} AS old_id", f"{id_col} + {offset} AS new_id"
    )
    return materialize(id_mapping.distinct())


def _remap_ids(df: DataFrame, id_col: str, id_mapping: DataFrame) -> DataFrame:
    joined = df.join(id_mapping, col(id_col) == col("old_id"), "left")
    return joined.withColumn(id_col, coalesce("new_id", id_col)).select(*df.columns)


def _check_no_retired_keys_used(
    store: Store, tables: Tables, changed_tables: Collection[str]
) -> None:
    for entity in (
        entity for entity in ENTITIES if retired_keys_table_name(entity) in store
    ):
        retired_keys = store.read(retired_keys_table_name(entity))
        missing_keys = materialize(
            retired_keys.subtract(semi_join(tables.keys(entity), retired_keys))
        )
        for reference in (
            r for r in references_to(entity) if r.table in changed_tables
        ):
            columns = reference.columns
            orphans = semi_join(
                tables.filled(reference.table, *columns),
                missing_keys.toDF(*columns),
                *columns,
            )
            if orphan := orphans.select(*columns).first():
                raise InputConflictError(
                    f"a new row of {reference.table} refers to {entity} {tuple(orphan)}, which was "
                    f"removed in {store.folder.path}; publish to a new folder"
                )
