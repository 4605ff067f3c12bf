"""Stage one job's changes to the operator's tables and publish them atomically."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tramlake.functions.statuses import is_accepted
from tramlake.model import schema
from tramlake.model.schema import (
    LISTS,
    REQUEST_ARGUMENTS,
    TABLES,
    get_full_key,
    get_record_key,
)
from tramlake.plans.concurrent import run_concurrently
from tramlake.plans.joins import union_all
from tramlake.plans.lineage import materialize
from tramlake.sources.carry_over import (
    INDEPENDENT_TABLES_KEY,
    INPUT_STATES_KEY,
    merge_input_changes,
    journal,
)
from tramlake.sources.folders import Folder
from tramlake.sources.store import SOURCE_FILE_COLUMN, TableLocation, Store
from tramlake.sources.tables import Tables, locate_tables

REJECTED_REQUESTS = "rejected_requests"

# Maps handler variants that have their own ledger to the logged request type that each reads.
SOURCE_REQUEST_TYPES = {"update_duty": "schedule_driver"}

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Patch:
    """A row-level change, defined by two transforms that work on any subset of a table.

    `affected` selects the rows to change, and `apply` returns all rows with the change applied.
    `moves_keys` is true if the change can modify a row's key.
    """

    affected: Transform
    apply: Transform
    moves_keys: bool = False

    def beside(self, other: Patch) -> Patch:
        """Combine this patch with another that does not depend on it."""
        return Patch(
            lambda df: union_all(
                patch.affected(df).select(*df.columns) for patch in (self, other)
            ),
            lambda df: other.apply(self.apply(df)),
            self.moves_keys or other.moves_keys,
        )


@dataclass
class ChangeSet:
    """Patches, rows to append and reports to overwrite, each keyed by table name."""

    patched: dict[str, Patch] = field(default_factory=dict)
    appended: dict[str, DataFrame] = field(default_factory=dict)
    reports: dict[str, DataFrame] = field(default_factory=dict)

    def beside(self, other: ChangeSet) -> ChangeSet:
        """Combine this change set with another that does not depend on it."""

        def merge_dicts(left: dict, right: dict, combine: Callable) -> dict:
            return (
                left
                | right
                | {n: combine(left[n], right[n]) for n in left.keys() & right}
            )

        return ChangeSet(
            merge_dicts(self.patched, other.patched, Patch.beside),
            merge_dicts(self.appended, other.appended, lambda *dfs: union_all(dfs)),
            self.reports | other.reports,
        )


def get_ledger_table_name(request_type: str) -> str:
    """Return the name of the table that records the outcomes of a type's processed requests."""
    return f"{request_type}_outcomes"


class Revision:
    """The tables of `input_dir`, including changes that earlier jobs published to `output`.

    The output manifest lists every table, changed or not, so the output can also serve as an input.
    Newer input is merged by `merge_input_changes`, but `independent` tables start empty and never
    track the input. Outcomes are published in the same version as their changes, so wherever a run
    stops, a request is either both recorded in the ledger and applied, or neither.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output: str | Store | None,
        independent: Collection[str] = (),
    ):
        self.spark = spark
        self.store = output if isinstance(output, Store) else Store(spark, output)
        empty_locations = {
            name: TableLocation(schema.to_ddl(schema.column_types(name)), {})
            for name in independent
        }
        # Inherit the input's ledgers, but not its journals, which do not describe changes made here.
        journal_names = set(map(journal, (*TABLES, *LISTS)))
        base_locations = {
            name: loc
            for name, loc in locate_tables(spark, input_dir).items()
            if name not in journal_names
        }
        self._base = base_locations
        self.draft = self.store.draft(base_locations | empty_locations)
        self.marks: dict[str, Any] = {}
        if independent:
            self.marks[INDEPENDENT_TABLES_KEY] = sorted(
                {*independent, *self.store.marks.get(INDEPENDENT_TABLES_KEY, ())}
            )
        if Folder(spark, input_dir).path != self.store.folder.path:
            self.marks[INPUT_STATES_KEY] = merge_input_changes(
                self.store, self.draft, base_locations
            )
        self.tables = Tables(spark, self.draft.locations)
        self._pending: dict[str, DataFrame] = {}
        self._next_ids: dict[str, int] = {}

    def __contains__(self, name: str) -> bool:
        return name in self.draft.locations

    def read(self, name: str) -> DataFrame:
        """Read a table, including all changes staged by this revision."""
        return self.draft.read(name)

    def unhandled(
        self, requests_df: DataFrame, ledger_name: str, *join_keys: str
    ) -> DataFrame:
        """Materialize the requests whose key is in neither the draft's nor the input's ledger."""
        for locations in (self.draft.locations, self._base):
            if ledger_name in locations:
                requests_df = requests_df.join(
                    locations[ledger_name].read(self.spark),
                    list(join_keys),
                    "left_anti",
                )
        return materialize(requests_df)

    def pending(self, request_type: str) -> DataFrame:
        """Return the logged requests of the given type that no earlier run has processed."""
        if request_type not in self._pending:
            requests_df = self.tables.requests(
                SOURCE_REQUEST_TYPES.get(request_type, request_type)
            )
            self._pending[request_type] = self.unhandled(
                requests_df, get_ledger_table_name(request_type), "request_id"
            )
        return self._pending[request_type]

    def has_handled(self, request_types: Iterable[str]) -> bool:
        """Return whether each of these request types has a ledger and no pending requests."""
        return all(
            get_ledger_table_name(t) in self and self.pending(t).isEmpty()
            for t in request_types
        )

    def next_id(self, name: str) -> int:
        """Return a positive id above the table's maximum, cached as long as only appends follow."""
        fingerprint, next_value = self.store.marks.get(f"{name}_next_id", (None, None))
        if fingerprint != self._state(name):
            next_value = _get_next_id(
                self.tables.fields(name, *get_record_key(name)), name
            )
        self._next_ids[name] = next_value
        return next_value

    def write(
        self, changes: ChangeSet, outcomes: Mapping[str, DataFrame] | None = None
    ) -> None:
        """Concurrently stage changes and their request outcomes, which are keyed by request type.

        The writes are visible in `tables`, but not yet to readers. Rejected requests also go to
        `rejected_requests`, in the request log's schema, to be corrected and resubmitted.
        """
        changes = replace(
            changes,
            appended=changes.appended | self._entries_to_flatten(changes.appended),
        )
        write_tasks = [
            partial(self._edit, name, changes)
            for name in {*changes.patched, *changes.appended}
        ]
        write_tasks += [
            partial(self.draft.replace, *report) for report in changes.reports.items()
        ]
        run_concurrently(
            self.spark, write_tasks + [partial(self._record, outcomes)] * bool(outcomes)
        )
        self.tables = Tables(self.spark, self.draft.locations)

    def rewrite(
        self, name: str, keys_df: DataFrame, transform: Transform, tables: Tables
    ) -> None:
        """Journal the changed rows' old and new keys; rewrite the files in `SOURCE_FILE_COLUMN`.

        A nested list or non-Parquet table is fully rewritten from `tables`.
        """
        journal_df = self._note(name, keys_df, added=False)
        files = [
            file
            for (file,) in journal_df.select(SOURCE_FILE_COLUMN).distinct().collect()
        ]
        if files and self._is_parquet(name):
            self.draft.rewrite(name, files, transform)
        elif files:
            self.draft.replace(name, transform(tables[name]))

    def publish(
        self,
        changes: ChangeSet | None = None,
        outcomes: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Stage any remaining changes, then publish all staged writes atomically."""
        self.write(changes or ChangeSet(), outcomes)
        self.draft.publish(self.marks)

    def _edit(self, name: str, changes: ChangeSet) -> None:
        if name in changes.patched:
            self._patch(name, changes.patched[name])
        if name not in changes.appended:
            return
        new_df = changes.appended[name]
        if name not in (*TABLES, *LISTS):
            self.draft.append(name, new_df)
        elif not new_df.isEmpty():
            self._insert(name, new_df)

    def _patch(self, name: str, patch: Patch) -> None:
        """Find the files containing affected rows with a column-pruned scan, and rewrite them."""
        key_columns = get_full_key(name)
        df = self.tables.with_files(name)
        affected_df = patch.affected(df).select(*df.columns)
        row_images = (
            [affected_df, patch.apply(affected_df)]
            if patch.moves_keys
            else [affected_df]
        )
        keys_df = union_all(
            image_df.select(*key_columns, SOURCE_FILE_COLUMN) for image_df in row_images
        )
        self.rewrite(name, keys_df, patch.apply, self.tables)

    def _insert(self, name: str, new_df: DataFrame) -> None:
        """Insert rows, converting a nested list or non-Parquet table to Parquet on first insert."""
        existing_df = Tables(self.spark, self.draft.locations)[name]
        new_df = conform_to_schema(new_df, existing_df)
        if self._is_parquet(name):
            write_task = partial(self.draft.append, name, new_df)
        else:
            write_task = partial(
                self.draft.replace, name, union_all([existing_df, new_df])
            )
        keys_df = new_df.select(*get_full_key(name), lit("").alias(SOURCE_FILE_COLUMN))
        run_concurrently(
            self.spark, [write_task, partial(self._note, name, keys_df, added=True)]
        )
        if name in self._next_ids:
            next_value = max(self._next_ids.pop(name), _get_next_id(new_df, name))
            self.marks[f"{name}_next_id"] = (self._state(name), next_value)

    def _note(self, name: str, keys_df: DataFrame, added: bool) -> DataFrame:
        return self.draft.append(journal(name), keys_df.withColumn("added", lit(added)))

    def _record(self, outcomes: Mapping[str, DataFrame]) -> None:
        append_tasks = [
            partial(self.draft.append, get_ledger_table_name(t), df)
            for t, df in outcomes.items()
        ]
        logged_types = [
            SOURCE_REQUEST_TYPES.get(request_type, request_type)
            for request_type in outcomes
        ]
        rejected_df = union_all(
            written_df.filter(~is_accepted()).selectExpr(
                "request_id",
                f"'{request_type}' AS request_type",
                *REQUEST_ARGUMENTS[request_type].split(),
                "outcome",
            )
            for request_type, written_df in zip(
                logged_types, run_concurrently(self.spark, append_tasks)
            )
        )
        template_df = self.tables["request_log"].drop("requested_at")
        self.draft.append(
            REJECTED_REQUESTS, conform_to_schema(rejected_df, template_df)
        )

    def _entries_to_flatten(
        self, appended: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Extract the new rows' entries for nested lists that are now stored as separate tables."""
        return {
            child: Tables.of(**{name: df})[child]
            for name, df in appended.items()
            for child in schema.get_child_lists(name)
            if child in df.columns and not self.tables.is_nested(child)
        }

    def _is_parquet(self, name: str) -> bool:
        return (
            name in self.draft.locations
            and self.draft.locations[name].file_format == "parquet"
        )

    def _state(self, name: str) -> str:
        return hashlib.sha256(
            repr(self.draft.locations.get(name)).encode()
        ).hexdigest()[:16]


def _get_next_id(df: DataFrame, name: str) -> int:
    return max(df.agg(F.max(*get_record_key(name))).first()[0] or 0, 0) + 1


def conform_to_schema(df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Cast to the target's schema, filling missing columns with null and placing extras last."""
    cast_exprs = [
        f"cast({column if column in df.columns else 'NULL'} AS {sql_type}) AS {column}"
        for column, sql_type in target_df.dtypes
    ]
    return df.selectExpr(
        *cast_exprs, *[c for c in df.columns if c not in target_df.columns]
    )
