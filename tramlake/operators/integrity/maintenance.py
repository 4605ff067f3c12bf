"""Delete and re-key rows of any table while preserving referential integrity.

Both operations have two steps. Validation assigns every requested key an `outcome` based on the
current tables. The apply step takes the valid keys and returns the edits with affected row counts.
Keys are DataFrames with the entity's key columns; a new key's columns are prefixed with `new_`.

In the apply step, every affected key has an action, stored in the `fate` column: a struct of the
requested key that triggered it (`cause`) and, for a key change, the parts of the new key. For
example, a deleted trip's delay rows have the trip as their cause, and notifications that reference
them are counted under that trip. Each table is left-joined to the actions once per reference, and
a non-null action marks a row to delete or update.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from tramlake.functions import checks
from tramlake.functions.labels import first_match
from tramlake.functions.statuses import ACCEPTED
from tramlake.model.references import (
    CASCADE,
    ENTITIES,
    RESTRICT,
    Reference,
    references_to,
)
from tramlake.model.schema import TABLES, get_full_key, allows_duplicates, get_table_key
from tramlake.plans.joins import (
    semi_join,
    flag_requested_keys,
    lookup,
    flag_existing_keys,
    union_all,
)
from tramlake.plans.lineage import materialize
from tramlake.sources.carry_over import retired_keys_table_name
from tramlake.sources.revision import ChangeSet, Patch
from tramlake.sources.tables import Tables

DELETED = "DELETED"


@dataclass(frozen=True)
class TableChange:
    """The effect of a delete or key change on one table.

    `links` maps each action column name to the reference it is joined on. The requested rows are
    matched on their own key through the `itself` reference.
    """

    table: str
    links: Mapping[str, Reference]
    itself: Reference
    fates: Mapping[str, DataFrame]
    deleting: bool

    def once_per_key(self) -> TableChange:
        """Return a copy with actions deduplicated by key, so Spark can eliminate unused joins."""
        deduplicated = {
            e: actions_df.dropDuplicates(actions_df.columns[:-1])
            for e, actions_df in self.fates.items()
        }
        return replace(self, fates=deduplicated)

    def with_fates(self, df: DataFrame) -> DataFrame:
        """Add an action column per reference, for `hits`, `removes`, `touch` and `altered`."""
        for action_column, reference in self.links.items():
            join_keys = list(reference.columns)
            df = df.join(
                self.fates[reference.target].toDF(*join_keys, action_column),
                join_keys,
                "left",
            )
            if reference is self.itself:
                is_entity_row = expr(ENTITIES[reference.target].where)
                df = df.withColumn(
                    action_column, when(is_entity_row, col(action_column))
                )
        return df

    def hits(self) -> Column:
        """Return a predicate for rows that are deleted or updated."""
        return checks.any_of(map(isnotnull, self.links))

    def removes(self) -> Column:
        """Return a predicate for rows that are deleted."""
        delete_columns = [
            action_column
            for action_column in self.links
            if action_column not in self._altering
        ]
        return checks.any_of([lit(False), *map(isnotnull, delete_columns)])

    def touch(self) -> Column:
        """Build a struct of a row's `key` before the change and the cause of each action."""
        causes = [
            col(f"{action_column}.cause").alias(action_column)
            for action_column in self.links
        ]
        return struct(struct(*get_full_key(self.table)).alias("key"), *causes)

    def altered(self, df: DataFrame) -> DataFrame:
        """Null out or update the references, and drop the action columns."""
        updates: dict[str, Column] = {}
        for action_column, reference in self._altering.items():
            for i, column in enumerate(reference.columns):
                if self.deleting:
                    updates[column] = when(
                        isnull(action_column), updates.get(column, col(column))
                    )
                else:
                    updates[column] = coalesce(f"{action_column}.part_{i}", column)
        return df.withColumns(updates).drop(*self.links)

    def affected(self, df: DataFrame) -> DataFrame:
        """Return the rows to delete or update, with their action columns."""
        return self.with_fates(df).filter(self.hits())

    def touches(self, df: DataFrame) -> DataFrame:
        """Return each affected row's `touch` struct, expanded into columns."""
        return self.affected(df).select(self.touch().alias("touch")).select("touch.*")

    def apply(self, df: DataFrame) -> DataFrame:
        """Return `df` with this change applied."""
        return self.altered(self.with_fates(df).filter(~self.removes())).select(
            *df.columns
        )

    def patch(self) -> Patch:
        """Return this change as a standalone `Patch` for the table."""
        updated_columns = {
            column
            for reference in self._altering.values()
            for column in reference.columns
        }
        return Patch(
            self.affected,
            self.apply,
            not updated_columns.isdisjoint(get_full_key(self.table)),
        )

    def by_cause(self, affected_df: DataFrame) -> DataFrame:
        """Return one row per affected row and cause, counting the references with that cause."""
        affected_df = affected_df.select(
            *[f"key.{column}" for column in get_table_key(self.table)], *self.links
        )
        if allows_duplicates(self.table):
            affected_df = affected_df.distinct()
        fk_action_columns = [
            c
            for c, r in self.links.items()
            if r is not self.itself and not r.names_owner
        ]
        count_expr = " + ".join(
            [
                "0",
                *[
                    f"cast({action_column} <=> cause AS int)"
                    for action_column in fk_action_columns
                ],
            ]
        )
        return (
            affected_df.withColumn("cause", explode(array_distinct(array(*self.links))))
            .filter("cause IS NOT NULL")
            .selectExpr(
                "cause",
                f"'{self.table}' AS table_name",
                f"{count_expr} AS `references`",
            )
        )

    @property
    def _altering(self) -> dict[str, Reference]:
        links = self.links.items()
        return {
            action_column: r
            for action_column, r in links
            if not (self.deleting and r.on_delete == CASCADE)
        }


@dataclass(frozen=True)
class Rewrite:
    """The `changes` that a delete or key change makes to `tables`, and the keys that it retires."""

    tables: Tables
    changes: Mapping[str, TableChange]
    retired: dict[str, DataFrame]

    @cached_property
    def effects(self) -> DataFrame:
        """Affected row and reference counts (see `count`), computed from the key columns only."""
        return self.count(
            {name: c.touches(self.tables[name]) for name, c in self.changes.items()}
        )

    @cached_property
    def edits(self) -> ChangeSet:
        """The change set that applies this rewrite. Tables with no affected rows are skipped."""
        affected_tables = [
            name for (name,) in self.effects.select("table_name").distinct().collect()
        ]
        return ChangeSet(
            {name: self.changes[name].patch() for name in affected_tables}, self.retired
        )

    def count(self, affected_by_table: Mapping[str, DataFrame]) -> DataFrame:
        """Count the affected `rows` and `references` per requested key and `table_name`.

        A row's own key and a list entry's parent key are not counted as references.
        """
        return materialize(
            union_all(
                self.changes[name].by_cause(df)
                for name, df in affected_by_table.items()
            )
            .groupBy("cause", "table_name")
            .agg(F.count("*").alias("rows"), F.sum("references").alias("references"))
            .select("cause.*", "table_name", "rows", "references")
        )


def validate_deletes(keys_df: DataFrame, entity: str, tables: Tables) -> DataFrame:
    """Mark each distinct, fully non-null key as UNKNOWN, BLOCKED (by a reference) or DELETED."""
    key_columns = ENTITIES[entity].key
    requested_df = keys_df.select(*key_columns).dropna().distinct()
    flagged_df = flag_requested_keys(requested_df, known=tables.keys(entity))
    rejection_rules = {"UNKNOWN": ~col("known")}
    blocking_dfs = [
        tables.filled(reference.table, *reference.columns)
        .select(*reference.columns)
        .toDF(*key_columns)
        for reference in references_to(entity)
        if reference.on_delete == RESTRICT
    ]
    if blocking_dfs:
        flagged_df = flag_existing_keys(
            flagged_df, held=semi_join(union_all(blocking_dfs), requested_df).distinct()
        )
        rejection_rules["BLOCKED"] = col("held")
    return flagged_df.select(
        *key_columns, first_match(rejection_rules, DELETED).alias("outcome")
    )


def validate_key_changes(
    changes_df: DataFrame, entity: str, tables: Tables
) -> DataFrame:
    """Assign each key change the outcome UNKNOWN, BAD_ID, ID_TAKEN, CONFLICT or ACCEPTED.

    A change conflicts with any otherwise valid change that has a lower `request_id` and the same
    old key or the same new key. All accepted changes can therefore be applied at once.
    """
    entity_spec = ENTITIES[entity]
    old_columns = list(entity_spec.key)
    new_columns = [f"new_{column}" for column in entity_spec.key]
    # Person ids must be unique across all roles.
    uses_table_key = entity_spec.table in TABLES and entity_spec.key == get_table_key(
        entity_spec.table
    )
    existing_keys_df = (
        tables[entity_spec.table].select(*old_columns)
        if uses_table_key
        else tables.keys(entity)
    )
    flagged_df = flag_requested_keys(
        changes_df, known=tables.keys(entity), taken=existing_keys_df.toDF(*new_columns)
    )
    rejection_rules = {
        "UNKNOWN": ~col("known"),
        "BAD_ID": array_contains(array(*map(checks.bad_id, new_columns)), True),
        "ID_TAKEN": col("taken"),
    }
    if entity == "transfer":
        stops_df = tables.keys("stop")
        flagged_df = flag_existing_keys(
            flagged_df,
            start=stops_df.toDF(*new_columns[:2]),
            end=stops_df.toDF(*new_columns[2:]),
        )
        rejection_rules["BAD_ID"] |= ~(col("start") & col("end"))
    flagged_df = materialize(flagged_df)
    valid_df = flagged_df.filter(first_match(rejection_rules).isNull())
    for name, key_columns in (
        ("first_of_old", old_columns),
        ("first_of_new", new_columns),
    ):
        flagged_df = lookup(
            flagged_df,
            valid_df.groupBy(*key_columns).agg(F.min("request_id").alias(name)),
            key_columns,
        )
    rejection_rules["CONFLICT"] = least("first_of_old", "first_of_new") < col(
        "request_id"
    )
    return flagged_df.select(
        *changes_df.columns, first_match(rejection_rules, ACCEPTED).alias("outcome")
    )


def delete_rows(keys_df: DataFrame, entity: str, tables: Tables) -> Rewrite:
    """Delete the rows with these keys, cascade to dependents and null out optional references."""
    key_columns = ENTITIES[entity].key
    actions = {
        entity: keys_df.select(
            *key_columns, struct(struct(*key_columns).alias("cause")).alias("fate")
        )
    }
    for reference, child in _iter_dependents(entity):
        if reference.on_delete == CASCADE:
            referencing_df = _find_referencing_rows(tables, reference, actions[entity])
            actions[child] = materialize(
                referencing_df.select(*ENTITIES[child].key, "fate")
            )
    references = [
        r
        for target in actions
        for r in references_to(target)
        if r.on_delete != RESTRICT
    ]
    return _build_rewrite(tables, entity, actions, references, deleting=True)


def change_keys(changes_df: DataFrame, entity: str, tables: Tables) -> Rewrite:
    """Update row keys and every reference to them.

    When a reference is part of a composite key, such as the vehicle type in a stop's key, the
    update also cascades to the rows that reference that key.
    """
    key_columns = ENTITIES[entity].key
    actions = {
        entity: changes_df.select(
            *key_columns,
            _build_rekey_action(
                struct(*key_columns), [f"new_{c}" for c in key_columns]
            ),
        )
    }
    for reference, child in _iter_dependents(entity):
        child_key = ENTITIES[child].key
        new_key_parts = {
            column: f"fate.part_{i}" for i, column in enumerate(reference.columns)
        }
        if new_key_parts.keys() & set(child_key):
            referencing_df = _find_referencing_rows(tables, reference, actions[entity])
            rekey_action = _build_rekey_action(
                col("fate.cause"),
                [new_key_parts.get(column, column) for column in child_key],
            )
            actions[child] = materialize(
                referencing_df.select(*child_key, rekey_action)
            )
    references = [
        reference for target in actions for reference in references_to(target)
    ]
    # A nested list inherits its parent's key, so skip it unless it has other references to update.
    referencing_tables = {
        reference.table for reference in references if not reference.names_owner
    }
    references = [
        r
        for r in references
        if r.table in referencing_tables or not tables.is_nested(r.table)
    ]
    return _build_rewrite(tables, entity, actions, references, deleting=False)


def _iter_dependents(entity: str) -> Iterator[tuple[Reference, str]]:
    """Yield (reference, child entity) for each child of `entity` that is itself referenced."""
    for reference in references_to(entity):
        for child, child_spec in ENTITIES.items():
            if child_spec.table == reference.table and references_to(child):
                yield reference, child


def _build_rekey_action(cause: Column, new_key: list[str]) -> Column:
    parts = [col(column).alias(f"part_{i}") for i, column in enumerate(new_key)]
    return struct(cause.alias("cause"), *parts).alias("fate")


def _find_referencing_rows(
    tables: Tables, reference: Reference, actions_df: DataFrame
) -> DataFrame:
    """Return the rows that reference an affected key, with that key's action in `fate`."""
    join_keys = list(reference.columns)
    return tables[reference.table].join(actions_df.toDF(*join_keys, "fate"), join_keys)


def _build_rewrite(
    tables: Tables,
    entity: str,
    actions: Mapping[str, DataFrame],
    references: list[Reference],
    deleting: bool,
) -> Rewrite:
    """Build a `Rewrite` from each entity's affected keys, their `cause` and any new key parts."""
    entity_spec = ENTITIES[entity]
    self_reference = Reference(entity_spec.table, entity_spec.key, entity, CASCADE)
    prefix = f"{'deleted' if deleting else 'moved'}_{entity}"
    links_by_table: dict[str, dict[str, Reference]] = {}
    for i, reference in enumerate([self_reference, *references]):
        links_by_table.setdefault(reference.table, {})[f"{prefix}_{i}"] = reference
    changes = {
        n: TableChange(n, links, self_reference, actions, deleting)
        for n, links in links_by_table.items()
    }
    retired_keys = {
        retired_keys_table_name(e): actions_df.drop("fate")
        for e, actions_df in actions.items()
        if references_to(e)
    }
    return Rewrite(tables, changes, retired_keys)
