"""Batch any number of deletes and key changes to one table and apply them in two passes."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from tramlake.functions import checks
from tramlake.model.schema import get_full_key
from tramlake.operators.integrity.maintenance import TableChange
from tramlake.plans.lineage import materialize
from tramlake.sources.revision import Revision
from tramlake.sources.store import SOURCE_FILE_COLUMN
from tramlake.sources.tables import Tables


@dataclass
class PendingChanges:
    """Queued changes to a table or list in `origin`, grouped by wave and keyed by label."""

    name: str
    origin: Tables
    waves: list[Mapping[str, TableChange]] = field(default_factory=list)

    def add(self, wave: Mapping[str, TableChange], df: DataFrame) -> DataFrame:
        """Queue a wave of changes and return `df` with that wave applied."""
        self.waves.append(
            {label: change.once_per_key() for label, change in wave.items()}
        )
        return _apply_pending_changes(df, self.waves[-1:])

    def write(self, revision: Revision) -> dict[str, DataFrame]:
        """Rewrite the affected files and return each change's `touches`, keyed by label."""
        labels = [label for wave in self.waves for label in wave]
        traced_df = self._traced().filter(checks.any_of(map(isnotnull, labels)))
        traced_df = materialize(
            traced_df.select(*labels, "_last_key", SOURCE_FILE_COLUMN)
        )
        key_history = array_distinct(
            array(*[f"{label}.key" for label in labels], "_last_key")
        )
        keys_df = traced_df.select(
            explode(key_history).alias("key"), SOURCE_FILE_COLUMN
        ).filter("key IS NOT NULL")
        revision.rewrite(
            self.name,
            keys_df.select("key.*", SOURCE_FILE_COLUMN),
            lambda df: _apply_pending_changes(df, self.waves),
            self.origin,
        )
        return {
            label: traced_df.filter(isnotnull(label)).select(f"{label}.*")
            for label in labels
        }

    def _traced(self) -> DataFrame:
        """Trace every row through the waves, recording each change's effect in its label column.

        Deleted rows are flagged rather than dropped, and later waves record no changes for them.
        """
        df = self.origin.with_files(self.name).withColumn("_stays", lit(True))
        is_retained = col("_stays")
        for wave in self.waves:
            for change in wave.values():
                df = change.with_fates(df)
            trace_columns = {
                label: when(is_retained & c.hits(), c.touch())
                for label, c in wave.items()
            }
            is_deleted = checks.any_of(change.removes() for change in wave.values())
            df = df.withColumns(trace_columns | {"_stays": is_retained & ~is_deleted})
            for change in wave.values():
                df = change.altered(df)
        return df.withColumn(
            "_last_key", when(is_retained, struct(*get_full_key(self.name)))
        )


def _apply_pending_changes(
    df: DataFrame, waves: list[Mapping[str, TableChange]]
) -> DataFrame:
    for wave in waves:
        for change in wave.values():
            df = change.apply(df)
    return df
