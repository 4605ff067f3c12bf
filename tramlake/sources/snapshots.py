"""Export snapshots and compute control totals for reconciling builds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tramlake.functions.numbers import zero_if_null
from tramlake.plans.joins import union_all
from tramlake.sources.store import Store


def export_json(
    name: str,
    documents_df: DataFrame,
    output_dir: str | None,
    partition_by: str | None = None,
) -> DataFrame:
    """Publish rows as JSON lines, preserving nulls and empty arrays, and read them back."""
    draft = Store(documents_df.sparkSession, output_dir).draft()
    exported_df = draft.replace(name, documents_df, partition_by, file_format="json")
    draft.publish()
    return exported_df


def compute_control_totals(
    store: Store, control_columns: Mapping[str, str]
) -> DataFrame:
    """Read each snapshot from storage and return its row count and control column sum."""
    return union_all(
        store.read(name).agg(
            lit(name).alias("snapshot"),
            count("*").alias("row_count"),
            zero_if_null(F.sum(column)).alias("control_total"),
        )
        for name, column in control_columns.items()
    )
