"""Validate and ingest rows for any table or list as their files arrive."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct

from tramlake.functions.statuses import ACCEPTED, is_accepted
from tramlake.model.schema import get_record_key
from tramlake.operators.changes.admission import validate_new_rows
from tramlake.plans.lineage import materialize
from tramlake.sources.revision import ChangeSet, Revision
from tramlake.sources.store import Store
from tramlake.streaming.notices import build_notifications, build_delay_notices


def get_accepted_table_name(table_name: str) -> str:
    """Return the name of the table holding the keys of a feed's accepted rows."""
    return f"{table_name}_admitted"


def get_quarantine_table_name(table_name: str) -> str:
    """Return the name of the table holding a feed's rejected rows and their outcomes."""
    return f"{table_name}_quarantine"


def with_arrival_metadata(feed: DataFrame) -> DataFrame:
    """Add an `arrival` struct with the source file's modification time, path and block offset."""
    fields = ("file_modification_time", "file_path", "file_block_start")
    return feed.withColumn(
        "arrival", struct(*[f"_metadata.{field}" for field in fields])
    )


def ingest_rows(
    batch: DataFrame, revision: Revision, table_name: str, as_of: datetime
) -> None:
    """Validate rows in arrival order, append the valid ones and quarantine the rest."""
    arrival_order = col("arrival").withField("row", monotonically_increasing_id())
    sequenced = materialize(
        batch.withColumn("request_id", arrival_order).drop("arrival")
    )
    validated = materialize(
        validate_new_rows(sequenced, table_name, revision.tables, as_of).drop(
            "request_id"
        )
    )
    accepted = validated.filter(is_accepted()).drop("outcome")
    appends = {
        table_name: accepted,
        get_accepted_table_name(table_name): accepted.select(
            *get_record_key(table_name)
        ),
        get_quarantine_table_name(table_name): validated.filter(~is_accepted()),
    }
    if table_name == "delay_log":
        appends["notifications"] = build_notifications(
            build_delay_notices(accepted, revision, as_of), revision
        )
    revision.write(ChangeSet(appended=appends))


def read_outcomes(store: Store, table_name: str) -> DataFrame:
    """Read the key and outcome of every accepted or quarantined row."""
    accepted = store.read(get_accepted_table_name(table_name)).withColumn(
        "outcome", lit(ACCEPTED)
    )
    return accepted.union(
        store.read(get_quarantine_table_name(table_name)).select(*accepted.columns)
    )
