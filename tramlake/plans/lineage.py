"""Lineage truncation and caching helpers that tolerate executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from tramlake.session import new_scratch_path
from tramlake.sources.folders import Folder

_materialized_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_scoped_folders: ContextVar[list[Folder]] = ContextVar("working tables")


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table in the shared folder and read it back.

    Downstream steps get column pruning and accurate size statistics, which Spark uses to decide
    whether to broadcast the table. The scratch folder is deleted at application exit at the latest.
    """
    spark = df.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "work"))
    df.write.parquet(folder.path)
    folder.remove_at_exit()
    materialized = spark.read.schema(df.schema).parquet(folder.path)
    _materialized_folders[materialized] = folder
    _scoped_folders.get([]).append(folder)
    return materialized


def checkpoint_iteration(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next iteration's state and delete the previous scratch table, if any."""
    materialized = materialize(next_df)
    if folder := _materialized_folders.pop(previous_df, None):
        folder.remove()
    return materialized


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Delete all scratch tables created within this context when it exits."""
    created_folders: list[Folder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` within this context. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
