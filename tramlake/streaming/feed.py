"""Read a table's files as a stream and apply each micro-batch to a store exactly once."""

import time
from collections.abc import Callable, Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr

from tramlake.functions.clock import day_label
from tramlake.plans.lineage import short_lived_tables
from tramlake.session import apply_adaptive_defaults
from tramlake.sources.folders import Folder
from tramlake.sources.revision import Revision
from tramlake.sources.store import Store
from tramlake.sources.tables import locate_extract_tables

BatchHandler = Callable[[DataFrame, Revision], None]


def read_feed(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream `<table>.<format>`, which may be a single file or a folder that receives new files."""
    folder = Folder(spark, input_dir)
    location = locate_extract_tables(folder).get(table)
    if not location or not folder.exists(f"{table}.{location.file_format}"):
        raise FileNotFoundError(f"{folder.path} has no feed of {table}")
    apply_adaptive_defaults(spark)
    reader = spark.readStream.format(location.file_format).schema(location.columns)
    reader = reader.options(**location.options)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark can stream a single file only if the path is a glob pattern.
    return reader.load(f"{folder.path}/{{{table}}}.{location.file_format}")


def run_stream(
    stream: DataFrame,
    input_dir: str,
    output_dir: str | None,
    stream_name: str,
    process_batch: BatchHandler,
    interval: str | None = None,
    independent_tables: Collection[str] = (),
) -> Store:
    """Write a stream to a store, processing all available data once or every `interval` until stopped.

    Each batch is a revision of the input tables, so the store can itself be used as an input folder.
    The batch id is published in the same version as the batch's tables. If Spark replays a committed
    batch after a restart, it is recognized by its id and skipped.
    """
    spark = stream.sparkSession
    store = Store(spark, output_dir)
    batch_id_key = f"{stream_name}_batch"
    checkpoint = f"_checkpoints/{stream_name}"
    if batch_id_key in store.marks and not store.folder.exists(checkpoint):
        raise RuntimeError(
            f"{store.folder.path} has lost {checkpoint}; start in a new folder"
        )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id_key not in store.marks or batch_id > store.marks[batch_id_key]:
            with short_lived_tables():
                revision = Revision(spark, input_dir, store, independent_tables)
                process_batch(batch, revision)
                revision.marks[batch_id_key] = batch_id
                revision.publish()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(publish_batch).trigger(**trigger)
    writer.start(
        checkpointLocation=f"{store.folder.path}/{checkpoint}"
    ).awaitTermination()
    if batch_id_key not in store.marks:
        publish_batch(spark.createDataFrame([], stream.schema).limit(0), -1)
    return store


def make_clock(as_of: datetime, interval: str | None) -> Callable[[], datetime]:
    """Return a clock that starts at `as_of` and advances only if `interval` is set."""
    start_time = time.monotonic()
    return lambda: as_of + timedelta(
        seconds=time.monotonic() - start_time if interval else 0
    )


def collect_day_labels(df: DataFrame, *time_exprs: str) -> set[str]:
    """Collect the distinct day labels of the time expressions. One per day keeps the result small."""
    labels = explode(array(*[day_label(expr(time_expr)) for time_expr in time_exprs]))
    return {row[0] for row in df.select(labels).distinct().collect()}
