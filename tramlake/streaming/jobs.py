"""Jobs that incrementally process a folder's files into stored tables.

By default a job processes all available files in batches of `files_per_batch` and returns its
table. A rerun with the same `output_dir` processes only new files. With an `interval` such as
'1 minute' it runs until stopped, and its clock advances from `as_of`. Tables other than the feed
are reloaded for every batch. A stream's output folder can be used as input to any other job.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tramlake.functions.clock import EXTRACT_TIME
from tramlake.model.schema import LISTS, TABLES
from tramlake.sources.revision import Revision
from tramlake.sources.store import Store
from tramlake.sources.tables import open_tables
from tramlake.streaming import (
    crowding,
    delays,
    ingest,
    intake,
    notices,
    passes,
    trip_totals,
    vehicles,
)
from tramlake.streaming.feed import make_clock, run_stream, read_feed


def stream_log_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest delays, counts and positions with generated ids, and create delay notifications.

    The three log tables start empty, and their input files are the feeds. A row's incoming id is
    sender-assigned and serves only for deduplication. Rejected rows go to `<log>_quarantine`.
    """
    now = make_clock(as_of, interval)

    def process_batch(batch: DataFrame, revision: Revision) -> None:
        intake.ingest_logs(batch, revision, now())

    feeds = {
        name: read_feed(spark, input_dir, name, files_per_batch)
        for name in intake.LOG_TABLES
    }
    feed = intake.union_log_feeds(feeds)
    name = intake.INTAKE_TABLE
    return run_stream(
        feed, input_dir, output_dir, name, process_batch, interval, intake.LOG_TABLES
    ).read(name)


def stream_vehicle_locations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each vehicle's latest position in `vehicle_locations`."""
    feed = read_feed(spark, input_dir, "vehicle_log", files_per_batch)
    name = vehicles.LOCATIONS_TABLE
    store = run_stream(
        feed, input_dir, output_dir, name, vehicles.fold_locations, interval
    )
    return store.read(name).drop("vehicle_log_id")


def stream_congestion_episodes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the periods of congestion per vehicle and trip in `congestion_episodes`."""
    feed = vehicles.filter_congested_fixes(
        read_feed(spark, input_dir, "vehicle_log", files_per_batch)
    )
    store = run_stream(
        feed,
        input_dir,
        output_dir,
        vehicles.EPISODES_TABLE,
        vehicles.fold_episodes,
        interval,
    )
    return vehicles.congestion_episodes(store)


def stream_route_crowding(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain 15-minute route occupancy in `route_crowding`, with frequency recommendations."""
    feed = crowding.filter_valid_counts(
        read_feed(spark, input_dir, "capacity_log", files_per_batch)
    )
    store = run_stream(
        feed,
        input_dir,
        output_dir,
        crowding.CROWDING_TABLE,
        crowding.fold_crowding,
        interval,
    )
    return crowding.route_crowding(store)


def stream_delay_load_join(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join each delay to its trip's passenger counts within five minutes and append to `delay_loads`."""
    feed = delays.union_timestamped_events(
        read_feed(spark, input_dir, "delay_log", files_per_batch),
        read_feed(spark, input_dir, "capacity_log", files_per_batch),
    )
    store = run_stream(
        feed,
        input_dir,
        output_dir,
        delays.DELAY_LOADS_TABLE,
        delays.fold_pairs,
        interval,
    )
    return store.read(delays.DELAY_LOADS_TABLE)


def stream_delay_notifications(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append a notice to `delay_notices` for each holder of a valid ticket when a delay arrives.

    Notices for known passengers are also appended to `notifications`.
    """
    now = make_clock(as_of, interval)

    def process_batch(batch: DataFrame, revision: Revision) -> None:
        notices.append_delay_notices(batch, revision, now())

    feed = read_feed(spark, input_dir, "delay_log", files_per_batch)
    name = notices.DELAY_NOTICES_TABLE
    return run_stream(feed, input_dir, output_dir, name, process_batch, interval).read(
        name
    )


def stream_validated_passes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Write valid incoming passes to `passes` and `imported_passes`, and the rest to `pass_quarantine`."""
    now = make_clock(as_of, interval)

    def process_batch(batch: DataFrame, revision: Revision) -> None:
        passes.ingest_passes(batch, revision, now())

    feed = passes.filter_pass_requests(
        read_feed(spark, input_dir, "request_log", files_per_batch)
    )
    store = run_stream(
        feed,
        input_dir,
        output_dir,
        passes.ACCEPTED_PASSES_TABLE,
        process_batch,
        interval,
    )
    return passes.read_pass_outcomes(store)


def stream_validated_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table: str = "ticket",
    feed_dir: str | None = None,
    omitted: Sequence[str] = (),
    as_of: datetime = EXTRACT_TIME,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append valid incoming rows to any table or list, and the rest to `<table>_quarantine`.

    Rows are read from `feed_dir` and added to those from `input_dir`. Without `feed_dir`, the table
    starts empty and its input files are the feed. `omitted` names the columns missing from the
    files, which are filled with their defaults or, for a serial key, the next ids.
    """
    if table not in {*TABLES, *LISTS} - {"request_log"}:
        raise ValueError(
            f"{table} does not hold rows to store; requests have their own jobs"
        )
    now = make_clock(as_of, interval)

    def process_batch(batch: DataFrame, revision: Revision) -> None:
        ingest.ingest_rows(batch, revision, table, now())

    feed = ingest.with_arrival_metadata(
        read_feed(spark, feed_dir or input_dir, table, files_per_batch)
    )
    name = ingest.get_accepted_table_name(table)
    independent_tables = [] if feed_dir else [table]
    store = run_stream(
        feed.drop(*omitted),
        input_dir,
        output_dir,
        name,
        process_batch,
        interval,
        independent_tables,
    )
    return ingest.read_outcomes(store, table)


def merge_late_logs_into_fact(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    days: int = 3,
    batch: int | None = None,
) -> DataFrame:
    """Backfill `trip_totals` from historical data, then merge each of the last `days` days into it.

    Later runs merge new days and any earlier day whose rows have changed. If `input_dir` contains
    only an incremental delivery of new rows, pass a unique id as `batch` instead.
    """
    store = Store(spark, output_dir)
    tables = open_tables(spark, input_dir)
    if batch is None:
        dates = trip_totals.get_days_to_merge(store, as_of.date(), days)
        batches = dict(enumerate(trip_totals.build_daily_batches(tables, dates)))
    else:
        batches = {batch: trip_totals.build_delivery_batch(tables)}
    for batch_id, log_batch in batches.items():
        trip_totals.merge_batch(log_batch, batch_id, store)
    return trip_totals.read_trip_totals(store)
