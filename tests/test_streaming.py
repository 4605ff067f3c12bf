"""Tests that streaming results are independent of arrival order, batching and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest

from tests import one_at_a_time
from tests.extracts import (
    assert_matches_sql_definition,
    assert_same_rows,
    collect_dicts,
    run_query,
    collect_sorted_tuples,
    write_extract,
    write_rows,
)
from tests.messy import generate_messy_tables
from tramlake import Store, open_tables
from tramlake.definitions import load_sql_definition
from tramlake.functions.clock import EXTRACT_TIME
from tramlake.model.schema import TABLES
from tramlake.operators.views import jobs as views
from tramlake.sources.store import Draft
from tramlake.streaming import intake, jobs, trip_totals

FEEDS = {
    "stream_vehicle_locations": ["vehicle_log"],
    "stream_congestion_episodes": ["vehicle_log"],
    "stream_route_crowding": ["capacity_log"],
    "stream_delay_load_join": ["delay_log", "capacity_log"],
    "stream_delay_notifications": ["delay_log"],
    "stream_validated_passes": ["request_log"],
    "stream_validated_ingest": ["ticket"],
}


class StreamingExtract:
    """A test extract whose feed tables are source directories for file streams."""

    def __init__(self, input_dir, feeds, **tables):
        self.path = str(input_dir)
        for name in TABLES:
            if name in feeds:
                Path(input_dir, f"{name}.parquet").mkdir(parents=True)
            else:
                write_rows(f"{input_dir}/{name}.parquet", name, tables.get(name, []))

    def deliver(self, name, rows):
        feed_dir = Path(self.path, f"{name}.parquet")
        write_rows(feed_dir / ".partial", name, rows)
        (feed_dir / ".partial").rename(
            feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet"
        )


def stop_after_publishing(patch):
    publish = Draft.publish
    patch.setattr(Draft, "publish", lambda *args: publish(*args) or 1 / 0)


def stop_before_publishing(patch):
    patch.setattr(Draft, "publish", lambda *_: 1 / 0)


@pytest.mark.parametrize("name", FEEDS)
def test_out_of_order_data_and_restarts_do_not_change_result(
    spark, tmp_path, output_dir, monkeypatch, name
):
    job = getattr(jobs, name)
    tables = generate_messy_tables(seed=3)
    source = StreamingExtract(tmp_path / "in", FEEDS[name], **tables)
    for batch_index, inject_failure in enumerate(
        [stop_after_publishing, stop_before_publishing, None]
    ):
        for feed in FEEDS[name]:
            source.deliver(feed, tables[feed][batch_index::3])
        if inject_failure:
            with (
                monkeypatch.context() as patch,
                pytest.raises(Exception, match="ZeroDivisionError"),
            ):
                inject_failure(patch)
                job(spark, source.path, output_dir)
    result_df = job(spark, source.path, output_dir, files_per_batch=1)

    assert Store(spark, output_dir).version == 3
    if name == "stream_validated_passes":
        assert_same_rows(
            collect_dicts(result_df), one_at_a_time.import_passes(source.path)
        )
    else:
        assert_matches_sql_definition(result_df, name, source.path)


@pytest.mark.parametrize("name", FEEDS)
def test_stream_starts_with_empty_source_directory(spark, tmp_path, output_dir, name):
    job = getattr(jobs, name)
    tables = generate_messy_tables(seed=3)
    source = StreamingExtract(tmp_path / "in", FEEDS[name], **tables)
    assert job(spark, source.path, output_dir).count() == 0
    for feed in FEEDS[name]:
        source.deliver(feed, tables[feed])
    assert job(spark, source.path, output_dir).count() > 0


def test_stream_with_trigger_interval_processes_files_until_stopped(
    spark, tmp_path, output_dir
):
    ticket = {"trip_id": "T", "status": "VALID"}
    source = StreamingExtract(tmp_path / "in", ["delay_log"], ticket=[ticket])
    with ThreadPoolExecutor(1) as pool:
        job = partial(jobs.stream_delay_notifications, interval="1 second")
        future = pool.submit(job, spark, source.path, output_dir)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            for delay_id in (1, 2):
                source.deliver("delay_log", [{"delay_id": delay_id, "trip_id": "T"}])
                while Store(spark, output_dir).version < delay_id:
                    query.processAllAvailable()
        finally:
            query.stop()
    ids, sent_times = zip(
        *collect_sorted_tuples(future.result(), "delay_log_id", "sent_time")
    )
    assert ids == (1, 2) and EXTRACT_TIME < sent_times[0] < sent_times[1]


def test_stream_fails_when_feed_is_missing(spark, tmp_path, output_dir):
    with pytest.raises(FileNotFoundError, match="vehicle_log"):
        jobs.stream_congestion_episodes(spark, str(tmp_path), output_dir)


def test_stream_fails_when_existing_output_has_no_checkpoint(
    spark, empty_dir, output_dir
):
    Store(spark, output_dir).draft().publish({"congestion_episodes_batch": 7})
    with pytest.raises(RuntimeError, match="_checkpoints"):
        jobs.stream_congestion_episodes(spark, empty_dir, output_dir)


def test_late_row_merges_episodes_across_week_boundary(spark, tmp_path, output_dir):
    monday = datetime(2024, 3, 11)

    def build_congestion_rows(*minute_offsets):
        defaults = {"vehicle_id": "V", "trip_id": "T", "congestion_level": "CONGESTION"}
        return [
            defaults
            | {"vehicle_log_id": m, "recorded_at": monday + timedelta(minutes=m)}
            for m in minute_offsets
        ]

    source = StreamingExtract(tmp_path / "in", ["vehicle_log"])
    source.deliver("vehicle_log", build_congestion_rows(-20000, -8, 12))
    assert jobs.stream_congestion_episodes(spark, source.path, output_dir).count() == 3
    dirs_before = Store(spark, output_dir).locations["congestion_episodes"].folders

    source.deliver("vehicle_log", build_congestion_rows(2, 12))
    result_df = jobs.stream_congestion_episodes(spark, source.path, output_dir)
    assert collect_sorted_tuples(result_df, "readings") == [(1,), (3,)]
    dirs_after = Store(spark, output_dir).locations["congestion_episodes"].folders
    assert [week for path, week in dirs_after.items() if path in dirs_before] == [
        "2024-02-26"
    ]


def test_delay_notifies_ticket_holders_as_of_processing_time(
    spark, tmp_path, output_dir
):
    source = StreamingExtract(tmp_path / "in", ["delay_log"])
    for delay_id, passenger_id in enumerate("AB"):
        ticket = {"trip_id": "T", "passenger_id": passenger_id, "status": "VALID"}
        write_rows(f"{source.path}/ticket.parquet", "ticket", [ticket])
        source.deliver("delay_log", [{"delay_id": delay_id, "trip_id": "T"}])
        notifications_df = jobs.stream_delay_notifications(
            spark, source.path, output_dir
        )
    assert collect_sorted_tuples(notifications_df, "delay_log_id", "passenger_id") == [
        (0, "A"),
        (1, "B"),
    ]


def test_pass_id_is_assigned_to_earliest_request_despite_late_arrival(
    spark, tmp_path, output_dir
):
    passengers = [
        {"person_id": person_id, "person_role": "PASSENGER"} for person_id in "ABC"
    ]
    source = StreamingExtract(tmp_path / "in", ["request_log"], person=passengers)
    payloads = {
        n: f'{{"pass_id": "X", "passenger_id": "{p}"}}'
        for n, p in [(2, "B"), (1, "A"), (3, "C")]
    }
    for request_id, payload in payloads.items():
        row = {
            "request_id": request_id,
            "request_type": "import_pass",
            "payload": payload,
        }
        source.deliver("request_log", [row])
        jobs.stream_validated_passes(spark, source.path, output_dir)

    store = Store(spark, output_dir)
    assert collect_sorted_tuples(
        store.read("imported_passes"), "pass_id", "passenger_id"
    ) == [("X", "A")]
    assert collect_sorted_tuples(store.read("pass_quarantine")) == [
        (n, payloads[n], "ID_TAKEN") for n in (2, 3)
    ]
    assert collect_sorted_tuples(
        open_tables(spark, output_dir)["passes"], "pass_id", "person_id"
    ) == [("X", "A")]


def test_merge_recovers_from_failure_and_is_idempotent(
    spark, messy_dir, output_dir, monkeypatch
):
    days = [date(2024, 3, day) for day in (13, 14, 15)]
    batches = trip_totals.build_daily_batches(open_tables(spark, messy_dir), days)
    trip_totals.merge_batch(batches[0], 0, Store(spark, output_dir))
    initial_totals = collect_dicts(
        trip_totals.read_trip_totals(Store(spark, output_dir))
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        stop_before_publishing(patch)
        trip_totals.merge_batch(batches[1], 1, Store(spark, output_dir))
    assert_same_rows(
        collect_dicts(trip_totals.read_trip_totals(Store(spark, output_dir))),
        initial_totals,
    )

    for _ in range(2):
        result_df = jobs.merge_late_logs_into_fact(spark, messy_dir, output_dir)
        assert_matches_sql_definition(result_df, "merge_late_logs_into_fact", messy_dir)
    assert Store(spark, output_dir).version == 4


def test_incremental_extract_is_merged_once_per_batch_id(spark, tmp_path, output_dir):
    trips = [{"trip_id": "old", "trip_date": date(2024, 3, 1)}, {"trip_id": "new"}]
    tickets = [{"trip_id": trip["trip_id"], "status": "USED"} for trip in trips]
    initial_dir = write_extract(
        tmp_path / "history", trip=trips[:1], ticket=tickets[:1]
    )
    incremental_dir = write_extract(tmp_path / "delivery", trip=trips, ticket=tickets)
    jobs.merge_late_logs_into_fact(spark, initial_dir, output_dir, days=0)
    for _ in range(2):
        totals_df = jobs.merge_late_logs_into_fact(
            spark, incremental_dir, output_dir, batch=1
        )
    assert collect_sorted_tuples(totals_df, "trip_id", "passengers", "last_batch") == [
        ("new", 1, 1),
        ("old", 2, 1),
    ]

    with pytest.raises(ValueError, match="batch 1 covers"):
        jobs.merge_late_logs_into_fact(spark, initial_dir, output_dir, batch=1)


def test_daily_merges_match_full_recomputation(spark, extract, output_dir):
    tables = generate_messy_tables(seed=5)
    initial_tables = {
        name: tables[name][::2] for name in ("trip", "ticket", "delay_log")
    }
    initial_tables["trip"][0] = initial_tables["trip"][0] | {
        "trip_date": date(2020, 1, 1)
    }
    jobs.merge_late_logs_into_fact(
        spark, extract(**tables | initial_tables), output_dir
    )

    tables["ticket"][1] |= {"purchase_date": date(2024, 3, 16), "status": "VALID"}
    input_dir = extract(**tables)
    next_day = EXTRACT_TIME + timedelta(1)
    totals_df = jobs.merge_late_logs_into_fact(spark, input_dir, output_dir, next_day)
    expected = run_query(
        input_dir, load_sql_definition("merge_late_logs_into_fact")
    ).drop_columns("last_batch")
    assert_same_rows(collect_dicts(totals_df.drop("last_batch")), expected.to_pylist())
    with pytest.raises(ValueError, match="already merged 2024-03-16"):
        jobs.merge_late_logs_into_fact(spark, input_dir, output_dir)


@pytest.mark.parametrize(
    ("job", "feed", "time", "table"),
    [
        (jobs.stream_route_crowding, "capacity_log", "recorded_time", "route_crowding"),
        (
            jobs.stream_congestion_episodes,
            "vehicle_log",
            "recorded_at",
            "congestion_episodes",
        ),
    ],
)
def test_late_row_rewrites_only_its_date_partition(
    spark, tmp_path, output_dir, job, feed, time, table
):
    trip = {"trip_id": "T", "vehicle_id": "V"}
    defaults = trip | {"passenger_count": 5, "congestion_level": "CONGESTION"}
    source = StreamingExtract(
        tmp_path / "in", [feed], trip=[trip], vehicle=[trip | {"capacity": 10}]
    )
    dirs_by_batch = []
    for id_offset, days in ((0, range(1, 9)), (100, [2])):
        rows = [
            defaults | {f"{feed}_id": id_offset + d, time: datetime(2024, 3, d, 9)}
            for d in days
        ]
        source.deliver(feed, rows)
        result_df = job(spark, source.path, output_dir)
        dirs_by_batch.append(Store(spark, output_dir).locations[table].folders)
    assert [
        day for path, day in dirs_by_batch[1].items() if path not in dirs_by_batch[0]
    ] == ["2024-03-02"]
    assert collect_sorted_tuples(result_df, "readings") == [(1,)] * 7 + [(2,)]


def test_logs_are_ingested_exactly_once_with_stable_ids_and_appear_in_views(
    spark, tmp_path, output_dir, monkeypatch
):
    tables = generate_messy_tables(seed=3)
    source = StreamingExtract(tmp_path / "in", intake.LOG_TABLES, **tables)
    outcome_dfs = []
    assert jobs.stream_log_intake(spark, source.path, output_dir).isEmpty()
    for row_slice, inject_failure in (
        (slice(0, None, 2), stop_after_publishing),
        (slice(None), None),
    ):
        for name in intake.LOG_TABLES:
            source.deliver(name, tables[name][row_slice])
        with (
            monkeypatch.context() as patch,
            pytest.raises(Exception, match="ZeroDivisionError"),
        ):
            (inject_failure or stop_before_publishing)(patch)
            jobs.stream_log_intake(spark, source.path, output_dir)
        outcome_dfs.append(jobs.stream_log_intake(spark, source.path, output_dir))
    assert outcome_dfs[0].exceptAll(outcome_dfs[1]).isEmpty()
    assert_matches_sql_definition(
        outcome_dfs[1].drop("log_id"), "log_intake_outcomes", source.path
    )

    output_tables = open_tables(spark, output_dir)
    input_tables = open_tables(spark, source.path)
    for name in intake.LOG_TABLES:
        key, table_outcomes_df = output_tables[name].columns[0], outcome_dfs[1].filter(
            f"table_name = '{name}'"
        )
        id_mapping = dict(
            collect_sorted_tuples(
                table_outcomes_df.filter("log_id > 0"), "source_id", "log_id"
            )
        )
        source_rows = {row[key]: row for row in collect_dicts(input_tables[name])}
        assert (
            len(set(id_mapping.values()))
            == table_outcomes_df.filter("outcome = 'ACCEPTED'").count()
            > 0
        )
        assert_same_rows(
            collect_dicts(output_tables[name]),
            [
                source_rows[source_id] | {key: log_id}
                for source_id, log_id in id_mapping.items()
            ],
        )

    [(notification_count,)] = collect_sorted_tuples(
        outcome_dfs[1].selectExpr("sum(notices)")
    )
    view_counts = [
        views.passenger_notifications(spark, path).count()
        for path in (source.path, output_dir)
    ]
    inserted_df = output_tables["notifications"].join(
        input_tables["notifications"], "notification_id", "anti"
    )
    inserted_df = inserted_df.join(
        output_tables["delay_log"],
        inserted_df.delay_log_id == output_tables["delay_log"].delay_id,
    )
    assert (
        view_counts[1] - view_counts[0]
        == inserted_df.select("notification_id").distinct().count()
        == notification_count
        > 0
    )
