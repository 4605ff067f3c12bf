"""Tests for table loading, text formats, clustering and versioned publishing."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from tests.extracts import (
    assert_matches_sql_definition,
    assert_same_rows,
    collect_dicts,
    read_rows,
    collect_sorted_tuples,
    write_extract,
    write_rows,
)
from tramlake import Store, Tables, open_tables
from tramlake.model.schema import TABLES
from tramlake.operators.views import jobs as views
from tramlake.operators.views.passengers import tickets_basic
from tramlake.sources import jobs
from tramlake.sources import store as stores
from tramlake.sources.layout import TABLE_LAYOUTS
from tramlake.sources.loading import CHILD_TABLES
from tramlake.sources.tables import SchemaMismatchError
from tramlake.sources.text_files import read_text


def test_store_provides_snapshot_isolation(spark, output_dir):
    first_draft = Store(spark, output_dir).draft()
    first_draft.replace("a", spark.range(2))
    first_draft.replace("b", spark.range(2))
    first_draft.publish({"batch": 1})
    snapshot = Store(spark, output_dir)

    second_draft = Store(spark, output_dir).draft()
    second_draft.replace("a", spark.range(7, 8))
    second_draft.append("b", spark.range(7, 8))
    assert collect_sorted_tuples(Store(spark, output_dir).read("a")) == [(0,), (1,)]
    second_draft.publish()

    current = Store(spark, output_dir)
    assert (
        collect_sorted_tuples(current.read("a")),
        collect_sorted_tuples(current.read("b")),
    ) == ([(7,)], [(0,), (1,), (7,)])
    assert current.marks == {"batch": 1}
    assert (
        collect_sorted_tuples(snapshot.read("a"))
        == collect_sorted_tuples(snapshot.read("b"))
        == [(0,), (1,)]
    )


def test_store_opens_latest_version(spark, output_dir):
    for version in range(1, 13):
        Store(spark, output_dir).draft().publish({"number": version})
    store = Store(spark, output_dir)
    assert (store.version, store.marks) == (12, {"number": 12})


def test_concurrent_publish_fails_for_second_writer(spark, output_dir):
    first_draft = Store(spark, output_dir).draft()
    second_draft = Store(spark, output_dir).draft()
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()


def test_write_slices_overwrites_only_specified_partitions(spark, output_dir):
    store = Store(spark, output_dir)
    partition_key = expr("concat('tens: ', id div 10)")
    draft = store.draft()
    draft.write_slices("numbers", spark.range(30), partition_key)
    draft.write_slices(
        "numbers", spark.range(15, 16), partition_key, replacing={"tens: 1", "tens: 2"}
    )
    draft.publish()
    assert store.slices("numbers") == {"tens: 0", "tens: 1"}
    assert collect_sorted_tuples(store.read("numbers", {"tens: 1"})) == [(15,)]
    assert store.read("numbers").count() == 11


def test_small_appends_are_compacted_once_without_rewriting_other_data(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_ADDITIONS", 3)
    draft = Store(spark, output_dir).draft()
    draft.replace("plain", spark.range(100, 102))
    [base_dir] = draft.locations["plain"].folders
    for row_id in range(7):
        row_df = spark.range(row_id, row_id + 1)
        assert collect_sorted_tuples(draft.append("plain", row_df)) == [(row_id,)]
        draft.write_slices("sliced", row_df, expr("if(id < 2, 'early', 'late')"))
    draft.publish()

    store = Store(spark, output_dir)
    assert collect_sorted_tuples(store.read("plain")) == [
        (n,) for n in (*range(7), 100, 101)
    ]
    assert (
        base_dir in store.locations["plain"].folders
        and len(store.locations["plain"].folders) == 4
    )
    assert collect_sorted_tuples(store.read("sliced", {"late"})) == [
        (n,) for n in range(2, 7)
    ]
    assert (
        sorted(store.locations["sliced"].folders.values())
        == ["early"] * 2 + ["late"] * 3
    )


def test_store_lists_superseded_directories(spark, output_dir):
    store, written_dirs = Store(spark, output_dir), []
    for _ in range(2):
        draft = store.draft()
        draft.replace("a", spark.range(1))
        draft.write_slices("b", spark.range(1), lit("only"))
        written_dirs += draft.locations["a"].folders
        draft.publish()
    assert store.superseded() == written_dirs[:1]


def test_operators_accept_dataframes_from_any_source(spark, messy_dir):
    dataframes = {
        name: spark.read.parquet(f"{messy_dir}/{name}.parquet")
        for name in ("ticket", "code_list")
    }
    assert_matches_sql_definition(
        tickets_basic(Tables.of(**dataframes)), "tickets_basic", messy_dir
    )


def test_load_preserves_all_rows_and_quarantines_orphans(spark, messy_dir, output_dir):
    for _ in range(2):
        jobs.load_service_extract(spark, messy_dir, output_dir)
    store = Store(spark, output_dir)
    for name in ("trip", *CHILD_TABLES):
        loaded_df = store.read(name)
        quarantined_df = store.read(f"{name}_quarantine")
        assert_same_rows(
            collect_dicts(loaded_df) + collect_dicts(quarantined_df.drop("outcome")),
            read_rows(messy_dir, name),
        )
        assert loaded_df.join(store.read("trip"), "trip_id", "anti").isEmpty()


def test_loading_newer_extract_refreshes_other_tables(spark, tmp_path, output_dir):
    for day in ("monday", "tuesday"):
        input_dir = write_extract(tmp_path / day, route=[{"route_id": day}])
        jobs.load_service_extract(spark, input_dir, output_dir)
    assert collect_sorted_tuples(
        open_tables(spark, output_dir)["route"], "route_id"
    ) == [("tuesday",)]


@pytest.mark.parametrize("fault", ["missing", "string"])
def test_load_rejects_missing_or_mistyped_column(spark, extract, output_dir, fault):
    path = f"{extract(delay_log=[{'delay_minutes': 5}])}/delay_log.parquet"
    invalid_table = pq.read_table(path).drop_columns("delay_minutes")
    if fault == "string":
        invalid_table = invalid_table.append_column("delay_minutes", pa.array(["5"]))
    pq.write_table(invalid_table, path)

    with pytest.raises(
        SchemaMismatchError, match=f"delay_minutes is {fault}, expected int"
    ):
        jobs.load_service_extract(spark, str(Path(path).parent), output_dir)
    assert Store(spark, output_dir).version == 0


@pytest.mark.parametrize("job", [jobs.load_service_extract, jobs.load_tables])
@pytest.mark.parametrize("fault", ["missing", "type"])
def test_schema_mismatch_in_any_file_fails_load(
    spark, tmp_path, output_dir, job, fault
):
    for name in TABLES:
        write_rows(tmp_path / f"{name}.parquet" / "a.parquet", name, [])
    write_rows(path := tmp_path / "delay_log.parquet" / "b.parquet", "delay_log", [{}])
    invalid_table = pq.read_table(path).drop_columns("delay_minutes")
    if fault == "type":
        invalid_table = invalid_table.append_column(
            "delay_minutes", pa.array([5], pa.int16())
        )
    pq.write_table(invalid_table, path.with_name("c.parquet"))

    with pytest.raises(SchemaMismatchError, match=f"delay_log.* {fault}"):
        job(spark, str(tmp_path), output_dir)
    assert Store(spark, output_dir).version == 0


def test_edge_case_values_round_trip_through_csv_and_json(spark, extract, output_dir):
    # Synthetic strings that commonly break serialization.
    strings = [None, "", " ", '"', '""', "\\", '\\"', "\\N", "null", ","]
    strings += ["\n", "\r", "\r\n", '"\n"', "\t"]
    strings += ["#x", "\x00", "a\x00b", "\x1a", "﻿x", " ", "\x85", "￿", "z" * 2_000_000]
    timestamps = [
        None,
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 1, 1, 0, 0, 0, 1),
        datetime(1, 1, 1),
        datetime(1582, 10, 10),
        datetime(9999, 12, 31, 23, 59, 59, 999999),
    ]
    input_dir = extract(
        delay_log=[
            {"trip_id": text or "", "stop_id": text, "delay_reason": text}
            for text in strings
        ]
        + [
            {"reported_time": timestamp, "delay_minutes": -(2**31)}
            for timestamp in timestamps
        ]
    )
    loaded_df = jobs.load_text_extracts(spark, input_dir, output_dir)
    assert_matches_sql_definition(loaded_df, "load_text_extracts", input_dir)


# Synthetic records; all but the first in each format are deliberately invalid.
@pytest.mark.parametrize(
    ("file_format", "lines"),
    [
        (
            "csv",
            [
                "delay_id,trip_id,stop_id,stop_vt,delay_minutes,delay_reason,reported_time",
                "1,T,,,5,,",
                "2,T,,,soon,,",
                "3,,,,5,,",
                "4,T",
            ],
        ),
        (
            "json",
            [
                '{"delay_id": 1, "trip_id": "T", "delay_minutes": 5}',
                '{"delay_id": 2, "trip_id": "T", "delay_minutes": "soon"}',
                '{"delay_id": 3, "delay_minutes": 5}',
                '{"delay_id": 4, "trip_id": "T',
            ],
        ),
    ],
)
def test_read_text_flags_invalid_records(spark, tmp_path, file_format, lines):
    path = tmp_path / f"delays.{file_format}"
    path.write_text("\n".join(lines))
    records = collect_dicts(read_text(spark, [str(path)], "delay_log", file_format))
    assert [r["outcome"] for r in records] == [
        "LOADED",
        "UNREADABLE",
        "MISSING",
        "UNREADABLE",
    ]
    assert "soon" in records[1]["raw_record"]


def test_clustering_preserves_rows_and_sorts_files(
    spark, settings, messy_dir, output_dir
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    for _ in range(2):
        jobs.write_clustered_tables(spark, messy_dir, output_dir)
    store = Store(spark, output_dir)
    source = open_tables(spark, messy_dir)

    def read_files(name):
        return [
            pq.ParquetFile(path.removeprefix("file://")).read()
            for path in store.read(name).inputFiles()
        ]

    for name, layout in TABLE_LAYOUTS.items():
        assert_same_rows(
            collect_dicts(store.read(name).select(*source[name].columns)),
            collect_dicts(source[name]),
        )
        sort_keys = [(column, "ascending") for column in layout.order]
        sort_keys += (
            [(layout.newest_first, "descending")] if layout.newest_first else []
        )
        assert all(table.equals(table.sort_by(sort_keys)) for table in read_files(name))

    key_ranges = sorted(
        (f["passenger_id"][0].as_py(), f["passenger_id"][-1].as_py())
        for f in read_files("ticket")
    )
    assert len(key_ranges) > 1 and all(
        a[1] <= b[0] for a, b in zip(key_ranges, key_ranges[1:])
    )
    assert any(
        f"trip_date={date(2024, 3, 15)}" in path
        for path in store.read("trip").inputFiles()
    )
    assert_matches_sql_definition(
        views.staff_schedule(spark, output_dir), "staff_schedule", messy_dir
    )
