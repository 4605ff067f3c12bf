"""Deletes and key updates propagate to every foreign key and leave other data unchanged."""

from collections import Counter
from functools import cache
from pathlib import Path

import pytest

from tests.extracts import (
    assert_same_rows,
    collect_dicts,
    read_rows,
    collect_sorted_tuples,
)
from tramlake import Store, open_tables
from tramlake.model.references import (
    CASCADE,
    ENTITIES,
    REFERENCES,
    SET_NULL,
    references_to,
)
from tramlake.model.schema import LISTS, TABLES, column_types
from tramlake.operators.integrity import jobs
from tramlake.operators.integrity.upkeep import apply_maintenance
from tramlake.sources.revision import Revision

STOP_COLUMNS = {
    "stops": [("stop_id", "vehicle_type_id")],
    "transfers": [("stop_id", "vehicle_type_id"), ("to_stop_id", "to_stop_vt")],
    "route": [("start_stop_id", "start_stop_vt"), ("end_stop_id", "end_stop_vt")],
    "stop_time": [("stop_id", "stop_vt")],
    "ticket": [("start_stop_id", "start_stop_vt"), ("end_stop_id", "end_stop_vt")],
    "delay_log": [("stop_id", "stop_vt")],
    "capacity_log": [("stop_id", "stop_vt")],
    "vehicle_log": [
        ("current_stop_id", "current_stop_vt"),
        ("next_stop_id", "next_stop_vt"),
    ],
}


def contents(spark, folder, names=(*TABLES, *LISTS)):
    """Collect the rows of each named table and nested list as flat dicts."""
    tables = open_tables(spark, folder)
    return {name: collect_dicts(tables[name].drop(*LISTS)) for name in names}


messy_contents = cache(contents)


def assert_contents(spark, folder, expected):
    for name, rows in contents(spark, folder).items():
        assert_same_rows(rows, expected[name])


def remap_stops(tables, key_map):
    for name, column_pairs in STOP_COLUMNS.items():
        for row in tables[name]:
            for id_col, type_col in column_pairs:
                row[id_col], row[type_col] = key_map.get(
                    (row[id_col], row[type_col]), (row[id_col], row[type_col])
                )


def replace_value(rows, column, old_values, new_value):
    for row in rows:
        if row[column] in old_values:
            row[column] = new_value


def run_twice(job, spark, input_dir, output_dir):
    first_result = collect_dicts(job(spark, input_dir, output_dir))
    assert_same_rows(collect_dicts(job(spark, input_dir, output_dir)), first_result)
    return first_result


def test_deleting_trips_cascades_and_nulls_notification_references(
    spark, messy_dir, output_dir
):
    report = run_twice(jobs.delete_trips, spark, messy_dir, output_dir)
    assert {row["outcome"] for row in report} == {"UNKNOWN", "BLOCKED", "DELETED"}
    deleted_ids = {row["trip_id"] for row in report if row["outcome"] == "DELETED"}

    expected = contents(spark, messy_dir)
    delay_ids = {
        row["delay_id"]
        for row in expected["delay_log"]
        if row["trip_id"] in deleted_ids
    }
    replace_value(expected["notifications"], "trip_id", deleted_ids, None)
    replace_value(expected["notifications"], "delay_log_id", delay_ids, None)
    for name in (
        "trip",
        "stop_time",
        "delay_log",
        "capacity_log",
        "vehicle_log",
        "schedules",
    ):
        expected[name] = [
            row for row in expected[name] if row["trip_id"] not in deleted_ids
        ]
    assert_contents(spark, output_dir, expected)
    assert Store(spark, output_dir).read("refused_trip_deletions").count() == len(
        report
    ) - len(deleted_ids)


def test_deleting_stops_nulls_both_foreign_key_columns(spark, messy_dir, output_dir):
    report = run_twice(jobs.delete_stops, spark, messy_dir, output_dir)
    assert {row["outcome"] for row in report} == {"UNKNOWN", "BLOCKED", "DELETED"}
    deleted_keys = [
        (row["stop_id"], row["stop_vt"])
        for row in report
        if row["outcome"] == "DELETED"
    ]

    expected = contents(spark, messy_dir)
    remap_stops(expected, dict.fromkeys(deleted_keys, (None, None)))
    expected["stops"] = [row for row in expected["stops"] if row["stop_id"] is not None]
    assert_contents(spark, output_dir, expected)


def test_only_vehicles_without_history_are_deleted(spark, messy_dir, output_dir):
    report = run_twice(jobs.delete_vehicles, spark, messy_dir, output_dir)
    outcomes = {row["vehicle_id"]: row["outcome"] for row in report}
    assert [outcomes[v] for v in ("W0", "W1", "W2", "?")] == [
        "DELETED",
        "IN_USE",
        "IN_USE",
        "UNKNOWN",
    ]

    expected = contents(spark, messy_dir)
    expected["vehicle"] = [
        row for row in expected["vehicle"] if row["vehicle_id"] != "W0"
    ]
    assert_contents(spark, output_dir, expected)


def test_renaming_stops_updates_every_reference_and_keeps_keys_unique(
    spark, messy_dir, output_dir
):
    report = run_twice(jobs.rename_stops, spark, messy_dir, output_dir)
    assert len({row["outcome"] for row in report}) == 5
    key_map = {
        (row["stop_id"], row["stop_vt"]): (row["new_stop_id"], row["stop_vt"])
        for row in report
        if row["outcome"] == "ACCEPTED"
    }
    expected = contents(spark, messy_dir)
    remap_stops(expected, key_map)
    assert_contents(spark, output_dir, expected)
    assert (
        max(
            Counter(
                (s["stop_id"], s["vehicle_type_id"]) for s in expected["stops"]
            ).values()
        )
        == 1
    )


def test_vehicle_type_rekey_cascades_through_composite_stop_key(
    spark, messy_dir, output_dir
):
    rekey_df = spark.createDataFrame(
        [(1, 2, 20)], "request_id long, code_id long, new_code_id long"
    )
    log_df = apply_maintenance(
        Revision(spark, messy_dir, output_dir), {}, {"vehicle_type": rekey_df}
    )

    expected = contents(spark, messy_dir)
    tram_stop_ids = [
        stop["stop_id"] for stop in expected["stops"] if stop["vehicle_type_id"] == 2
    ]
    remap_stops(expected, {(stop_id, 2): (stop_id, 20) for stop_id in tram_stop_ids})
    for name in ("route", "vehicle", "trip", "stop_time"):
        replace_value(expected[name], "vehicle_type_id", {2}, 20)
    replace_value(
        [c for c in expected["code_list"] if c["kind"] == "vehicle_type"],
        "code_id",
        {2},
        20,
    )
    assert_contents(spark, output_dir, expected)
    rows_changed = dict(collect_sorted_tuples(log_df, "table_name", "rows_changed"))
    assert (rows_changed["code_list"], rows_changed["stops"]) == (1, len(tram_stop_ids))


def test_key_files_apply_deletes_then_rekeys(spark, extract, tmp_path, output_dir):
    input_dir = extract(
        code_list=[{"code_id": 1, "kind": "fare_rule"}, {"code_id": 1, "kind": "zone"}],
        person=[
            {
                "person_id": "A",
                "person_role": "PASSENGER",
                "passes": [{"pass_id": "X", "zone_id": 1}],
            },
            {"person_id": "B", "person_role": "PASSENGER"},
            {"person_id": "D", "person_role": "DRIVER"},
        ],
        ticket=[
            {
                "ticket_id": "paid",
                "passenger_id": "A",
                "fare_rule_id": 1,
                "payments": [{"amount": 2}],
            },
            {"ticket_id": "free", "passenger_id": "B"},
        ],
    )

    def write_key_file(entity, rows, columns):
        path = f"{tmp_path}/{entity}-{len(columns)}"
        spark.createDataFrame(rows, columns).write.parquet(path)
        return f"{entity}={path}"

    log_df = jobs.maintain_references(
        spark,
        input_dir,
        output_dir,
        delete=[
            write_key_file("ticket", [("paid",), ("free",)], ["ticket_id"]),
            write_key_file("passenger", [("A",), ("B",), ("D",)], ["person_id"]),
            write_key_file("fare_rule", [(1,)], ["code_id"]),
        ],
        rekey=[
            write_key_file(
                "passenger",
                [(1, "A", "D"), (2, "A", "B")],
                ["request_id", "person_id", "new_person_id"],
            ),
            write_key_file(
                "ticket",
                [(1, "paid", "kept")],
                ["request_id", "ticket_id", "new_ticket_id"],
            ),
        ],
    )
    assert collect_sorted_tuples(
        log_df.filter("table_name IS NULL"), "action", "row_key", "outcome"
    ) == [
        ("delete", "A", "BLOCKED"),
        ("delete", "D", "UNKNOWN"),
        ("delete", "paid", "BLOCKED"),
        ("rekey", "A", "ID_TAKEN"),
    ]
    tables = open_tables(spark, output_dir)
    assert collect_sorted_tuples(tables["code_list"], "kind") == [("zone",)]
    assert collect_sorted_tuples(tables["person"], "person_id") == [("B",), ("D",)]
    assert collect_sorted_tuples(tables["passes"], "person_id", "zone_id") == [("B", 1)]
    assert collect_sorted_tuples(
        tables["ticket"], "ticket_id", "passenger_id", "fare_rule_id"
    ) == [("kept", "B", None)]
    assert collect_sorted_tuples(tables["payments"], "ticket_id", "amount") == [
        ("kept", 2)
    ]


def count_dangling_references(tables):
    """Count orphaned rows per foreign key, ignoring keys that contain a null."""
    keys_by_entity = {
        name: {
            tuple(row[column] for column in entity.key)
            for row in tables[entity.table]
            if entity.where == "true"
            or entity.where.split("'")[1] == row[entity.where.split()[0]]
        }
        for name, entity in ENTITIES.items()
    }
    return Counter(
        reference
        for reference in REFERENCES
        for row in tables[reference.table]
        if None not in (key := tuple(row[column] for column in reference.columns))
        and key
        not in keys_by_entity[
            "person" if reference.columns == ("person_id",) else reference.target
        ]
    )


@pytest.mark.parametrize("entity", sorted(ENTITIES.keys() - {"transfer"}))
def test_rekeying_all_rows_preserves_row_counts_and_references(
    spark, messy_dir, output_dir, entity
):
    key_col, *other_key_cols = ENTITIES[entity].key
    is_string = column_types(ENTITIES[entity].table)[key_col] == "string"
    rekey_df = (
        open_tables(spark, messy_dir)
        .keys(entity)
        .selectExpr(
            "*",
            "xxhash64(*) AS request_id",
            (
                f"md5({key_col}) AS new_{key_col}"
                if is_string
                else f"{key_col} + 1000000 AS new_{key_col}"
            ),
            *[f"{column} AS new_{column}" for column in other_key_cols],
        )
    )
    log_df = apply_maintenance(
        Revision(spark, messy_dir, output_dir), {}, {entity: rekey_df}
    )
    outcomes = collect_sorted_tuples(
        log_df.select("request", "outcome").distinct(), "outcome"
    )
    assert outcomes == [("ACCEPTED",)] * rekey_df.count() != []

    before = messy_contents(spark, messy_dir)
    written_tables = Store(spark, output_dir).written_here().keys() & before
    after = before | contents(spark, output_dir, written_tables | {*LISTS})
    assert {n: len(rows) for n, rows in after.items()} == {
        n: len(r) for n, r in before.items()
    }
    assert count_dangling_references(after) == count_dangling_references(before)


def test_key_requests_are_idempotent_and_create_no_orphans(
    spark, sample_dir, output_dir
):
    log_rows = run_twice(
        jobs.maintain_references_any_table, spark, sample_dir, output_dir
    )
    request_ids = {
        str(row["key_request_id"]) for row in read_rows(sample_dir, "key_request")
    }
    outcomes = {(row["request"], row["outcome"]) for row in log_rows}
    assert sorted(request_id for request_id, _ in outcomes) == sorted(request_ids)
    deleted_entities = {
        row["entity"] for row in log_rows if row["outcome"] == "DELETED"
    }
    assert {"payment", "ticket", "transfer", "stop", "trip"} <= deleted_entities

    before = contents(spark, sample_dir)
    after = contents(spark, output_dir)
    assert not count_dangling_references(after) - count_dangling_references(before)
    deleted_ticket_ids = {
        r["row_key"]
        for r in log_rows
        if (r["entity"], r["outcome"]) == ("ticket", "DELETED")
    }
    assert len(after["ticket"]) == len(before["ticket"]) - len(deleted_ticket_ids)
    assert deleted_ticket_ids & {payment["ticket_id"] for payment in before["payments"]}


def test_rerun_does_not_reapply_rekey(spark, extract, output_dir):
    input_dir = extract(
        route=[{"route_id": "A", "route_name": "kept"}, {"route_id": "B"}]
    )
    deletes = {"route": spark.createDataFrame([("B",)], ["route_id"])}
    rekey_df = spark.createDataFrame(
        [(1, "A", "B")], ["request_id", "route_id", "new_route_id"]
    )
    for _ in range(2):
        log_df = apply_maintenance(
            Revision(spark, input_dir, output_dir), deletes, {"route": rekey_df}
        )
    assert collect_sorted_tuples(log_df, "outcome") == [("ACCEPTED",), ("DELETED",)]
    routes_df = open_tables(spark, output_dir)["route"]
    assert collect_sorted_tuples(routes_df, "route_id", "route_name") == [("B", "kept")]


def test_table_changed_by_multiple_steps_is_rewritten_once(spark, extract, output_dir):
    passenger = {"person_id": "A", "person_role": "PASSENGER"}
    input_dir = extract(
        code_list=[{"code_id": 1, "kind": "zone"}],
        person=[passenger | {"passes": [{"pass_id": "X", "zone_id": 1}]}],
        ticket=[
            {"ticket_id": ticket_id, "passenger_id": "A"}
            for ticket_id in ("gone", "old")
        ],
    )

    def build_rekey_df(column, old_key, new_key):
        return spark.createDataFrame(
            [(1, old_key, new_key)], ["request_id", column, f"new_{column}"]
        )

    log_df = apply_maintenance(
        Revision(spark, input_dir, output_dir),
        {"ticket": spark.createDataFrame([("gone",)], ["ticket_id"])},
        {
            "ticket": build_rekey_df("ticket_id", "old", "new"),
            "passenger": build_rekey_df("person_id", "A", "B"),
            "zone": build_rekey_df("code_id", 1, 2),
        },
    )
    assert collect_sorted_tuples(log_df, "row_key", "table_name", "rows_changed") == [
        ("1", "code_list", 1),
        ("1", "passes", 1),
        ("A", "person", 1),
        ("A", "ticket", 1),
        ("gone", "ticket", 1),
        ("old", "ticket", 1),
    ]
    tables = open_tables(spark, output_dir)
    store = Store(spark, output_dir)
    assert collect_sorted_tuples(tables["ticket"], "ticket_id", "passenger_id") == [
        ("new", "B")
    ]
    assert collect_sorted_tuples(tables["passes"], "person_id", "zone_id") == [("B", 2)]
    assert set(collect_sorted_tuples(store.read("ticket_edits"), "ticket_id")) == {
        ("gone",),
        ("old",),
        ("new",),
    }
    assert tables.is_nested("payments")
    assert len(store.folder.names("ticket")) == 1


def test_only_tables_with_affected_rows_are_rewritten(spark, extract, output_dir):
    stop = {"stop_id": "S", "stop_vt": 1}
    input_dir = extract(
        stops=[{"stop_id": "S", "vehicle_type_id": 1}],
        delay_log=[stop],
        capacity_log=[stop | {"stop_vt": 2}],
        request_log=[stop | {"request_type": "delete_stop"}],
    )
    jobs.delete_stops(spark, input_dir, output_dir)
    assert {path.name for path in Path(output_dir).iterdir()} & {*TABLES} == {
        "stops",
        "delay_log",
    }


def test_unknown_entity_is_rejected_before_writing(spark, empty_dir, output_dir):
    with pytest.raises(ValueError, match="fare_rule"):
        apply_maintenance(
            Revision(spark, empty_dir, output_dir), {"tram": spark.range(1)}, {}
        )


def test_references_to_cascade_deleted_rows_use_set_null():
    """Deletes rely on this because they check only the requested rows for blocking references."""
    cascade_tables = {
        reference.table for reference in REFERENCES if reference.on_delete == CASCADE
    }
    for name, entity in ENTITIES.items():
        if entity.table in cascade_tables:
            assert {reference.on_delete for reference in references_to(name)} <= {
                SET_NULL
            }
