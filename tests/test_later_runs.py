"""Incremental runs and reruns lose no data and rewrite only what changed."""

from datetime import date

import pytest

from tests.extracts import collect_sorted_tuples, write_extract
from tramlake import Store, open_tables
from tramlake.model.schema import LISTS, TABLES, column_types
from tramlake.operators.integrity import jobs as integrity
from tramlake.operators.rules import jobs as rules
from tramlake.sources.carry_over import InputConflictError

STOP = {"stop_id": "S", "stop_vt": 1}
DAYS = [date(2024, 3, day) for day in (1, 2, 3)]


def build_service_tables(*trip_ids, requests=(), **overrides):
    """Build the tables of a consistent extract with one stop time and one valid ticket per trip."""
    base_trip = {
        "route_id": "R",
        "vehicle_id": "V",
        "driver_id": "D",
        "status": "IN_PROGRESS",
    }
    base_ticket = {"passenger_id": "P", "ticket_type_id": 1, "status": "VALID"}
    return {
        "code_list": [
            {"code_id": 1, "kind": kind} for kind in ("agency", "ticket_type")
        ],
        "stops": [{"stop_id": "S", "vehicle_type_id": 1}],
        "route": [{"route_id": "R", "agency_id": 1}],
        "vehicle": [{"vehicle_id": "V"}],
        "person": [
            {"person_id": role[0], "person_role": role}
            for role in ("DRIVER", "PASSENGER")
        ],
        "trip": [
            base_trip | {"trip_id": trip_id, "trip_date": day}
            for trip_id, day in zip(trip_ids, DAYS)
        ],
        "stop_time": [
            STOP | {"stop_time_id": trip_id, "trip_id": trip_id} for trip_id in trip_ids
        ],
        "ticket": [
            base_ticket | {"ticket_id": trip_id.lower(), "trip_id": trip_id}
            for trip_id in trip_ids
        ],
        "request_log": [
            {"request_type": request_type} | values for request_type, values in requests
        ],
    } | overrides


def test_ticket_expiry_includes_tickets_from_next_extract(spark, tmp_path, output_dir):
    old_ticket = {"status": "VALID", "purchase_date": date(2024, 1, 1)}
    for count in (1, 2):
        input_dir = write_extract(
            tmp_path / f"day {count}", ticket=[old_ticket] * count
        )
        result_df = rules.expire_tickets(spark, input_dir, output_dir)
    assert collect_sorted_tuples(result_df, "old_status", "status") == [
        ("EXPIRED", "EXPIRED"),
        ("VALID", "EXPIRED"),
    ]


def test_delete_report_covers_existing_and_appended_requests(
    spark, extract, output_dir
):
    def run_deletes(*trip_ids, **overrides):
        requests = [("delete_trip", {"trip_id": trip_id}) for trip_id in trip_ids]
        input_dir = extract(
            **build_service_tables(
                "T", "U", "X", requests=requests, ticket=[], **overrides
            )
        )
        return integrity.delete_trips(spark, input_dir, output_dir)

    run_deletes("T")
    report = collect_sorted_tuples(
        run_deletes("T", "U", "T", "?"), "trip_id", "outcome", "stop_times"
    )
    assert report == [("?", "UNKNOWN", 0), ("T", "DELETED", 1), ("U", "DELETED", 1)]
    assert collect_sorted_tuples(
        open_tables(spark, output_dir)["stop_time"], "trip_id"
    ) == [("X",)]
    with pytest.raises(InputConflictError, match="delay_log refers to trip"):
        run_deletes("T", "U", "T", "?", delay_log=[{"trip_id": "T"}])


def test_rejects_merging_input_into_tables_of_unknown_origin(
    spark, empty_dir, output_dir
):
    draft = Store(spark, output_dir).draft()
    draft.replace("trip", open_tables(spark, empty_dir)["trip"])
    draft.publish()
    with pytest.raises(InputConflictError, match="unknown origin"):
        rules.expire_tickets(spark, empty_dir, output_dir)
