"""Tests that new rows in any table get default values and satisfy all declared constraints."""

import os
from datetime import date

import pytest
from pyspark.sql.functions import monotonically_increasing_id

from tests.extracts import collect_sorted_tuples, write_rows
from tramlake import Store, open_tables
from tramlake.functions import checks
from tramlake.functions.clock import EXTRACT_TIME
from tramlake.model.references import MAIN_REFERENCES, OTHER_REFERENCES
from tramlake.model.schema import LISTS, TABLES, get_record_key
from tramlake.operators.changes.admission import validate_new_rows
from tramlake.operators.integrity import audits
from tramlake.operators.views import jobs as views
from tramlake.plans.lineage import materialize
from tramlake.streaming.jobs import stream_validated_ingest

TODAY = EXTRACT_TIME.date()


@pytest.fixture
def depot(extract):
    """Create a minimal extract with the parent rows that trips and schedules reference."""
    schedules = [{"schedule_id": 1, "schedule_date": TODAY}]
    return extract(
        code_list=[{"code_id": 1, "kind": kind} for kind in ("shift", "ticket_type")],
        route=[{"route_id": "R"}],
        vehicle=[{"vehicle_id": "V"}, {"vehicle_id": "W", "status": "MAINTENANCE"}],
        person=[
            {"person_id": "D", "person_role": "DRIVER", "schedules": schedules},
            {"person_id": "C", "person_role": "CONDUCTOR"},
            {
                "person_id": "P",
                "person_role": "PASSENGER",
                "passes": [{"pass_id": "old"}],
            },
        ],
        trip=[{"trip_id": "T"}],
    )


@pytest.fixture
def judge(spark, depot):
    """Return a function that validates rows in input order."""

    def validate_in_order(table_name, schema_ddl, *rows):
        indexed_rows = [(index, *row) for index, row in enumerate(rows)]
        df = spark.createDataFrame(indexed_rows, f"request_id long, {schema_ddl}")
        validated_df = validate_new_rows(
            df, table_name, open_tables(spark, depot), EXTRACT_TIME
        )
        return validated_df.orderBy("request_id").collect()

    return validate_in_order


def test_rejected_trip_does_not_reserve_its_id(judge):
    rows = judge(
        "trip",
        "trip_id string, route_id string, vehicle_id string, driver_id string",
        ("new", "R", "V", None),
        ("new", "R", "V", "C"),
        ("new", "R", "W", "D"),
        ("new", "R", "V", "D"),
        ("new", "R", "V", "D"),
        ("T", "R", "V", "D"),
        ("x" * 51, "R", "V", "D"),
    )
    assert [row.outcome for row in rows] == [
        "MISSING driver_id",
        "UNKNOWN driver_id",
        "VEHICLE_NOT_ACTIVE",
        "ACCEPTED",
        "ID_TAKEN",
        "ID_TAKEN",
        "TOO_LONG trip_id",
    ]
    assert (rows[3].status, rows[3].trip_date) == ("SCHEDULED", TODAY)


def test_double_booking_is_rejected_for_drivers_but_not_conductors(judge):
    tomorrow = date(2024, 3, 16)
    schedules = [
        ("D", TODAY),
        ("D", tomorrow),
        ("D", tomorrow),
        ("D", None),
        ("D", None),
    ]
    schedules += [("C", TODAY), ("C", TODAY), ("?", TODAY)]
    rows = judge(
        "schedules",
        "schedule_id long, trip_id string, shift_id long, person_id string, schedule_date date",
        *[
            (schedule_id, "T", 1, *schedule)
            for schedule_id, schedule in enumerate(schedules, 2)
        ],
    )
    rejections = {
        row.request_id: row.outcome for row in rows if row.outcome != "ACCEPTED"
    }
    assert rejections == {
        0: "DOUBLE_BOOKED",
        2: "DOUBLE_BOOKED",
        7: "UNKNOWN person_id",
    }


def test_defaults_and_required_fields_depend_on_role(judge):
    roles = [("a", "PASSENGER"), ("b", "OFFICER"), ("c", "DRIVER")]
    rows = judge("person", "person_id string, person_role string", *roles)
    assert [
        (row.last_name, row.passenger_type, row.status, row.outcome) for row in rows
    ] == [
        ("Unknown", "REGULAR", None, "ACCEPTED"),
        ("Unknown", None, "ACTIVE", "ACCEPTED"),
        ("Unknown", None, "ACTIVE", "MISSING license_number"),
    ]


def test_outdated_ticket_is_marked_expired_on_ingest(judge):
    rows = judge(
        "ticket",
        "ticket_id string, passenger_id string, trip_id string, ticket_type_id long, "
        "purchase_date date",
        *[(f"K{day}", "P", "T", 1, date(2024, 3, day)) for day in (13, 14)],
    )
    assert [(row.status, row.outcome) for row in rows] == [
        ("EXPIRED", "ACCEPTED"),
        ("VALID", "ACCEPTED"),
    ]


@pytest.mark.parametrize("name", sorted({*TABLES, *LISTS} - {"request_log"}))
def test_accepted_rows_pass_integrity_audits(spark, messy_dir, name):
    tables = open_tables(spark, messy_dir)
    input_df = tables[name].withColumn("request_id", monotonically_increasing_id())
    tables_with_empty_target = tables.replace(**{name: tables[name].limit(0)})
    validated_df = materialize(
        validate_new_rows(input_df, name, tables_with_empty_target, EXTRACT_TIME)
    )
    assert validated_df.count() == input_df.count()

    accepted_df = validated_df.filter("outcome = 'ACCEPTED'")
    assert (
        accepted_df.groupBy(*get_record_key(name)).count().filter("count > 1").isEmpty()
    )
    updated_tables = tables.replace(**{name: accepted_df})
    if rules := checks.build_checks(as_of=EXTRACT_TIME, only=[name]):
        assert audits.find_violations(updated_tables, rules).isEmpty()
    if references := [r for r in MAIN_REFERENCES + OTHER_REFERENCES if r.table == name]:
        assert audits.audit_foreign_keys(updated_tables, references).isEmpty()


def test_ingest_rejects_keys_already_in_table_or_earlier_files(
    spark, depot, tmp_path, output_dir
):
    feed_dir = str(tmp_path / "feed")
    for file_index, pass_ids in enumerate([["old", "new"], ["new", "newer", "newer"]]):
        rows = [{"person_id": "P", "pass_id": pass_id} for pass_id in pass_ids]
        write_rows(f"{feed_dir}/passes.parquet/{file_index}.parquet", "passes", rows)
        result = stream_validated_ingest(
            spark, depot, output_dir, "passes", feed_dir, omitted=["pass_type"]
        )
    duplicate_ids = collect_sorted_tuples(
        result.filter("outcome = 'ID_TAKEN'"), "pass_id"
    )
    assert duplicate_ids == [("new",), ("newer",), ("old",)]
    assert collect_sorted_tuples(Store(spark, output_dir).read("passes_admitted")) == [
        ("new",),
        ("newer",),
    ]
    assert collect_sorted_tuples(
        open_tables(spark, output_dir)["passes"], "pass_id", "pass_type", "status"
    ) == [
        ("new", "MONTHLY", None),
        ("newer", "MONTHLY", None),
        ("old", None, None),
    ]


TICKET = {"passenger_id": "P", "trip_id": "T", "ticket_type_id": 1, "status": "VALID"}


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_views_show_row_from_earliest_file_on_key_conflict(
    spark, depot, tmp_path, output_dir, files_per_batch
):
    small_file_rows = [TICKET | {"ticket_id": "X", "price": 1}]
    invalid_payments = [{"payment_id": "1", "amount": -5, "payment_status": "junk"}]
    large_file_rows = [TICKET | {"ticket_id": "X", "price": 2}]
    large_file_rows += [
        TICKET | {"ticket_id": f"bad {n}", "payments": invalid_payments}
        for n in range(300)
    ]
    for mtime_offset, (file_name, rows) in enumerate(
        {"z": small_file_rows, "a": large_file_rows}.items()
    ):
        write_rows(
            path := f"{tmp_path}/feed/ticket.parquet/{file_name}.parquet",
            "ticket",
            rows,
        )
        os.utime(path, (1e9 + mtime_offset, 1e9 + mtime_offset))
    result = stream_validated_ingest(
        spark,
        depot,
        output_dir,
        feed_dir=f"{tmp_path}/feed",
        files_per_batch=files_per_batch,
    )
    assert collect_sorted_tuples(result.groupBy("outcome").count()) == [
        ("ACCEPTED", 1),
        ("ID_TAKEN", 1),
        ("NOT_ALLOWED payments.payment_status", 300),
    ]
    assert collect_sorted_tuples(
        views.tickets_basic(spark, output_dir), "ticket_id", "price"
    ) == [("X", 1)]


def test_ingest_generates_omitted_serial_ids_and_delay_notifications(
    spark, depot, tmp_path, output_dir
):
    feed_dir = str(tmp_path / "feed")
    write_rows(f"{feed_dir}/ticket.parquet", "ticket", [TICKET])
    stream_validated_ingest(spark, depot, output_dir, feed_dir=feed_dir)
    for file_index in range(2):
        rows = [
            {"trip_id": trip_id, "delay_minutes": file_index} for trip_id in ("?", "T")
        ]
        write_rows(
            f"{feed_dir}/delay_log.parquet/{file_index}.parquet", "delay_log", rows
        )
        stream_validated_ingest(
            spark, depot, output_dir, "delay_log", feed_dir, ["delay_id"]
        )
    tables = open_tables(spark, output_dir)
    assert collect_sorted_tuples(tables["delay_log"], "delay_id", "delay_minutes") == [
        (1, 0),
        (2, 1),
    ]
    assert collect_sorted_tuples(
        tables["notifications"], "notification_id", "delay_log_id"
    ) == [(1, 1), (2, 2)]
