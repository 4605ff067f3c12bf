"""Tests that validated updates, the ticket feed and the daily close match sequential processing."""

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.extracts import collect_sorted_tuples, write_extract
from tests.one_at_a_time import TODAY, entries
from tramlake import open_tables
from tramlake.functions.clock import EXTRACT_TIME
from tramlake.model.schema import FEEDS
from tramlake.operators.changes.ticket_feed import validate_ticket_feed
from tramlake.operators.olap import jobs as olap
from tramlake.operators.reports import jobs as reports


@pytest.fixture
def crowded_roster(tmp_path):
    """Write an extract that repeatedly reschedules one driver's five duties across seven dates."""
    rng = random.Random(3)
    days = [None, *(date(2024, 3, day) for day in range(1, 8))]
    roster = [
        {"schedule_id": n % 5, "trip_id": f"T{n}", "schedule_date": rng.choice(days)}
        for n in range(7)
    ]
    requests = [
        {"request_type": "schedule_driver", "shift_id": rng.choice([1, 1, 1, 1, 2])}
        | {"trip_id": f"T{rng.randrange(8)}", "schedule_date": rng.choice(days)}
        for _ in range(40)
    ]
    return write_extract(
        tmp_path / "in",
        code_list=[{"code_id": 1, "kind": "shift"}],
        person=[{"person_id": "D", "person_role": "DRIVER", "schedules": roster}],
        request_log=requests,
    )


def test_ids_from_rejected_tickets_remain_available_to_later_requests(spark, extract):
    input_dir = extract(
        code_list=[{"code_id": 1, "kind": "ticket_type"}],
        person=[{"person_id": "P", "person_role": "PASSENGER"}],
        trip=[{"trip_id": "T"}],
        ticket=[{"ticket_id": "Z", "payments": [{"payment_id": "0"}]}],
    )
    cases = [
        ("A", "1", "ACCEPTED"),
        ("B", "12", "PAYMENT_ID_TAKEN"),
        ("B", "3", "ACCEPTED"),
        ("B", "24", "ID_TAKEN"),
        ("C", "24", "ACCEPTED"),
        ("D", "55", "PAYMENT_ID_TAKEN"),
        ("D", "0", "PAYMENT_ID_TAKEN"),
        ("Z", "5", "ID_TAKEN"),
        ("D", "5", "ACCEPTED"),
    ]
    defaults = {
        "passenger_id": "P",
        "trip_id": "T",
        "ticket_type_id": 1,
        "omitted": ["status"],
    }
    rows = [
        defaults
        | {"feed_id": n, "ticket_id": ticket_id, "status": "ignored"}
        | {
            "payments": [
                {"payment_id": payment_id, "amount": Decimal(1)}
                for payment_id in payment_ids
            ]
        }
        for n, (ticket_id, payment_ids, _) in enumerate(cases)
    ]
    feed_df = spark.createDataFrame(rows, FEEDS["ticket_feed"])
    feed_df = feed_df.withColumnRenamed("feed_id", "request_id")
    validated_df = validate_ticket_feed(
        feed_df, open_tables(spark, input_dir), EXTRACT_TIME
    )
    expected = [(n, outcome, "VALID", None) for n, (*_, outcome) in enumerate(cases)]
    assert (
        collect_sorted_tuples(
            validated_df, "request_id", "outcome", "status", "purchase_date"
        )
        == expected
    )


def test_complaint_rate_baseline_includes_only_operated_trips(spark, extract):
    base_trip = {
        "route_id": "R",
        "vehicle_id": "V",
        "trip_date": TODAY,
        "start_time": 43_200,
    }
    trips = [
        base_trip,
        base_trip | {"status": "CANCELLED"},
        base_trip | {"start_time": 43_201},
    ]
    input_dir = extract(
        route=[base_trip],
        vehicle=[base_trip],
        trip=[
            *trips,
            base_trip | {"trip_date": TODAY + timedelta(1), "start_time": None},
        ],
        person=[{"complaints": [{"trip_id": "#2"}]}],
    )
    rates = collect_sorted_tuples(
        olap.complaint_rates(spark, input_dir), "service", "trips", "complaints"
    )
    assert rates == [("CANCELLED", 1, 1), ("NORMAL", 1, 0)]
