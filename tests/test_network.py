"""Graph jobs handle edge cases and worst-case topologies."""

import random
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from tests.extracts import (
    assert_matches_sql_definition,
    read_rows,
    collect_sorted_tuples,
)
from tramlake.operators.network import jobs
from tramlake.plans import components


def assert_stationary_distribution(spark, input_dir):
    stop_ids = sorted({stop["stop_id"] for stop in read_rows(input_dir, "stops")})
    weights = np.zeros((len(stop_ids), len(stop_ids)))
    for ticket in read_rows(input_dir, "ticket"):
        start = ticket["start_stop_id"]
        end = ticket["end_stop_id"]
        is_counted = ticket["status"] not in (None, "CANCELLED", "REFUNDED")
        if is_counted and start != end and start in stop_ids and end in stop_ids:
            weights[stop_ids.index(start), stop_ids.index(end)] += 1
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0,
        0.85 * weights / out_weights.clip(1) + 0.15 / len(stop_ids),
        1 / len(stop_ids),
    )
    expected_scores = np.linalg.matrix_power(transition_matrix, 512)[0]

    ids, journeys_out, journeys_in, scores = zip(
        *collect_sorted_tuples(jobs.stop_importance(spark, input_dir))
    )
    assert list(ids) == stop_ids
    assert list(journeys_out) == list(weights.sum(axis=1))
    assert list(journeys_in) == list(weights.sum(axis=0))
    assert scores == pytest.approx(expected_scores, rel=0.001)
    assert sum(scores) == pytest.approx(1, abs=1e-9)


@pytest.mark.parametrize("folder", ["messy_dir", "sample_dir"])
def test_importance_matches_pagerank_stationary_distribution(spark, request, folder):
    assert_stationary_distribution(spark, request.getfixturevalue(folder))


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([], id="no journeys"),
        pytest.param([(n, n + 1) for n in range(59)], id="one-way line"),
        pytest.param(
            [(n, 0) for n in range(1, 60)] + [(0, 1)], id="hub with a shuttle"
        ),
    ],
)
def test_importance_converges_on_extreme_networks(spark, extract, edges):
    input_dir = extract(
        stops=[{"stop_id": str(n)} for n in range(60)],
        ticket=[
            {"start_stop_id": str(src), "end_stop_id": str(dst), "status": "USED"}
            for src, dst in edges
        ],
    )
    assert_stationary_distribution(spark, input_dir)


def test_importance_is_empty_without_stops(spark, empty_dir):
    assert jobs.stop_importance(spark, empty_dir).count() == 0


def test_connected_components_converges_quickly_on_long_chains(spark, monkeypatch):
    seeds, merge_step = [], components._merge_step
    monkeypatch.setattr(
        components,
        "_merge_step",
        lambda edges, seed: seeds.append(seed) or merge_step(edges, seed),
    )
    edges_df = spark.range(2000).filter("id != 1499").selectExpr("id", "id + 1")
    components_df = components.connected_components(spark.range(2002), edges_df)
    assert collect_sorted_tuples(components_df.groupBy("lowest", "size").count()) == [
        (0, 1500, 1500),
        (1500, 501, 501),
        (2001, 1, 1),
    ]
    assert len(seeds) <= 16


def test_earliest_arrival_splits_trip_where_departure_precedes_arrival(spark, extract):
    timetable = {
        "faulty": [("A", 100, 100), ("B", 200, 150), ("C", 250, 250), ("D", 300, 300)],
        "missed": [("A", 99, 99), ("D", 110, 110)],
        "slow": [("B", 200, 200), ("C", 900, 900)],
    }
    input_dir = extract(
        stops=[{"stop_id": stop_id} for stop_id in "ABCD"],
        trip=[
            {"trip_id": trip_id, "trip_date": date(2024, 3, 15)}
            for trip_id in timetable
        ],
        stop_time=[
            dict(
                zip(("stop_id", "arrival_time", "departure_time"), stop_time),
                trip_id=trip_id,
                stop_sequence=n,
            )
            for trip_id, stop_times in timetable.items()
            for n, stop_time in enumerate(stop_times)
        ],
    )
    arrivals_df = jobs.earliest_arrival(spark, input_dir, origin="A", start=100)
    assert collect_sorted_tuples(arrivals_df, "stop_id", "travel_s") == [
        ("A", 0),
        ("B", 100),
        ("C", 800),
    ]


def test_walking_transfers_cross_antimeridian_equator_and_poles(spark, extract):
    randint = random.Random(5).randint

    def jitter(degrees):
        return Decimal(degrees) + Decimal(randint(-300, 300)) / 100_000

    coordinates = [(jitter(0), jitter(0)) for _ in range(30)]
    coordinates += [(jitter(-45), (jitter(180) + 180) % 360 - 180) for _ in range(30)]
    coordinates += [(90 - abs(jitter(0)), randint(-180, 180)) for _ in range(30)]
    input_dir = extract(
        stops=[{"latitude": lat, "longitude": lon} for lat, lon in coordinates]
    )
    pairs_df = jobs.walking_transfer_candidates(spark, input_dir)
    assert 0 < pairs_df.count() < 3 * 30 * 29
    assert_matches_sql_definition(pairs_df, "walking_transfer_candidates", input_dir)
