"""Sketches and models meet their accuracy bounds. Forecasts are evaluated on held-out days."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.extracts import (
    assert_same_rows,
    collect_dicts,
    run_query,
    collect_sorted_tuples,
)
from tramlake import Store, open_tables
from tramlake.operators.forecasts import jobs, stop_types, trips
from tramlake.operators.performance.jobs import approx_delay_percentiles
from tramlake.operators.ridership.jobs import approx_distinct_riders

FORECASTS = {
    "predict_trip_delay": ("actual_delay_min", "predicted_delay_min"),
    "forecast_trip_demand": ("actual_tickets", "forecast_tickets"),
    "predict_overcrowding": ("overcrowded", "probability"),
}
MARCH, TODAY = date(2024, 3, 1), date(2024, 3, 15)

ACTUALS_SQL = """
    SELECT trip_id, route_id, trip_date,
        (SELECT coalesce(avg(delay_minutes), 0) FROM delay_log AS d WHERE d.trip_id = t.trip_id)
            AS actual_delay_min,
        (SELECT count(*) FROM ticket AS k
            WHERE k.trip_id = t.trip_id AND k.status NOT IN ('CANCELLED', 'REFUNDED'))
            AS actual_tickets,
        (SELECT sum(passenger_count) * 100 / count(passenger_count) FROM capacity_log AS c
            WHERE c.trip_id = t.trip_id)
            > (SELECT 85 * capacity FROM vehicle AS v
                WHERE v.vehicle_id = t.vehicle_id AND capacity > 0)
            AS overcrowded
    FROM trip AS t
    WHERE trip_date IS NOT NULL AND start_time IS NOT NULL AND status IS DISTINCT FROM 'CANCELLED'
"""


@pytest.fixture(params=["messy_dir", "sample_dir", "empty_dir"])
def input_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_riders_are_within_five_percent(spark, input_dir):
    exact = run_query(
        input_dir,
        """SELECT grouping(route_id, month_start), route_id, month_start, count(*),
            count(DISTINCT passenger_id)
        FROM ticket JOIN (
            SELECT trip_id, route_id, date_trunc('month', trip_date)::DATE AS month_start
            FROM trip WHERE trip_date IS NOT NULL) USING (trip_id)
        WHERE status NOT IN ('CANCELLED', 'REFUNDED')
        GROUP BY CUBE (route_id, month_start) HAVING count(*) > 0 ORDER BY ALL NULLS FIRST""",
    )
    estimates = collect_sorted_tuples(approx_distinct_riders(spark, input_dir))
    for (*group, riders), row in zip(estimates, exact.to_pylist(), strict=True):
        *expected_group, exact_riders = row.values()
        assert group == expected_group
        assert abs(riders - exact_riders) <= 0.05 * exact_riders


def test_delay_percentile_rank_error_is_within_one_percent(spark, input_dir):
    delay_records = run_query(
        input_dir,
        """SELECT route_id, floor(start_time / 3600)::INT AS hour, delay_minutes
        FROM delay_log JOIN trip USING (trip_id) WHERE delay_minutes IS NOT NULL ORDER BY 3""",
    )
    delays_by_group = defaultdict(list)
    for route_id, hour, minutes in (row.values() for row in delay_records.to_pylist()):
        for group in [(0, route_id, hour), (1, route_id, None), (3, None, None)]:
            delays_by_group[group].append(minutes)

    estimates = collect_sorted_tuples(approx_delay_percentiles(spark, input_dir))
    assert len(estimates) == len(delays_by_group)
    for *group, count, p50, p90, p99, max_delay in estimates:
        delays = delays_by_group[tuple(group)]
        assert (count, max_delay) == (
            len(delays),
            delays[-1],
        ) and p50 <= p90 <= p99 <= max_delay
        for quantile, estimate in {0.5: p50, 0.9: p90, 0.99: p99}.items():
            ranks = [
                rank for rank, minutes in enumerate(delays, 1) if minutes == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.01 * count + 1
            )


@pytest.mark.parametrize("name", FORECASTS)
def test_every_held_out_trip_has_forecast_and_actual(spark, input_dir, name):
    actual_col, forecast_col = FORECASTS[name]
    result_df = getattr(jobs, name)(spark, input_dir)
    holdout_sql = f"""SELECT trip_id, route_id, trip_date, {actual_col}
        FROM ({ACTUALS_SQL}) WHERE trip_date >= '{MARCH}'"""
    assert_same_rows(
        collect_dicts(result_df.drop(forecast_col)),
        run_query(input_dir, holdout_sql).to_pylist(),
    )
    upper_bound = 1 if forecast_col == "probability" else 1000
    assert all(
        0 <= value <= upper_bound
        for (value,) in collect_sorted_tuples(result_df, forecast_col)
    )


@pytest.mark.parametrize(
    ("name", "scale", "allowed"),
    [
        ("predict_trip_delay", np.asarray, 0.85),
        ("forecast_trip_demand", np.log1p, 0.92),
    ],
)
def test_forecasts_beat_mean_baseline_on_held_out_days(
    spark, sample_dir, name, scale, allowed
):
    actual_col, forecast_col = FORECASTS[name]
    train_pdf = run_query(
        sample_dir, f"FROM ({ACTUALS_SQL}) WHERE trip_date < '{MARCH}'"
    ).to_pandas()
    scored_pdf = (
        getattr(jobs, name)(spark, sample_dir)
        .where(col("trip_date") < TODAY)
        .toPandas()
    )

    def rmse(prediction):
        return np.sqrt(np.mean((scale(scored_pdf[actual_col]) - prediction) ** 2))

    assert rmse(scale(scored_pdf[forecast_col])) <= allowed * rmse(
        scale(train_pdf[actual_col]).mean()
    )


def test_overcrowding_model_meets_auc_threshold(spark, sample_dir):
    scored_df = jobs.predict_overcrowding(spark, sample_dir).where(
        col("trip_date") < TODAY
    )
    positives, negatives = (
        np.array(collect_sorted_tuples(scored_df.where(c), "probability"))
        for c in ("overcrowded", "NOT overcrowded")
    )
    assert (positives > negatives.T).mean() + (
        positives == negatives.T
    ).mean() / 2 >= 0.8


@pytest.mark.parametrize("name", FORECASTS)
def test_forecast_has_no_target_leakage_and_is_reproducible(
    spark, sample_dir, output_dir, name
):
    operator = getattr(trips, name)
    forecast_col = FORECASTS[name][1]
    tables = open_tables(spark, sample_dir)
    expected = collect_sorted_tuples(
        operator(tables, MARCH, Store(spark, output_dir), True), "trip_id", forecast_col
    )

    holdout_df = tables["trip"].where(col("trip_date") >= MARCH)
    label_tables = ("ticket", "delay_log", "capacity_log")
    filtered_tables = tables.replace(
        **{
            table: tables[table].join(holdout_df, "trip_id", "anti").repartition(5)
            for table in label_tables
        }
    )
    assert (
        collect_sorted_tuples(
            operator(filtered_tables, MARCH, Store(spark), True),
            "trip_id",
            forecast_col,
        )
        == expected
    )

    rescored_df = operator(
        tables.replace(trip=holdout_df), MARCH, Store(spark, output_dir), False
    )
    assert collect_sorted_tuples(rescored_df, "trip_id", forecast_col) == expected


@pytest.mark.parametrize("name", FORECASTS)
def test_forecast_works_without_training_data(spark, extract, name):
    input_dir = extract(trip=[{"trip_date": TODAY, "start_time": 0}])
    [(value,)] = collect_sorted_tuples(
        getattr(jobs, name)(spark, input_dir), FORECASTS[name][1]
    )
    assert 0 <= value <= 1


def test_stop_profiles_and_centroid_distances_match_reference(spark, input_dir):
    boardings = run_query(
        input_dir,
        """SELECT start_stop_id AS stop_id, list(start_time // 3600) AS hours
        FROM ticket JOIN trip USING (trip_id)
        WHERE ticket.status NOT IN ('CANCELLED', 'REFUNDED') AND start_time BETWEEN 0 AND 86399
            AND start_stop_id IN (SELECT stop_id FROM stops)
        GROUP BY ALL HAVING count(*) >= 20""",
    )
    hours_by_stop = {row["stop_id"]: row["hours"] for row in boardings.to_pylist()}
    rows = collect_dicts(jobs.cluster_stop_profiles(spark, input_dir))
    assert {row["stop_id"]: row["boardings"] for row in rows} == {
        s: len(h) for s, h in hours_by_stop.items()
    }
    for row in rows:
        counts = np.bincount(hours_by_stop[row["stop_id"]], minlength=24)
        assert row["profile"] == pytest.approx(counts / counts.sum())
        centroid = np.mean(
            [r["profile"] for r in rows if r["cluster_id"] == row["cluster_id"]], axis=0
        )
        assert row["centre_distance"] == pytest.approx(
            np.linalg.norm(row["profile"] - centroid)
        )


def test_stop_clusters_explain_variance_and_ignore_row_order(spark, sample_dir):
    profiles_df = stop_types.build_boarding_profiles(open_tables(spark, sample_dir))
    clustered_df = stop_types.cluster_profiles(profiles_df)
    clustered_pdf = clustered_df.toPandas()
    features = np.stack(clustered_pdf.profile)
    assert set(clustered_pdf.cluster_id) == set(range(6))
    assert (clustered_pdf.centre_distance**2).sum() <= 0.75 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()

    reclustered_df = stop_types.cluster_profiles(profiles_df.repartition(7))
    assert collect_sorted_tuples(
        reclustered_df, "stop_id", "cluster_id"
    ) == collect_sorted_tuples(clustered_df, "stop_id", "cluster_id")
