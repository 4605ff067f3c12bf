"""Snapshots, SQL views, map exports, expiry jobs and validations publish the expected output."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr

from tests.extracts import (
    assert_matches_sql_definition,
    assert_same_rows,
    collect_dicts,
    read_rows,
    collect_sorted_tuples,
    write_rows,
)
from tramlake import Store, open_tables
from tramlake.functions.clock import EXTRACT_TIME
from tramlake.model.schema import TABLES
from tramlake.operators.enquiries import jobs as enquiries
from tramlake.operators.enquiries.sql_functions import register_functions
from tramlake.operators.maps import jobs as maps
from tramlake.operators.olap import jobs as olap
from tramlake.operators.olap import rollups, warehouse
from tramlake.operators.reports import catalog
from tramlake.operators.reports import jobs as reports
from tramlake.operators.rules import jobs as rules


def read_published_documents(store, name, path_filter=""):
    paths = [
        path.removeprefix("file://")
        for path in store.read(name).inputFiles()
        if path_filter in path
    ]
    return [
        json.loads(line)
        for path in paths
        for line in Path(path).read_text().split("\n")
        if line
    ]


def test_failed_warehouse_build_is_not_resumed_on_changed_input(
    spark, extract, output_dir, monkeypatch
):
    dimensions = {"route": [{"route_id": "R"}], "vehicle": [{"vehicle_id": "V"}]}
    trip = {"route_id": "R", "vehicle_id": "V"}
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(rollups, "transport_cube", lambda *_: 1 / 0)
        olap.build_analytics_warehouse(
            spark, extract(trip=[trip], **dimensions), output_dir
        )
    summary_df = olap.build_analytics_warehouse(
        spark, extract(trip=[trip, trip], **dimensions), output_dir
    )
    assert (
        dict(collect_sorted_tuples(summary_df, "snapshot", "row_count"))[
            "fact_transport"
        ]
        == 2
    )


def test_refresh_overwrites_only_requested_snapshots(
    spark, messy_dir, empty_dir, output_dir
):
    for _ in range(2):
        reports.refresh_report_snapshots(spark, messy_dir, output_dir)
    summary_df = reports.refresh_report_snapshots(
        spark, empty_dir, output_dir, snapshots=["trip_delays"]
    )
    assert collect_sorted_tuples(summary_df) == [("trip_delays", 0, 0)]
    for name in catalog.CONTROL_COLUMNS.keys() - {"trip_delays"}:
        assert_matches_sql_definition(
            Store(spark, output_dir).read(name), name, messy_dir
        )
    with pytest.raises(ValueError, match="fuel_consumption"):
        reports.refresh_report_snapshots(
            spark, messy_dir, output_dir, snapshots=["fuel"]
        )


def test_sql_views_match_job_definitions(spark, messy_dir, empty_dir):
    reports.publish_sql_views(spark, empty_dir)
    for (view,) in collect_sorted_tuples(
        reports.publish_sql_views(spark, messy_dir), "view_name"
    ):
        assert_matches_sql_definition(
            spark.sql(f"SELECT * FROM {view}"), view[3:], messy_dir
        )


def test_sql_views_reflect_source_table_changes(spark, tmp_path):
    for name in TABLES:
        rows = {
            "code_list": [{"code_id": 1, "kind": "ticket_type"}],
            "ticket": [{}],
        }.get(name, [])
        write_rows(tmp_path / f"{name}.parquet" / "first.parquet", name, rows)
    reports.publish_sql_views(spark, str(tmp_path))
    assert spark.table("vw_tickets_basic").count() == 1

    write_rows(
        tmp_path / "ticket.parquet" / "second.parquet", "ticket", [{"ticket_id": "new"}]
    )
    spark.sql("REFRESH TABLE ticket")
    assert spark.table("vw_tickets_basic").count() == 2
    spark.sql("INSERT INTO ticket (ticket_id, ticket_type_id) VALUES ('newer', 1)")
    assert spark.table("vw_tickets_basic").count() == 3


def test_maps_build_from_warehouse_without_stop_times_tickets_or_logs(
    spark, messy_dir, tmp_path
):
    warehouse_dir = str(tmp_path / "warehouse")
    network_dir = tmp_path / "network"
    olap.build_analytics_warehouse(spark, messy_dir, warehouse_dir)
    for name in ("stops", "route", "trip"):
        write_rows(network_dir / f"{name}.parquet", name, read_rows(messy_dir, name))
    for job in (
        maps.publish_map_from_warehouse,
        maps.export_stop_layer,
        maps.export_stop_demand_documents,
        maps.export_route_layer,
        maps.stop_hourly_profile,
    ):
        result_df = job(spark, str(network_dir), warehouse_dir=warehouse_dir)
        assert_matches_sql_definition(result_df, job.__name__, messy_dir)
    with pytest.raises(ValueError, match="corrected=True"):
        maps.export_stop_boarding_profiles(
            spark, str(network_dir), warehouse_dir=warehouse_dir
        )


def test_registered_snapshots_are_queryable_by_name(spark, messy_dir, output_dir):
    reports.refresh_report_snapshots(
        spark, messy_dir, output_dir, snapshots=["trip_delays"]
    )
    catalog.register_snapshots(Store(spark, output_dir))
    assert_matches_sql_definition(
        spark.sql("SELECT * FROM mv_trip_delays"), "trip_delays", messy_dir
    )


def test_sql_functions_match_enquiry_jobs(spark, messy_dir):
    register_functions(open_tables(spark, messy_dir), EXTRACT_TIME)
    job_prices_df = enquiries.calculate_ticket_price(spark, messy_dir)
    sql_prices_df = job_prices_df.withColumn(
        "price", expr("calculate_ticket_price(fare_rule_id, discount_id)")
    )
    assert collect_sorted_tuples(sql_prices_df) == collect_sorted_tuples(job_prices_df)

    job_checks_df = enquiries.passenger_has_active_pass(spark, messy_dir)
    sql_checks_df = job_checks_df.withColumn(
        "has_active_pass", expr("passenger_has_active_pass(passenger_id)")
    )
    assert collect_sorted_tuples(sql_checks_df) == collect_sorted_tuples(job_checks_df)

    job_trips_df = enquiries.get_upcoming_trips_for_stop(spark, messy_dir)
    stop_id = job_trips_df.first().stop_id
    sql_trips_df = spark.sql("SELECT * FROM get_upcoming_trips_for_stop(?)", [stop_id])
    assert collect_sorted_tuples(sql_trips_df) == collect_sorted_tuples(
        job_trips_df.filter(col("stop_id") == stop_id).drop("stop_id")
    )


def test_stop_layer_is_partitioned_by_page(spark, messy_dir, output_dir):
    maps.export_stop_layer(spark, messy_dir, output_dir)
    layer_df = maps.export_stop_layer(spark, messy_dir, output_dir, page_rows=10)
    markers = collect_sorted_tuples(
        layer_df, "stop_id", "vehicle_type_id", "status", "page"
    )
    assert [page for *_, page in markers] == [n // 10 + 1 for n in range(len(markers))]
    page_documents = read_published_documents(
        Store(spark, output_dir), "stop_layer", "/page=2/"
    )
    page_markers = sorted(
        (d["stop_id"], d["vehicle_type_id"], d["status"], 2) for d in page_documents
    )
    assert page_markers == markers[10:20]


def test_exported_documents_preserve_nulls_and_empty_lists(spark, extract, output_dir):
    point = {
        "shape_id": "H",
        "shape_pt_sequence": 1,
        "shape_pt_lat": 2,
        "shape_pt_lon": 3,
    }
    input_dir = extract(stops=[{"stop_id": "S"}], route=[{"shape_points": [point]}])
    maps.export_route_layer(spark, input_dir, output_dir)
    maps.export_stop_boarding_profiles(spark, input_dir, output_dir)

    store = Store(spark, output_dir)
    [route], [stop] = read_published_documents(
        store, "route_layer"
    ), read_published_documents(store, "stop_boarding_profiles")
    assert (route["route_id"], route["route_name"], route["points"]) == (
        None,
        "Route H",
        [[2.0, 3.0]],
    )
    assert (stop["status"], stop["monthly"], stop["status_breakdown"]) == ("OK", [], [])
    assert stop["hourly"] == [
        {"hour": hour, "weekday": 0, "weekend": 0} for hour in range(24)
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [(rules.expire_tickets, "ticket"), (rules.expire_passes, "passes")],
)
def test_expiry_updates_only_status_and_is_idempotent(
    spark, messy_dir, output_dir, job, table
):
    first_run_df = job(spark, messy_dir, output_dir)
    before_df = open_tables(spark, messy_dir)[table]
    after_df = open_tables(spark, output_dir)[table]
    assert_same_rows(
        collect_dicts(after_df.drop("status")), collect_dicts(before_df.drop("status"))
    )
    assert (
        collect_sorted_tuples(after_df, "status")
        == collect_sorted_tuples(first_run_df, "status")
        != collect_sorted_tuples(before_df, "status")
    )
    assert (
        job(spark, messy_dir, output_dir)
        .filter("status IS DISTINCT FROM old_status")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (rules.screen_driver_double_booking, "roster"),
        (rules.screen_inactive_vehicles, "trips"),
    ],
)
def test_validation_publishes_accepted_and_rejected_rows_separately(
    spark, messy_dir, output_dir, job, name
):
    outcomes = collect_sorted_tuples(job(spark, messy_dir, output_dir), "outcome")
    store = Store(spark, output_dir)
    assert store.read(f"accepted_{name}").count() == outcomes.count(("ACCEPTED",)) > 0
    assert collect_sorted_tuples(store.read(f"rejected_{name}"), "outcome") == [
        o for o in outcomes if o != ("ACCEPTED",)
    ]
