"""Jobs that compute management reports, refresh their snapshots and register SQL views."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tramlake.functions.clock import EXTRACT_TIME
from tramlake.operators.reports import catalog, management
from tramlake.plans.concurrent import run_concurrently
from tramlake.sources.snapshots import compute_control_totals
from tramlake.sources.store import Store
from tramlake.sources.tables import open_tables


def trip_delays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report delay durations and reasons for each delayed trip."""
    return management.trip_delays(open_tables(spark, input_dir))


def revenue_by_route(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each route's ticket sales and collected revenue."""
    return management.revenue_by_route(open_tables(spark, input_dir))


def passenger_complaints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each passenger's complaint count and latest complaint time."""
    return management.passenger_complaints(open_tables(spark, input_dir))


def vehicle_occupancy_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each vehicle's mean and peak passenger count."""
    return management.vehicle_occupancy_stats(open_tables(spark, input_dir))


def fuel_consumption(
    spark: SparkSession, input_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Report each vehicle's fuel use and cost, overall and for the last 30 days."""
    return management.fuel_consumption(open_tables(spark, input_dir), as_of)


def refresh_report_snapshots(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    snapshots: Sequence[str] = tuple(catalog.CONTROL_COLUMNS),
) -> DataFrame:
    """Refresh the named report snapshots and return their row counts and control totals.

    Readers see the previous versions until all the new ones are complete. Other reports are
    unchanged. Read a snapshot with `Store(spark, output_dir).read(name)`.
    """
    report_builders = catalog.reports(as_of)
    if not snapshots or not set(snapshots) <= set(report_builders):
        raise ValueError(f"snapshots must be some of {', '.join(report_builders)}")
    tables = open_tables(spark, input_dir)
    store = Store(spark, output_dir)
    draft = store.draft()
    run_concurrently(
        spark,
        [partial(draft.replace, n, report_builders[n](tables)) for n in set(snapshots)],
    )
    draft.publish({f"{name}_as_of": as_of.isoformat() for name in snapshots})
    return compute_control_totals(
        store, {name: catalog.CONTROL_COLUMNS[name] for name in snapshots}
    )


def publish_sql_views(
    spark: SparkSession, input_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Register the tables and fourteen `vw_*` views for `spark.sql`; return each view's row count.

    The views refresh whenever this application publishes a new version to `input_dir`.
    """
    view_names = catalog.follow_folder(spark, input_dir, as_of)
    count_queries = [
        f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}"
        for name in view_names
    ]
    return spark.sql(" UNION ALL ".join(count_queries))
