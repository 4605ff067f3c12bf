"""OLAP jobs that compute individual analytics tables or build the full warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tramlake.functions.clock import EXTRACT_TIME
from tramlake.operators.olap import (
    demand,
    fact,
    planning,
    ride_shift,
    rollups,
    warehouse,
)
from tramlake.sources.snapshots import compute_control_totals
from tramlake.sources.store import Store
from tramlake.sources.tables import open_tables


def fact_transport(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the trip fact table, with totals that include ticket and log row join fan-out."""
    return fact.fact_transport(open_tables(spark, input_dir))


def fact_transport_corrected(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the trip fact table, counting each ticket and log row once."""
    return fact.fact_transport(open_tables(spark, input_dir), corrected=True)


def transport_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cube the trip fact table by route, month, year, hour, day type, time slot and status."""
    return rollups.transport_cube(fact_transport(spark, input_dir))


def transport_cube_corrected(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cube the corrected trip fact table, whose passenger and revenue totals match ticket sales."""
    return rollups.transport_cube(fact_transport_corrected(spark, input_dir))


def schedule_mismatch(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the routes and hours with chronic delays."""
    return rollups.schedule_mismatch(fact_transport(spark, input_dir))


def schedule_mismatch_corrected(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the routes and hours with chronic delays, reporting the corrected maximum delay."""
    return rollups.schedule_mismatch(fact_transport_corrected(spark, input_dir))


def overcrowding_analysis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the routes, months and hours that need more frequent service."""
    return rollups.overcrowding_analysis(fact_transport(spark, input_dir))


def optimization_recommendations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recommend an action for each route, month, hour and day type with overcrowding or delays."""
    fact_df = fact_transport(spark, input_dir)
    return rollups.optimization_recommendations(
        rollups.overcrowding_analysis(fact_df), rollups.schedule_mismatch(fact_df)
    )


def stop_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the stop demand cube, attributing each trip's totals to every stop it serves."""
    return demand.stop_demand(open_tables(spark, input_dir))


def stop_demand_corrected(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the stop demand cube from each stop's originating tickets and load measurements."""
    return demand.stop_demand(open_tables(spark, input_dir), corrected=True)


def ride_shift_detection(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag delayed route hours with ridership well below the delayed-service baseline."""
    return ride_shift.ride_shift_detection(open_tables(spark, input_dir))


def ride_shift_detection_corrected(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag delayed route hours with ridership well below the on-time baseline."""
    return ride_shift.ride_shift_detection(
        open_tables(spark, input_dir), corrected=True
    )


def frequency_plan(
    spark: SparkSession,
    input_dir: str,
    target_pct: float = planning.TARGET_OCCUPANCY_PCT,
) -> DataFrame:
    """Calculate the daily trips each crowded route hour needs to meet the target occupancy."""
    return planning.frequency_plan(open_tables(spark, input_dir), target_pct)


def complaint_rates(
    spark: SparkSession, input_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Compare complaints per 1000 riders on a route's cancelled, late, crowded and normal trips."""
    return planning.complaint_rates(open_tables(spark, input_dir), as_of)


def build_analytics_warehouse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    corrected: bool = False,
) -> DataFrame:
    """Publish the eight analytics snapshots and return their row counts and control totals.

    Publishing is atomic, so readers never see a mix of old and new snapshots. An interrupted build
    resumes from its completed snapshots, as long as the input files are unchanged.
    """
    store = Store(spark, output_dir)
    draft = store.draft()
    draft.publish(
        warehouse.write_snapshots(open_tables(spark, input_dir), draft, corrected)
    )
    return compute_control_totals(store, warehouse.CONTROL_COLUMNS)
