"""Service performance jobs that read tables from an input directory."""

from pyspark.sql import DataFrame, SparkSession

from tramlake.operators.performance import detours, fuel, punctuality, running_times
from tramlake.sources.tables import open_tables


def stop_headways(spark: SparkSession, input_dir: str) -> DataFrame:
    """Calculate scheduled headways per route, direction, stop and day."""
    return punctuality.stop_headways(open_tables(spark, input_dir))


def gps_schedule_adherence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each trip's GPS arrival times with its timetable and reported delays."""
    return punctuality.gps_schedule_adherence(open_tables(spark, input_dir))


def segment_running_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare planned and observed times between successive stops, per route and time of day."""
    return running_times.segment_running_times(open_tables(spark, input_dir))


def approx_delay_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 delays on each route."""
    return punctuality.approx_delay_percentiles(open_tables(spark, input_dir))


def gps_route_deviation(
    spark: SparkSession,
    input_dir: str,
    off_route_m: float = detours.OFF_ROUTE_THRESHOLD_M,
) -> DataFrame:
    """Measure the distance from each trip's GPS positions to its shape to detect detours."""
    return detours.gps_route_deviation(open_tables(spark, input_dir), off_route_m)


def fuel_efficiency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each vehicle's litres per 100 km with the rate for its vehicle type."""
    return fuel.fuel_efficiency(open_tables(spark, input_dir))
