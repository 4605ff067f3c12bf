"""Job entry points for the operational views. They are lazily evaluated and write no output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tramlake.functions.clock import EXTRACT_TIME
from tramlake.operators.views import dimensions, passengers, service
from tramlake.sources.tables import open_tables


def vehicle_info(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the vehicles with their type name."""
    return dimensions.vehicle_info(open_tables(spark, input_dir))


def driver_info(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the drivers with their name and licence number."""
    return dimensions.driver_info(open_tables(spark, input_dir))


def stop_info(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the stops with their coordinates and zone."""
    return dimensions.stop_info(open_tables(spark, input_dir))


def active_trips(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the scheduled and running trips with their route, vehicle and driver."""
    return service.active_trips(open_tables(spark, input_dir))


def route_timetable(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the stop times of every trip in timetable order."""
    return service.route_timetable(open_tables(spark, input_dir))


def upcoming_trips_by_stop(
    spark: SparkSession, input_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """List each stop's remaining departures on the `as_of` date."""
    return service.upcoming_trips_by_stop(open_tables(spark, input_dir), as_of)


def staff_schedule(spark: SparkSession, input_dir: str) -> DataFrame:
    """List driver and conductor assignments with their shift, route and vehicle."""
    return service.staff_schedule(open_tables(spark, input_dir))


def vehicle_current_location(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each vehicle's last known location."""
    return service.vehicle_current_location(open_tables(spark, input_dir))


def tickets_basic(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the tickets with their type name."""
    return passengers.tickets_basic(open_tables(spark, input_dir))


def ticket_details(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the tickets with their passenger, type, discount, route, and start and end stops."""
    return passengers.ticket_details(open_tables(spark, input_dir))


def passenger_notifications(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the notifications with their recipient's name."""
    return passengers.passenger_notifications(open_tables(spark, input_dir))


def passenger_active_passes(
    spark: SparkSession, input_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """List the passes active on the `as_of` date, with their days remaining."""
    return passengers.passenger_active_passes(open_tables(spark, input_dir), as_of)
