"""Job entry points that run the ridership and revenue analyses on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from tramlake.operators.ridership import journeys, loads, revenue
from tramlake.sources.tables import open_tables


def payment_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the tickets that are unpriced, unpaid, underpaid or overpaid."""
    return revenue.payment_reconciliation(open_tables(spark, input_dir))


def discount_entitlement_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate discounted sales to passengers without an entitlement, by discount and month."""
    return revenue.discount_entitlement_check(open_tables(spark, input_dir))


def origin_destination_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the journeys between each pair of stops and rank the destinations per origin."""
    return journeys.origin_destination_matrix(open_tables(spark, input_dir))


def ride_shift_destinations(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the alternative routes passengers take when their usual route is delayed."""
    return journeys.ride_shift_destinations(open_tables(spark, input_dir))


def approx_distinct_riders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct rider count per route and month."""
    return journeys.approx_distinct_riders(open_tables(spark, input_dir))


def segment_load_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the passenger load after each stop of a trip from ticket data."""
    return loads.segment_load_profile(open_tables(spark, input_dir))
