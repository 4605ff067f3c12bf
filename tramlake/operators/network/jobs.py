"""Jobs that run the network analyses on a directory of source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tramlake.functions.clock import EXTRACT_TIME
from tramlake.operators.network import components, importance, reach, walking
from tramlake.sources.tables import open_tables


def network_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the connected components of stops linked by trips and transfers."""
    return components.network_components(open_tables(spark, input_dir))


def earliest_arrival(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime = EXTRACT_TIME,
    origin: str | None = None,
    start: int = reach.DEFAULT_START_SECONDS,
) -> DataFrame:
    """Find earliest arrivals on the `as_of` date, by default from the busiest stop at 06:00."""
    return reach.earliest_arrival(
        open_tables(spark, input_dir), as_of.date(), origin, start
    )


def stop_importance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score stops by PageRank centrality over ticketed journeys."""
    return importance.stop_importance(open_tables(spark, input_dir))


def walking_transfer_candidates(
    spark: SparkSession, input_dir: str, radius_m: float = walking.WALKING_DISTANCE_M
) -> DataFrame:
    """Find stop pairs within walking distance and flag those already listed as transfers."""
    return walking.walking_transfer_candidates(open_tables(spark, input_dir), radius_m)
