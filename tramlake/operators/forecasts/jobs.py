"""Forecasting and clustering jobs that run on a directory of tables.

Each forecasting job publishes its fitted model to `output_dir`. With `train=False` it skips
training and scores with the model already saved there.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tramlake.functions.clock import EXTRACT_TIME
from tramlake.operators.forecasts import stop_types, trips
from tramlake.sources.store import Store
from tramlake.sources.tables import open_tables

FIRST_FORECAST_DAY = EXTRACT_TIME.date().replace(day=1)


def predict_trip_delay(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date = FIRST_FORECAST_DAY,
    train: bool = True,
) -> DataFrame:
    """Predict each trip's mean delay from `first_day` onwards, to adjust timetables in advance."""
    tables = open_tables(spark, input_dir)
    return trips.predict_trip_delay(tables, first_day, Store(spark, output_dir), train)


def predict_overcrowding(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date = FIRST_FORECAST_DAY,
    train: bool = True,
) -> DataFrame:
    """Predict each trip's overcrowding probability from `first_day` onwards, to plan extra service."""
    tables = open_tables(spark, input_dir)
    return trips.predict_overcrowding(
        tables, first_day, Store(spark, output_dir), train
    )


def forecast_trip_demand(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date = FIRST_FORECAST_DAY,
    train: bool = True,
) -> DataFrame:
    """Forecast each trip's ticket sales from `first_day` onwards."""
    tables = open_tables(spark, input_dir)
    return trips.forecast_trip_demand(
        tables, first_day, Store(spark, output_dir), train
    )


def cluster_stop_profiles(
    spark: SparkSession,
    input_dir: str,
    num_clusters: int = stop_types.DEFAULT_NUM_CLUSTERS,
) -> DataFrame:
    """Cluster stops with enough boardings by their hourly boarding distribution."""
    profiles = stop_types.build_boarding_profiles(open_tables(spark, input_dir))
    return stop_types.cluster_profiles(profiles, num_clusters)
