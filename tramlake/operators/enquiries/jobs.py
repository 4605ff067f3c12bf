"""Jobs that answer the enquiries in an input directory's request log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tramlake.functions.clock import EXTRACT_TIME
from tramlake.operators.enquiries import answers
from tramlake.sources.tables import open_tables


def get_upcoming_trips_for_stop(
    spark: SparkSession, input_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """List today's remaining departures for each requested stop."""
    tables = open_tables(spark, input_dir)
    return answers.get_upcoming_departures(
        tables.requests("find_departures"), tables, as_of
    )


def passenger_has_active_pass(
    spark: SparkSession, input_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Flag whether the passenger in each `check_pass` request has an active pass."""
    tables = open_tables(spark, input_dir)
    return answers.with_active_pass(tables.requests("check_pass"), tables, as_of)


def calculate_ticket_price(
    spark: SparkSession, input_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Calculate the price for each `quote_price` request from its fare rule and discount."""
    tables = open_tables(spark, input_dir)
    return answers.with_prices(tables.requests("quote_price"), tables, as_of)
