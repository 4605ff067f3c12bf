"""SQL UDFs that let analysts look up a single stop, passenger or fare."""

from datetime import datetime

from tramlake.functions.fares import FARE_TYPE, discounted_fare_sql
from tramlake.operators.enquiries import answers
from tramlake.operators.views.service import get_remaining_departures
from tramlake.sources.tables import Tables

FUNCTIONS = (
    """get_upcoming_trips_for_stop(stop STRING) RETURNS TABLE
    RETURN SELECT route_name, departure_time, trip_headsign AS headsign, status
        FROM remaining_departures WHERE stop_id = stop""",
    """passenger_has_active_pass(passenger STRING) RETURNS BOOLEAN
    RETURN (SELECT count(*) FROM pass_holders WHERE passenger_id = passenger) > 0""",
    f"""discounted_fare(base DECIMAL(8,2), percent DECIMAL(5,2)) RETURNS {FARE_TYPE}
    RETURN {discounted_fare_sql("base", "percent")}""",
    f"""calculate_ticket_price(fare_rule BIGINT, discount BIGINT DEFAULT NULL) RETURNS {FARE_TYPE}
    RETURN discounted_fare(
        (SELECT max(base_fare) FROM base_fares WHERE fare_rule_id = fare_rule),
        if(discount IS NULL, 0,
            (SELECT max(percent_off) FROM current_discounts WHERE discount_id = discount)))""",
)


def register_functions(tables: Tables, as_of: datetime) -> None:
    """Register the three enquiries as temporary SQL UDFs. Spark plans calls on a column as joins."""
    views = {
        "remaining_departures": get_remaining_departures(tables, as_of),
        "pass_holders": answers.get_active_pass_holders(tables, as_of),
        "base_fares": answers.get_base_fares(tables),
        "current_discounts": answers.get_unexpired_discounts(tables, as_of),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for definition in FUNCTIONS:
        tables.spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
