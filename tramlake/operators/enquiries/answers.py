"""Answer enquiries by joining a DataFrame of requests to the source tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, when

from tramlake.functions.clock import today
from tramlake.functions.fares import discounted_fare_sql
from tramlake.functions.statuses import is_current_pass
from tramlake.operators.views.passengers import get_passenger_entries
from tramlake.operators.views.service import get_remaining_departures
from tramlake.plans.joins import lookup, flag_existing_keys
from tramlake.sources.tables import Tables


def get_upcoming_departures(
    stops: DataFrame, tables: Tables, as_of: datetime
) -> DataFrame:
    """Return today's remaining departures for each requested `stop_id`, sorted by stop and time."""
    stop_ids = stops.select("stop_id").distinct()
    return (
        lookup(
            get_remaining_departures(tables, as_of), stop_ids, ["stop_id"], "left_semi"
        )
        .orderBy("stop_id", "departure_time", "stop_time_id")
        .selectExpr(
            "stop_id",
            "route_name",
            "departure_time",
            "trip_headsign AS headsign",
            "status",
        )
    )


def get_active_pass_holders(tables: Tables, as_of: datetime) -> DataFrame:
    """Return the distinct `passenger_id` values of passengers with an active pass."""
    passes = get_passenger_entries(tables, "passes", "end_date", "status")
    return (
        passes.filter(is_current_pass(today(as_of))).select("passenger_id").distinct()
    )


def with_active_pass(requests: DataFrame, tables: Tables, as_of: datetime) -> DataFrame:
    """Add `has_active_pass` to rows with a `passenger_id`; it is false for unknown passengers."""
    flagged = flag_existing_keys(
        requests, has_active_pass=get_active_pass_holders(tables, as_of)
    )
    return flagged.select(*requests.columns, "has_active_pass")


def get_base_fares(tables: Tables) -> DataFrame:
    """Return each fare rule's `base_fare`, ignoring its validity dates."""
    return tables.codes("fare_rule", base_fare="price")


def get_unexpired_discounts(tables: Tables, as_of: datetime) -> DataFrame:
    """Return `percent_off` for each unexpired discount, including those not yet in effect."""
    discounts = tables.codes("discount", percent_off="percentage", valid_to="valid_to")
    is_unexpired = isnull("valid_to") | (col("valid_to") >= today(as_of))
    return discounts.filter(is_unexpired).drop("valid_to")


def with_prices(quotes: DataFrame, tables: Tables, as_of: datetime) -> DataFrame:
    """Add the fare to rows with a `fare_rule_id` and an optional `discount_id`.

    If `discount_id` is set but does not apply, `price` is null and `corrected_price` is the full
    fare.
    """
    fare = expr(discounted_fare_sql("base_fare", "coalesce(percent_off, 0)"))
    return (
        quotes.join(get_base_fares(tables), "fare_rule_id", "left")
        .join(get_unexpired_discounts(tables, as_of), "discount_id", "left")
        .select(
            *quotes.columns,
            when(isnull("discount_id") | isnotnull("percent_off"), fare).alias("price"),
            fare.alias("corrected_price"),
        )
    )
