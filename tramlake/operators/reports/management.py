"""The five management reports. Each aggregates its fact table before joining dimensions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_sub, isnull, when

from tramlake.functions.clock import today
from tramlake.functions.numbers import MONEY_TYPE, at_least_one, zero_if_null, ratio
from tramlake.functions.statuses import is_counted_ticket
from tramlake.operators.views.dimensions import (
    driver_info,
    get_vehicle_registrations,
    get_route_names,
    vehicle_info,
)
from tramlake.operators.views.passengers import get_passenger_names
from tramlake.operators.views.payments import get_tickets_with_payment_totals
from tramlake.sources.tables import Tables

RECENT_DAYS = 30


def trip_delays(tables: Tables) -> DataFrame:
    """Return the delay count, total, average, maximum and distinct reasons per delayed trip.

    Trips with an unknown route, vehicle or driver are excluded. Delays are pre-aggregated by trip
    and reason, so the string aggregation only buffers the distinct reasons for each trip.
    """
    delays_by_reason = (
        tables["delay_log"]
        .groupBy("trip_id", "delay_reason")
        .agg(
            count("*").alias("records"),
            count("delay_minutes").alias("timed"),
            F.sum("delay_minutes").alias("minutes"),
            F.max("delay_minutes").alias("worst"),
        )
    )
    delays_by_trip = delays_by_reason.groupBy("trip_id").agg(
        F.sum("records").alias("total_delay_records"),
        F.sum("minutes").alias("total_delay_minutes"),
        ratio(F.sum("minutes"), F.sum("timed")).alias("avg_delay_minutes"),
        F.max("worst").alias("max_delay_minutes"),
        F.expr(
            "listagg(delay_reason, '; ') WITHIN GROUP (ORDER BY delay_reason) AS delay_reasons"
        ),
    )
    return (
        delays_by_trip.join(tables["trip"], "trip_id")
        .join(get_route_names(tables), "route_id")
        .join(get_vehicle_registrations(tables), "vehicle_id")
        .join(driver_info(tables), "driver_id")
        .select(
            "trip_id",
            "trip_date",
            "route_name",
            "registration_number",
            "driver_name",
            *delays_by_trip.columns[1:],
        )
    )


def revenue_by_route(tables: Tables) -> DataFrame:
    """Return tickets sold, gross revenue and collected revenue per route with a known agency.

    The unsuffixed metrics count a ticket once per payment attempt, matching the fan-out of a
    ticket-to-payment join. The `_corrected` metrics count each ticket once.
    """
    tickets = get_tickets_with_payment_totals(tables).filter(is_counted_ticket())
    weight = at_least_one("payment_count")
    price = col("price")
    aggs = {
        "tickets": count("*"),
        "priced": count(price),
        "gross": F.sum(price),
        "weighted_tickets": F.sum(weight),
        "weighted_priced": F.sum(when(price.isNotNull(), weight)),
        "weighted_gross": F.sum((weight.cast("int") * price).cast(MONEY_TYPE)),
        "collected": F.sum("paid"),
    }
    per_trip = tickets.groupBy("trip_id").agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    per_route = (
        per_trip.join(tables["trip"].select("trip_id", "route_id"), "trip_id")
        .groupBy("route_id")
        .agg(
            count("*").alias("total_trips"), *[F.sum(name).alias(name) for name in aggs]
        )
    )
    routes = tables["route"].join(
        tables.codes("agency", agency_name="code_name"), "agency_id"
    )
    return per_route.join(routes, "route_id").select(
        "route_id",
        "route_name",
        "agency_name",
        "total_trips",
        col("weighted_tickets").alias("tickets_sold"),
        col("weighted_gross").cast(MONEY_TYPE).alias("gross_revenue"),
        col("collected").cast(MONEY_TYPE).alias("collected_revenue"),
        ratio(col("weighted_gross"), col("weighted_priced")).alias("avg_ticket_price"),
        col("tickets").alias("tickets_sold_corrected"),
        col("gross").cast(MONEY_TYPE).alias("gross_revenue_corrected"),
        ratio(col("gross"), col("priced")).alias("avg_ticket_price_corrected"),
    )


def passenger_complaints(tables: Tables) -> DataFrame:
    """Return the complaint count and latest date per passenger, including those with none."""
    complaint_stats = (
        tables.fields("complaints", "complaint_date")
        .groupBy(col("person_id").alias("passenger_id"))
        .agg(
            count("*").alias("made"),
            F.max("complaint_date").alias("last_complaint_date"),
        )
    )
    return (
        get_passenger_names(tables)
        .join(complaint_stats, "passenger_id", "left")
        .select(
            "passenger_id",
            "passenger_name",
            zero_if_null("made").alias("total_complaints"),
            "last_complaint_date",
        )
    )


def vehicle_occupancy_stats(tables: Tables) -> DataFrame:
    """Return the average and peak passenger count for each known vehicle in the capacity log."""
    occupancy_stats = (
        tables["capacity_log"]
        .groupBy("vehicle_id")
        .agg(
            avg("passenger_count").alias("avg_passengers"),
            F.max("passenger_count").alias("max_passengers"),
            count("*").alias("records"),
        )
    )
    return get_vehicle_registrations(tables).join(occupancy_stats, "vehicle_id")


def fuel_consumption(tables: Tables, as_of: datetime) -> DataFrame:
    """Return fuel volume and cost per vehicle, overall and from 30 days before `as_of` onwards.

    Older records contribute 0 to a 30-day sum, so it is null only if all of the vehicle's records
    are recent and have a null value.
    """
    is_recent = col("fuel_date") >= date_sub(today(as_of), RECENT_DAYS)
    fuel_stats = (
        tables.fields("fuel_logs", "fuel_amount", "fuel_cost", "fuel_date")
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("refuels"),
            F.sum("fuel_amount").cast(MONEY_TYPE).alias("total_fuel_l"),
            ratio(F.sum("fuel_amount"), count("fuel_amount")).alias(
                "avg_fuel_per_refuel_l"
            ),
            F.sum("fuel_cost").cast(MONEY_TYPE).alias("total_fuel_cost"),
            ratio(F.sum("fuel_cost"), count("fuel_cost")).alias("avg_fuel_cost"),
            F.max("fuel_date").alias("last_refuel_date"),
            F.sum(when(is_recent, col("fuel_amount")).otherwise(0)).alias(
                "recent_litres"
            ),
            F.sum(when(is_recent, col("fuel_cost")).otherwise(0)).alias("recent_cost"),
        )
    )

    def zero_if_no_refuels(column: str) -> Column:
        return when(isnull("refuels"), 0).otherwise(col(column)).cast(MONEY_TYPE)

    return (
        vehicle_info(tables)
        .join(fuel_stats, "vehicle_id", "left")
        .select(
            "vehicle_id",
            "registration_number",
            "vehicle_type",
            "vehicle_status",
            zero_if_null("refuels").alias("total_refuels"),
            "total_fuel_l",
            "avg_fuel_per_refuel_l",
            "total_fuel_cost",
            "avg_fuel_cost",
            "last_refuel_date",
            zero_if_no_refuels("recent_litres").alias("fuel_l_last_30_days"),
            zero_if_no_refuels("recent_cost").alias("cost_last_30_days"),
        )
    )
