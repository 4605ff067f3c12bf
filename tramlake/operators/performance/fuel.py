"""Fuel efficiency from successive refuellings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count

from tramlake.functions.numbers import ratio
from tramlake.plans.joins import lookup
from tramlake.plans.ordering import partition_groups
from tramlake.sources.tables import Tables

# Longer distances between refuellings are treated as odometer errors.
MAX_INTERVAL_KM = 5000

REFUEL_ORDER = ("fuel_date", "mileage", "fuel_log_id", "fuel_amount")


def fuel_efficiency(tables: Tables) -> DataFrame:
    """Calculate litres per 100 km over valid intervals for each vehicle and its vehicle type.

    Each interval spans two consecutive refuellings. Duplicate entries are dropped.
    """
    refuels_df = tables.entries(
        "fuel_logs", *REFUEL_ORDER, of_owner=["vehicle_type_id"]
    ).filter("fuel_date IS NOT NULL AND mileage IS NOT NULL")
    vehicle_totals_df = (
        partition_groups(refuels_df.distinct(), ["vehicle_id"], sized_as=refuels_df)
        .order_by(*map(asc_nulls_last, REFUEL_ORDER))
        .look_back(lasts={"previous": col("mileage")})
        .rows.withColumn("km", col("mileage") - col("previous"))
        .filter(f"fuel_amount > 0 AND km > 0 AND km <= {MAX_INTERVAL_KM}")
        .groupBy("vehicle_id", "vehicle_type_id")
        .agg(
            count("*").alias("intervals"),
            F.sum("km").cast("decimal(18,2)").alias("distance_km"),
            F.sum("fuel_amount").cast("decimal(18,2)").alias("fuel_l"),
        )
    )
    type_efficiency_df = vehicle_totals_df.groupBy("vehicle_type_id").agg(
        ratio(F.sum("fuel_l") * 100, F.sum("distance_km")).alias("type_l_per_100km")
    )
    return lookup(vehicle_totals_df, type_efficiency_df, ["vehicle_type_id"]).select(
        *vehicle_totals_df.columns,
        ratio(col("fuel_l") * 100, col("distance_km")).alias("l_per_100km"),
        "type_l_per_100km",
    )
