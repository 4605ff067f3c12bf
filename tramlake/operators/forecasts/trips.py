"""Forecast delay, overcrowding and ticket sales for upcoming trips.

Models are trained only on trips before `first_day`. Scoring uses only a trip's route, date, start
time and vehicle capacity. Actual values are returned alongside the predictions for evaluation.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, exp, expr, lit, log1p, when

from tramlake.functions.labels import OVERCROWDED_PCT
from tramlake.functions.numbers import zero_if_null, ratio
from tramlake.functions.statuses import is_operated_trip
from tramlake.operators.forecasts.effects import EffectsModel
from tramlake.operators.olap.fact import (
    aggregate_delays_by_trip,
    aggregate_loads_by_trip,
    aggregate_sales_by_trip,
)
from tramlake.operators.views.dimensions import get_vehicle_capacities
from tramlake.sources.store import Store
from tramlake.sources.tables import Tables

TRIP_COLUMNS = ("trip_id", "route_id", "trip_date")

# A logistic function with this slope approximates the standard normal CDF to within 0.01.
NORMAL_SLOPE = 1.702
# Lower bound on the log-load RMSE, to avoid overconfident predictions from small training sets.
MIN_LOAD_SPREAD = 0.1


def predict_trip_delay(
    tables: Tables, first_day: date, store: Store, train: bool
) -> DataFrame:
    """Predict each trip's mean delay in minutes. Trips with no delay reports count as on time."""
    trips = (
        _get_planned_trips(tables)
        .join(aggregate_delays_by_trip(tables), "trip_id", "left")
        .withColumn(
            "target", zero_if_null(ratio(col("delay_sum"), col("delay_values")))
        )
    )
    _, scored = _forecast(trips, first_day, store, "delay_model", train)
    return scored.selectExpr(
        *TRIP_COLUMNS,
        "target AS actual_delay_min",
        "greatest(prediction, 0D) AS predicted_delay_min",
    )


def forecast_trip_demand(
    tables: Tables, first_day: date, store: Store, train: bool
) -> DataFrame:
    """Forecast each trip's ticket sales, fitting on a log scale so event spikes do not dominate."""
    trips = (
        _get_planned_trips(tables)
        .join(aggregate_sales_by_trip(tables), "trip_id", "left")
        .withColumn("actual_tickets", zero_if_null("tickets"))
        .withColumn("target", log1p("actual_tickets"))
    )
    _, scored = _forecast(trips, first_day, store, "demand_model", train)
    return scored.selectExpr(
        *TRIP_COLUMNS,
        "actual_tickets",
        "greatest(expm1(prediction), 0D) AS forecast_tickets",
    )


def predict_overcrowding(
    tables: Tables, first_day: date, store: Store, train: bool
) -> DataFrame:
    """Predict the probability that each trip's mean load exceeds 85% of vehicle capacity.

    The model predicts the load rather than the binary label, so the probability responds to a
    change of vehicle. Log-load residuals are assumed to be normally distributed. Missing
    capacities are imputed with the fleet average.
    """
    capacities = get_vehicle_capacities(tables)
    avg_capacity = capacities.agg(avg("capacity")).first()[0] or 1.0
    is_overcrowded = expr(
        f"load_sum * 100 > load_values * capacity * {OVERCROWDED_PCT}"
    )
    log_load = expr("log1p(greatest(load_sum / load_values, 0D))")
    trips = (
        _get_planned_trips(tables)
        .join(capacities, "vehicle_id", "left")
        .join(aggregate_loads_by_trip(tables), "trip_id", "left")
        .withColumn("overcrowded", is_overcrowded)
        .withColumn("target", when(is_overcrowded.isNotNull(), log_load))
    )
    model, scored = _forecast(trips, first_day, store, "load_model", train)
    log_threshold = log1p(
        coalesce("capacity", lit(avg_capacity)) * OVERCROWDED_PCT / 100
    )
    z_score = (col("prediction") - log_threshold) / max(model.spread, MIN_LOAD_SPREAD)
    probability = 1 / (1 + exp(-NORMAL_SLOPE * z_score))
    return scored.select(*TRIP_COLUMNS, "overcrowded", probability.alias("probability"))


def _get_planned_trips(tables: Tables) -> DataFrame:
    scheduled_trips = tables["trip"].filter(
        "trip_date IS NOT NULL AND start_time IS NOT NULL"
    )
    return scheduled_trips.filter(is_operated_trip()).select(
        *TRIP_COLUMNS, "start_time", "vehicle_id"
    )


def _forecast(
    trips: DataFrame, first_day: date, store: Store, name: str, train: bool
) -> tuple[EffectsModel, DataFrame]:
    is_historical = col("trip_date") < lit(first_day)
    if train:
        model = EffectsModel.fit(trips.filter(is_historical), store, name)
    else:
        model = EffectsModel.load(store, name)
    return model, model.predict(trips.filter(~is_historical))
