"""An additive model for any trip metric, by route and time of week.

A prediction is the global mean plus a route effect, a time effect and a route-time interaction.
Each effect is the mean residual after the previous effects, shrunk towards 0 for groups with few
trips. The parameter count grows with the number of routes, so parameters are stored in tables:
fitting uses aggregations and scoring uses joins, and the routes never have to fit in the memory of
a single process.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from tramlake.functions.clock import day_type, hour_of_day, time_slot
from tramlake.functions.numbers import zero_if_null
from tramlake.plans.lineage import materialize
from tramlake.sources.store import Store

# Each effect's grouping keys and prior weight: the trip count at which shrinkage is 50%.
EFFECTS = {
    "route": (["route_id"], 3),
    "time": (["day_type", "time_slot"], 10),
    "route_time": (["route_id", "day_type", "time_slot"], 10),
}

# Sum in fixed point so that the fitted model does not depend on row order.
FIXED_POINT = "decimal(38,9)"


@dataclass(frozen=True)
class EffectsModel:
    """A fitted additive model. `spread` is the root mean squared error on the training set."""

    mean: float
    spread: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, trips: DataFrame, store: Store, name: str) -> EffectsModel:
        """Fit and publish a model that predicts `target` from route, date and start time."""
        sum_sql = _fixed_point_sum_sql("target")
        sum_squares_sql = _fixed_point_sum_sql("target * target")
        group_stats = materialize(
            _with_time_features(trips.filter("target IS NOT NULL"))
            .groupBy(*EFFECTS["route_time"][0])
            .agg(
                count("*").alias("trips"),
                expr(f"{sum_sql} / count(*) AS residual"),
                expr(f"{sum_squares_sql} - pow({sum_sql}, 2) / count(*) AS scatter"),
            )
        )
        mean = _mean_per_trip(group_stats, "trips * residual")
        group_stats = group_stats.withColumn("residual", col("residual") - mean)
        draft = store.draft()
        for effect, (keys, prior_weight) in EFFECTS.items():
            estimate = expr(
                f"{_fixed_point_sum_sql('trips * residual')} / (sum(trips) + {prior_weight}) AS effect"
            )
            effect_df = draft.replace(
                f"{name}_{effect}", group_stats.groupBy(*keys).agg(estimate)
            )
            group_stats = group_stats.join(effect_df, keys).withColumn(
                "residual", expr("residual - effect")
            )
            group_stats = group_stats.drop("effect")
        variance = _mean_per_trip(group_stats, "scatter + trips * residual * residual")
        draft.publish({name: {"mean": mean, "spread": max(variance, 0.0) ** 0.5}})
        return cls.load(store, name)

    @classmethod
    def load(cls, store: Store, name: str) -> EffectsModel:
        """Load a model previously published by `fit`."""
        effects = {effect: store.read(f"{name}_{effect}") for effect in EFFECTS}
        return cls(effects=effects, **store.marks[name])

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add a non-null `prediction` column. Effects default to 0 for unseen routes and times."""
        scored = _with_time_features(trips).withColumn("prediction", lit(self.mean))
        for effect, effect_df in self.effects.items():
            scored = (
                scored.join(effect_df, EFFECTS[effect][0], "left")
                .withColumn("prediction", col("prediction") + zero_if_null("effect"))
                .drop("effect")
            )
        return scored.select(*trips.columns, "prediction")


def _with_time_features(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            "day_type": day_type("trip_date"),
            "time_slot": time_slot(hour_of_day("start_time")),
        }
    )


def _fixed_point_sum_sql(expression: str) -> str:
    return f"cast(sum(cast({expression} AS {FIXED_POINT})) AS double)"


def _mean_per_trip(group_stats: DataFrame, expression: str) -> float:
    return (
        group_stats.selectExpr(
            f"{_fixed_point_sum_sql(expression)} / sum(trips)"
        ).first()[0]
        or 0.0
    )
