"""Thresholds, labels and recommendations for delays, crowding and underserved stops."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import when

DELAYED_MINUTES = 10
OVERCROWDED_PCT = 85
OVER_CAPACITY_PCT = 100

# A mean gets the first label whose threshold it exceeds, and OK if it exceeds none.
SCHEDULE_LEVELS = {"CRITICAL": 15, "PROBLEMATIC": 10, "MODERATE": 5}
CROWDING_LEVELS = {"URGENT": 90, "RECOMMENDED": 75, "MONITOR": 60}

# A stop is underserved with few trips and many boardings, or a moderate trip count and high load.
LOW_TRIP_THRESHOLD = 5
MODERATE_TRIP_THRESHOLD = 10
HIGH_BOARDINGS_THRESHOLD = 100
HIGH_LOAD_THRESHOLD = 40


def first_match(cases: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Build a CASE WHEN that returns the first matching label; null conditions do not match."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def label_by_threshold(value: Column, thresholds: Mapping[str, float]) -> Column:
    """Return the first label whose threshold `value` exceeds, defaulting to OK."""
    return first_match(
        {label: value > threshold for label, threshold in thresholds.items()}, "OK"
    )


def recommend_service_action(occupancy_pct: Column, delay_minutes: Column) -> Column:
    """Recommend a service action based on mean occupancy and mean delay."""
    is_crowded = occupancy_pct > CROWDING_LEVELS["URGENT"]
    is_delayed = delay_minutes > DELAYED_MINUTES
    return first_match(
        {
            "FULL_REVISION": is_crowded & is_delayed,
            "INCREASE_FREQUENCY": is_crowded,
            "ADJUST_SCHEDULE": is_delayed,
        },
        otherwise="NO_URGENT_ACTION",
    )


def demand_status(trip_count: Column, boardings: Column, mean_load: Column) -> Column:
    """Classify a stop's need for more service from its trip count, boardings and mean load."""
    return first_match(
        {
            "NEW ROUTE NEEDED": (trip_count < LOW_TRIP_THRESHOLD)
            & (boardings > HIGH_BOARDINGS_THRESHOLD),
            "HIGHER FREQUENCY NEEDED": trip_count.between(
                LOW_TRIP_THRESHOLD, MODERATE_TRIP_THRESHOLD
            )
            & (mean_load > HIGH_LOAD_THRESHOLD),
        },
        otherwise="OK",
    )
