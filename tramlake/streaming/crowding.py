"""Aggregate passenger counts into route occupancy per 15-minute window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, window

from tramlake.functions import labels
from tramlake.functions.clock import day_label
from tramlake.functions.numbers import STABLE_SUM_TYPE, ratio, stable_mean
from tramlake.operators.views.dimensions import get_vehicle_capacities
from tramlake.sources.revision import Revision
from tramlake.sources.store import Store
from tramlake.streaming.feed import collect_day_labels

CROWDING_TABLE = "route_crowding"
WINDOW_DURATION = "15 minutes"
SUM_COLUMNS = ("readings", "occupancy_sum", "overcrowded_readings")


def filter_valid_counts(counts: DataFrame) -> DataFrame:
    """Keep passenger counts with a non-null value and timestamp, and add their `window_start`."""
    return counts.filter(
        "passenger_count IS NOT NULL AND recorded_time IS NOT NULL"
    ).select(
        "trip_id",
        "passenger_count",
        window("recorded_time", WINDOW_DURATION).start.alias("window_start"),
    )


def fold_crowding(counts: DataFrame, revision: Revision) -> None:
    """Merge new counts into the stored window totals, however late they arrive."""
    store = revision.store
    draft = revision.draft
    tables = revision.tables
    trips = tables["trip"].join(get_vehicle_capacities(tables), "vehicle_id")
    occupancy_pct = ratio(col("passenger_count").cast("long") * 100, col("capacity"))
    totals = counts.join(trips, "trip_id").select(
        "route_id",
        "window_start",
        lit(1).alias("readings"),
        occupancy_pct.cast(STABLE_SUM_TYPE).alias("occupancy_sum"),
        occupancy_pct.alias("max_occupancy_pct"),
        (occupancy_pct > labels.OVERCROWDED_PCT)
        .cast("int")
        .alias("overcrowded_readings"),
    )
    affected_days = set()
    if CROWDING_TABLE in store:
        affected_days = collect_day_labels(counts, "window_start")
        totals = totals.unionByName(store.read(CROWDING_TABLE, affected_days))
    merged = totals.groupBy("route_id", "window_start").agg(
        *[F.sum(column).alias(column) for column in SUM_COLUMNS],
        F.max("max_occupancy_pct").alias("max_occupancy_pct"),
    )
    draft.write_slices(
        CROWDING_TABLE, merged, day_label(col("window_start")), replacing=affected_days
    )


def route_crowding(store: Store) -> DataFrame:
    """Read the stored windows with their average occupancy and service frequency recommendation."""
    avg_occupancy = stable_mean(col("occupancy_sum"), col("readings"))
    return store.read(CROWDING_TABLE).select(
        "route_id",
        "window_start",
        "readings",
        avg_occupancy.alias("avg_occupancy_pct"),
        "max_occupancy_pct",
        "overcrowded_readings",
        labels.label_by_threshold(avg_occupancy, labels.CROWDING_LEVELS).alias(
            "recommendation"
        ),
    )
