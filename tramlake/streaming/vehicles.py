"""Incrementally update vehicle locations and congestion episodes from the GPS feed."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, to_date

from tramlake.functions.clock import day_label, time_bucket
from tramlake.functions.numbers import ratio
from tramlake.operators.views.service import (
    enrich_positions,
    get_latest_positions,
    get_latest_gps_fixes,
)
from tramlake.plans.concurrent import run_concurrently
from tramlake.plans.joins import lookup, union_all
from tramlake.plans.lineage import cached
from tramlake.sources.revision import Revision
from tramlake.sources.store import Store
from tramlake.streaming.feed import collect_day_labels

LOCATIONS_TABLE = "vehicle_locations"
EPISODES_TABLE = "congestion_episodes"
PROCESSED_FIXES_TABLE = "congestion_fixes"

# Maximum gap between consecutive congested fixes in the same episode.
MAX_GAP_MINUTES = 10
MAX_GAP_INTERVAL = f"INTERVAL {MAX_GAP_MINUTES} MINUTES"

VEHICLE_TRIP_KEYS = ["vehicle_id", "trip_id"]
EPISODE_SUM_COLUMNS = ("readings", "severe_readings", "speed_sum", "speed_readings")


def fold_locations(fixes: DataFrame, revision: Revision) -> None:
    """Upsert the latest position per vehicle. Late-arriving rows never overwrite newer ones."""
    store = revision.store
    draft = revision.draft
    tables = revision.tables
    latest_positions = get_latest_positions(tables.replace(vehicle_log=fixes))
    positions = enrich_positions(latest_positions, tables, also=("vehicle_log_id",))
    if LOCATIONS_TABLE in store:
        positions = get_latest_gps_fixes(
            positions.unionByName(store.read(LOCATIONS_TABLE)), "vehicle_id"
        )
    draft.replace(LOCATIONS_TABLE, positions)


def filter_congested_fixes(fixes: DataFrame) -> DataFrame:
    """Return GPS fixes that report congestion. Other fixes neither extend nor end an episode."""
    return fixes.filter(
        "congestion_level IN ('CONGESTION', 'SEVERE_CONGESTION')"
    ).select(
        "vehicle_log_id",
        *VEHICLE_TRIP_KEYS,
        "recorded_at",
        "congestion_level",
        "speed_kmh",
    )


def fold_episodes(fixes: DataFrame, revision: Revision) -> None:
    """Merge new congested fixes into stored episodes. A fix may extend an episode or merge two.

    Episodes are partitioned by end date. An existing partition is rewritten only if it contains an
    episode within MAX_GAP_MINUTES of the batch's fixes for the same vehicle and trip.
    """
    store, draft = revision.store, revision.draft
    new_fixes = fixes.distinct()
    affected_days = set()
    existing_episode_dfs = []
    if EPISODES_TABLE in store:
        days = collect_day_labels(
            fixes, "recorded_at", f"recorded_at - {MAX_GAP_INTERVAL}"
        )
        new_fixes = new_fixes.join(
            store.read(PROCESSED_FIXES_TABLE, days), "vehicle_log_id", "left_anti"
        )
        candidate_days = {
            day for day in store.slices(EPISODES_TABLE) if days and day >= min(days)
        }
        time_ranges = fixes.groupBy(*VEHICLE_TRIP_KEYS, to_date("recorded_at")).agg(
            F.min("recorded_at").alias("first"), F.max("recorded_at").alias("last")
        )
        affected_episodes = lookup(
            store.read(EPISODES_TABLE, candidate_days),
            time_ranges,
            VEHICLE_TRIP_KEYS,
            "inner",
        ).filter(
            f"ended_at >= first - {MAX_GAP_INTERVAL} AND started_at <= last + {MAX_GAP_INTERVAL}"
        )
        affected_days = collect_day_labels(affected_episodes, "ended_at")
        existing_episode_dfs = [store.read(EPISODES_TABLE, affected_days)]
    end_day = day_label(col("ended_at"))
    recorded_day = day_label(col("recorded_at"))
    with cached(new_fixes):
        episodes = _sessionize(
            union_all([_aggregate_by_time_bucket(new_fixes), *existing_episode_dfs])
        )
        processed_fixes = new_fixes.select("vehicle_log_id", "recorded_at")
        run_concurrently(
            store.spark,
            [
                partial(
                    draft.write_slices,
                    EPISODES_TABLE,
                    episodes,
                    end_day,
                    replacing=affected_days,
                ),
                partial(
                    draft.write_slices,
                    PROCESSED_FIXES_TABLE,
                    processed_fixes,
                    recorded_day,
                ),
            ],
        )


def congestion_episodes(store: Store) -> DataFrame:
    """Read the stored congestion episodes and compute the average speed of each."""
    avg_speed = ratio(col("speed_sum"), col("speed_readings"))
    episodes = store.read(EPISODES_TABLE).withColumn("avg_speed_kmh", avg_speed)
    return episodes.drop("speed_sum", "speed_readings")


def _aggregate_by_time_bucket(fixes: DataFrame) -> DataFrame:
    """Pre-aggregate fixes into MAX_GAP_MINUTES buckets, each too short to span two episodes."""
    return (
        fixes.groupBy(
            *VEHICLE_TRIP_KEYS,
            time_bucket("recorded_at", MAX_GAP_MINUTES).alias("stretch"),
        )
        .agg(
            F.min("recorded_at").alias("started_at"),
            F.max("recorded_at").alias("ended_at"),
            count("*").alias("readings"),
            count_if(col("congestion_level") == "SEVERE_CONGESTION").alias(
                "severe_readings"
            ),
            F.sum("speed_kmh").cast("decimal(38,2)").alias("speed_sum"),
            count("speed_kmh").alias("speed_readings"),
        )
        .drop("stretch")
    )


def _sessionize(partial_episodes: DataFrame) -> DataFrame:
    """Merge partial episodes that are at most MAX_GAP_MINUTES apart.

    The input is pre-aggregated, so window size is bounded by elapsed time regardless of the GPS
    reporting rate.
    """
    trip_window = Window.partitionBy(*VEHICLE_TRIP_KEYS).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        trip_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_episode = col("started_at") > max_previous_end + expr(MAX_GAP_INTERVAL)
    return (
        partial_episodes.withColumn("opens", is_new_episode)
        .withColumn("episode", count_if("opens").over(trip_window))
        .groupBy(*VEHICLE_TRIP_KEYS, "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *[F.sum(name).alias(name) for name in EPISODE_SUM_COLUMNS],
        )
        .drop("episode")
    )
