"""Maintain per-trip totals by incrementally merging numbered batches of tickets and logs.

Each batch's partial aggregates per trip are also stored. If a day's rows change after it is merged,
as is always the case for the current day, its earlier contribution can then be replaced.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    datediff,
    least,
    lit,
    when,
    xxhash64,
)

from tramlake.functions.clock import UNDATED, week_label
from tramlake.functions.numbers import MONEY_TYPE, zero_if_null, ratio
from tramlake.functions.statuses import is_counted_ticket
from tramlake.plans.concurrent import run_concurrently
from tramlake.plans.joins import union_all
from tramlake.plans.lineage import materialize, short_lived_tables
from tramlake.sources.store import Store
from tramlake.sources.tables import Tables

TOTALS_TABLE = "trip_totals"
BATCH_TOTALS_TABLE = "trip_totals_by_batch"
MERGED_BATCHES_TABLE = "trip_totals_batches"
KNOWN_TRIPS_TABLE = "trip_totals_trips"

HISTORY_PREFIX = "before "
DELIVERY_PREFIX = "delivery "
SUM_COLUMNS = (
    "passengers",
    "delay_records",
    "delay_values",
    "total_delay_min",
    "load_records",
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LogBatch:
    """A batch's `rows` and the current `trips`, each with a digest. `covers` labels the batch's scope."""

    covers: str
    rows: DataFrame
    digest: str
    trips: DataFrame
    trips_digest: str


def get_days_to_merge(store: Store, today: date, lookback_days: int) -> list[date]:
    """Return the days to merge through today: all since the history batch, else the last `lookback_days`."""
    first_day = today - timedelta(lookback_days - 1)
    first_scope = (
        store.marks.get(MERGED_BATCHES_TABLE, {}).get("0", {}).get("covers", "")
    )
    if first_scope.startswith(HISTORY_PREFIX):
        first_day = date.fromisoformat(first_scope.removeprefix(HISTORY_PREFIX))
    days = [first_day + timedelta(n) for n in range((today - first_day).days + 1)]
    next_scope = (
        store.marks.get(MERGED_BATCHES_TABLE, {})
        .get(str(len(days) + 1), {})
        .get("covers", DELIVERY_PREFIX)
    )
    if not next_scope.startswith(DELIVERY_PREFIX):
        raise ValueError(
            f"{store.folder.path} has already merged {next_scope}, which is after {today}"
        )
    return days


def build_daily_batches(tables: Tables, days: Sequence[date]) -> list[LogBatch]:
    """Split tickets and logs into a history batch and one batch per day. Undated rows go in the last."""
    rows = _build_metric_rows(tables)
    start_dates = [None, *days]
    day_number = datediff("day", lit(days[0])) + 1 if days else lit(0)
    batch_id = when(day_number < 0, 0).otherwise(least(day_number, lit(len(days))))
    digests = dict(rows.groupBy(batch_id).agg(_build_digest_expr(rows)).collect())

    def filter_date_range(start: date | None, end: date | None) -> DataFrame:
        day = col("day")
        filtered = rows.filter(day.isNull() | (day >= lit(start))) if start else rows
        return filtered.filter(day < lit(end)) if end else filtered

    scopes = [f"{HISTORY_PREFIX}{days[0]}" if days else "all days", *map(str, days)]
    trips_with_digest = _with_digest(tables.fields("trip", "trip_date"))
    return [
        LogBatch(
            scopes[n],
            filter_date_range(start, end),
            digests.get(n, ""),
            *trips_with_digest,
        )
        for n, (start, end) in enumerate(zip(start_dates, [*days, None]))
    ]


def build_delivery_batch(tables: Tables) -> LogBatch:
    """Build one immutable batch from all tickets and logs. Different rows can never replace it."""
    rows, digest = _with_digest(_build_metric_rows(tables))
    trips_with_digest = _with_digest(tables.fields("trip", "trip_date"))
    return LogBatch(DELIVERY_PREFIX + digest, rows, digest, *trips_with_digest)


def merge_batch(batch: LogBatch, batch_id: int, store: Store) -> None:
    """Upsert a batch into the stored totals, unless it is already merged and unchanged.

    Only week partitions containing the batch's trips, or added, rescheduled or deleted trips, are
    rewritten. Rows for unknown trips are counted once the trip exists. Raises ValueError if
    `batch_id` was already used for a batch with a different scope.
    """
    merged_batches, trips_digest = (
        store.marks.get(MERGED_BATCHES_TABLE, {}),
        batch.trips_digest,
    )
    previous = merged_batches.get(
        str(batch_id), {"covers": batch.covers, "digest": None, "weeks": []}
    )
    if previous["covers"] != batch.covers:
        raise ValueError(
            f"batch {batch_id} covers {previous['covers']}, and not {batch.covers}"
        )
    trips_unchanged = store.marks.get(KNOWN_TRIPS_TABLE) == trips_digest
    if previous["digest"] == batch.digest and trips_unchanged:
        log.info("skipping batch %d, which is already merged", batch_id)
        return

    draft = store.draft()
    trips = batch.trips
    week = week_label(col("trip_date"))
    with short_lived_tables():
        batch_totals = _aggregate_by_trip(
            batch.rows.withColumn("last_batch", lit(batch_id))
        )
        partial_totals = batch_totals = materialize(
            batch_totals.join(trips, "trip_id", "left")
        )
        batch_weeks = _collect_week_labels(batch_totals)
        weeks = (
            batch_weeks
            | {*previous["weeks"]}
            | (set() if trips_unchanged else _find_changed_weeks(trips, store))
        )
        if BATCH_TOTALS_TABLE in store:
            other_totals = store.read(BATCH_TOTALS_TABLE, weeks).filter(
                col("last_batch") != batch_id
            )
            if not trips_unchanged:
                other_totals = other_totals.drop("trip_date").join(
                    trips, "trip_id", "left"
                )
            partial_totals = batch_totals.unionByName(other_totals)
        totals = trips.filter(week.isin([*weeks])).join(
            _aggregate_by_trip(partial_totals), "trip_id", "left"
        )
        run_concurrently(
            store.spark,
            [
                lambda: draft.write_slices(
                    BATCH_TOTALS_TABLE, partial_totals, week, replacing=weeks
                ),
                lambda: draft.write_slices(TOTALS_TABLE, totals, week, replacing=weeks),
            ],
        )
    batch_metadata = {
        "covers": batch.covers,
        "digest": batch.digest,
        "weeks": sorted(batch_weeks),
    }
    if not trips_unchanged:
        merged_batches = {
            n: meta | {"weeks": sorted(weeks.union(meta["weeks"]))}
            for n, meta in merged_batches.items()
        }
    draft.publish(
        {
            MERGED_BATCHES_TABLE: merged_batches | {str(batch_id): batch_metadata},
            KNOWN_TRIPS_TABLE: trips_digest,
        }
    )


def read_trip_totals(store: Store) -> DataFrame:
    """Read the stored totals and add each trip's average delay."""
    return (
        store.read(TOTALS_TABLE)
        .fillna(0, [*SUM_COLUMNS, "last_batch"])
        .select(
            "trip_id",
            "trip_date",
            "passengers",
            "revenue",
            "delay_records",
            "load_records",
            "total_delay_min",
            zero_if_null(ratio(col("total_delay_min"), col("delay_values"))).alias(
                "avg_delay_min"
            ),
            "max_passengers",
            "last_batch",
        )
    )


def _build_metric_rows(tables: Tables) -> DataFrame:
    tickets = tables["ticket"].filter(is_counted_ticket())
    return union_all(
        [
            tickets.selectExpr(
                "trip_id",
                "purchase_date AS day",
                "xxhash64(ticket_id) AS id",
                "1 AS passengers",
                "price AS revenue",
            ),
            tables["delay_log"].selectExpr(
                "trip_id",
                "date(reported_time) AS day",
                "delay_id AS id",
                "1 AS delay_records",
                "int(delay_minutes IS NOT NULL) AS delay_values",
                "delay_minutes AS total_delay_min",
            ),
            tables["capacity_log"].selectExpr(
                "trip_id",
                "date(recorded_time) AS day",
                "capacity_log_id AS id",
                "1 AS load_records",
                "passenger_count AS max_passengers",
            ),
        ]
    )


def _build_digest_expr(df: DataFrame) -> Column:
    return concat_ws("-", count("*"), F.hex(bit_xor(xxhash64(*df.columns))))


def _with_digest(df: DataFrame) -> tuple[DataFrame, str]:
    return df, df.agg(_build_digest_expr(df)).first()[0]


def _aggregate_by_trip(df: DataFrame) -> DataFrame:
    return df.groupBy("trip_id").agg(
        *[F.sum(column).alias(column) for column in SUM_COLUMNS],
        F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
        *[F.max(column).alias(column) for column in ("max_passengers", "last_batch")],
    )


def _collect_week_labels(df: DataFrame) -> set[str]:
    return {
        week for (week,) in df.select(week_label(col("trip_date"))).distinct().collect()
    }


def _find_changed_weeks(trips: DataFrame, store: Store) -> set[str]:
    """Return the weeks with added or removed trips. Rows for unknown trips are in the undated partition."""
    if TOTALS_TABLE not in store:
        return _collect_week_labels(trips)
    stored_trips = store.read(TOTALS_TABLE).select(*trips.columns)
    return _collect_week_labels(
        trips.subtract(stored_trips).union(stored_trips.subtract(trips))
    ) | {UNDATED}
