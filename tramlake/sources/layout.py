"""Partitioning and clustering layouts that use data skipping in place of indexes.

Each file covers a narrow range of the lookup columns, so Parquet's min/max statistics let a filter
on them skip nearly all the data.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    desc,
    expr,
    monotonically_increasing_id,
)


@dataclass(frozen=True)
class TableLayout:
    """The sort order of a table, starting with its lookup column.

    `newest_first` is an additional column sorted in descending order. `by_day` is the name and SQL
    expression of a date partition column.
    """

    order: tuple[str, ...]
    newest_first: str | None = None
    by_day: tuple[str, str] | None = None

    @property
    def partition_column(self) -> str | None:
        """The column to partition the files by, if any."""
        return self.by_day[0] if self.by_day else None


TABLE_LAYOUTS = {
    "trip": TableLayout(("status",), by_day=("trip_date", "trip_date")),
    "stop_time": TableLayout(("trip_id", "stop_sequence")),
    "vehicle_log": TableLayout(
        ("vehicle_id",), "recorded_at", ("recorded_on", "date(recorded_at)")
    ),
    "ticket": TableLayout(("passenger_id",)),
    "stops": TableLayout(("stop_id", "vehicle_type_id")),
    "schedules": TableLayout(("person_id", "trip_id", "shift_id", "schedule_date")),
    "notifications": TableLayout(("person_id", "status")),
}


def clustered(df: DataFrame, layout: TableLayout) -> DataFrame:
    """Range-partition and sort the rows according to the layout, ready for writing.

    Input row position breaks ties, so a skewed key is spread over several files of normal size.
    """
    sort_columns = [asc_nulls_last(column) for column in layout.order]
    if layout.newest_first:
        sort_columns.append(desc(layout.newest_first))
    if layout.by_day:
        partition_column, date_expr = layout.by_day
        df = df.withColumn(partition_column, expr(date_expr))
        sort_columns.insert(0, asc(partition_column))
    return (
        df.withColumn("_place", monotonically_increasing_id())
        .repartitionByRange(*sort_columns, "_place")
        .drop("_place")
        .sortWithinPartitions(*sort_columns)
    )
