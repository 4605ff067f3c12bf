"""Row numbers, running totals and previous non-null values for groups too large for one task.

A window function processes an entire group in one task. This module instead range-partitions rows
into blocks, which adapts to the data distribution. Each block is scanned independently, and only
one summary row per block is carried over to subsequent blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tramlake.plans.joins import lookup
from tramlake.plans.lineage import materialize

# Spark config key and default for the maximum size of a group processed in a single task.
MAX_GROUP_ROWS = "spark.tramlake.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000

# Approximate maximum number of rows per task when repartitioning the small groups.
ROWS_PER_TASK = 200_000

# monotonically_increasing_id() stores the row index within a partition in its lowest 33 bits.
POSITION_MASK = (1 << 33) - 1
BLOCK_COLUMNS = ("_block", "_position")

Measures = Mapping[str, Column]
Transform = Callable[[DataFrame], DataFrame]


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers beginning at `start`. The sort order must have no ties."""
    blocks = _partition_into_blocks(rows, order)
    sizes = dict(blocks.groupBy("_block").count().collect())  # one row per partition
    offsets = accumulate(
        (sizes.get(b, 0) for b in range(max(sizes, default=0))), initial=start
    )
    block_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_block]"
    )
    return blocks.withColumn(output_col, block_offset + col("_position")).drop(
        *BLOCK_COLUMNS
    )


@dataclass(frozen=True)
class PartitionedGroups:
    """Rows grouped by non-null keys for ordered scans. Create instances with `partition_groups`.

    The `small` groups are hash-partitioned into `tasks` partitions and use a regular window. Only
    the `large` groups, if any, are range-partitioned into blocks.
    """

    keys: Sequence[str]
    tasks: int
    small: DataFrame
    large: DataFrame | None = None
    order: Sequence[Column | str] = ()

    @property
    def rows(self) -> DataFrame:
        """The rows of all groups, with every column added so far."""
        if self.large is None:
            return self.small
        return self.small.unionByName(self.large.drop(*BLOCK_COLUMNS))

    def transform(self, func: Transform) -> PartitionedGroups:
        """Apply a per-group transformation. The order must then be set again with `order_by`."""
        return self._apply(func, lambda rows: func(rows.drop(*BLOCK_COLUMNS)))

    def order_by(self, *order: Column | str) -> PartitionedGroups:
        """Set the sort order that `look_back` uses within each group."""
        ordered = self._apply(
            lambda rows: rows,
            partial(_partition_into_blocks, order=[*self.keys, *order]),
        )
        return replace(ordered, order=order)

    def look_back(
        self, sums: Measures | None = None, lasts: Measures | None = None
    ) -> PartitionedGroups:
        """Add running aggregates over each group's preceding rows, excluding the current row.

        Each entry in `sums` adds the running total of an expression, or 0 if no rows precede. Each
        entry in `lasts` adds the last non-null value of an expression.
        """
        sums, lasts = sums or {}, lasts or {}
        return self._apply(
            lambda rows: _add_running_aggregates(
                rows, self.keys, self.order, sums, lasts
            ),
            lambda rows: _add_running_aggregates_by_block(rows, self.keys, sums, lasts),
        )

    def with_total(self, output_col: str, expr: Column) -> PartitionedGroups:
        """Add the sum of an expression over each row's entire group."""
        total = F.sum(expr)
        return self._apply(
            lambda rows: rows.withColumn(
                output_col, total.over(Window.partitionBy(*self.keys))
            ),
            lambda rows: lookup(
                rows, rows.groupBy(*self.keys).agg(total.alias(output_col)), self.keys
            ),
        )

    def _apply(self, small_func: Transform, large_func: Transform) -> PartitionedGroups:
        large = None if self.large is None else large_func(self.large)
        return replace(self, small=small_func(self.small), large=large)


def partition_groups(
    rows: DataFrame, keys: list[str], sized_as: DataFrame | None = None
) -> PartitionedGroups:
    """Count rows per group, isolate groups too large for one task, and repartition the rest.

    Spark sizes tasks by compressed input, regardless of how many sorts and aggregates each holds in
    memory. Deriving the partition count from the row count keeps task size bounded as data grows.

    If `rows` is expensive to compute, pass a cheaper DataFrame as `sized_as` to count instead.
    """
    max_group_rows = int(
        rows.sparkSession.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS))
    )
    group_sizes = (rows if sized_as is None else sized_as).groupBy(*keys).count()
    is_hot = col("count") > max_group_rows
    # Aggregate to one row per large group, plus a single row for all small groups combined.
    hot_key_cols = [when(is_hot, col(key)).alias(key) for key in keys]
    group_sizes = materialize(
        group_sizes.groupBy(is_hot.alias("_hot"), *hot_key_cols).agg(
            F.sum("count").alias("count")
        )
    )
    total_rows, has_hot_keys = group_sizes.agg(F.sum("count"), F.max("_hot")).first()
    num_partitions = _get_num_partitions(rows.sparkSession, total_rows or 0)
    large = None
    if has_hot_keys:
        hot_keys = group_sizes.filter("_hot")
        rows, large = rows.join(hot_keys, keys, "left_anti"), rows.join(
            hot_keys, keys, "left_semi"
        )
    return PartitionedGroups(
        keys, num_partitions, rows.repartition(num_partitions, *keys), large
    )


def _get_num_partitions(spark: SparkSession, rows: int) -> int:
    num_partitions = max(
        ceil(rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    # Avoid the session's partition count, or Spark would reuse an earlier shuffle and coalesce it.
    return num_partitions + (
        num_partitions == int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def _partition_into_blocks(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add `_block` and the `_position` within it, materialized because range bounds are sampled."""
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    position = monotonically_increasing_id().bitwiseAND(POSITION_MASK)
    return materialize(
        ordered.withColumns({"_block": spark_partition_id(), "_position": position})
    )


def _add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sums: Measures,
    lasts: Measures,
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    columns = {
        n: coalesce(F.sum(expr).over(window), lit(0)) for n, expr in sums.items()
    }
    columns |= {
        n: last(expr, ignorenulls=True).over(window) for n, expr in lasts.items()
    }
    return rows.withColumns(columns)


def _add_running_aggregates_by_block(
    rows: DataFrame, keys: Sequence[str], sums: Measures, lasts: Measures
) -> DataFrame:
    """Compute running aggregates per block, then add each group's carry-over from prior blocks."""
    block_keys = [*keys, "_block"]
    summaries = rows.groupBy(*block_keys).agg(
        *[F.sum(expr).alias(name) for name, expr in sums.items()],
        *[
            max_by(expr, when(expr.isNotNull(), col("_position"))).alias(name)
            for name, expr in lasts.items()
        ],
    )
    block_sums = {"_earlier_blocks": lit(1)} | {name: col(name) for name in sums}
    # At most one group spans each block boundary, so at most one row per partition is broadcast.
    carry_over = (
        _add_running_aggregates(
            summaries, keys, ["_block"], block_sums, {name: col(name) for name in lasts}
        )
        .filter("_earlier_blocks > 0")
        .select(*block_keys, struct(*sums, *lasts).alias("_carried"))
    )
    combined = {n: col(n) + coalesce(f"_carried.{n}", lit(0)) for n in sums}
    combined |= {n: coalesce(n, f"_carried.{n}") for n in lasts}
    return (
        _add_running_aggregates(rows, block_keys, ["_position"], sums, lasts)
        .join(broadcast(carry_over), block_keys, "left")
        .withColumns(combined)
        .drop("_carried")
    )
