"""Cube aggregation in steps, a few dimensions at a time.

`DataFrame.cube` replicates every input row once per grouping set (128 times for seven dimensions)
and shuffles the result. Aggregating in steps reduces the row count before the next expansion.
Expanded rows also stay in their partition, so a step needs no shuffle if its input is partitioned
by a dimension that it retains.

As in `cube`, a rolled-up dimension is null and sets its bit in `grouping_id`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def powerset(*dimensions: str) -> list[tuple[str, ...]]:
    """Return all subsets of the dimensions, from the empty set to the full set."""
    sizes = range(len(dimensions) + 1)
    return [subset for size in sizes for subset in combinations(dimensions, size)]


@dataclass(frozen=True)
class Cube:
    """A cube over ordered dimensions. The last maps to the lowest bit of `grouping_id`."""

    dimensions: tuple[str, ...]

    def bits(self, *omitted: str) -> int:
        """Return the `grouping_id` bitmask of the grouping set that omits these dimensions."""
        return sum(1 << self.dimensions[::-1].index(dimension) for dimension in omitted)

    def copy(self, df: DataFrame, rollups: Mapping[tuple[str, ...], str]) -> DataFrame:
        """Replicate each row once per set of rolled-up dimensions whose SQL condition it meets."""
        id_exprs = [
            f"if({condition}, {self.bits(*dims)}, NULL)"
            for dims, condition in rollups.items()
        ]
        base_grouping_id = "grouping_id" if "grouping_id" in df.columns else "0L"
        col_exprs = {
            d: f"if(_id & {self.bits(d)} = 0, {d}, NULL)"
            for dims in rollups
            for d in dims
        }
        col_exprs["grouping_id"] = f"{base_grouping_id} + _id"
        return (
            df.selectExpr("*", f"explode(array({', '.join(id_exprs)})) AS _id")
            .filter("_id IS NOT NULL")
            .withColumns({column: expr(sql) for column, sql in col_exprs.items()})
            .drop("_id")
        )

    def step(
        self,
        df: DataFrame,
        rollups: Sequence[tuple[str, ...]],
        measures: Sequence[Column],
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate once per set of rolled-up dimensions, always grouping by `within`."""
        expanded = self.copy(df, dict.fromkeys(rollups, "true"))
        return expanded.groupBy("grouping_id", *within, *self.dimensions).agg(*measures)
