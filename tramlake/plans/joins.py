"""Skew-resistant joins and per-group row selection."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from tramlake.plans.lineage import materialize

# Approximate maximum number of left-side rows per key and salt bucket in `salted_join`.
ROWS_PER_SALT_BUCKET = 64


def lookup(
    rows: DataFrame, agg_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a per-key aggregate while allowing Spark to split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle, and an aggregate already partitioned by the join key is not reshuffled. Wrapping its
    key in a no-op expression forces that shuffle. A small aggregate is still broadcast, based on
    its runtime size.
    """
    rekeyed = agg_df.withColumns({key: greatest(key, key) for key in on})
    return rows.join(rekeyed, list(on), how)


def flag_existing_keys(rows: DataFrame, **keys: DataFrame) -> DataFrame:
    """Add a boolean column per keyword argument, true if the row's key exists in that DataFrame.

    Each DataFrame must hold unique keys, with columns named as in `rows`. A key containing a null
    never matches.
    """
    for flag, keys_df in keys.items():
        rows = lookup(rows, keys_df.withColumn(flag, lit(True)), keys_df.columns)
    return rows.withColumns({flag: isnotnull(flag) for flag in keys})


def semi_join(rows: DataFrame, requests: DataFrame, *join_keys: str) -> DataFrame:
    """Return the rows that match `requests` on the join keys (by default, all columns of `rows`).

    If `requests` is materialized and small, Spark broadcasts it and avoids shuffling `rows`.
    """
    join_keys = join_keys or rows.columns
    return lookup(rows, requests.select(*join_keys).distinct(), join_keys, "left_semi")


def flag_requested_keys(requests: DataFrame, **keys: DataFrame) -> DataFrame:
    """Like `flag_existing_keys`, but prefilter large key sets to the few requested keys."""
    return flag_existing_keys(
        requests,
        **{flag: semi_join(keys_df, requests) for flag, keys_df in keys.items()}
    )


def salted_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, salting skewed keys.

    Spark partitions a join by input size and cannot anticipate a much larger output. Each key's
    left rows are therefore hashed into salt buckets, and its right rows are replicated to every
    bucket. A non-skewed key has one bucket. Every matching pair is emitted exactly once, and each
    task's output stays proportional to its input.
    """
    bucket_counts = left.groupBy(*on).agg(
        ceil(count("*") / ROWS_PER_SALT_BUCKET).alias("_lanes")
    )
    hot_keys = materialize(bucket_counts.filter("_lanes > 1"))
    salted, replicated = (
        side.join(hot_keys, list(on), "left").fillna(1, ["_lanes"])
        for side in (left, right)
    )
    salted = salted.withColumn("_lane", pmod(xxhash64(*left.columns), "_lanes"))
    replicated = replicated.withColumn(
        "_lane", expr("explode(sequence(0, _lanes - 1))")
    )
    return salted.join(replicated, [*on, "_lanes", "_lane"]).drop("_lanes", "_lane")


def get_max_group_size(rows: DataFrame, *keys: str) -> int:
    """Return the row count of the largest group, or 0 if there are no rows."""
    return rows.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group in the given order.

    Spark plans this as a window group limit: each task keeps only its first row per group before
    the shuffle, so even the largest group shuffles just one row per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def spread(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition rows across the cluster before a step with a large fan-out.

    Spark sizes tasks by input bytes, so it would otherwise process a small input in a single task
    regardless of the output size.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *columns
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
