"""Removing passages that were seen before, by overlapping windows of lines.

Only the windows' hashes are compared across the corpus. Each text then meets the short list of its
own repeated windows. It is all built-in functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tramlake.llm.documents import has_word, row_key, broadcast_if_small, text_or_empty
from tramlake.plans.joins import lookup
from tramlake.plans.lineage import materialize
from tramlake.session import apply_adaptive_defaults


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Per row: `doc_id`, the remaining `text`, `n_lines`, `n_removed_lines` and `removed`.

    A window is `window` successive lines that hold a word, compared exactly; blank lines between
    them are skipped. It first occurs at the lowest id, null last, and there at the lowest line. All
    lines from the first to the last of any later occurrence go, also within one text. `removed`
    lists them as merged ranges of line numbers, from `start` up to `end` and counted from 0.

    A text with fewer lines than a window stays as it is, and null stays null. Rows that are equal
    in id and text are one document, and each gets its result.
    """
    apply_adaptive_defaults(docs.sparkSession)
    windows = materialize(_hash_line_windows(docs, window))
    place = struct("row_key", "start")
    repeated = (
        windows.groupBy("digest")
        .agg(F.min(place).alias("first"), count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    removals = materialize(
        lookup(windows, repeated, ["digest"], "inner")
        .filter(place != col("first"))
        .groupBy("row_key")
        .agg(sort_array(collect_set(struct("start", "end"))).alias("covered"))
        .select("row_key", _merge_ranges(col("covered")).alias("removed"))
    )
    lines, removed = col("lines"), col("removed")
    return (
        docs.select(row_key().alias("row_key"), "text")
        .join(broadcast_if_small(removals, size(removed)), "row_key", "left")
        .withColumns({"lines": _split_lines(), "removed": coalesce(removed, array())})
        .withColumn("left", _lines_outside_ranges(lines, removed))
        .select(
            "row_key.doc_id",
            when(isnotnull("text"), concat_ws("\n", "left")).alias("text"),
            size(lines).cast("long").alias("n_lines"),
            (size(lines) - size("left")).cast("long").alias("n_removed_lines"),
            removed,
        )
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _hash_line_windows(docs: DataFrame, window: int) -> DataFrame:
    """Every window's `row_key`, 128-bit `digest`, and range of lines from `start` up to `end`."""
    lines, filled = col("lines"), col("filled")

    def window_from(start: Column, index: Column) -> Column:
        content = [lines[filled[index + step]] for step in range(window)]
        digest = struct(xxhash64(*content), xxhash64(lit(1), *content))
        end = filled[index + window - 1] + 1
        return struct(digest.alias("digest"), start.alias("start"), end.alias("end"))

    numbers = transform(lines, lambda line, number: when(has_word(line), number))
    starts = F.slice(filled, 1, greatest(size(filled) - window + 1, lit(0)))
    return (
        docs.select(row_key().alias("row_key"), _split_lines().alias("lines"))
        .withColumn("filled", array_compact(numbers))
        .select("row_key", inline(transform(starts, window_from)))
    )


def _merge_ranges(ranges: Column) -> Column:
    """Sorted ranges, none inside another, with those that overlap or touch made one."""

    def gap_after(index: Column) -> Column:
        apart = get(ranges, index)["end"] < get(ranges, index + 1)["start"]
        return coalesce(apart, lit(True))

    return zip_with(
        F.filter(ranges, lambda _, index: gap_after(index - 1)),
        F.filter(ranges, lambda _, index: gap_after(index)),
        lambda first, last: struct(
            first["start"].alias("start"), last["end"].alias("end")
        ),
    )


def _lines_outside_ranges(lines: Column, ranges: Column) -> Column:
    starts = array_prepend(ranges["end"], 0)
    ends = array_append(ranges["start"], size(lines))
    return flatten(zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, b - a)))
