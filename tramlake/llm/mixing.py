"""Weighted source mixing with exact word budgets.

Each document gets a hash-based sampling key. Keys are range-sorted within each source, and prefix
sums of the word counts locate the key where the budget left after any full epochs runs out. This
cutoff is one row per source. A document's allocation depends only on the cutoff and its own key,
so the text is never sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    spark_partition_id,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tramlake.llm.documents import (
    NON_WHITESPACE,
    WHITESPACE,
    has_word,
    text_or_empty,
    words,
)
from tramlake.plans.joins import lookup
from tramlake.plans.lineage import materialize
from tramlake.plans.ordering import number_rows
from tramlake.session import apply_adaptive_defaults


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked = number_rows(sources, [asc_nulls_last("source")], "rank", start=0)
    weight = lit([float(weight) for weight in weights])[col("rank") % len(weights)]
    return ranked.select("source", weight.alias("weight"))


def compute_mix_allocations(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words each document contributes to the mix.

    Returns each row's `doc_id`, `source` and `size`, its source's `source_size` and `target`, and
    the number of words `taken`.

    Sizes are word counts. A budget of `scale` times the corpus size is split across sources by
    `weights`. Each source is capped at `max_epochs` times its size, and any shortfall is
    redistributed by weight to sources with spare capacity. Within a source, `taken` includes
    repeats and sums to the target rounded down.

    Null is treated as a regular source, and sources without a positive weight contribute nothing.
    Rows with the same id and text get the same allocation. If the cutoff falls on them, its words
    are split evenly by integer division and the remainder is dropped.
    """
    word_counts = materialize(_count_words(docs))
    cutoffs = _compute_source_cutoffs(word_counts, weights, scale, max_epochs, seed)
    full_copies, extra_words = _row_allocation(_sampling_key(seed))
    allocated_words = full_copies * col("size") + least(extra_words, "size")
    return word_counts.join(cutoffs, "group").select(
        "doc_id",
        "group.source",
        "size",
        "source_size",
        "target",
        allocated_words.alias("taken"),
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by `compute_mix_allocations`, with one full row per sampled copy.

    The copy at a source's cutoff is truncated to the word budget. Texts without words are dropped.
    """
    cutoffs = _compute_source_cutoffs(
        materialize(_count_words(docs)), weights, scale, max_epochs, seed
    )
    full_copies, extra_words = _row_allocation(_sampling_key(seed))
    text = col("row.text")
    words_with_spacing = split(text, f"(?<={NON_WHITESPACE})(?={WHITESPACE})")
    truncated = concat_ws("", F.slice(words_with_spacing, 1, extra_words.cast("int")))
    copies = concat(
        array_repeat(lit(True), full_copies.cast("int")),
        array_repeat(lit(False), (extra_words > 0).cast("int")),
    )
    return (
        docs.filter(has_word(text_or_empty()))
        .select(*_identity_columns(), struct("*").alias("row"))
        .join(cutoffs, "group")
        .withColumn("is_whole", explode(copies))
        .withColumn("text", when(col("is_whole"), text).otherwise(truncated))
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )


def compute_source_targets(
    sources: DataFrame, scale: float, max_epochs: float
) -> DataFrame:
    """Add a `target` word count to each source, based on its `source_size` and `weight`.

    Uses water-filling: the rate of words per unit of weight is raised until the uncapped sources
    cover the remaining budget.
    """
    size = col("source_size")
    weight = col("weight")
    capacity, rate = size * float(max_epochs), 0.0
    while True:
        is_capped = capacity <= weight * rate
        remaining = F.sum(size) * float(scale) - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        new_rate = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if new_rate is None or new_rate <= rate:
            return sources.withColumn("target", least(capacity, weight * rate))
        rate = new_rate


def with_prefix_sums(
    df: DataFrame, group_col: str, key_col: str, value_col: str
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value_col` per group, ordered by `key_col`.

    Keys must be unique within a group. Range partitioning splits a large group into blocks that
    are summed independently. Only the block totals are combined in a single task.
    """

    def prefix_sum(partition_cols: list[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.sum(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(value_col)

    partitioned = df.repartitionByRange(group_col, key_col).sortWithinPartitions(
        group_col, key_col
    )
    # Materialize the blocks: range bounds are sampled, so recomputation could change them.
    blocks = materialize(partitioned.withColumn("block", spark_partition_id()))
    totals = blocks.groupBy(group_col, "block").agg(F.sum(value_col).alias(value_col))
    offsets = totals.select(
        group_col, "block", prefix_sum([group_col], "block").alias("carried")
    )
    local_sums = blocks.withColumn("within", prefix_sum(["block", group_col], key_col))
    return lookup(local_sums, offsets, [group_col, "block"], "inner").select(
        *df.columns, (col("carried") + col("within")).alias("before")
    )


def _identity_columns() -> list[Column]:
    """Return the source wrapped in a struct as a null-safe join key, and a hash of the row."""
    return [
        struct("source").alias("group"),
        xxhash64("doc_id", "text").alias("row_hash"),
    ]


def _sampling_key(seed: int) -> Column:
    return xxhash64(lit(seed), "row_hash")


def _count_words(docs: DataFrame) -> DataFrame:
    apply_adaptive_defaults(docs.sparkSession)
    word_count = F.size(words(text_or_empty())).cast("long")
    return docs.select("doc_id", *_identity_columns(), word_count.alias("size"))


def _compute_source_cutoffs(
    word_counts: DataFrame,
    weights: DataFrame,
    scale: float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    """Return each source's target, full `epochs`, and partial-epoch `cut_key` and `cut_words`."""
    source_weights = weights.groupBy(struct("source").alias("group")).agg(
        F.max("weight").alias("weight")
    )
    sources = materialize(
        word_counts.groupBy("group")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "group", "left")
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    budgets = (
        compute_source_targets(sources, scale, max_epochs)
        .withColumn("budget", floor(F.round("target", 6)))
        .withColumn("epochs", expr("budget div greatest(source_size, 1)"))
        .withColumn("remainder", expr("budget - epochs * source_size"))
    )
    key_totals = word_counts.groupBy("group", _sampling_key(seed).alias("cut_key")).agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    cutoffs = (
        with_prefix_sums(key_totals, "group", "cut_key", "size")
        .join(budgets, "group")
        .filter("before <= remainder AND remainder < before + size")
        .selectExpr("group", "cut_key", "(remainder - before) div rows AS cut_words")
    )
    return materialize(budgets.join(cutoffs, "group", "left"))


def _row_allocation(key: Column) -> tuple[Column, Column]:
    """Return a row's number of full copies and the word count of its partial copy."""
    full_copies = col("epochs") + when(key < col("cut_key"), 1).otherwise(0)
    return full_copies, when(key == col("cut_key"), col("cut_words")).otherwise(0)
