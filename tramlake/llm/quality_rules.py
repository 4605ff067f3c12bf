"""Quality rules with per-language, per-source thresholds, using only built-in Spark functions.

Typical values differ between German and English, or between prose and code. Each metric is
therefore summarised per language and source in a quantile sketch, built per partition and then
merged by Spark. A document fails if it is an outlier by its group's interquartile range (IQR).
Quartiles stay stable while under a quarter of a group is junk, and a clean group loses no rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_repeat,
    coalesce,
    concat_ws,
    count,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    percentile_approx,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tramlake.llm.documents import has_word, text_or_empty, words
from tramlake.plans.lineage import materialize
from tramlake.session import apply_adaptive_defaults

SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SKETCH_ACCURACY = 10_000


@dataclass(frozen=True)
class QualityRule:
    """An outlier check on a SQL metric over the counts: high values, plus low ones if `two_sided`.

    `min_spread` is a lower bound on the IQR, since most clean texts contain no symbols at all.
    """

    name: str
    measure: str
    min_spread: float
    two_sided: bool = False


RULES = (
    QualityRule("word_length", "word_chars / n_words", 0.5, two_sided=True),
    QualityRule("symbols", "n_symbols / n_words", 0.02),
    QualityRule("duplicate_lines", "n_dup_lines / n_lines", 0.15),
    QualityRule("repeated_words", "n_repeat_words / n_words", 0.12),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = 3.0,
    min_group_size: int = 50,
) -> DataFrame:
    """Return `doc_id`, `COUNT_COLUMNS`, `base_failed`, `kept` and `failed_rules` for each row.

    A text fails the base checks if it has under 50 words (including null and empty texts) or over
    half of its words are in repeated trigrams. Any other text fails a rule if it lies more than
    `iqr_multiplier` IQRs beyond its group's quartiles. A null `lang` or `source` forms a regular
    group, values exactly on the threshold pass, and duplicate rows are each counted and returned.
    """
    apply_adaptive_defaults(docs.sparkSession)
    metrics_df = materialize(measure(docs))
    quartiles_df = materialize(
        compute_group_quartiles(metrics_df, rules, min_group_size)
    )

    def rule_name_if_failed(rule: QualityRule) -> Column:
        q1, q3 = (F.col("quartiles")[rule.name][i] for i in (0, 1))
        margin = iqr_multiplier * greatest(q3 - q1, lit(rule.min_spread))
        value = when(~F.col("base_failed"), expr(rule.measure))
        too_low = lit(rule.two_sided) & (value < q1 - margin)
        return when(too_low | (value > q3 + margin), rule.name)

    return (
        metrics_df.withColumn("group", struct("lang", "source"))
        .join(quartiles_df, "group", "left")
        .withColumn(
            "failed_rules", array_compact(array(*map(rule_name_if_failed, rules)))
        )
        .withColumn("kept", ~F.col("base_failed") & (size("failed_rules") == 0))
        .select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "failed_rules")
    )


def measure(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `lang`, `source`, `COUNT_COLUMNS`, `n_lines` and `base_failed` for each row.

    Only lines containing a word are counted, and a line equal to an earlier one is a duplicate. A
    word is repeated if it is in a trigram that occurs at least twice, first occurrence included.
    """
    text = text_or_empty()
    tokens = F.col("words")
    lines = F.col("lines")
    tokenized_df = docs.select(
        "doc_id",
        "lang",
        "source",
        words(text).alias("words"),
        F.filter(split(text, "\n"), has_word).alias("lines"),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    counts = {
        "n_words": size(tokens),
        "word_chars": length(concat_ws("", tokens)),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": F.col("n_repeat_words"),
        "n_lines": size(lines),
    }
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return (
        _with_repeat_words(tokenized_df)
        .select(
            "doc_id",
            "lang",
            "source",
            *[col.cast("long").alias(name) for name, col in counts.items()],
        )
        .withColumn("base_failed", expr(base_failed_sql))
    )


def compute_group_quartiles(
    metrics_df: DataFrame, rules: Sequence[QualityRule], min_group_size: int
) -> DataFrame:
    """Compute the `quartiles` of each rule's metric per language and source `group`.

    Texts that fail the base checks are excluded. A group with fewer than `min_group_size` remaining
    texts falls back to the quartiles of its language, then to those of the whole corpus.
    """
    quartile_aggs = [
        percentile_approx(expr(rule.measure), [0.25, 0.75], SKETCH_ACCURACY).alias(
            rule.name
        )
        for rule in rules
    ]
    rollup_df = materialize(
        metrics_df.filter("NOT base_failed")
        .withColumns({"language": struct("lang"), "group": struct("lang", "source")})
        .rollup("language", "group")
        .agg(
            struct(*quartile_aggs).alias("quartiles"),
            (count("*") >= min_group_size).alias("enough"),
        )
    )
    language_df = rollup_df.filter("group IS NULL AND enough").selectExpr(
        "language", "quartiles AS wider"
    )
    corpus_quartiles = rollup_df.filter("language IS NULL").select("quartiles").scalar()
    group_quartiles = when(F.col("enough"), F.col("quartiles"))
    return (
        rollup_df.filter("group IS NOT NULL")
        .join(language_df, "language", "left")
        .select(
            "group",
            coalesce(group_quartiles, "wider", corpus_quartiles).alias("quartiles"),
        )
    )


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add `n_repeat_words` from `words`, sorting within each row to avoid a shuffle.

    Each n-gram's hash and position are packed into one long, which sorts quickly. Only n-grams with
    a duplicate hash are then compared by their words.
    """
    tokens, hashed, candidates, starts = map(
        F.col, ("words", "hashed", "suspects", "starts")
    )

    def ngram_at(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(REPEAT_WINDOW)]

    def pack_hash_and_position(_: Column, start: Column) -> Column:
        return shiftleft(F.hash(*ngram_at(start)).cast("long"), 32).bitwiseOR(start)

    def unpack_candidate(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("window"), start.alias("start")
        )

    def count_non_overlapping_words(start: Column, index: Column) -> Column:
        return least(get(starts, index + 1) - start, lit(REPEAT_WINDOW))

    placeholders = array_repeat(lit(0), size(tokens) - REPEAT_WINDOW + 1)
    hash_matches = _adjacent_duplicates(hashed, lambda packed: shiftright(packed, 32))
    exact_matches = _adjacent_duplicates(
        candidates, lambda candidate: candidate["window"]
    )
    repeat_count = aggregate(
        transform(starts, count_non_overlapping_words), lit(0), lambda acc, x: acc + x
    )
    return (
        df.withColumn(
            "hashed", sort_array(transform(placeholders, pack_hash_and_position))
        )
        .withColumn("suspects", sort_array(transform(hash_matches, unpack_candidate)))
        .withColumn("starts", sort_array(exact_matches["start"]))
        .withColumn("n_repeat_words", repeat_count)
    )


def _adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have the same key as an adjacent element."""

    def is_duplicate(element: Column, index: Column) -> Column:
        return key(element).isin(
            key(get(sorted_array, index - 1)), key(get(sorted_array, index + 1))
        )

    return F.filter(sorted_array, is_duplicate)
