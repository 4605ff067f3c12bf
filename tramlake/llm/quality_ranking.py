"""A quality classifier trained on pairwise preferences with the Bradley-Terry model.

A document's *strength* is a weighted sum of its text features, and the log-odds that one document
is preferred to another equal the difference of their strengths. The weights minimise the logistic
loss on the feature differences of the training pairs. Strengths only define a ranking, so the
classification threshold is a quantile of the strengths across the whole corpus.
"""

import math
import operator
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)

from tramlake.llm.documents import bounded_sample
from tramlake.llm.workers import character_table, code_points, make_text_udf
from tramlake.plans.lineage import materialize

LOWER, UPPER, DIGIT, BLANK, PUNCTUATION, SYMBOL = range(6)
N_FEATURES = 14

# Quantiles come from an exact histogram of the strengths, with this bin width and clipping limit.
HISTOGRAM_BIN_WIDTH = 0.02
MAX_ABS_STRENGTH = 200.0


def preferences_from_labels(
    labels: DataFrame, n_pairs: int = 20_000, n_rounds: int = 16
) -> DataFrame:
    """Sample up to about `n_pairs` (`winner_id`, `loser_id`) rows from `doc_id` and a 0/1 `label`.

    Each round hashes the documents into buckets, and each bucket yields one pair of a positive and
    a negative document. Returns no pairs unless both classes are present.
    """
    label = col("label")
    minority_count = min(labels.agg(count_if(label == 0), count_if(label == 1)).first())
    n_buckets = max(1, min(minority_count, n_pairs // n_rounds))

    def sample_doc_id(target_label: int) -> Column:
        return min_by("doc_id", when(label == target_label, col("lot")))

    return (
        labels.select(
            "doc_id", label, explode(lit(list(range(n_rounds)))).alias("draw")
        )
        .withColumn("lot", xxhash64("draw", "doc_id"))
        .groupBy("draw", pmod("lot", lit(n_buckets)))
        .agg(sample_doc_id(1).alias("winner_id"), sample_doc_id(0).alias("loser_id"))
        .select("winner_id", "loser_id")
        .dropna()
    )


def rank_documents(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 20_000,
    penalty: float = 1e-3,
) -> DataFrame:
    """Return `doc_id` and `strength` for each row, fitting on at most `max_pairs` preferences.

    Null texts and texts without words get a null strength. Pairs that reference such a text or an
    unknown id are ignored, and if no pairs remain all non-null strengths are 0. Rows with null or
    duplicate ids are scored normally; in a pair, a duplicate id resolves to one of its texts.
    """
    spark = docs.sparkSession
    features_udf = make_text_udf(
        spark, lambda texts: list(map(_extract_features, texts)), "array<double>"
    )
    featurized = materialize(
        docs.select("doc_id", features_udf("text").alias("features"))
    )
    id_cols = ("winner_id", "loser_id")
    pairs = materialize(
        bounded_sample(preferences.select(*id_cols), max_pairs, *id_cols)
    )
    paired_ids = pairs.select(explode(array(*id_cols)).alias("doc_id"))
    features = dict(
        featurized.join(broadcast(paired_ids), "doc_id", "left_semi")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("features"))
        .collect()
    )
    valid_pairs = sorted(
        pair for pair in pairs.collect() if features.keys() >= set(pair)
    )
    diffs = np.array(
        [
            np.subtract(features[winner], features[loser])
            for winner, loser in valid_pairs
        ]
    )
    weights = fit_weights(diffs.reshape(-1, N_FEATURES), penalty)
    strength = sum(
        col("features")[i] * weight for i, weight in enumerate(weights.tolist())
    )
    return featurized.select("doc_id", strength.alias("strength"))


def fit_weights(diffs: np.ndarray, penalty: float) -> np.ndarray:
    """Fit weights that minimise the L2-regularised mean logistic loss, using Newton's method."""
    n_pairs, n_features = diffs.shape
    weights = np.zeros(n_features)
    if not n_pairs:
        return weights
    scale = np.sqrt((diffs**2).mean(axis=0)) + 0.05
    scaled = diffs / scale
    for _ in range(50):
        p_error = 0.5 - 0.5 * np.tanh(scaled @ weights / 2)
        neg_gradient = scaled.T @ p_error / n_pairs - penalty * weights
        hessian = (
            scaled.T * p_error * (1 - p_error)
        ) @ scaled / n_pairs + penalty * np.eye(n_features)
        step = np.linalg.solve(hessian, neg_gradient)
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return weights / scale


def find_best_quantile(ranked: DataFrame, labels: DataFrame) -> float:
    """Return the cutoff quantile with the fewest misclassifications, or 0 without labels."""
    doc_labels = labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    label = col("label")
    _, doc_counts, positives, negatives = _build_histogram(
        ranked.join(doc_labels, "doc_id", "left"),
        count_if(label == 1),
        count_if(label == 0),
    )
    if not negatives.any():
        return 0.0
    dropped, errors = (
        np.cumsum([0, *counts]) for counts in (doc_counts, positives - negatives)
    )
    best_indices = np.flatnonzero(errors == errors.min())
    return float(dropped[best_indices[len(best_indices) // 2]] / dropped[-1])


def apply_quantile_cutoff(ranked: DataFrame, quantile: float) -> DataFrame:
    """Add each row's `margin` over the given quantile of all strengths, and a `kept` flag.

    At most this fraction of the scored documents is dropped, so ties at the cutoff are all kept.
    Documents with a null strength get a margin of negative infinity.
    """
    bins, doc_counts = _build_histogram(ranked)
    n_dropped_bins = np.searchsorted(
        np.cumsum(doc_counts), quantile * doc_counts.sum() + 1e-3
    )
    # Place the cutoff midway between the last dropped bin and the first retained bin.
    bounds = [bins.min(initial=0) - 2, *bins, bins.max(initial=0) + 2]
    cutoff = (
        float(bounds[n_dropped_bins] + 1 + bounds[n_dropped_bins + 1])
        / 2
        * HISTOGRAM_BIN_WIDTH
    )
    margin = when(isnull("strength"), -math.inf).otherwise(_clipped_strength() - cutoff)
    return ranked.withColumn("margin", margin).withColumn("kept", col("margin") >= 0)


def _clipped_strength() -> Column:
    return least(greatest("strength", lit(-MAX_ABS_STRENGTH)), lit(MAX_ABS_STRENGTH))


def _build_histogram(ranked: DataFrame, *extra_counts: Column) -> np.ndarray:
    """Return the sorted non-empty bins, their document counts and any `extra_counts`."""
    binned = ranked.filter("strength IS NOT NULL").groupBy(
        floor(_clipped_strength() / HISTOGRAM_BIN_WIDTH)
    )
    rows = sorted(binned.agg(count("*"), *extra_counts).collect())
    return np.array(rows, np.int64).reshape(-1, 2 + len(extra_counts)).T


def _extract_features(text: bytes) -> list[float] | None:
    """Extract language-independent character, word and repetition features from a text."""
    words = text.split()
    if not words:
        return None
    classes = character_table(_character_class, np.uint8).take(code_points(text))
    class_counts = np.bincount(classes, minlength=SYMBOL + 1).tolist()
    n_words = len(words)
    n_visible = len(classes) - class_counts[BLANK]
    word_counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    ratios = [
        *(
            class_counts[kind] / n_visible
            for kind in (UPPER, DIGIT, PUNCTUATION, SYMBOL)
        ),
        1 - len(word_counts) / n_words,
        (max(word_counts.values()) - 1) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (n_words - 1 - len(set(zip(words, words[1:])))) / n_words,
        1 - len(set(lines)) / len(lines),
    ]
    return [
        *map(math.sqrt, ratios),
        class_counts[LOWER] / n_visible,
        math.log(n_words),
        1 / n_words,
        math.log(n_visible / n_words),
        math.log(n_words / len(lines)),
    ]


def _character_class(character: str) -> int:
    if character.isalpha():
        return UPPER if character.isupper() else LOWER
    if character in " \t\n\v\f\r":
        return BLANK
    if character.isdigit():
        return DIGIT
    return PUNCTUATION if character in ".,;:?'\"()-" else SYMBOL
