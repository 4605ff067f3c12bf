"""Jobs that run corpus operators with production settings on a directory's `documents` and `labels`.

Jobs that train a model exclude a fixed quarter of the documents from training and mark them as
`held_out` for evaluation.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, exp, expr, sha2, transform

from tramlake.llm import (
    exact_dedup,
    language,
    line_dedup,
    mixing,
    near_dedup,
    pii,
    quality_ranking,
    quality_rules,
    recipe,
    toxicity,
)
from tramlake.llm.pii_examples import generate_synthetic_examples
from tramlake.llm.recipe import is_held_out, read_documents, read_training_labels
from tramlake.llm.shingles import Similarity


def detect_pii(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect PII in each document using patterns and a word-shape tagger.

    `spans` lists all detections as kind:start:end. The counts and `base_sha256` cover only the
    pattern matches.
    """
    tagger = pii.train_tagger(generate_synthetic_examples(spark))
    detections = pii.find_pii_spans(read_documents(spark, input_dir), tagger)

    def format_spans(column: str) -> Column:
        parts = transform(
            column, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", parts)

    counts = [
        expr(f"bigint(size(filter(base_spans, s -> s.kind = '{kind}'))) AS n_{kind}")
        for kind in pii.PATTERN_KINDS
    ]
    digest = sha2(format_spans("base_spans"), 256).alias("base_sha256")
    return detections.select(
        "doc_id", *counts, digest, format_spans("spans").alias("spans")
    )


def quality_scores(
    spark: SparkSession, input_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score document quality with a ranking model trained on pairs of good and bad documents.

    The cutoff is the quantile that best fits the training labels, and a document at the cutoff
    scores `threshold`. Documents without words score 0.
    """
    labels = read_training_labels(spark, input_dir, "quality")
    preferences = quality_ranking.preferences_from_labels(labels)
    ranked = quality_ranking.rank_documents(
        read_documents(spark, input_dir), preferences
    )
    margins = quality_ranking.apply_quantile_cutoff(
        ranked, quality_ranking.find_best_quantile(ranked, labels)
    )
    log_odds = col("margin") + math.log(threshold / (1 - threshold))
    return _to_predictions(
        margins.withColumn("score", 1 / (1 + exp(-log_odds))), threshold
    )


def compute_source_mix(spark: SparkSession, input_dir: str, seed: int = 0) -> DataFrame:
    """Compute how many words each document contributes to the weighted source mix."""
    docs = read_documents(spark, input_dir)
    weights = mixing.assign_cyclic_weights(docs, recipe.SOURCE_WEIGHTS)
    allocations = mixing.compute_mix_allocations(
        docs, weights, recipe.MIX_SCALE, recipe.MAX_EPOCHS, seed
    )
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def pack_documents(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents and pack them, aiming for the fewest training sequences."""
    return recipe.build_sequence_layout(read_documents(spark, input_dir), tokenizer_dir)


def near_duplicates(
    spark: SparkSession, input_dir: str, width: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicates by the similarity of their word shingle sets, and keep the first."""
    docs = read_documents(spark, input_dir)
    return near_dedup.near_duplicates(docs, Similarity(width, threshold)).drop(
        "row_key"
    )


def exact_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and keep the one with the largest id."""
    docs = read_documents(spark, input_dir)
    return exact_dedup.exact_duplicates(docs).drop("n_chunks", "row_key")


def evaluate_quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute quality metrics and keep documents that are typical of their language and source."""
    results = quality_rules.apply_rules(read_documents(spark, input_dir))
    return results.withColumn("failed_rules", concat_ws(",", "failed_rules"))


def toxicity_scores(
    spark: SparkSession, input_dir: str, threshold: float = recipe.TOXICITY_THRESHOLD
) -> DataFrame:
    """Score document toxicity with a classifier that treats identity groups equally."""
    model = recipe.build_toxicity_model(spark, input_dir)
    return _to_predictions(
        toxicity.score_toxicity(read_documents(spark, input_dir), model), threshold
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language by nearest centroid, marking it `rejected` if too far."""
    docs = read_documents(spark, input_dir)
    model = language.train_language_identifier(docs.filter(~is_held_out()))
    return language.identify_languages(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("nearest").alias("lang_pred"),
        col("cosine").alias("score"),
        "rejected",
    )


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove from each document any three-line window that occurs earlier in the corpus."""
    return line_dedup.remove_repeated_lines(read_documents(spark, input_dir)).drop(
        "removed"
    )


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
