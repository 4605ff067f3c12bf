"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. All stages
except the last preserve the input columns, including any beyond `doc_id`, `text` and `source`.
Null text is treated as empty, null or duplicate ids are passed through, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tramlake.llm import recipe
from tramlake.llm.exact_dedup import drop_exact_duplicates
from tramlake.llm.mixing import assign_cyclic_weights, mix_documents
from tramlake.llm.near_dedup import drop_near_duplicates
from tramlake.llm.shingles import Similarity
from tramlake.llm.toxicity import drop_toxic
from tramlake.plans.lineage import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labels in `sf_dir`.

    Duplicate rows get the same prediction.
    """
    return drop_toxic(
        docs, recipe.build_toxicity_model(spark, sf_dir), recipe.TOXICITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by five-word shingles and keep the row with the smallest id in each.

    Documents with no words never match and are always kept.
    """
    return drop_near_duplicates(docs, Similarity(width=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to meet its word budget.

    Upsampled copies keep their id. The one copy per source that crosses the budget is truncated,
    so `n_chars` is recomputed if present. Null is treated as a separate source, and documents with
    no words are dropped.
    """
    weights = assign_cyclic_weights(docs, recipe.SOURCE_WEIGHTS)
    mixed_df = mix_documents(docs, weights, recipe.MIX_SCALE, recipe.MAX_EPOCHS)
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's tokens to sequences, packing duplicate rows independently.

    Empty text yields only the end-of-text token.
    """
    return recipe.build_sequence_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each result to shared storage."""
    return _run_stages(STAGES, spark, sf_dir)


def build_training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like `run`, but return one row of token ids per sequence, ready for training."""
    return recipe.build_token_sequences(_run_stages(STAGES[:-1], spark, sf_dir))


def _run_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = recipe.read_documents(spark, sf_dir)
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
