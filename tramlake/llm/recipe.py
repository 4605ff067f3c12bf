"""Tables and production settings shared by the corpus jobs and the pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tramlake.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tramlake.llm.tokens import tokenize
from tramlake.llm.toxicity import ToxicityModel, train_toxicity_model

TOXICITY_THRESHOLD = 0.3

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_EPOCHS = 2

TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
MAX_SEQUENCE_LENGTH = 4096


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the `documents` table from `input_dir`."""
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def is_held_out() -> Column:
    """Return whether a row is held out from training: a fixed quarter of ids, never a null id."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def read_training_labels(
    spark: SparkSession, input_dir: str, label_column: str
) -> DataFrame:
    """Read `doc_id` and `label_column` (as `label`) from `labels`, excluding held-out rows."""
    labels = spark.read.parquet(f"{input_dir}/labels.parquet").filter(~is_held_out())
    return labels.select("doc_id", col(label_column).cast("int").alias("label"))


def build_toxicity_model(spark: SparkSession, input_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the documents and training labels in `input_dir`."""
    labels = read_training_labels(spark, input_dir, "toxic")
    return train_toxicity_model(read_documents(spark, input_dir), labels)


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's packed position, with a checksum instead of its token ids.

    The tokenizer is loaded from `tokenizer_dir`, or else the TOKENIZER_DIR environment variable.
    """
    pieces = _tokenize_and_split(docs, tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), MAX_SEQUENCE_LENGTH
    )


def build_token_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the sequences laid out by `build_sequence_layout`: `sequence_id`, `ids` and `lengths`.

    `ids` holds little-endian uint32 token ids, and `lengths` holds the token count of each piece.
    """
    return assemble_sequences(
        pack_pieces(_tokenize_and_split(docs, tokenizer_dir), MAX_SEQUENCE_LENGTH)
    )


def _tokenize_and_split(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return split_into_pieces(
        tokenize(docs, tokenizer_file, EOS_TOKEN_ID, by_word=True), MAX_SEQUENCE_LENGTH
    )
