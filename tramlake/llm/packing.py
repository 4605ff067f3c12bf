"""Pack tokenized documents into training sequences without splitting those that fit.

Spark counts the pieces of each length, which yields at most `capacity` rows. A packing plan built
from these counts lists the available slots by length. Spark then ranks all pieces by length with a
range-partitioned sort, which spreads a frequent length over many tasks, and assigns the n-th piece
to the n-th slot. Packing is therefore global and independent of how the corpus is partitioned.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    posexplode,
    sort_array,
    struct,
    substring,
    when,
)

from tramlake.llm.packing_plan import PackingPattern, plan_sequences
from tramlake.llm.tokens import TOKEN_ID_DTYPE
from tramlake.llm.workers import prepare_executors
from tramlake.plans.lineage import materialize
from tramlake.plans.ordering import number_rows


def split_into_pieces(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Split each document's `ids` into rows of `doc_id`, `piece`, `start`, `length` and `ids`.

    Only documents longer than `capacity` produce multiple pieces, all full except possibly the
    last. Documents without token ids produce no rows.
    """
    piece_bytes = capacity * TOKEN_ID_DTYPE.itemsize
    n_pieces = ceil(octet_length("ids") / piece_bytes).cast("int")
    ids = substring("ids", col("piece") * piece_bytes + 1, lit(piece_bytes))
    return (
        tokenized.select(
            "doc_id",
            "ids",
            posexplode(array_repeat(lit(0), n_pieces)).alias("piece", "unused"),
        )
        .withColumn("ids", ids)
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {capacity}L AS start",
            f"octet_length(ids) div {TOKEN_ID_DTYPE.itemsize} AS length",
            "ids",
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each row of `doc_id`, `piece` and `length`.

    Sequences are numbered from 0 and filled contiguously from offset 0. Every row is assigned,
    including those with null or duplicate ids, and pieces of equal length fill slots in id order.
    Other columns pass through. Raises ValueError if a length is null or outside 1 to `capacity`.
    """
    spark = pieces.sparkSession
    prepare_executors(spark)
    rows = materialize(
        pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    )
    length = col("row.length")
    counts = dict(
        rows.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}"
        )
    slot_runs = spark.sparkContext.broadcast(
        _build_slot_runs(plan_sequences(counts, capacity))
    )

    @arrow_udf("sequence_id long, offset long")
    def assign_slots(ranks: pa.Array) -> pa.Array:
        lengths, first_sequence, first_offset, per_sequence, n_slots = slot_runs.value
        run_ends = np.cumsum(n_slots)
        run = np.searchsorted(run_ends, ranks.to_numpy(), side="right")
        sequence, slot = np.divmod(
            ranks.to_numpy() - (run_ends - n_slots)[run], per_sequence[run]
        )
        assignments = [
            first_sequence[run] + sequence,
            first_offset[run] + slot * lengths[run],
        ]
        return pa.StructArray.from_arrays(assignments, ["sequence_id", "offset"])

    ranked = number_rows(rows, [length, "row.doc_id", "row.piece"], "rank", start=0)
    return ranked.select("row", assign_slots("rank").alias("place")).select(
        "row.*", "place.*"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the `ids` of packed pieces into rows of `sequence_id`, `ids` and `lengths`."""
    parts = sort_array(collect_list(struct("offset", "length", "ids")))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select("sequence_id", ids.alias("ids"), col("parts.length").alias("lengths"))
    )


def _build_slot_runs(patterns: list[PackingPattern]) -> np.ndarray:
    """Return one run of slots per pattern and length, in columnar form and sorted by length."""
    runs, sequence_id = [], 0
    for pattern in patterns:
        offset = 0
        for length, count in Counter(pattern.lengths).items():
            runs.append((length, sequence_id, offset, count, count * pattern.repeats))
            offset += length * count
        sequence_id += pattern.repeats
    return np.array(sorted(runs), np.int64).reshape(-1, 5).T
