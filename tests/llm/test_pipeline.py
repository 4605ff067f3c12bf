"""End-to-end tests for each pipeline stage's output and schema preservation between stages."""

import zlib
from collections import Counter
from itertools import accumulate

import pytest

import corpus_pipeline
from tests.extracts import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import create_corpus, edge_case_rows, generate_text, split_words
from tramlake.plans.lineage import materialize


@pytest.fixture
def corpus_dir(spark, tmp_path):
    """Write a corpus of edge cases, labelled rows, one exact duplicate and one near-duplicate.

    Every fourth labelled row contains a placeholder insult.
    """
    rows = [
        (n, generate_text(n) + " vilefoo" * (n % 4 == 0), "en", f"s{n % 3}")
        for n in range(100, 200)
    ]
    rows += [(200, generate_text(101).upper()), (201, generate_text(102) + " more")]
    create_corpus(spark, edge_case_rows() + rows, clashing=True).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = spark.range(100, 200).selectExpr(
        "id AS doc_id", "int(id % 4 = 0) AS toxic"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_produces_expected_output(spark, corpus_dir):
    stage_dfs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    *document_dfs, packed_df = stage_dfs
    assert all(df.dtypes == stage_dfs[0].dtypes for df in document_dfs)

    rows_by_stage = [collect_dicts(df) for df in document_dfs]
    id_counts = [Counter(row["doc_id"] for row in rows) for rows in rows_by_stage]
    assert id_counts[0] - id_counts[1] == Counter(range(100, 200, 4))
    assert id_counts[1] - id_counts[2] == Counter([None, None, 1, 7, -(2**63), 101])
    assert id_counts[2] - id_counts[3] == Counter([201])
    words_before_mix, words_after_mix = (
        sum(len(split_words(row["text"])) for row in rows) for rows in rows_by_stage[3:]
    )
    assert (
        words_after_mix == pytest.approx(1.5 * words_before_mix, abs=8)
        and max(id_counts[4].values()) > 1
    )
    assert (
        Counter(
            doc_id
            for (doc_id,) in collect_sorted_tuples(
                packed_df.filter("piece = 0"), "doc_id"
            )
        )
        == id_counts[4]
    )


def test_training_sequences_match_packing_layout(spark, corpus_dir):
    sequences = collect_dicts(
        corpus_pipeline.build_training_sequences(spark, corpus_dir)
    )
    pieces = [
        (
            row["sequence_id"],
            offset,
            zlib.crc32(row["ids"][4 * offset : 4 * (offset + length)]),
        )
        for row in sequences
        for length, offset in zip(row["lengths"], accumulate(row["lengths"], initial=0))
    ]
    layout_df = corpus_pipeline.run(spark, corpus_dir)
    assert sorted(pieces) == sorted(
        collect_sorted_tuples(layout_df, "sequence_id", "offset", "ids_crc32")
    )
    assert all(
        len(row["ids"]) == 4 * sum(row["lengths"]) <= 4 * 4096 for row in sequences
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
