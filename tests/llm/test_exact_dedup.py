"""Tests for exact deduplication based on chunk recipes."""

import hashlib
import re

import pytest
from pyspark.sql.functions import length

from tests.extracts import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    assert_matches_sql,
    create_corpus,
    lower_ascii,
    edge_case_rows,
    generate_text,
)
from tramlake.llm import documents, jobs
from tramlake.llm.exact_dedup import (
    build_chunk_recipes,
    chunk_documents,
    drop_exact_duplicates,
    exact_duplicates,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def reference_exact_dedup(rows):
    def build_expected_row(doc_id, text):
        matching_ids = [row[0] for row in rows if lower_ascii(row[1]) == text]
        keep_id = max(
            (match_id for match_id in matching_ids if match_id is not None),
            default=None,
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        return dict(
            zip(
                RESULT_COLUMNS,
                (doc_id, keep_id, len(matching_ids), doc_id == keep_id, digest),
            )
        )

    return [build_expected_row(row[0], lower_ascii(row[1])) for row in rows]


def test_job_matches_sql_definition(spark, sample_dir):
    assert_matches_sql(
        jobs.exact_duplicates(spark, sample_dir), "exact_duplicates", sample_dir
    )


@pytest.mark.parametrize(
    "rows", [[*edge_case_rows(), (20, "É"), (21, "é"), (22, "word ")], []]
)
def test_edge_cases_match_reference(spark, rows):
    result_df = exact_duplicates(create_corpus(spark, rows, clashing=True))
    assert_same_rows(
        collect_dicts(result_df.select(*RESULT_COLUMNS)), reference_exact_dedup(rows)
    )


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark):
    rows = [(n, generate_text(n % 20, 5 + 30 * (n % 20))) for n in range(30)]
    result_df = exact_duplicates(
        create_corpus(spark, rows), fingerprint=lambda chunk: length(chunk) % 2
    )
    assert_same_rows(
        collect_dicts(result_df.select(*RESULT_COLUMNS)), reference_exact_dedup(rows)
    )


def test_chunking_is_lossless_and_stable_under_insertion(spark, plan_of):
    texts = [
        generate_text(1, 5000),
        "A new start. " + generate_text(1, 5000),
        "." * 5000,
    ]
    docs = create_corpus(spark, list(enumerate(texts)))
    chunk_rows = collect_sorted_tuples(
        chunk_documents(docs), "row_key.doc_id", "position", "chunk"
    )
    chunks_by_doc = [
        [chunk for doc_id, _, chunk in chunk_rows if doc_id == n]
        for n in range(len(texts))
    ]
    assert ["".join(chunks) for chunks in chunks_by_doc] == [
        lower_ascii(text) for text in texts
    ]
    assert (
        len(chunks_by_doc[0]) > 20
        and len(set(chunks_by_doc[0]) - set(chunks_by_doc[1])) <= 1
    )
    assert not re.search("Python|Arrow|Pandas", plan_of(build_chunk_recipes(docs)))


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_keeps_one_row_per_text_and_preserves_columns(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(documents, "MAX_BROADCAST_KEYS", broadcast_keys)
    docs = create_corpus(
        spark, [*edge_case_rows(), (30, "Case"), (30, "CASE")], clashing=True
    )
    input_rows = collect_dicts(docs)
    deduped_rows = collect_dicts(drop_exact_duplicates(docs))
    assert all(row in input_rows for row in deduped_rows)
    texts = sorted(lower_ascii(row["text"]) for row in deduped_rows)
    assert texts == sorted({lower_ascii(row["text"]) for row in input_rows})
