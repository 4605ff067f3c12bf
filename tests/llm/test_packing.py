"""Tests that packing preserves all tokens, respects capacity, and leaves minimal unused space."""

import os
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.extracts import collect_dicts, read_rows, collect_sorted_tuples
from tests.llm.corpora import create_corpus, edge_case_rows
from tramlake.llm import jobs, recipe, tokens
from tramlake.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tramlake.llm.packing_plan import plan_sequences
from tramlake.llm.tokens import tokenize


def tokenizer_file(tokenizer_name=recipe.TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_name)


def reference_pieces(texts, capacity, tokenizer_name=recipe.TOKENIZER):
    """Tokenize each text in full and yield its pieces as a list of serialized token id arrays."""
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for text in texts:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        yield [
            ids[start : start + capacity].tobytes()
            for start in range(0, len(ids), capacity)
        ]


def assert_contiguous(packed_df, capacity):
    placements = collect_sorted_tuples(packed_df, "sequence_id", "offset", "length")
    for _, sequence_placements in groupby(
        placements, key=lambda placement: placement[0]
    ):
        end = 0
        for _, offset, length in sequence_placements:
            assert offset == end
            end += length
        assert end <= capacity


@settings(deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 3) | st.integers(1, 10**12)))
def test_plan_uses_each_piece_exactly_once(counts):
    planned_counts = Counter()
    for unused_capacity, lengths, repeats in plan_sequences(counts, 40):
        assert unused_capacity == 40 - sum(lengths) >= 0 < repeats
        for length in lengths:
            planned_counts[length] += repeats
    assert planned_counts == counts


@pytest.mark.parametrize(
    ("counts", "sequences"),
    [
        ({5: 1, 4: 1, 3: 3, 2: 1}, 2),
        ({4: 200, 3: 400}, 200),
        ({7: 5, 2: 5}, 5),
        ({6: 3}, 3),
        ({1: 10**9}, 10**8),
    ],
)
def test_plan_minimizes_sequence_count(counts, sequences):
    assert sum(pattern.repeats for pattern in plan_sequences(counts, 10)) == sequences


def test_job_packs_all_tokens_with_near_minimal_sequence_count(spark, sample_dir):
    packed_df = jobs.pack_documents(spark, sample_dir)
    docs = read_rows(sample_dir, "documents")
    expected = [
        (doc["doc_id"], n, n * 4096, len(piece) // 4, zlib.crc32(piece))
        for doc, pieces in zip(
            docs, reference_pieces([doc["text"] for doc in docs], 4096)
        )
        for n, piece in enumerate(pieces)
    ]
    assert collect_sorted_tuples(packed_df.drop("sequence_id", "offset")) == sorted(
        expected
    )
    assert_contiguous(packed_df, 4096)
    assert (
        packed_df.select("sequence_id").distinct().count()
        < sum(e[3] for e in expected) / 4096 + 2
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []])
def test_edge_cases_round_trip_through_packing(spark, rows):
    tokenized_df = tokenize(
        create_corpus(spark, rows, clashing=True), tokenizer_file(), 1, by_word=True
    )
    packed_df = pack_pieces(split_into_pieces(tokenized_df, 500), 500)
    assert_contiguous(packed_df, 500)
    unpacked_pieces = [
        piece.tobytes()
        for row in collect_dicts(assemble_sequences(packed_df))
        for piece in np.split(
            np.frombuffer(row["ids"], "<u4"), np.cumsum(row["lengths"])[:-1]
        )
    ]
    assert sorted(unpacked_pieces) == sorted(
        sum(reference_pieces([row[1] for row in rows], 500), [])
    )


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    pieces_df = spark.range(1, 4).selectExpr(
        "id AS doc_id", "0 AS piece", "id AS length", "7 AS rank"
    )
    assert (
        collect_sorted_tuples(pack_pieces(pieces_df, 6), "rank", "sequence_id")
        == [(7, 0)] * 3
    )
    with pytest.raises(ValueError, match="from 1 to 2"):
        pack_pieces(pieces_df, 2)


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(spark):
    docs = create_corpus(spark, [(1, "two  words\n")])
    tokenizer_name = "byte_bpe_50k.json"
    with pytest.raises(ValueError, match="white space"):
        tokenize(docs, tokenizer_file(tokenizer_name), 1, by_word=True)
    [[expected]] = reference_pieces(["two  words\n"], 99, tokenizer_name)
    assert collect_sorted_tuples(tokenize(docs, tokenizer_file(tokenizer_name), 1)) == [
        (1, expected)
    ]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 150)
    with open(tokenizer_file(), encoding="utf-8") as json_file:
        encoder = tokens.Encoder(json_file.read())
    texts = [
        text.encode()
        for text in ("It's e\u0301 \u0301x ΟΔΟΣ a^b", "", "ΟΔΟΣ it's 1,5!")
    ]
    for batch in (pa.array([text]) for text in texts * 2):
        assert encoder.by_word(batch) == encoder.whole(batch)
