"""Tests for PII detection with regex patterns and the context-based CRF tagger."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.extracts import collect_dicts, read_rows, collect_sorted_tuples
from tests.llm.corpora import create_corpus, edge_case_rows
from tramlake.llm import crf, jobs
from tramlake.llm.pii import PATTERN_KINDS, find_pii_spans, mask_spans, train_tagger
from tramlake.llm.pii_examples import SCHEMA, generate_synthetic_examples


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    weighted_digits = (
        str(digit * (1 + i % 2)) for i, digit in enumerate(extract_digits(text)[::-1])
    )
    return sum(extract_digits("".join(weighted_digits))) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda t: 14 <= len(extract_digits(t)) <= 19 and passes_luhn(t),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_synthetic_examples(spark))


def test_job_matches_reference_patterns_and_ignores_plain_prose(spark, sample_dir):
    text_by_id = {
        doc["doc_id"]: doc["text"] for doc in read_rows(sample_dir, "documents")
    }
    rows = collect_dicts(jobs.detect_pii(spark, sample_dir))
    assert len(rows) == len(text_by_id)
    for row in rows:
        expected_spans = [
            ":".join(map(str, span))
            for span in reference_spans(text_by_id[row["doc_id"]])
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            s for s in row["spans"].split(",") if s.startswith(PATTERN_KINDS)
        ] == expected_spans
        assert all(
            row[f"n_{k}"] == sum(s.startswith(k) for s in expected_spans)
            for k in PATTERN_KINDS
        )
        assert not row["spans"] or re.search("[0-9]", text_by_id[row["doc_id"]])


def test_concatenated_fragments_match_reference_patterns(spark, tagger):
    # Synthetic fragments of addresses and numbers.
    fragments = [
        "a@b.c",
        "_d",
        "@",
        ".",
        "1.2.",
        "255",
        "256",
        "007",
        "4111 1111 1111 1111",
        "-",
        " ",
    ]
    fragments += ["+1 (555) 010-0000", "+", "\U0001f68b", "\n", "٣"]
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices(fragments, k=12))) for n in range(800)]
    actual = collect_sorted_tuples(
        find_pii_spans(create_corpus(spark, rows), tagger), "doc_id", "base_spans"
    )
    assert actual == [(n, reference_spans(text)) for n, text in rows]
    assert {span.kind for _, spans in actual for span in spans} == set(PATTERN_KINDS)


def test_tagger_detects_unseen_values_from_context(spark, tagger):
    # All names, addresses, numbers and passwords here are fictitious.
    expected = {
        "\U0001f68b we met Dr. Émile Quorn on the tram": "\U0001f68b we met Dr. [name] on the tram",
        "it goes to 48 Larkspur Avenue, they said": "it goes to [address], they said",
        "hello\nplease call (555) 010-4477 today": "hello\nplease call [contact] today",
        "use password=9f2c41d07be3a655c1 here": "use password=[secret] here",
        "they were born on 03/04/1988.": "they were born on [birth_date].",
        "ask zed@example.org or +44 20 7946 0000": "ask [email] or [phone]",
    }
    non_pii_texts = [
        "The Central Station opened in 1901.",
        "Version 2.0 costs $15",
        "Call us in May",
    ]
    non_pii_texts.append(" ".join(["timetable.csv"] * 20))
    expected |= {text: text for text in non_pii_texts}
    result_df = find_pii_spans(create_corpus(spark, list(enumerate(expected))), tagger)
    assert (
        dict(
            collect_sorted_tuples(
                result_df, "text", mask_spans(col("text"), col("spans"))
            )
        )
        == expected
    )


@pytest.mark.parametrize("rows", [[*edge_case_rows(), (60, "1" * 150_000 + " @")], []])
def test_edge_case_rows_pass_through_without_base_spans(spark, tagger, rows):
    result_df = find_pii_spans(create_corpus(spark, rows, clashing=True), tagger)
    assert collect_sorted_tuples(result_df, "base_spans") == [([],)] * len(rows)
    assert result_df.filter("size(spans) > 0 AND NOT doc_id <=> 60").isEmpty()


@pytest.mark.parametrize(
    "examples", [[], [(None, None), ("a b", [None, ("name", None, 1)])]]
)
def test_tagger_without_valid_training_examples_returns_no_spans(spark, examples):
    empty_tagger = train_tagger(spark.createDataFrame(examples, SCHEMA))
    assert collect_sorted_tuples(
        find_pii_spans(create_corpus(spark, [(1, "Dr. Quorn")]), empty_tagger), "spans"
    ) == [([],)]


def test_batched_viterbi_matches_brute_force():
    rng = np.random.default_rng(1)
    vocab = [b"a", b"b", b"c"]
    feature_index = {
        str(token): n for n, token in enumerate([*vocab, crf.PADDING_TOKEN])
    }
    weights = rng.normal(size=(len(crf.OFFSETS), 4, 3))
    transitions = rng.normal(size=(3, 3))
    model = crf.LinearChainCRF(
        lambda token: [str(token)], feature_index, weights, transitions
    )
    batch = crf.Batch(
        [vocab[n] for n in rng.integers(3, size=length % 7)] for length in range(30)
    )
    emissions = model.emissions(batch, model.design(batch))
    tags = model.decode(batch)
    for start, length in zip(batch.starts, batch.lengths):
        scores = {
            path: sum(emissions[start + n, tag] for n, tag in enumerate(path))
            + sum(transitions[pair] for pair in zip(path, path[1:]))
            for path in product(range(3), repeat=length)
        }
        assert tuple(tags[start : start + length]) == max(scores, key=scores.get)


def test_crf_learns_tag_transitions():
    sequences = [[first_token, *[b"x"] * 8] for first_token in (b"a", b"b")] * 10
    model = crf.fit(sequences, [[0] * 9, [1] * 9] * 10, 2, lambda token: [str(token)])
    batch = crf.Batch(sequences[:2])
    tags = model.decode(batch)
    assert [tags[start : start + 9].tolist() for start in batch.starts] == [
        [0] * 9,
        [1] * 9,
    ]
