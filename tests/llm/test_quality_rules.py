"""Tests for exact quality metrics and per-group thresholds."""

import random
import re
from collections import Counter

import pytest

from tests.extracts import (
    assert_same_rows,
    collect_dicts,
    read_rows,
    collect_sorted_tuples,
)
from tests.llm.corpora import create_corpus, edge_case_rows, generate_text, split_words
from tramlake.llm import jobs
from tramlake.llm.quality_rules import apply_rules, measure


def reference_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def repetitive_rows():
    rng, tokens = random.Random(1), [
        "a ",
        "b ",
        "c\n",
        "d ",
        "é# ",
        "\n",
        "a\t",
        "|",
        "e ",
        "f ",
    ]
    return [(n, "".join(rng.choices(tokens, k=n))) for n in range(120)]


@pytest.mark.parametrize("rows", [repetitive_rows(), edge_case_rows(), []])
def test_counts_match_reference_implementation(spark, rows):
    result = apply_rules(create_corpus(spark, rows, clashing=True))
    expected = [reference_counts(*row[:2]) for row in rows]
    assert_same_rows(collect_dicts(result.drop("kept", "failed_rules")), expected)
    assert result.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark, plan_of):
    metrics_df = measure(
        create_corpus(spark, [(1, " ".join(map(str, range(400_000))))])
    )
    assert collect_sorted_tuples(metrics_df, "n_words", "n_repeat_words") == [
        (400_000, 0)
    ]
    assert not re.search("Python|Arrow|Pandas", plan_of(metrics_df))


def test_thresholds_vary_by_source(spark):
    def generate_text_with_symbols(seed):
        return generate_text(seed).replace(" ", " #", 20)

    rows = [(n, generate_text(n), "en", "web") for n in range(200)]
    rows += [(n, generate_text_with_symbols(n), "en", None) for n in range(200, 255)]
    rows += [
        (300, generate_text_with_symbols(300), "en", "web"),
        (301, generate_text_with_symbols(301), "en", "tiny"),
    ]
    rows += [
        (302, generate_text_with_symbols(302), None, "tiny"),
        (303, generate_text(303), None, "tiny"),
    ]
    dropped_df = apply_rules(create_corpus(spark, rows)).where("NOT kept")
    assert collect_sorted_tuples(dropped_df, "doc_id", "failed_rules") == [
        (n, ["symbols"]) for n in (300, 301, 302)
    ]


def test_job_keeps_clean_and_drops_low_quality_documents(spark, sample_dir):
    result = jobs.evaluate_quality_rules(spark, sample_dir)
    expected = [
        reference_counts(d["doc_id"], d["text"])
        for d in read_rows(sample_dir, "documents")
    ]
    assert_same_rows(collect_dicts(result.drop("kept", "failed_rules")), expected)
    kept_by_doc_id = dict(
        collect_sorted_tuples(result.where("NOT base_failed"), "doc_id", "kept")
    )
    labels = [
        row
        for row in read_rows(sample_dir, "labels")
        if row["doc_id"] in kept_by_doc_id
    ]
    assert sum(
        kept_by_doc_id[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.98 * len(labels)
