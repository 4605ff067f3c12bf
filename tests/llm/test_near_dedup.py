"""Tests that tensored LSH banding finds the same connected components as all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.extracts import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    assert_matches_sql,
    create_corpus,
    lower_ascii,
    edge_case_rows,
    generate_text,
    split_words,
)
from tramlake.llm import jobs, near_dedup
from tramlake.llm.near_dedup import near_duplicates
from tramlake.llm.shingles import HASHES_PER_BAND, Similarity


def shingles(text, width):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def reference_near_dedup(rows, width, threshold_pct):
    shingle_sets = [shingles(row[1], width) for row in rows]
    components = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_pct * len(shingle_sets[a] | shingle_sets[b]):
            merged = components[a] | components[b]
            components = [
                merged if n in merged else component
                for n, component in enumerate(components)
            ]
    component_ids = [
        min({rows[n][0] for n in component} - {None}, default=None)
        for component in components
    ]
    return [
        {
            "doc_id": row[0],
            "n_shingles": len(shingle_set),
            "component_id": component_id,
            "kept": row[0] == component_id,
        }
        for row, shingle_set, component_id in zip(rows, shingle_sets, component_ids)
    ]


def apply_random_edits(text, num_edits, rng):
    words = split_words(text)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_job_matches_sql_definition(spark, sample_dir):
    assert_matches_sql(
        jobs.near_duplicates(spark, sample_dir), "near_duplicates", sample_dir
    )


@pytest.mark.parametrize(
    "rows", [[*edge_case_rows(), (40, generate_text("long", 30_000)[900:])], []]
)
def test_edge_cases_match_reference(spark, rows):
    result_df = near_duplicates(create_corpus(spark, rows, clashing=True)).drop(
        "row_key"
    )
    assert_same_rows(collect_dicts(result_df), reference_near_dedup(rows, 5, 80))


def test_skewed_buckets_and_transitive_chains_match_reference(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_ROWS", 20)
    monkeypatch.setattr(near_dedup, "PARTNERS", 2)
    rng = random.Random(2)
    edit_chain = [generate_text("chain", 260)]
    variants = [
        apply_random_edits(generate_text("family", 100), rng.choice([2, 2, 3]), rng)
        for _ in range(150)
    ]
    for _ in range(30):
        edit_chain.append(apply_random_edits(edit_chain[-1], 5, rng))
    rows = list(zip(rng.sample(range(1000), 181), variants + edit_chain))
    expected = reference_near_dedup(rows, 3, 85)
    assert 10 < sum(row["kept"] for row in expected) < 140
    result_df = near_duplicates(create_corpus(spark, rows), Similarity(3, 0.85))
    assert_same_rows(collect_dicts(result_df.drop("row_key")), expected)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, num_words):
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    docs = create_corpus(
        spark, list(enumerate(map(make_text, "aAbb", [22, 19, 22, 18])))
    )
    result_df = near_duplicates(docs, Similarity(3, 0.85))
    assert collect_sorted_tuples(result_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_tensoring_reduces_required_hash_count():
    num_collections = Similarity().collections
    num_tables = num_collections * (num_collections - 1) // 2
    assert (
        num_collections * HASHES_PER_BAND
        < 2 * (num_tables * 2 * HASHES_PER_BAND) ** 0.5
    )


def test_collision_rate_matches_theory_and_bitmap_distance_is_lower_bound():
    rng = random.Random(5)
    similarity = Similarity(3, 0.85)
    observed_rates = []
    expected_rates = []
    for seed in range(300):
        texts = [
            generate_text(seed, 200),
            apply_random_edits(generate_text(seed, 200), 6, rng),
        ]
        shingles_a, shingles_b = (shingles(text, 3) for text in texts)
        keys = [similarity.sketch(text.encode())[2] for text in texts]
        observed_rates.append(np.equal(*keys).mean())
        expected_rates.append(
            (len(shingles_a & shingles_b) / len(shingles_a | shingles_b))
            ** HASHES_PER_BAND
        )
        bitmaps = [
            int.from_bytes(similarity.bitmap(text.encode()), "big") for text in texts
        ]
        assert (bitmaps[0] ^ bitmaps[1]).bit_count() <= len(shingles_a ^ shingles_b)
    assert np.mean(observed_rates) == pytest.approx(np.mean(expected_rates), abs=0.02)
    assert np.std(observed_rates) == pytest.approx(
        (0.24 / similarity.collections) ** 0.5, rel=0.2
    )
