"""Tests that mixing meets each source's word budget regardless of partitioning."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.extracts import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import create_corpus, edge_case_rows, generate_text, split_words
from tramlake.llm import jobs
from tramlake.llm.mixing import (
    assign_cyclic_weights,
    mix_documents,
    compute_mix_allocations,
    with_prefix_sums,
)


def totals_by_source(allocations_df):
    totals_df = allocations_df.groupBy("source", "target").agg(F.sum("taken"))
    return {
        source: (target, allocated)
        for source, target, allocated in collect_sorted_tuples(totals_df)
    }


def test_redistributes_unused_budget_of_exhausted_source(spark):
    source_sizes = {"B": 100, "a": 400, "é": 1000, None: 500}
    rows = [
        (n, generate_text(n, 20), "en", s)
        for s, size in source_sizes.items()
        for n in range(size // 20)
    ]
    docs = create_corpus(spark, rows)
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    assert dict(collect_sorted_tuples(weights)) == {"B": 5, "a": 2, "é": 1, None: 5}
    expected = {"B": 200, "a": 666, "é": 333, None: 1000}
    totals = totals_by_source(compute_mix_allocations(docs, weights, scale=1.1))
    assert {source: allocated for source, (_, allocated) in totals.items()} == expected
    assert totals["a"][0] == pytest.approx(2000 / 3)

    mixed_rows = collect_dicts(mix_documents(docs, weights, scale=1.1))
    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row["source"]] += len(split_words(row["text"]))
        assert generate_text(row["doc_id"], 20).startswith(row["text"])
    assert word_counts == expected
    assert sum(len(split_words(row["text"])) < 20 for row in mixed_rows) == 2


def test_job_meets_targets_regardless_of_partitioning(spark, settings, sample_dir):
    allocations_df = jobs.compute_source_mix(spark, sample_dir)
    assert all(
        0 <= target - allocated < 1
        for target, allocated in totals_by_source(allocations_df).values()
    )
    assert allocations_df.filter(
        "taken > 2 * size OR target > 2 * source_size"
    ).isEmpty()
    [(total_size, total_allocated)] = collect_sorted_tuples(
        allocations_df.agg(F.sum("size"), F.sum("taken"))
    )
    assert total_allocated == pytest.approx(1.5 * total_size, abs=20)
    settings({"spark.sql.shuffle.partitions": 13, "spark.sql.adaptive.enabled": False})
    assert collect_sorted_tuples(
        jobs.compute_source_mix(spark, sample_dir)
    ) == collect_sorted_tuples(allocations_df)


def test_mixing_handles_edge_cases(spark):
    rows = [
        *edge_case_rows(),
        *[(50, "one two three", "en", "same")] * 4,
        (51, "", "en", "blank"),
    ]
    docs = create_corpus(spark, rows, clashing=True)
    weights = assign_cyclic_weights(docs, [1]).filter("source IS DISTINCT FROM 'web'")
    allocations_df = compute_mix_allocations(docs, weights, scale=9, max_epochs=1.5)
    assert collect_sorted_tuples(allocations_df, "size") == sorted(
        (len(split_words(row[1])),) for row in rows
    )
    totals = totals_by_source(allocations_df)
    assert [totals[s] for s in ("web", "blank", "books", "same")] == [
        (0, 0),
        (0, 0),
        (45_000, 45_000),
        (18, 16),
    ]
    mixed_df = mix_documents(docs, weights, scale=9, max_epochs=1.5)
    assert mixed_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(
        mixed_df.filter("source = 'same'"), "text", "size"
    ) == [
        *[("one", "size")] * 4,
        *[("one two three", "size")] * 4,
    ]


def test_empty_corpus_produces_no_allocations(spark):
    docs = create_corpus(spark, [])
    assert compute_mix_allocations(docs, assign_cyclic_weights(docs, [1])).isEmpty()


def test_prefix_sums_carry_across_blocks_of_skewed_group(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(3000).selectExpr(
        "if(id < 2900, 0, 1) AS kind", "id", "id % 7 AS value"
    )
    expected = [
        pair
        for ids in (range(2900), range(2900, 3000))
        for pair in zip(ids, accumulate((n % 7 for n in ids), initial=0))
    ]
    assert (
        collect_sorted_tuples(
            with_prefix_sums(df, "kind", "id", "value"), "id", "before"
        )
        == expected
    )
