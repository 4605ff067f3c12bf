"""Tests that line deduplication removes only repeat occurrences of three-line windows."""

import random
import re

import pytest

from tests.extracts import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    assert_matches_sql,
    create_corpus,
    edge_case_rows,
    split_words,
)
from tramlake.llm import jobs
from tramlake.llm.line_dedup import remove_repeated_lines


def reference_line_dedup(rows):
    seen_windows, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda r: (r[0] is None, r[0] or 0)
    ):
        lines, removed_indices = (text or "").split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if split_words(line)]
        for indices in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]
        ):
            if (window := tuple(lines[i] for i in indices)) in seen_windows:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen_windows.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = {"text": text and deduped_text, "n_lines": len(lines)}
        results[doc_id, text] |= {
            "doc_id": doc_id,
            "n_removed_lines": len(removed_indices),
        }
    return [results[row[:2]] for row in rows]


def random_line_rows():
    rng = random.Random(1)
    lines = ["a", "b", "c", "d", "A", "a ", "", " \r"]
    return [(n, "\n".join(rng.choices(lines, k=rng.randrange(25)))) for n in range(60)]


def test_job_matches_sql_definition(spark, plan_of, sample_dir):
    result_df = jobs.deduplicated_lines(spark, sample_dir)
    assert_matches_sql(result_df, "deduplicated_lines", sample_dir)
    assert not re.search("Python|Arrow|Pandas", plan_of(result_df))


@pytest.mark.parametrize("rows", [random_line_rows(), edge_case_rows(), []])
def test_matches_sequential_reference(spark, rows):
    result_df = remove_repeated_lines(create_corpus(spark, rows, clashing=True))
    assert_same_rows(
        collect_dicts(result_df.drop("removed")), reference_line_dedup(rows)
    )


def test_merges_overlapping_windows_into_one_range(spark):
    texts = ["a b c d", "x a b c d y b c d", "a b", "z " * 50_000 + "z"]
    docs = create_corpus(
        spark, [(n, text.replace(" ", "\n")) for n, text in enumerate(texts)]
    )
    assert collect_sorted_tuples(
        remove_repeated_lines(docs), "doc_id", "text", "removed"
    ) == [
        (0, "a\nb\nc\nd", []),
        (1, "x\ny", [(1, 5), (6, 9)]),
        (2, "a\nb", []),
        (3, "z", [(1, 50_001)]),
    ]
