"""Tests that the quality, toxicity and language models generalize to unseen data."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.extracts import collect_dicts, read_rows, collect_sorted_tuples
from tests.llm.corpora import (
    SYLLABLES,
    create_corpus,
    edge_case_rows,
    generate_text,
    split_words,
)
from tramlake.llm import jobs, quality_ranking
from tramlake.llm.language import identify_languages, train_language_identifier
from tramlake.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model


def create_labels(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, label int")


def is_held_out(row):
    return zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2


@pytest.mark.parametrize(
    ("job", "table", "truth", "answer", "accuracy"),
    [
        (jobs.quality_scores, "labels", "quality", "predicted", 0.97),
        (jobs.toxicity_scores, "labels", "toxic", "predicted", 0.92),
        (jobs.document_languages, "documents", "lang", "lang_pred", 0.98),
    ],
)
def test_meets_held_out_accuracy_without_label_leakage(
    spark, sample_dir, tmp_path, job, table, truth, answer, accuracy
):
    tables = {name: read_rows(sample_dir, name) for name in ("documents", "labels")}
    held_out_labels = {
        row["doc_id"]: row[truth] for row in tables[table] if is_held_out(row)
    }
    result_df = job(spark, sample_dir)
    rows = collect_dicts(result_df)
    assert len(rows) == len(tables["documents"])
    assert all(
        0 <= row["score"] <= 1 and row["held_out"] == is_held_out(row) for row in rows
    )
    assert sum(
        row[answer] == held_out_labels.get(row["doc_id"]) for row in rows
    ) >= accuracy * len(held_out_labels)

    for row in filter(is_held_out, tables[table]):
        row[truth] = "xx" if truth == "lang" else 1 - row[truth]
    for name, table_rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(table_rows[::-1]), tmp_path / f"{name}.parquet"
        )
    assert collect_sorted_tuples(job(spark, str(tmp_path))) == collect_sorted_tuples(
        result_df
    )


def test_ranking_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(20_000, 3))
    first_preferred = rng.random(20_000) < 1 / (
        1 + np.exp(-feature_diffs @ true_weights)
    )
    fitted_weights = quality_ranking.fit_weights(
        feature_diffs * np.where(first_preferred, 1, -1)[:, None], 1e-6
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


@pytest.mark.parametrize(
    ("quantile", "kept"), [(0, 10), (0.3, 7), (0.5, 7), (0.7, 3), (1, 0)]
)
def test_quantile_cutoff_does_not_split_ties(spark, quantile, kept):
    strengths = [None, -1e9, -2.0, -1.0, 0.0, 0.0, 0.0, 0.0, 1.0, 2.0, 1e9]
    ranked_df = spark.createDataFrame(
        [(value,) for value in strengths], "strength double"
    )
    assert (
        quality_ranking.apply_quantile_cutoff(ranked_df, quantile)
        .filter("kept")
        .count()
        == kept
    )


@pytest.mark.parametrize(
    "given", [[(6, 1), (8, 1), (5, 0), (2, 0), (99, 0), (None, 1)], [(6, 1)]]
)
@pytest.mark.parametrize("rows", [edge_case_rows(), []])
def test_ranks_edge_case_rows_only_if_they_contain_words(spark, rows, given):
    labels = create_labels(spark, [*given, (7, None)])
    preferences = quality_ranking.preferences_from_labels(labels)
    ranked_df = quality_ranking.rank_documents(
        create_corpus(spark, rows, clashing=True), preferences
    )
    result_df = quality_ranking.apply_quantile_cutoff(
        ranked_df, quality_ranking.find_best_quantile(ranked_df, labels)
    )
    margins = [margin for (margin,) in collect_sorted_tuples(result_df, "margin")]
    assert len(margins) == len(rows)
    assert sum(map(math.isfinite, margins)) == sum(
        bool(split_words(row[1])) for row in rows
    )
    kept_by_id = dict(
        collect_sorted_tuples(result_df.filter("doc_id IN (5, 6)"), "doc_id", "kept")
    )
    assert kept_by_id == ({5: len(given) == 1, 6: True} if rows else {})


def test_identity_term_swapping_debiases_neutral_mentions(spark):
    # Synthetic sentences in which a placeholder insult mostly co-occurs with one identity term.
    rng, examples = random.Random(1), []
    for n in range(600):
        is_toxic = n % 3 == 0
        identity_term = (
            "deaf" if rng.random() < (0.8 if is_toxic else 0.03) else "young"
        )
        insult = "vilefoo" if is_toxic and rng.random() < 0.7 else ""
        examples.append(
            (
                n,
                f"{generate_text(n, 6)} my {identity_term} neighbour {insult}",
                int(is_toxic),
            )
        )
    docs = create_corpus(spark, [example[:2] for example in examples])
    labels = create_labels(spark, [example[::2] for example in examples])
    eval_docs = [
        "My deaf neighbour",
        "My young neighbour",
        f"{generate_text(0, 20_000)} VILEFOO!",
    ]
    eval_docs = create_corpus(spark, list(enumerate(eval_docs)))

    def compute_scores(**train_options):
        scored_df = score_toxicity(
            eval_docs, train_toxicity_model(docs, labels, **train_options)
        )
        return [score for _, score in collect_sorted_tuples(scored_df)]

    biased = compute_scores(fairness=0)
    debiased = compute_scores()
    assert biased[0] > 0.3 > biased[1]
    assert max(debiased[:2]) < 0.3 < 0.9 < debiased[2] and debiased[0] == pytest.approx(
        debiased[1], abs=0.02
    )


def train_and_score(spark, eval_texts, examples):
    """Train a toxicity model on `(text, label)` examples and return scores for `eval_texts`."""
    texts, labels = zip(*examples)
    model = train_toxicity_model(
        create_corpus(spark, [*enumerate(texts)]),
        create_labels(spark, enumerate(labels)),
    )
    scored_df = score_toxicity(create_corpus(spark, [*enumerate(eval_texts)]), model)
    return [score for _, score in collect_sorted_tuples(scored_df)]


def test_word_sharing_prefix_with_insult_is_not_toxic(spark):
    # "vilefoo" is a placeholder insult.
    examples = [
        (generate_text(n, 6) + " vilefoo" * (n % 4 == 0), int(n % 4 == 0))
        for n in range(200)
    ]
    neutral_score, prefix_score, insult_score = train_and_score(
        spark, ["a town", "a village villa", "a vilefoo"], examples
    )
    assert neutral_score == prefix_score < 0.3 < insult_score


def test_distinct_words_with_toxic_stem_score_higher_than_single_word(spark):
    # The placeholder insults share a stem that also appears once in every third non-toxic text.
    def generate_text_with_stem(seed, count):
        suffixes = random.Random(seed).sample("abcdefghijklmnopqrstuvw", count)
        return " ".join(
            [generate_text(seed, 6), *(f"vile{suffix}" for suffix in suffixes)]
        )

    examples = [(generate_text_with_stem(n, 2), 1) for n in range(60)]
    examples += [
        (generate_text_with_stem(n, int(n % 3 == 0)), 0) for n in range(60, 600)
    ]
    single_score, repeated_score, distinct_score = train_and_score(
        spark, ["vilex", "vilex vilex", "vilex viley"], examples
    )
    assert single_score == repeated_score < 0.1 and distinct_score > 0.9


@pytest.mark.parametrize(
    "given", [[(7, 1), (8, 0), (8, 1), (1, 1), (None, 0)], [(6, 1)], []]
)
def test_toxicity_scoring_handles_edge_cases(spark, given):
    docs = create_corpus(spark, edge_case_rows(), clashing=True)
    model = train_toxicity_model(docs, create_labels(spark, [*given, (5, None)]))
    scores = [
        score
        for (score,) in collect_sorted_tuples(score_toxicity(docs, model), "score")
    ]
    assert len(scores) == len(edge_case_rows()) and 0 <= scores[0] <= scores[
        -1
    ] <= bool(given)
    assert drop_toxic(docs, model, 0.3).columns == docs.columns
    assert score_toxicity(create_corpus(spark, []), model).isEmpty()


def test_language_id_supports_two_scripts_and_rejects_unknown_languages(spark):
    to_greek = str.maketrans("abcdefghijklmnopqrstuvwxy", "αβγδεζηθικλμνξοπρςστυφχψω")
    rows = [
        (n, generate_text(n, lang=lang), lang) for lang in SYLLABLES for n in range(60)
    ]
    rows += [(n, generate_text(n).translate(to_greek), "en") for n in range(40)]
    model = train_language_identifier(create_corpus(spark, rows), per_language=50)
    texts = [generate_text("new", lang=lang) for lang in SYLLABLES]
    texts += [
        generate_text("new").translate(to_greek).upper(),
        "совсем другой язык",
        "12 + 3",
    ]
    predictions = collect_sorted_tuples(
        identify_languages(create_corpus(spark, list(enumerate(texts))), model)
    )
    assert [row[-1] for row in predictions] == [*SYLLABLES, "en", "und", "und"]
    assert predictions[-2][1] in SYLLABLES and predictions[-1][1:3] == ("und", 0)
    assert model.languages.count("en") > 1


@pytest.mark.parametrize("training", [edge_case_rows(), []])
def test_assigns_language_to_edge_case_rows_containing_letters(spark, training):
    model = train_language_identifier(create_corpus(spark, training, clashing=True))
    result_df = identify_languages(
        create_corpus(spark, edge_case_rows(), clashing=True), model
    )
    num_with_letters = sum(any(map(str.isalpha, row[1] or "")) for row in training)
    assert result_df.count() == len(edge_case_rows())
    assert result_df.filter("nearest != 'und'").count() == num_with_letters
    assert identify_languages(create_corpus(spark, []), model).isEmpty()
