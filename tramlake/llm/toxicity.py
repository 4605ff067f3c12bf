"""A toxicity classifier regularised to score a sentence the same whichever group it mentions.

The model is a logistic regression on the presence of *terms*: words and their stems. Weights are
non-negative, so no amount of harmless text can mask an insult. Abuse often names its target, so a
naive model learns that the identity term itself is toxic. Here each labelled sentence with an
identity term is also scored with that term swapped, and the loss penalises the squared logit change
(counterfactual logit pairing; Garg et al., "Counterfactual fairness in text classification", 2019).
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    explode,
    inline,
    log,
    when,
)

from tramlake.llm.documents import bounded_sample, has_word, text_or_empty
from tramlake.llm.workers import normalize_letters, make_text_udf
from tramlake.plans.joins import spread
from tramlake.plans.lineage import materialize

# Lower-case words for groups of people. Words within one entry are interchangeable.
IDENTITY_TERMS = (
    "muslim christian jewish hindu buddhist sikh atheist",
    "muslims christians jews hindus buddhists sikhs atheists",
    "gay lesbian bisexual straight transgender queer",
    "black white asian african european arab latino indian chinese mexican",
    "woman man",
    "women men",
    "girl boy",
    "she he",
    "immigrants refugees foreigners locals",
    "deaf blind disabled elderly young",
)
STEM_LENGTHS = range(3, 9)

# One harmless word may share a stem with an insult by chance, but several rarely do. A stem shared
# by distinct words in a text therefore produces a second term, marked with this suffix.
MULTI_MATCH_SUFFIX = "+"

# Critical value of the likelihood-ratio test for a term's association with toxicity (p = 0.001).
MIN_CHI_SQUARED = 10.83
COORDINATE_DESCENT_ITERATIONS = 40


@dataclass(frozen=True)
class ToxicityModel:
    """Per-term weights and a bias, which is the log-odds of a text with none of the terms."""

    weights: dict[str, float]
    bias: float

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic. Null and empty texts score lowest."""
        terms = list(self.weights)
        weights = list(self.weights.values())

        def predict_proba(texts: list[bytes]) -> np.ndarray:
            weight_sums = [
                sum(weights[i] for i in indices)
                for indices in _find_term_indices(texts, terms)
            ]
            return _sigmoid(self.bias + np.array(weight_sums, float))

        return make_text_udf(spark, predict_proba, "double")(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a text-only `score` for each row. Null or duplicate ids pass through."""
    return docs.select("doc_id", model.score(docs.sparkSession, "text").alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    return docs.filter(model.score(docs.sparkSession, "text") < threshold)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    fairness: float = 1.0,
    l1_penalty: float = 0.7,
    max_examples: int = 20_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Fit the model on at most `max_examples` documents that have a `label` of 0 or 1 in `labels`.

    Only the `max_terms` terms most strongly associated with toxicity can get a weight. `fairness`
    scales the penalty on score changes from identity swaps. Duplicate texts count once, as toxic if
    any copy is, and texts without words are skipped. With no toxic examples, every text scores 0.
    """
    spark = docs.sparkSession
    valid_labels = labels.select("doc_id", "label").filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    examples = materialize(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(bounded_sample(valid_labels, max_examples, "doc_id")), "doc_id")
        .filter(has_word(col("text")))
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .transform(spread)
    )
    n_total, n_toxic = examples.agg(F.count("*"), count_if(col("label") == 1)).first()
    if not n_toxic:
        return ToxicityModel({}, -math.inf)
    terms = _select_terms(examples, n_total, n_toxic, max_terms)
    term_indices_udf = make_text_udf(
        spark, lambda texts: _find_term_indices(texts, terms), "array<int>"
    )
    swap_deltas_udf = make_text_udf(
        spark,
        lambda texts: _identity_swap_deltas(texts, terms, identity_terms),
        "array<struct<lost: array<int>, gained: array<int>>>",
    )

    def collect_most_common(df: DataFrame) -> list:
        counts_df = df.groupBy(*df.columns).count()
        return (
            counts_df.orderBy(desc("count"), *df.columns).limit(max_examples).collect()
        )

    weights, bias = _fit_logistic_regression(
        collect_most_common(
            examples.select(term_indices_udf("text").alias("held"), "label")
        ),
        collect_most_common(
            examples.select(swap_deltas_udf("text").alias("all")).select(inline("all"))
        ),
        len(terms),
        fairness,
        l1_penalty,
    )
    return ToxicityModel({term: w for term, w in zip(terms, weights) if w > 0}, bias)


def _distinct_words(text: bytes) -> set[str]:
    return set(normalize_letters(text).tobytes().decode("utf-32-le").split())


def _extract_stems(word: str) -> set[str]:
    """Return a word's prefixes, plus the full word with a trailing space to mark its end."""
    return {f"{word} "[:length] for length in (*STEM_LENGTHS, None)}


def _extract_terms(stems_by_word: Iterable[set[str]]) -> list[str]:
    """Return a text's terms, given the stems of each of its distinct words."""
    stem_counts = Counter(chain.from_iterable(stems_by_word))
    return [
        *stem_counts,
        *(
            stem + MULTI_MATCH_SUFFIX
            for stem, n_words in stem_counts.items()
            if n_words > 1
        ),
    ]


class _TermIndex:
    """Finds a model's terms in sets of words, stemming each vocabulary word at most once."""

    def __init__(self, terms: list[str], vocabulary: Iterable[str]):
        self._places = dict(zip(terms, count()))
        min_length = STEM_LENGTHS[0]
        stems = {term.removesuffix(MULTI_MATCH_SUFFIX) for term in terms}
        prefixes = {stem[:min_length].rstrip() for stem in stems}
        self.stems_of = {
            word: matched_stems
            for word in vocabulary
            if word[:min_length] in prefixes
            and (matched_stems := _extract_stems(word) & stems)
        }

    def held_by(self, words: set[str]) -> set[int]:
        """Return the indices of the terms present in `words`."""
        terms = _extract_terms(
            self.stems_of[word] for word in words & self.stems_of.keys()
        )
        return {self._places[term] for term in terms if term in self._places}


def _find_term_indices(texts: list[bytes], terms: list[str]) -> list[list[int]]:
    """For each text, return the sorted indices of the `terms` that it contains."""
    word_sets = [_distinct_words(text) for text in texts]
    index = _TermIndex(terms, set().union(*word_sets))
    return [sorted(index.held_by(words)) for words in word_sets]


def _identity_swap_deltas(
    texts: list[bytes], terms: list[str], identity_terms: Sequence[str]
) -> list[list[tuple[list[int], list[int]]]]:
    """Per text, return (removed, added) term indices for each swap altering a sentence's terms."""
    groups = {word: group.split() for group in identity_terms for word in group.split()}
    word_sets = [_distinct_words(text) for text in texts]
    index = _TermIndex(terms, set(groups).union(*word_sets))
    swap_candidates = {
        word for word, group in groups.items() if index.stems_of.keys() & group
    }

    def iter_deltas(text: bytes) -> Iterable[tuple[list[int], list[int]]]:
        for sentence in map(_distinct_words, re.split(rb"[.!?\n]", text)):
            for word in sentence & swap_candidates:
                before, other_words = index.held_by(sentence), sentence - {word}
                for after in (
                    index.held_by(other_words | {replacement})
                    for replacement in groups[word]
                ):
                    if before != after:
                        yield sorted(before - after), sorted(after - before)

    return [
        list(iter_deltas(text)) if words & swap_candidates else []
        for text, words in zip(texts, word_sets)
    ]


def _select_terms(
    examples: DataFrame, n_total: int, n_toxic: int, max_terms: int
) -> list[str]:
    """Select the terms significantly associated with toxicity by a G-test, strongest first.

    A stem is dropped if a longer one matches the same texts, as it could only add false positives.
    """
    terms_udf = make_text_udf(
        examples.sparkSession,
        lambda texts: [
            _extract_terms(map(_extract_stems, _distinct_words(text))) for text in texts
        ],
        "array<string>",
    )

    def g_component(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, 2 * observed * log(observed / (col("texts") * expected_rate))
        ).otherwise(0)

    prior = n_toxic / n_total
    toxic_matches = col("toxic")
    g_statistic = g_component(toxic_matches, prior) + g_component(
        col("texts") - toxic_matches, 1 - prior
    )
    top_terms = (
        examples.select("label", terms_udf("text").alias("terms"))
        .select("label", explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("texts"), F.sum("label").alias("toxic"))
        .filter(
            (toxic_matches > col("texts") * prior) & (g_statistic >= MIN_CHI_SQUARED)
        )
        .orderBy(g_statistic.desc(), F.length("term").desc(), "term")
        .limit(max_terms)
        .collect()
    )
    redundant = {(_shorten_term(row.term), row.texts) for row in top_terms}
    return [row.term for row in top_terms if (row.term, row.texts) not in redundant]


def _shorten_term(term: str) -> str:
    stem, suffix, _ = term.partition(MULTI_MATCH_SUFFIX)
    return stem[:-1] + suffix


def _fit_logistic_regression(
    examples: list, swaps: list, n_terms: int, fairness: float, l1_penalty: float
) -> tuple[list[float], float]:
    """Run coordinate descent on log loss + fairness * squared swap deltas + l1_penalty * weights."""
    rows_by_term = defaultdict(list)
    swaps_by_term = defaultdict(list)
    for row, (term_indices, _, _) in enumerate(examples):
        for term in (*term_indices, n_terms):
            rows_by_term[term].append(row)
    for row, (removed, added, _) in enumerate(swaps):
        for term in (*removed, *added):
            swaps_by_term[term].append((row, 1 if term in added else -1))
    labels, sample_weights = np.array([example[1:] for example in examples], float).T
    swap_penalties = 2 * fairness * np.array([swap[2] for swap in swaps], float)
    columns = [
        (
            term,
            np.array(rows_by_term[term], int),
            *np.array(swaps_by_term[term], int).reshape(-1, 2).T,
        )
        for term in (n_terms, *range(n_terms))
    ]

    # The last weight is the bias, which is neither penalised nor bounded.
    weights = np.zeros(n_terms + 1)
    logits = np.zeros(len(examples))
    logit_deltas = np.zeros(len(swaps))
    for _ in range(COORDINATE_DESCENT_ITERATIONS):
        for term, rows, swap_rows, signs in columns:
            probs = _sigmoid(logits[rows])
            gradient = sample_weights[rows] @ (probs - labels[rows]) + l1_penalty * (
                term < n_terms
            )
            gradient += swap_penalties[swap_rows] @ (signs * logit_deltas[swap_rows])
            curvature = (
                sample_weights[rows] @ (probs * (1 - probs))
                + swap_penalties[swap_rows].sum()
            )
            min_step = max(-2.0, -weights[term]) if term < n_terms else -2.0
            step = min(2.0, max(min_step, -gradient / (curvature + 1e-3)))
            weights[term] += step
            logits[rows] += step
            logit_deltas[swap_rows] += step * signs
    return weights[:n_terms].tolist(), float(weights[n_terms])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
