"""Nearest-centroid language identification, with multiple centroids per language.

Each text is encoded as an L2-normalized TF-IDF vector of letter n-grams. Each language's examples
are clustered so that its registers and scripts get separate centroids. A text is assigned the
language of the centroid with the highest cosine similarity, unless it falls outside the radius
fitted to that centroid's training examples.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    map_from_arrays,
    row_number,
    when,
)

from tramlake.llm.documents import lot
from tramlake.llm.workers import (
    normalize_letters,
    prepare_executors,
    make_text_udf,
    utf8,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3

# N-grams are hashed into 2 ** HASH_BITS dimensions by Fibonacci hashing: the multiplier is an odd
# number close to 2^32 divided by the golden ratio.
HASH_BITS = 14
DIMENSIONS = 1 << HASH_BITS
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Limits the size of the broadcast model, where each centroid takes 64 kB.
MAX_LANGUAGES = 500
KMEANS_ITERATIONS = 10


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights, plus each centroid's language, unit vector and maximum accepted distance."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    radii: np.ndarray

    def identify(self, text: bytes) -> tuple[str, float, bool]:
        """Return the nearest language, its cosine similarity, and whether the match is rejected."""
        vector = _tfidf_vector(text, self.idf)
        if not self.languages or not vector.any():
            return UNDETERMINED, 0.0, True
        similarities = self.centroids @ vector
        nearest = similarities.argmax()
        similarity = min(float(similarities[nearest]), 1.0)
        return (
            self.languages[nearest],
            similarity,
            bool(1 - similarity > self.radii[nearest]),
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `nearest` language, `cosine` score, `rejected` and `language`.

    `language` is the nearest language, or "und" if it was rejected as too distant. Null texts and
    texts without letters are rejected with `cosine` 0 and `nearest` "und", as are all texts if the
    model has no languages. Ties go to the first language in code point order. Rows are classified
    by text alone, so null or duplicate ids pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    identify_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: [broadcast_model.value.identify(text) for text in texts],
        "nearest string, cosine double, rejected boolean",
    )
    return (
        docs.select("doc_id", identify_udf("text").alias("found"))
        .select("doc_id", "found.*")
        .withColumn(
            "language", when(col("rejected"), UNDETERMINED).otherwise(col("nearest"))
        )
    )


def train_language_identifier(
    docs: DataFrame,
    n_clusters: int = 4,
    per_language: int = 1000,
    coverage: float = 0.99,
) -> LanguageModel:
    """Train on the rows with a non-null `lang` and at least one letter in `text`.

    Document frequencies use all such rows. For each language, up to `n_clusters` centroids are
    fitted on a sample of at most `per_language` distinct texts. A centroid's radius is the
    `coverage` quantile of its examples' distances, plus a quarter of the gap to the maximum
    possible distance. Raises ValueError if there are more than `MAX_LANGUAGES` languages.
    """
    spark = docs.sparkSession
    prepare_executors(spark)
    labelled = docs.filter("lang IS NOT NULL").select(
        "lang", utf8("text").alias("text")
    )
    counts = labelled.groupBy("lang").agg(approx_count_distinct("text").alias("texts"))
    counts = dict(counts.limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} values")
    idf = _inverse_document_frequencies(labelled)

    def to_sparse_vectors(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        vectors = (_tfidf_vector(text, idf) for text in texts)
        return [(np.flatnonzero(v).astype(np.int32), v[v != 0]) for v in vectors]

    def fit_centroids(sample: pa.Table) -> pa.Table:
        centroids, radii = _fit_spherical_kmeans(
            _to_dense_vectors(sample.sort_by("lot")), n_clusters, coverage
        )
        return pa.table(
            [sample["lang"][: len(radii)], list(centroids), radii], names=columns
        )

    columns = ["lang", "centroid", "radius"]
    tfidf_udf = make_text_udf(
        spark, to_sparse_vectors, "places array<int>, weights array<float>"
    )
    count_map = map_from_arrays(
        lit([*counts]).cast("array<string>"), lit([*counts.values()])
    )
    centroid_rows = sorted(
        labelled.withColumn("lot", lot("text"))
        .filter(col("lot") * count_map[col("lang")].cast("long") < 1.5 * per_language)
        .select("lang", "lot", tfidf_udf("text").alias("vector"))
        .filter("size(vector.places) > 0")
        .dropDuplicates(["lang", "lot"])
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("lot"))
        )
        .filter(col("place") <= per_language)
        .select("lang", "lot", "vector.*")
        .groupBy("lang")
        .applyInArrow(
            fit_centroids, "lang string, centroid array<float>, radius double"
        )
        .collect()
    )
    return LanguageModel(
        idf,
        [row.lang for row in centroid_rows],
        np.array([row.centroid for row in centroid_rows], np.float32),
        np.array([row.radius for row in centroid_rows]),
    )


def _count_ngrams(text: bytes) -> np.ndarray:
    """Count the n-grams in each hash bucket, with a single space around every word."""
    space = np.array([ord(" ")], np.uint32)
    padded = np.concatenate([space, normalize_letters(text), space])
    is_letter = padded != space
    characters = np.concatenate([space, padded[1:][is_letter[1:] | is_letter[:-1]]])
    hashes = [characters * HASH_MULTIPLIER]
    for length in range(1, MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + characters[length:]) * HASH_MULTIPLIER)
    hashes[0] = hashes[0][characters != space]
    return np.bincount(
        np.concatenate(hashes) >> np.uint32(32 - HASH_BITS), minlength=DIMENSIONS
    )


def _tfidf_vector(text: bytes, idf: np.ndarray) -> np.ndarray:
    """Return a unit TF-IDF vector, using square-root counts so no repeated word dominates."""
    vector = np.sqrt(_count_ngrams(text).astype(np.float32)) * idf
    return vector / (np.linalg.norm(vector) or np.float32(1))


def _inverse_document_frequencies(labelled: DataFrame) -> np.ndarray:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last element counts the documents with at least one n-gram.
        counts = np.zeros(DIMENSIONS + 1, np.int64)
        for text in (text for batch in batches for text in batch["text"].to_pylist()):
            present = _count_ngrams(text) > 0
            counts[:-1] += present
            counts[-1] += present.any()
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["place", "texts"]
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_documents, "place long, texts long"
    )
    doc_counts = np.zeros(DIMENSIONS + 1)
    for index, total in partial_counts.groupBy("place").sum("texts").collect():
        doc_counts[index] = total
    return (1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))).astype(np.float32)


def _to_dense_vectors(sample: pa.Table) -> np.ndarray:
    vectors = np.zeros((len(sample), DIMENSIONS), np.float32)
    for vector, indices, weights in zip(vectors, sample["places"], sample["weights"]):
        vector[indices.values.to_numpy()] = weights.values.to_numpy()
    return vectors


def _fit_spherical_kmeans(
    vectors: np.ndarray, n_clusters: int, coverage: float
) -> tuple[np.ndarray, list[float]]:
    """Run spherical k-means, seeded with the first vectors, and return the centroids and radii."""
    centroids = vectors[:n_clusters]
    for _ in range(KMEANS_ITERATIONS):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        membership = np.unique(nearest)[:, None] == nearest
        sums = membership.astype(np.float32) @ vectors
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    distances = 1 - centroids @ vectors.T
    quantiles = [
        float(np.quantile(row[mask], coverage))
        for row, mask in zip(distances, membership)
    ]
    return centroids, [distance + (1 - distance) / 4 for distance in quantiles]
