"""Near-duplicate detection using MinHash LSH with tensored banding.

Each text gets m small bands of minhashes, and every *pair* of bands is the key of one hash table.
About 200 tables of six hashes therefore need about 60 minhashes instead of 1,200 (Andoni and
Indyk, 2006). Texts that share a bucket in any table are candidates, and every match is verified
against the full shingle sets.

Buckets are never capped or expanded into all their pairs:

1. Exact duplicates are collapsed into one node before any comparison.
2. A bucket of two is verified directly. Larger buckets that share their less frequent band are
   grouped into a `district`, so a text belongs to at most m districts.
3. Each district member is compared with the district's most representative member. This connects
   a cluster of near-duplicates with about one comparison per member.
4. Members still outside a district's largest component are compared with the whole district, in
   tiles of bounded size, using a bitmap filter with no false negatives. The closest candidates are
   verified first, and the limit grows on each pass until no remaining pair could merge two
   components.
"""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from tramlake.llm.documents import filter_kept_documents, row_key, broadcast_if_small
from tramlake.llm.shingles import Similarity
from tramlake.llm.workers import make_text_udf
from tramlake.plans.components import label_components
from tramlake.plans.joins import semi_join, lookup
from tramlake.plans.lineage import materialize

# Approximate number of rows on each side of a tile.
TILE_ROWS = 2000
# Initial candidate limit per member in a tile, and the factor it grows by on each later pass.
PARTNERS = 32

log = logging.getLogger(__name__)


def near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `row_key` for each row.

    `component_id` is the smallest id in the connected component, and that row is marked `kept`.
    Null texts and texts without words match nothing. Null ids sort last. Duplicate rows get the
    same result, and rows that share only their id are treated as separate documents.
    """
    sketch_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: [similarity.sketch(text) for text in texts],
        "digest binary, n_shingles long, collections array<long>",
    )
    sketched = docs.select(
        row_key().alias("row_key"), sketch_udf("text").alias("sketch")
    )
    sketches = materialize(sketched.select("row_key", "sketch.*"))
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("row_key").alias("row_key"), first("collections").alias("collections")
        )
        .withColumn("node", monotonically_increasing_id())
    )
    components = _find_components(docs, nodes, similarity)
    labelled = _with_component(nodes.select("node", "digest", "row_key"), components)
    canonical_keys = labelled.groupBy("component").agg(F.min("row_key").alias("keeper"))
    by_digest = lookup(labelled, canonical_keys, ["component"], "inner").select(
        "digest", "keeper"
    )
    canonical_key = coalesce("keeper", "row_key")
    return sketches.join(by_digest, "digest", "left").select(
        "row_key.doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == col("row_key")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, with all its columns."""
    return filter_kept_documents(docs, near_duplicates(docs, similarity))


def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the connected `component` of every `node` that has a verified match."""
    bucket_pairs, district_members = _build_lsh_buckets(
        _find_shared_bands(nodes), similarity
    )
    members = materialize(_with_centres(district_members))
    node_ids = members.select("node").union(
        bucket_pairs.selectExpr("explode(array(node, partner))")
    )
    texts = materialize(
        _load_node_texts(docs, semi_join(nodes, node_ids, "node"), similarity)
    )
    size_cols = ("n_shingles", "centre.n_shingles")
    centre_pairs = (
        members.filter(similarity.reaches(least(*size_cols), greatest(*size_cols)))
        .filter("node != centre.node")
        .selectExpr("node", "centre.node AS partner")
    )
    components = _label_components(
        _verify_pairs(bucket_pairs.union(centre_pairs), texts, similarity)
    )
    districts = members.select("district", "node")
    max_candidates = PARTNERS
    while True:
        labelled = materialize(_with_component(districts, components))
        pairs = materialize(
            _find_candidate_pairs(labelled, texts, similarity, max_candidates)
        )
        edges = _verify_pairs(pairs, texts, similarity)
        if not edges.isEmpty():
            components = _label_components(edges.union(components))
        truncated = pairs.filter("has_more")
        if truncated.isEmpty():
            return components
        log.info(
            "some members have over %d possible partners; screening them again",
            max_candidates,
        )
        districts = semi_join(labelled.drop("component"), truncated, "district")
        max_candidates *= PARTNERS


def _find_shared_bands(nodes: DataFrame) -> DataFrame:
    """Return each node's `shared` bands, most frequent first, and their total count, `typicality`.

    A band unique to one text cannot be part of a shared bucket key, so this filters out most texts.
    """
    bands = nodes.select(
        "node", "n_shingles", explode("collections").alias("collection")
    )
    shared_bands = bands.groupBy("collection").count().filter("count > 1")
    sorted_bands = sort_array(collect_list(struct("count", "collection")), asc=False)
    return materialize(
        lookup(bands, shared_bands, ["collection"], "inner")
        .groupBy("node", "n_shingles")
        .agg(
            sorted_bands["collection"].alias("shared"),
            F.sum("count").alias("typicality"),
        )
        .filter("size(shared) > 1")
    )


def _build_lsh_buckets(
    node_bands: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return similarly sized pairs from two-node buckets, and the members of each `district`.

    A bucket is keyed by a district and a more frequent band. Keys are only aggregated, so a hot
    bucket produces one row per task. A node belongs to a district only if at least one of its
    buckets there has more than two members.
    """
    bands = node_bands.selectExpr("*", "posexplode(shared) AS (buckets, district)")
    is_similar_size = similarity.reaches(F.min("n_shingles"), F.max("n_shingles"))
    endpoints = array(F.min("node"), F.max("node"))
    small_buckets = materialize(
        bands.withColumn("commoner", expr("explode(slice(shared, 1, buckets))"))
        .groupBy("district", "commoner")
        .agg(
            count("*").alias("members"),
            endpoints.alias("ends"),
            is_similar_size.alias("alike"),
        )
        .filter("members <= 2")
        .groupBy("district", "ends", "alike")
        .count()
    )
    bucket_pairs = small_buckets.filter("alike").selectExpr(
        "ends[0] AS node", "ends[1] AS partner"
    )
    small_bucket_counts = (
        small_buckets.withColumn("node", explode(array_distinct("ends")))
        .groupBy("district", "node")
        .agg(F.sum("count").alias("small_buckets"))
    )
    district_members = (
        bands.join(small_bucket_counts, ["district", "node"], "left")
        .filter("buckets > coalesce(small_buckets, 0)")
        .select("district", "node", "n_shingles", "typicality")
    )
    return bucket_pairs.filter("node != partner"), materialize(district_members)


def _with_centres(members: DataFrame) -> DataFrame:
    """Add each district's `centre` and deduplicate districts with identical members."""
    centres = (
        members.groupBy("district")
        .agg(
            F.max(struct("typicality", "node", "n_shingles")).alias("centre"),
            bit_xor(xxhash64("node")).alias("membership"),
        )
        .groupBy("centre", "membership")
        .agg(F.min("district").alias("district"))
    )
    return members.join(centres, "district")


def _load_node_texts(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the `text`, `n_shingles` and `bitmap` of each `node`."""
    bitmap_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: [similarity.bitmap(text) for text in texts],
        "binary",
    )
    node_keys = materialize(nodes.select("row_key", "node", "n_shingles"))
    return (
        docs.select(row_key().alias("row_key"), "text")
        .join(broadcast_if_small(node_keys), "row_key")
        .dropDuplicates(["row_key"])
        .select("node", "text", "n_shingles", bitmap_udf("text").alias("bitmap"))
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the (`node`, `partner`) pairs whose full shingle sets meet the threshold."""
    is_match_udf = make_text_udf(
        pairs.sparkSession,
        lambda *batches: list(map(similarity.links, *batches)),
        "boolean",
    )
    partner_texts = texts.selectExpr("node AS partner", "text AS other")
    return materialize(
        pairs.selectExpr(
            "least(node, partner) AS node", "greatest(node, partner) AS partner"
        )
        .distinct()
        .transform(lookup, texts.select("node", "text"), ["node"], "inner")
        .transform(lookup, partner_texts, ["partner"], "inner")
        .filter(is_match_udf("text", "other"))
        .select("node", "partner")
    )


def _label_components(edges: DataFrame) -> DataFrame:
    return materialize(label_components(edges).toDF("node", "component"))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    component = coalesce("component", "node")
    return df.join(components, "node", "left").withColumn("component", component)


def _find_candidate_pairs(
    members: DataFrame, texts: DataFrame, similarity: Similarity, max_candidates: int
) -> DataFrame:
    """Return candidate pairs that could merge two components within a district.

    Every such pair includes an outsider: a member not in the district's largest component. Each
    tile compares one block of outsiders with one block of all members. `has_more` flags nodes
    whose candidates in a tile were truncated to `max_candidates`.
    """
    split_districts = (
        members.groupBy("district", "component")
        .count()
        .groupBy("district")
        .agg(
            F.max(struct("count", "component")).alias("main"),
            F.sum("count").alias("total"),
        )
        .filter("main.count < total")
        .selectExpr(
            "district",
            "main.component AS main",
            f"ceil((total - main.count) / {TILE_ROWS}) AS rows",
            f"ceil(total / {TILE_ROWS}) AS columns",
        )
    )
    tiles_expr = """inline(concat(
        transform(sequence(0, rows - 1), n ->
            struct(n AS row, pmod(xxhash64(node), columns) AS column, false AS is_outsider)),
        transform(filter(sequence(0, columns - 1), n -> component != main), n ->
            struct(pmod(xxhash64(node), rows) AS row, n AS column, true AS is_outsider))
    ))"""

    def find_candidates(tile: pa.Table) -> pa.Table:
        return _find_tile_candidates(tile, similarity, max_candidates)

    return (
        lookup(members, split_districts, ["district"], "inner")
        .join(texts.drop("text"), "node")
        .selectExpr("district", "node", "component", "n_shingles", "bitmap", tiles_expr)
        .groupBy("district", "row", "column")
        .applyInArrow(
            find_candidates, "district long, node long, partner long, has_more boolean"
        )
    )


def _find_tile_candidates(
    tile: pa.Table, similarity: Similarity, max_candidates: int
) -> pa.Table:
    """Return each outsider's closest candidates in other components that pass the bitmap filter."""
    component, size, is_outsider = (
        tile[name].to_numpy() for name in ("component", "n_shingles", "is_outsider")
    )
    bitmaps = [
        np.frombuffer(bitmap, np.uint64) for bitmap in tile["bitmap"].to_pylist()
    ]
    widths = np.array([len(bitmap) for bitmap in bitmaps])
    folded_by_width = {}
    pairs: list[tuple[int, int, bool]] = []
    for row in np.flatnonzero(is_outsider):
        size_mask = similarity.reaches(
            np.minimum(size, size[row]), np.maximum(size, size[row])
        )
        candidates = np.flatnonzero(
            size_mask & ~is_outsider & (component != component[row])
        )
        if not len(candidates):
            continue
        width = min(widths[row], widths[candidates].min())
        if width not in folded_by_width:
            folded_by_width[width] = _fold_bitmaps(bitmaps, width)
        indices, bits = folded_by_width[width]
        hamming = np.bitwise_count(bits[indices[candidates]] ^ bits[indices[row]]).sum(
            1, np.int64
        )
        total_size = size[candidates] + size[row]
        may_match = similarity.reaches(total_size - hamming, total_size + hamming)
        closest = candidates[may_match][np.argsort((hamming / total_size)[may_match])]
        pairs += [
            (row, other, len(closest) > max_candidates)
            for other in closest[:max_candidates]
        ]
    rows, candidates, has_more = np.array(pairs, np.int64).reshape(-1, 3).T
    columns = [
        tile["district"].take(rows),
        tile["node"].take(rows),
        tile["node"].take(candidates),
    ]
    return pa.table(
        [*columns, has_more > 0], ["district", "node", "partner", "has_more"]
    )


def _fold_bitmaps(
    bitmaps: list[np.ndarray], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """XOR-fold bitmaps to `width`, skipping narrower ones; return (output indices, bitmaps)."""
    chunked = [bitmap.reshape(-1, width) for bitmap in bitmaps if len(bitmap) >= width]
    indices = np.cumsum([len(bitmap) >= width for bitmap in bitmaps]) - 1
    return indices, np.array([np.bitwise_xor.reduce(chunks) for chunks in chunked])
