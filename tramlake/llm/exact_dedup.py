"""Exact deduplication by content-defined chunk recipes, in built-in functions only.

A text is cut where its own content says so, which gives a passage the same chunks in any document.
Chunks are deduplicated to identifiers, and a text's *recipe* is the list of its identifiers. Two
texts are equal exactly if their recipes are. Each task sends a distinct chunk once, to verify its
identifier. All later steps move recipes, and no step moves a document.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from tramlake.llm.documents import filter_kept_documents, row_key, text_or_empty
from tramlake.plans.joins import lookup
from tramlake.plans.lineage import materialize
from tramlake.session import apply_adaptive_defaults

# A unit runs to the next full stop or line break, or for 1024 characters. A chunk ends with a unit
# whose hash is a multiple of the first number, or once it has the second number of units.
SEGMENT_PATTERN = r"(?s)[^.\n]{0,1023}."
MEAN_CHUNK_SEGMENTS = 16
MAX_CHUNK_SEGMENTS = 1024

Fingerprint = Callable[[Column], Column]


def exact_duplicates(docs: DataFrame, fingerprint: Fingerprint = xxhash64) -> DataFrame:
    """Per row: `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256`, `n_chunks`, `row_key`.

    Texts are equal if they are identical after lower-casing A-Z, and null equals empty. Of equal
    texts the largest id is kept, where null is the smallest. A repeated row counts each time, and
    each repeat gets the same result. No `fingerprint`, however weak, can merge unequal texts.
    """
    recipes = materialize(build_chunk_recipes(docs, fingerprint))
    rank = struct("row_key.doc_id", "row_key.text_hash")
    groups = recipes.groupBy("recipe").agg(
        F.max(rank).alias("keeper"), F.sum("repeats").alias("group_size")
    )
    return (
        lookup(recipes, groups, ["recipe"], "inner")
        .withColumn("repeat", explode(sequence(lit(1), "repeats")))
        .select(
            "row_key.doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (rank == col("keeper")).alias("kept"),
            lower(F.hex("sha256")).alias("text_sha256"),
            size("recipe").alias("n_chunks"),
            "row_key",
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row, with all its columns, of each group of equal texts: that with the largest id."""
    return filter_kept_documents(docs, exact_duplicates(docs))


def build_chunk_recipes(
    docs: DataFrame, fingerprint: Fingerprint = xxhash64
) -> DataFrame:
    """Per distinct row: its `row_key`, `sha256`, `recipe` and number of `repeats`.

    A chunk's identifier is its fingerprint, once the distinct chunks show that no other has the
    same. The few chunks that do share one are identified by their content as well.
    """
    apply_adaptive_defaults(docs.sparkSession)
    marked = chunk_documents(docs).withColumn("fingerprint", fingerprint(col("chunk")))
    distinct = marked.select("fingerprint", "chunk").distinct()
    ambiguous = materialize(distinct.groupBy("fingerprint").count().filter("count > 1"))
    content = when(isnotnull("count"), col("chunk")).alias("content")
    entry = struct("position", struct("fingerprint", content).alias("identifier"))
    return (
        marked.join(ambiguous, "fingerprint", "left")
        .select("row_key", "sha256", entry.alias("entry"))
        .groupBy("row_key", "sha256")
        .agg(
            sort_array(collect_set("entry"))["identifier"].alias("recipe"),
            count_if(col("entry.position") == 0).alias("repeats"),
        )
    )


def chunk_documents(docs: DataFrame) -> DataFrame:
    """The lower-cased texts as `row_key`, `sha256`, `position`, `chunk`. An empty one has one."""
    text = col("text")
    units = col("units")
    ends = col("ends")

    def end_after(unit: Column, index: Column) -> Column:
        return when(
            (F.hash(unit) % MEAN_CHUNK_SEGMENTS == 0) & (index + 1 < size(units)),
            index + 1,
        )

    def chunks_up_to(end: Column, index: Column) -> Column:
        first = coalesce(get(ends, index - 1), lit(0))
        return transform(
            sequence(first, greatest(first, end - 1), lit(MAX_CHUNK_SEGMENTS)),
            lambda at: concat_ws(
                "", F.slice(units, at + 1, least(end - at, lit(MAX_CHUNK_SEGMENTS)))
            ),
        )

    inner_ends = array_compact(transform(units, end_after))
    in_order = flatten(transform(ends, chunks_up_to))
    return (
        docs.select(
            row_key().alias("row_key"), _lower_ascii(text_or_empty()).alias("text")
        )
        .select(
            "row_key",
            unhex(sha2(text, 256)).alias("sha256"),
            regexp_extract_all(text, lit(SEGMENT_PATTERN), 0).alias("units"),
        )
        .withColumn("ends", array_append(inner_ends, size(units)))
        .select(
            "row_key", "sha256", posexplode_outer(in_order).alias("position", "chunk")
        )
    )


def _lower_ascii(text: Column) -> Column:
    """`lower` is many times faster than `translate`, but would also change other letters."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)
