"""Shared helpers for corpus operators: word splitting, row keys and deterministic sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tramlake.plans.lineage import materialize

# Words are delimited by ASCII whitespace, matching `bytes.split`.
WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"

# A hash table of this many row keys takes about 60 MB.
MAX_BROADCAST_KEYS = 500_000


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def words(text: Column) -> Column:
    """Split the text into an ordered array of words."""
    return regexp_extract_all(text, lit(f"{NON_WHITESPACE}+"), 0)


def has_word(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return text.rlike(NON_WHITESPACE)


def row_key() -> Column:
    """Build a row key that tolerates null or duplicate ids. Keys sort by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )


def broadcast_if_small(keys: DataFrame, size: Column | None = None) -> DataFrame:
    """Broadcast a materialized table of row keys if it is small enough, to avoid shuffling text.

    Each row counts as `size` keys. Above `MAX_BROADCAST_KEYS`, a join shuffles the text once.
    """
    n_keys = keys.count() if size is None else keys.agg(F.sum(size)).first()[0] or 0
    return broadcast(keys) if n_keys <= MAX_BROADCAST_KEYS else keys


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter documents by a table of `row_key` and `kept`, and deduplicate them by row key.

    Only rejected or duplicate keys are joined, so the text is not shuffled when there are few.
    """
    affected = materialize(
        keep_flags.groupBy("row_key")
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .filter("rows > 1 OR NOT kept")
    )
    keyed = docs.select(row_key().alias("row_key"), struct("*").alias("row"))
    unaffected = keyed.join(broadcast_if_small(affected), "row_key", "left_anti")
    duplicates = keyed.join(
        broadcast_if_small(affected.filter("kept")), "row_key", "left_semi"
    )
    return unaffected.union(duplicates.dropDuplicates(["row_key"])).select("row.*")


def lot(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Sample the `limit` rows with the lowest key hashes, sorting only about twice that many."""
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(lot(*keys) < fraction).orderBy(lot(*keys), *df.columns).limit(limit)
    )
