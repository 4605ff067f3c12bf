"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import duckdb
import pyarrow as pa

from tests.extracts import assert_same_rows, collect_dicts
from tramlake.definitions import load_sql_definition

SYLLABLES = {
    "en": "the ing wh ed ou st er an ly th".split(),
    "de": "sch ung ei ß keit ü ver tz pf ch".split(),
    "es": "ción ñ ado rr ue ll os í ez ja".split(),
}
COLUMNS = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """
    row row_key group size words lines score label kept count rank length offset piece ids node
    digest target epochs cut_key is_whole removed features lot found nearest odd.name
""".split()


def generate_text(seed, num_words=80, lang="en"):
    """Generate deterministic multi-line text from synthetic words."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [16, 1, 2, 1], k=num_words)
    parts = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) + sep
        for sep in separators
    )
    return "".join(parts).strip()


def split_words(text):
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def create_corpus(spark, rows, clashing=False):
    """Create a three-partition DataFrame from `(doc_id, text[, lang[, source]])` tuples."""
    records = [
        {"lang": "en", "source": "web"} | dict(zip(COLUMNS.names, row)) for row in rows
    ]
    table = pa.Table.from_pylist(records, COLUMNS)
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def edge_case_rows():
    """Return rows covering nulls, empty and very long texts, ties, and duplicate rows and ids."""
    duplicate_row = (7, generate_text("twice"), "en", "web")
    return [
        (None, generate_text("unnamed"), "en", "web"),
        (None, generate_text("shared"), None, None),
        (None, None, None, None),
        (1, None, "en", "web"),
        (2, "", "en", None),
        (3, " \t\r\n\v\f", None, "web"),
        (4, generate_text("long", 30_000), "en", "books"),
        (5, "x" * 150_000, "en", "web"),
        (6, generate_text("shared"), "en", "web"),
        duplicate_row,
        duplicate_row,
        (8, generate_text("one text"), "en", "web"),
        (8, generate_text("another text", lang="de"), "de", "web"),
        (9, "É\u00a0\U0001f68b\x00 İ 12 <|endoftext|> ^", "es", ""),
        (-(2**63), "Word", "en", "web"),
        (2**63 - 1, "word", "en", "web"),
    ]


def assert_matches_sql(result_df, query_name, corpus_dir):
    """Assert that the columns and rows match the named SQL definition run on the corpus."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(load_sql_definition(query_name)).to_arrow_table()
    assert result_df.columns == expected.column_names
    assert_same_rows(collect_dicts(result_df), expected.to_pylist())
