"""Test helpers for writing and reading small extracts and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tramlake.definitions import load_sql_definition
from tramlake.model.schema import TABLES, column_types, to_ddl


def arrow_schema(table_name):
    """Return a table's declared columns as an Arrow schema."""
    ddl = to_ddl(column_types(table_name))
    for spark_syntax, duckdb_syntax in [
        ("array<struct<", "struct("),
        (">>", ")[]"),
        ("_ntz", ""),
    ]:
        ddl = ddl.replace(spark_syntax, duckdb_syntax)
    with duckdb.connect() as conn:
        conn.execute(f"CREATE TABLE declared ({ddl})")
        return conn.table("declared").to_arrow_table().schema


def write_rows(path, table_name, rows):
    """Write dict rows to one Parquet file, using placeholders for missing required columns."""
    schema = arrow_schema(table_name)
    required_columns = (
        [*TABLES[table_name].key, *TABLES[table_name].required]
        if table_name in TABLES
        else []
    )

    def make_placeholders(row_number):
        return {
            c: f"#{row_number}" if schema.field(c).type == pa.string() else row_number
            for c in required_columns
        }

    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [
        make_placeholders(row_number) | row for row_number, row in enumerate(rows, 1)
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_extract(extract_dir, **tables):
    """Write all twelve tables and return the directory. Omitted tables are written empty."""
    assert tables.keys() <= TABLES.keys()
    for table_name in TABLES:
        write_rows(
            Path(extract_dir) / f"{table_name}.parquet",
            table_name,
            tables.get(table_name, []),
        )
    return str(extract_dir)


def read_rows(extract_dir, table_name):
    """Read a table from an extract as a list of dicts."""
    return pq.read_table(Path(extract_dir) / f"{table_name}.parquet").to_pylist()


def connect_duckdb(extract_dir):
    """Open an in-process DuckDB connection with a view for each table in the extract."""
    conn = duckdb.connect()
    for table_name in TABLES:
        path = Path(extract_dir) / f"{table_name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        conn.read_parquet(str(file_pattern)).create_view(table_name)
    return conn


def run_query(extract_dir, sql):
    """Run a DuckDB query against an extract and return an Arrow table."""
    with connect_duckdb(extract_dir) as conn:
        return conn.sql(sql).to_arrow_table()


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=_sort_key
    )


def assert_matches_sql_definition(result_df, query_name, extract_dir):
    """Assert that the result has the same columns and rows as the named SQL definition."""
    expected = run_query(extract_dir, load_sql_definition(query_name))
    assert result_df.columns == expected.column_names
    assert_same_rows(collect_dicts(result_df), expected.to_pylist())


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match in any order, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"


def _sort_key(value):
    if isinstance(value, dict):
        keys_floats_last = sorted(
            value, key=lambda name: (isinstance(value[name], float), name)
        )
        return 1, [(name, _sort_key(value[name])) for name in keys_floats_last]
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    return (0, 0) if value is None else (1, value)


def _is_close(actual, expected):
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _is_close(actual[k], expected[k]) for k in actual
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return type(actual) is type(expected) and actual == expected
