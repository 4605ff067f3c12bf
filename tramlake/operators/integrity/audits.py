"""Audit tables for rows that violate the declared constraints.

A violation identifies the table, the column (`list.field` for a nested list) and the row, by the
first column of its key. Duplicate deliveries of the same row are counted once.
"""

from collections.abc import Iterable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    struct,
    xxhash64,
)

from tramlake.functions import checks
from tramlake.functions.checks import Check
from tramlake.model.references import ENTITIES, MAIN_REFERENCES, Reference
from tramlake.model.schema import (
    LISTS,
    column_types,
    allows_duplicates,
    get_source_table,
    get_table_key,
    get_record_key,
)
from tramlake.plans.joins import union_all
from tramlake.plans.lineage import materialize
from tramlake.sources.tables import Tables

VIOLATION_COLUMNS = ["table_name", "column_name", "row_key"]
KEY_VALUE_COLUMNS = ["target", "text", "number"]

# Tables and lists whose ids come from feeds and forms, and so may contain duplicates.
PRIMARY_KEY_TABLES = (
    "trip",
    "stop_time",
    "ticket",
    "delay_log",
    "capacity_log",
    "vehicle_log",
    *[name for name, child in LISTS.items() if len(child.key) == 1],
)


def audit_columns(tables: Tables) -> DataFrame:
    """Count strings over their length limit (TOO_LONG) and nulls in required fields (MISSING)."""
    violations_df = find_violations(tables, checks.build_checks("TOO_LONG", "MISSING"))
    return _count_violations(
        violations_df, "table_name", "column_name", "rule", "row_key"
    )


def audit_formats(tables: Tables) -> DataFrame:
    """List the emails, phone numbers, licences and registrations that don't match their pattern."""
    return find_violations(tables, checks.build_checks("BAD_FORMAT")).select(
        *VIOLATION_COLUMNS, "bad_value"
    )


def audit_enums(tables: Tables) -> DataFrame:
    """Count the statuses and types that are not among their allowed values."""
    return _count_violations(
        find_violations(tables, checks.build_checks("NOT_ALLOWED")), *VIOLATION_COLUMNS
    )


def audit_ranges(tables: Tables) -> DataFrame:
    """Count the amounts, counts and percentages outside their allowed range."""
    return _count_violations(
        find_violations(tables, checks.build_checks("OUT_OF_RANGE")), *VIOLATION_COLUMNS
    )


def audit_dates(tables: Tables, as_of: datetime) -> DataFrame:
    """Count periods that end before they start (BAD_PERIOD) and future dates (FUTURE_DATE)."""
    rules = checks.build_checks("BAD_PERIOD", "FUTURE_DATE", as_of=as_of)
    return _count_violations(find_violations(tables, rules), *VIOLATION_COLUMNS, "rule")


def find_violations(tables: Tables, rules: Iterable[Check]) -> DataFrame:
    """Return one row per value that violates a rule, scanning each table or list once."""
    rules_by_table: dict[str, list[Check]] = {}
    for check in rules:
        rules_by_table.setdefault(check.table, []).append(check)
    return union_all(
        _scan_for_violations(tables, name, table_rules)
        for name, table_rules in rules_by_table.items()
    )


def audit_primary_keys(
    tables: Tables, table_names: Iterable[str] = PRIMARY_KEY_TABLES
) -> DataFrame:
    """List duplicate primary keys, with the number of distinct row `versions` for each.

    The first pass shuffles only a hash of each key. Keys and full rows are then compared exactly,
    but only for duplicate hashes, and only in the tables that have any.
    """
    key_columns = {name: get_record_key(name)[0] for name in table_names}
    hashes_df = union_all(
        tables.filled(name, column).selectExpr(
            f"{source_index} AS source", f"xxhash64({column}) AS hash"
        )
        for source_index, (name, column) in enumerate(key_columns.items())
    )
    duplicate_hashes_df = materialize(
        hashes_df.groupBy("source", "hash").count().filter("count > 1")
    )
    affected_sources = {
        row.source for row in duplicate_hashes_df.select("source").distinct().collect()
    }

    def count_rows_per_version(source_index: int, name: str) -> DataFrame:
        df = tables[name]
        table_hashes_df = duplicate_hashes_df.filter(col("source") == source_index)
        key_expr = f"cast({key_columns[name]} AS string) AS key_value"
        return (
            df.join(
                table_hashes_df, xxhash64(key_columns[name]) == col("hash"), "left_semi"
            )
            .groupBy(*df.columns)
            .count()
            .selectExpr(
                f"'{_qualify_table_name(name)}' AS table_name", key_expr, "count"
            )
        )

    return (
        union_all(
            count_rows_per_version(i, list(key_columns)[i])
            for i in affected_sources or {0}
        )
        .groupBy("table_name", "key_value")
        .agg(F.sum("count").alias("occurrences"), count("*").alias("versions"))
        .filter("key_value IS NOT NULL AND occurrences > 1")
    )


def audit_foreign_keys(
    tables: Tables, references: Iterable[Reference] = MAIN_REFERENCES
) -> DataFrame:
    """Count orphaned foreign keys. A foreign key with a null in any of its columns is valid.

    Each table is scanned twice. The first pass shuffles only its distinct primary and foreign keys.
    The second selects the rows that reference one of the few missing keys.
    """
    references = list(references)
    targets = list(dict.fromkeys(reference.target for reference in references))
    foreign_keys = [
        _KeySource(
            r.table,
            r.columns,
            targets.index(r.target),
            _qualify_column_name(r.table, r.columns[0]),
        )
        for r in references
    ]
    primary_keys = [
        _KeySource(entity.table, entity.key, target_index, where=entity.where)
        for target_index, entity in enumerate(map(ENTITIES.get, targets))
    ]
    missing_keys_df = materialize(
        _extract_key_values(tables, foreign_keys + primary_keys)
        .groupBy(*KEY_VALUE_COLUMNS)
        .agg(bool_or(isnull("column_name")).alias("exists"))
        .filter("NOT exists")
    )
    return _count_violations(
        _extract_key_values(tables, foreign_keys).join(
            missing_keys_df, KEY_VALUE_COLUMNS, "left_semi"
        ),
        *VIOLATION_COLUMNS,
    )


class _KeySource(NamedTuple):
    """Columns that form a foreign key to `target` if `label` is set, otherwise its primary key."""

    table: str
    columns: tuple[str, ...]
    target: int
    label: str | None = None
    where: str = "true"

    def sql(self, prefix: str = "") -> str:
        """Build a SQL struct of the label and key. A key is a string, a bigint, or one of each."""
        types = column_types(self.table)
        key_exprs = {"string": "''", "bigint": "0L"} | {
            types[c]: prefix + c for c in self.columns
        }
        label_expr = f"'{self.label}'" if self.label else "string(NULL)"
        return f"""struct(if({self.where}, {self.target}, NULL) AS target, {label_expr} AS column_name,
            {key_exprs["string"]} AS text, {key_exprs["bigint"]} AS number)"""


def _extract_key_values(tables: Tables, key_sources: list[_KeySource]) -> DataFrame:
    """Return one row per fully non-null key, scanning each table and its nested lists once."""
    keys_by_table: dict[str, list[_KeySource]] = {}
    for key_source in key_sources:
        source_table = (
            get_source_table(key_source.table)
            if tables.is_nested(key_source.table)
            else key_source.table
        )
        keys_by_table.setdefault(source_table, []).append(key_source)

    def scan_table(source_table: str, table_keys: list[_KeySource]) -> DataFrame:
        array_exprs = [
            f"array({', '.join(k.sql() for k in table_keys if k.table == source_table)})"
        ]
        nested_fields = {}
        for nested in (
            key_source for key_source in table_keys if key_source.table != source_table
        ):
            nested_fields.setdefault(nested.table, []).extend(nested.columns)
            array_exprs.append(
                f"coalesce(transform({nested.table}, e -> {nested.sql('e.')}), array())"
            )
        keys_expr = (
            f"concat({', '.join(array_exprs)})" if nested_fields else array_exprs[0]
        )
        return tables.narrowed(source_table, nested_fields).selectExpr(
            *_provenance_exprs(source_table), f"inline({keys_expr})"
        )

    return union_all(scan_table(*item) for item in keys_by_table.items()).dropna(
        subset=KEY_VALUE_COLUMNS
    )


def _scan_for_violations(tables: Tables, name: str, rules: list[Check]) -> DataFrame:
    df = tables.fields(name, *[column for check in rules for column in check.columns])
    check_results = [
        struct(
            lit(_qualify_column_name(name, check.column)).alias("column_name"),
            lit(check.rule).alias("rule"),
            col(check.column).cast("string").alias("bad_value"),
            check.broken.alias("broken"),
        )
        for check in rules
    ]
    return (
        df.filter(checks.any_of(check.broken for check in rules))
        .select(*map(expr, _provenance_exprs(name)), inline(array(*check_results)))
        .filter("broken")
    )


def _provenance_exprs(name: str) -> list[str]:
    return [
        f"'{get_source_table(name)}' AS table_name",
        f"cast({get_table_key(name)[0]} AS string) AS row_key",
        f"{allows_duplicates(name)} AS may_be_copy",
    ]


def _qualify_column_name(name: str, column: str) -> str:
    return f"{name}.{column}" if name in LISTS else column


def _qualify_table_name(name: str) -> str:
    return f"{get_source_table(name)}.{name}" if name in LISTS else name


def _count_violations(violations_df: DataFrame, *columns: str) -> DataFrame:
    return violations_df.groupBy(*columns).agg(
        expr("if(any(may_be_copy), 1, count(*)) AS violations")
    )
