"""Data quality predicates that are true for rows violating a declared constraint."""

import operator
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from tramlake.functions.clock import today
from tramlake.functions.text import is_full_match
from tramlake.model import constraints


@dataclass(frozen=True)
class Check:
    """A validation rule for a column of a table or nested array; `broken` flags violations."""

    table: str
    column: str
    rule: str
    broken: Column

    @property
    def columns(self) -> list[str]:
        """The columns referenced by the predicate."""
        if self.rule == "BAD_PERIOD":
            return [self.column, constraints.PERIODS[self.table][self.column]]
        if self.rule == "MISSING":
            return [self.column, *constraints.REQUIRED[self.table][self.column]]
        return [self.column]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def too_long(table: str, column: str) -> Column:
    """Flag strings that exceed the column's maximum length."""
    return expr(f"length({column}) > {constraints.MAX_LENGTHS[table][column]}")


def bad_id(column: str) -> Column:
    """Flag new rows whose ID is null or exceeds the maximum length."""
    return expr(f"{column} IS NULL OR length({column}) > {constraints.MAX_ID_LENGTH}")


def missing(table: str, column: str) -> Column:
    """Flag required values that are null. Empty strings do not count as missing."""
    conditions = [
        f"{condition_col} = '{value}'"
        for condition_col, value in constraints.REQUIRED[table][column].items()
    ]
    return expr(" AND ".join([f"{column} IS NULL", *conditions]))


def malformed(table: str, column: str) -> Column:
    """Flag strings that do not fully match the column's regex."""
    return ~is_full_match(col(column), constraints.PATTERNS[table][column])


def not_allowed(table: str, column: str) -> Column:
    """Flag statuses or types that do not exactly match an allowed value."""
    return ~col(column).isin(*constraints.ALLOWED_VALUES[table][column])


def out_of_range(table: str, column: str) -> Column:
    """Flag numbers outside the column's allowed range."""
    return expr(f"NOT ({column} {constraints.RANGES[table][column]})")


def reversed_period(table: str, start: str) -> Column:
    """Flag periods whose start is after their end."""
    return expr(f"{start} > {constraints.PERIODS[table][start]}")


def is_future_date(column: str, as_of: datetime) -> Column:
    """Flag dates later than the `as_of` date."""
    return col(column) > today(as_of)


def build_checks(
    *rules: str, as_of: datetime | None = None, only: Collection[str] | None = None
) -> list[Check]:
    """Build checks for the given rules, or for all rules if none are given.

    Covers all tables and nested arrays unless restricted by `only`. FUTURE_DATE requires `as_of`.
    """
    rule_specs = {
        "MISSING": (constraints.REQUIRED, missing),
        "TOO_LONG": (constraints.MAX_LENGTHS, too_long),
        "BAD_FORMAT": (constraints.PATTERNS, malformed),
        "NOT_ALLOWED": (constraints.ALLOWED_VALUES, not_allowed),
        "OUT_OF_RANGE": (constraints.RANGES, out_of_range),
        "BAD_PERIOD": (constraints.PERIODS, reversed_period),
        "FUTURE_DATE": (
            constraints.PAST_DATES,
            lambda _, column: is_future_date(column, as_of),
        ),
    }
    return [
        Check(table, column, rule, build_predicate(table, column))
        for rule, (columns_by_table, build_predicate) in rule_specs.items()
        if rule in rules or not rules
        for table, columns in columns_by_table.items()
        if only is None or table in only
        for column in columns
    ]
