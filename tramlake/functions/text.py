"""String expressions for names, message templates and regex matching."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, lit


def full_name() -> Column:
    """Concatenate the first and last name, separated by a space."""
    return expr("first_name || ' ' || last_name")


def fill_template(template: str) -> Column:
    """Replace each `{column}` placeholder with its value; return null if any value is null."""
    parts = []
    for literal_text, column, _, _ in Formatter().parse(template):
        parts.append(lit(literal_text))
        if column:
            parts.append(col(column).cast("string"))
    return concat(*parts)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check that the entire string matches. Unlike `$`, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")
