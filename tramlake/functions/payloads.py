"""Strict parsing of raw JSON payloads and their date and numeric fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    sha2,
    when,
)

from tramlake.functions.text import is_full_match

# Disable non-standard syntax that Spark's JSON parser accepts by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
UNSIGNED_PATTERN = r"[0-9]+(\.[0-9]+)?"
SIGNED_PATTERN = rf"-?{UNSIGNED_PATTERN}"


def json_object(payload: Column) -> Column:
    """Parse the payload as a string map, returning null unless it is exactly one JSON object.

    A map distinguishes an omitted key from an explicit null. Spark ignores trailing content after
    the first value, so the payload is wrapped in an array where a sentinel must directly follow it.
    The sentinel is the payload's own hash, so it cannot appear in the payload.
    """
    sentinel = sha2(payload, 256)
    wrapped = concat(lit("["), payload, lit(', {"'), sentinel, lit('": null}]'))
    parsed = from_json(wrapped, "array<map<string,string>>", STRICT_JSON)
    return when(map_contains_key(get(parsed, 1), sentinel), get(parsed, 0))


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string, returning null if it is malformed or not a valid date."""
    return when(is_full_match(text, DATE_PATTERN), text.try_cast("date"))


def parse_decimal(
    text: Column, decimal_type: str, pattern: str = SIGNED_PATTERN
) -> Column:
    """Parse a plain decimal string as `decimal_type`, rounding half away from zero.

    Returns null on malformed input or overflow.
    """
    return when(is_full_match(text, pattern), text.try_cast(decimal_type))
