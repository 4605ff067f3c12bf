"""Deterministic arithmetic that is unaffected by row order or floating-point noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    try_divide,
    when,
)

MONEY_TYPE = "decimal(18,2)"

# Sum ratios at 18 decimal places and round their means to 12. This preserves real differences
# while discarding the representation error of doubles.
STABLE_SUM_TYPE = "decimal(38,18)"
MEAN_DECIMAL_PLACES = 12


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def at_least_one(count: Column | str) -> Column:
    """Clamp the count to a minimum of 1; null also becomes 1."""
    return greatest(count, lit(1))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Compute a ratio in one double-precision division; null if the denominator is 0 or null."""
    quotient = try_divide(numerator.cast("double"), denominator.cast("double"))
    return quotient + 0.0  # Normalize -0.0 to 0.0


def stable_sum(value: Column | str) -> Column:
    """Sum a double column as fixed-point decimals so the result is independent of row order."""
    return F.sum(
        (col(value) if isinstance(value, str) else value).cast(STABLE_SUM_TYPE)
    )


def stable_mean(total: Column, count: Column) -> Column:
    """Compute the mean from a `stable_sum`, rounding to remove floating-point error."""
    return F.round(try_divide(total, count), MEAN_DECIMAL_PLACES).cast("double")


def percentage(part: Column, total: Column) -> Column:
    """Return 100 * part / total for integers, rounded half away from zero to 2 decimal places.

    Uses integer division to avoid rounding twice. Returns null unless `total` is positive.
    """
    part = part.cast("decimal(30,0)")
    total = when(total > 0, total).cast("decimal(30,0)")
    basis_points = call_function("div", F.abs(part) * 20000 + total, total * 2)
    return (when(part < 0, -basis_points).otherwise(basis_points) * expr("0.01")).cast(
        MONEY_TYPE
    )
