"""Fare calculations, written as SQL expressions so jobs and SQL functions can share them."""

FARE_TYPE = "decimal(10,2)"


def discounted_fare_sql(base_fare: str, discount_pct: str) -> str:
    """Build SQL for a discounted fare in exact decimals, rounded half away from zero to cents."""
    return f"cast(round({base_fare} - {base_fare} * {discount_pct} * 0.01, 2) AS {FARE_TYPE})"
