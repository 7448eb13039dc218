"""Column expressions for dollar amounts. Unvalidated amounts may be null, NaN or infinite."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(amount: Column | str) -> Column:
    """Check that ``amount`` is neither NaN nor infinite, propagating nulls. Spark sorts NaN above infinity."""
    return F.abs(amount) < float("inf")


def is_valid_price(amount: Column) -> Column:
    """Check that ``amount`` is a valid order amount: finite and positive."""
    return (amount > 0) & (amount < float("inf"))


def log_price(amount_col: str) -> Column:
    """Return the natural log of a price, or null if it is invalid. Halving and doubling are symmetric in log space."""
    return F.when(is_valid_price(F.col(amount_col)), F.log(amount_col))


def round_to_cents(amount: Column | str) -> Column:
    """Round ``amount`` to two decimal places."""
    return F.round(amount, 2)


def total(amount: Column | str) -> Column:
    """Sum ``amount`` and round to cents. Returns null if there are no non-null values."""
    return round_to_cents(F.sum(amount))


def sum_where(condition: Column, amount_col: str = "amount") -> Column:
    """Sum ``amount_col`` over rows matching ``condition`` and round to cents. Returns 0 if no rows match."""
    return F.coalesce(total(F.when(condition, F.col(amount_col))), F.lit(0.0))
