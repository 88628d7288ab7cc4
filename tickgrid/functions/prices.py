"""Column expressions for validating and converting prices.

Spark orders NaN above every number, so ``NaN > 0`` is true. The feed uses NaN for missing values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, isnan, when


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null. Zero and negative values are preserved."""
    return when(~isnan(col_name), col(col_name))


def is_positive(col_name: str) -> Column:
    """Check that a price is positive and not NaN. Null input gives null."""
    return (col(col_name) > 0) & ~isnan(col_name)


def positive_or_null(col_name: str) -> Column:
    """Cast positive values to double and replace all others with null."""
    return when(is_positive(col_name), col(col_name).cast("double"))


def to_mills(price: Column) -> Column:
    """Convert a positive price to thousandths of a euro, rounded to the nearest integer."""
    return floor(price * 1000 + 0.5)


def blended_price() -> Column:
    """Return the unweighted mean of a row's three fuel prices."""
    return (col("e10") + col("e5") + col("diesel")) / 3
