"""Column expressions for counts, percentages and parsing numeric strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, lit, try_divide, when

_COUNT_PATTERN = r"\A\d{1,18}\z"
_NUMBER_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


def sum_or_zero(column: str | Column) -> Column:
    """Sum a column, returning zero instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def sum_where(condition: Column, column: str) -> Column:
    """Sum a column over the rows matching ``condition``, returning zero if none match."""
    return sum_or_zero(when(condition, col(column)))


def percentage(numerator: str, denominator: str) -> Column:
    """Return the ratio as a percentage, rounded half-even to two decimals; null if ``denominator`` is zero.

    Uses decimal division because a double cannot distinguish an exact rounding tie such as 0.575
    from adjacent values.
    """
    unrounded = try_divide(
        col(numerator).cast("decimal(19, 0)") * 100,
        col(denominator).cast("decimal(19, 0)"),
    )
    return bround(unrounded, 2).cast("double")


def is_finite(column: str) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null input."""
    return F.abs(column) < float("inf")


def parse_count(column: str) -> Column:
    """Parse a string of 1 to 18 digits as a bigint; any other input returns null."""
    text = col(column)
    return when(text.rlike(_COUNT_PATTERN), text.try_cast("bigint"))


def parse_number(column: str) -> Column:
    """Parse an integer or decimal with optional sign and exponent as a double; any other input returns null."""
    text = col(column)
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
