"""Exact arithmetic. Rates and scores are rounded with integer operations to avoid floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, nullifzero, struct, when

from forumlake.functions import ColumnOrName, to_column

_INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
_EIGHTEEN_DIGITS = 10**18

# Bounds of the dashboard index, and its value when all inputs are equal.
INDEX_LOW = 10.0
INDEX_HIGH = 100.0
INDEX_FLAT = 50.0


def parse_integer(text: ColumnOrName) -> Column:
    """Parse strings such as '7', '07' or ' +7 ' as bigint; return null for anything else, such as '7.0' or '1,204'."""
    text = to_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def quotient(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return call_function("div", to_column(dividend), lit(divisor))


def floor_quotient(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    dividend = to_column(dividend)
    return quotient(dividend, divisor) - (dividend % divisor < 0).cast("bigint")


def half_up_quotient(dividend: Column, divisor: Column | int) -> Column:
    """Round the non-negative fraction `dividend / divisor` half-up to an integer."""
    return quotient(dividend * 2 + divisor, divisor * 2)


def basis_points(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part / total` in basis points, rounded half-up, or null if `total` is 0."""
    return half_up_quotient(to_column(part) * 10_000, nullifzero(total))


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part / total` as a percentage, rounded half-up to two decimals, or null if `total` is 0."""
    return basis_points(part, total) / 100


def exact_sum(column: ColumnOrName) -> Column:
    """Sum integers of up to 18 digits as decimals, so the total can exceed 64 bits without overflowing."""
    return F.sum(to_column(column).cast("decimal(18,0)"))


def fraction_sort_key(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Build a sort key that preserves the exact ordering and ties of the non-negative fraction `total / count`.

    The key holds the integer part and 36 decimals, enough to distinguish any two fractions with counts below 10^18.
    """
    remainder = to_column(total)
    count = to_column(count)
    digits = []
    for _ in range(3):
        digits.append(quotient(remainder, count))
        remainder = (remainder % count).cast("decimal(18,0)") * _EIGHTEEN_DIGITS
    return struct(*digits)


def rescale(
    value: ColumnOrName, min_value: ColumnOrName, max_value: ColumnOrName
) -> Column:
    """Min-max scale `value` from `min_value..max_value` to 10..100, or return 50 if the bounds are equal."""
    value = to_column(value)
    min_value = to_column(min_value)
    max_value = to_column(max_value)
    normalized = (value - min_value) / (max_value - min_value)
    return when(
        max_value > min_value, normalized * (INDEX_HIGH - INDEX_LOW) + INDEX_LOW
    ).otherwise(INDEX_FLAT)
