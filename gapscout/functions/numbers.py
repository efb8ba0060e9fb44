"""Division with exact rounding, lenient number parsing and null-safe sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapscout.functions.text import strip

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def divide_and_round(dividend: Column, divisor: Column | int, digits: int) -> Column:
    """The quotient of two whole numbers to ``digits`` decimals, halves to even.

    Scaling before the one division makes every true half an exactly representable double, which
    rounding the finished quotient would not.
    """
    scale = float(10**digits)
    return (
        F.rint(F.try_divide(dividend * scale, F.lit(divisor))) / scale + 0.0
    )  # Adding 0.0 normalizes -0.0.


def divide_and_round_to_long(dividend: Column, divisor: int) -> Column:
    """Divide and round half to even to a long. The result is exact over the full 64-bit range."""
    even_part = F.call_function("div", dividend, F.lit(2 * divisor)) * 2
    return even_part + F.rint(dividend % (2 * divisor) / divisor).cast("long")


def is_finite(number: Column | str) -> Column:
    return F.abs(number) < float("inf")


def in_long_range(number: Column) -> Column:
    return F.abs(number) <= 2.0**63


def total(values: Column | str) -> Column:
    """Sum the values, treating nulls as 0. Return 0 if there are no non-null values."""
    return F.coalesce(F.sum(values), F.lit(0))


def extract_decimal_string(text: Column) -> Column:
    """Return the stripped text if it is a decimal number, or an empty string for input such as "1,234" or "5%"."""
    return F.regexp_extract(strip(text), _DECIMAL_PATTERN, 0)


def truncate_to_long(decimal_string: Column) -> Column:
    """Truncate an :func:`extract_decimal_string` result toward zero; null if it is empty or overflows a long."""
    # The decimal cast preserves all 19 digits; the double is only used to guard against extreme exponents.
    magnitude = F.abs(decimal_string.try_cast("double"))
    exact_value = decimal_string.try_cast("decimal(38,19)").try_cast("long")
    return F.when(magnitude < 1, 0).when(in_long_range(magnitude), exact_value)
