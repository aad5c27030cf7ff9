"""Rounding that matches decimal arithmetic on the values' string representations (HALF_UP, away from zero).

As a double, 1.005 is slightly below the midpoint, and floating-point sums depend on row order. Published
figures must not be affected by either, so rounded results follow decimal arithmetic. Values that would
overflow a decimal fall back to double arithmetic rather than failing or being skipped.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A scale of 20 preserves all 17 significant digits of any double from 0.0001 up.
EXACT_DECIMAL_TYPE = "decimal(37,20)"

# A quotient this close to a tie, in units of the last retained digit, may round the wrong way.
TIE_MARGIN = 1e-4


def whole_number(number: Column) -> Column:
    """Cast to an integer, returning null if the number has a fractional part or overflows."""
    return F.when(number % 1 == 0, number.try_cast("int"))


def round_to(number: Column, places: int) -> Column:
    """Round to `places` decimals. Spark already rounds doubles by their string representation."""
    return F.round(number, places).cast("double")


def rounded_ratio(
    numerator: Column, denominator: Column, power_of_ten: int, places: int
) -> Column:
    """Return `numerator * 10**power_of_ten / denominator`, rounded; null unless the denominator is positive.

    Double arithmetic is enough for almost every row. Only quotients near a tie are checked with decimals,
    using cross-multiplication to avoid losing precision in a division.
    """
    exponent = power_of_ten + places
    abs_numerator = F.abs(numerator)
    scaled = abs_numerator * float(10**exponent) / denominator
    midpoint = ((F.floor(scaled) + 0.5) / float(10**exponent)).try_cast(
        f"decimal(15,{exponent + 1})"
    )
    # Keeping 15 significant digits removes floating-point error from products such as miles times tonnes.
    decimal_denominator = F.format_string("%.14e", denominator).try_cast(
        "decimal(22,10)"
    )
    rounds_up = (
        abs_numerator.try_cast(f"decimal(38,{exponent + 11})")
        >= midpoint * decimal_denominator
    )
    is_near_tie = F.abs(scaled - F.rint(scaled)) > 0.5 - TIE_MARGIN
    rounded = F.coalesce(
        F.when(is_near_tie, F.floor(scaled) + rounds_up.cast("double")), F.rint(scaled)
    )
    # Adding zero normalises -0.0 to 0.0.
    return F.when(
        denominator > 0, F.signum(numerator) * rounded / float(10**places) + 0.0
    )


def _decimal_sum(number: Column) -> Column:
    """Aggregate to a decimal sum, returning null if there are no values or they could overflow.

    Nearly all values have at most six decimal places. Summing those separately as scaled integers is three
    times as fast as converting each one through its string representation.
    """
    millionths = F.rint(number * 1e6)
    use_fast_path = (F.abs(number) < 1e9) & (millionths / 1e6 == number)
    fast_sum = F.sum(
        F.when(use_fast_path, millionths.cast("bigint").cast("decimal(16,0)"))
    ) * Decimal("0.000001")
    slow_sum = F.try_sum(F.when(~use_fast_path, number.try_cast(EXACT_DECIMAL_TYPE)))
    fast_sum = fast_sum.try_cast(EXACT_DECIMAL_TYPE)
    slow_sum = slow_sum.try_cast(EXACT_DECIMAL_TYPE)
    return F.when(
        F.sum(F.abs(number)) < 1e16, F.coalesce(fast_sum + slow_sum, fast_sum, slow_sum)
    )


def rounded_sum(number: Column, places: int) -> Column:
    """Aggregate to a rounded sum, ignoring nulls. Returns null if all values are null."""
    return F.coalesce(
        round_to(_decimal_sum(number), places), round_to(F.sum(number), places)
    )


def rounded_mean(number: Column, places: int) -> Column:
    """Aggregate to a rounded mean, ignoring nulls. Returns null if all values are null."""
    mean = F.try_divide(_decimal_sum(number), F.count(number))
    return F.coalesce(round_to(mean, places), round_to(F.avg(number), places))


def rounded_midpoint(low: Column, high: Column, places: int) -> Column:
    """Return the rounded mean of two values, as used for the median of an even-sized group."""
    mean = (low.try_cast(EXACT_DECIMAL_TYPE) + high.try_cast(EXACT_DECIMAL_TYPE)) / 2
    return F.coalesce(round_to(mean, places), round_to(low / 2 + high / 2, places))
