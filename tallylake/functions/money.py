"""Exact arithmetic on amounts and counts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.functions.parsing import MONEY_TYPE

MONEY_TOTAL_TYPE = "decimal(28,2)"


def convert(amount: Column, rate: Column) -> Column:
    """Multiply an amount by a rate, rounding half away from zero to the cent. Returns null on overflow."""
    return (amount * rate).try_cast(MONEY_TYPE)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(column: str, where: Column | None = None) -> Column:
    """Sum a column, optionally filtered by `where`. Returns 0 if there are no non-null values."""
    return zero_if_null(
        F.sum(column if where is None else F.when(where, F.col(column)))
    )


def in_millions(amount: Column) -> Column:
    """Scale an amount to millions for charts. This is the only place where money is represented as a float."""
    return amount.cast("double") / 1e6


def rounded_ratio(
    numerator: Column, denominator: Column, places: int, times: int = 1
) -> Column:
    """Return `times * numerator / denominator` as a decimal, or null if `denominator` is 0.

    The result is rounded once, half away from zero. Dividing and then calling `round` causes double
    rounding, which can change the last digit of values near a tie. Instead, this adds half a unit in
    the last place and subtracts the remainder, so the division itself is exact.
    """
    dividend = F.abs(numerator.cast(MONEY_TOTAL_TYPE))
    divisor = F.abs(denominator.cast(MONEY_TOTAL_TYPE))
    adjusted_dividend = dividend * (2 * times * 10**places) + divisor
    unscaled_value = F.try_divide(
        adjusted_dividend - F.try_mod(adjusted_dividend, divisor * 2), divisor * 2
    ).try_cast("decimal(32,0)")
    scale_factor = Decimal(1).scaleb(-places)
    return unscaled_value * F.when(
        (numerator < 0) == (denominator < 0), F.lit(scale_factor)
    ).otherwise(F.lit(-scale_factor))


def percent(
    numerator: Column, denominator: Column, places: int | None = None
) -> Column:
    """Return a percentage as a double, rounded exactly if `places` is given. Null if `denominator` is 0."""
    if places is None:
        return F.try_divide(numerator.cast("double") * 100, denominator.cast("double"))
    return rounded_ratio(numerator, denominator, places, times=100).cast("double")
