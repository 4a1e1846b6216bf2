"""Exact decimal arithmetic for money and ratios."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(28,4)"

_MAX_DECIMAL_PRECISION = 38


def as_column(value: Column | str) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of an amount, cast to the common type for monetary totals."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def ratio(
    numerator: Column | str,
    denominator: Column | str,
    precision: int,
    scale: int,
    factor: int = 1,
) -> Column:
    """Compute ``factor * numerator / denominator``, rounded once, half away from zero.

    The operands are counts or amounts with up to four decimal places. Returns null if the
    denominator is zero or the quotient overflows ``decimal(precision, scale)``.

    Spark's decimal division already rounds, so a subsequent cast would double-round 12.3449996 to
    12.35. Instead, the quotient is truncated to ``scale + 1`` decimal places, which is all the
    final cast needs to round correctly.
    """
    guard_scale = scale + 1
    dividend = as_column(numerator).cast(MONEY_TOTAL_TYPE) * (factor * 10**guard_scale)
    divisor = as_column(denominator).cast(MONEY_TOTAL_TYPE)
    quotient = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor)
    # Reduce the precision so that the multiplication below does not lose scale.
    narrowed = quotient.try_cast(
        f"decimal({_MAX_DECIMAL_PRECISION - guard_scale - 1},0)"
    )
    return (narrowed * Decimal(1).scaleb(-guard_scale)).try_cast(
        f"decimal({precision},{scale})"
    )


def percent(part: Column | str, total: Column | str, precision: int = 9) -> Column:
    """Return ``part`` as a percentage of ``total``, to two decimal places."""
    return ratio(part, total, precision, 2, factor=100)


def percent_change(
    current: Column | str, previous: Column | str, precision: int = 9
) -> Column:
    """Return the percentage change from ``previous`` to ``current``, to two decimal places."""
    return percent(as_column(current) - as_column(previous), previous, precision)


def integer_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Perform integer division, truncating toward zero."""
    return F.call_function("div", as_column(dividend), as_column(divisor))
