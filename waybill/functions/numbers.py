"""Exact rates and means.

Reported metrics are rounded to two decimal places, half away from zero. They avoid floating-point
arithmetic so that results do not depend on summation order.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count, nullifzero, try_divide

from waybill.functions.columns import ColumnOrName, as_column


def integer_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient truncated towards zero, or null if the denominator is 0."""
    return call_function("div", numerator, nullifzero(denominator))


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the exact quotient rounded to two decimal places, or null if the denominator is 0.

    Decimal division rounds implicitly, so rounding its result can cause a double-rounding error.
    Truncating to three decimal places first avoids this.
    """
    thousandths = integer_divide(as_column(numerator) * Decimal(1000), denominator)
    return F.round(thousandths * Decimal("0.001"), 2)


def rounded_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    return rounded_ratio(as_column(part) * 100, total)


def rounded_mean(col: ColumnOrName) -> Column:
    """Average the non-null values of an integer or decimal column, to two decimal places."""
    return rounded_ratio(F.sum(col), count(col))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return an unrounded percentage, or null if ``total`` is 0."""
    return try_divide(as_column(part) * 100, total)


def ratio_exceeds(
    numerator: ColumnOrName, denominator: ColumnOrName, threshold: float
) -> Column:
    """Check whether a ratio strictly exceeds ``threshold``. Assumes a positive denominator."""
    return as_column(numerator) > as_column(denominator) * Decimal(str(threshold))


def percent_exceeds(
    part: ColumnOrName, total: ColumnOrName, threshold: float
) -> Column:
    return ratio_exceeds(as_column(part) * 100, total, threshold)
