"""Money, ratio, parsing and formatting expressions.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as text after trimming: optional sign, digits, optional decimal
# point with digits, optional exponent.  Anything else is not a number.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# Leading or trailing white space, including Unicode spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def net_value(selling_amount: Column, amount: Column, discount: Column) -> Column:
    """Price with a fallback, less an optional discount.

    ``coalesce(selling_amount, amount) - coalesce(discount, 0)``: NULL when both
    amounts are missing; may be negative when the discount exceeds the price.
    Stays decimal, so sums of it are exact.
    """
    return F.coalesce(selling_amount, amount) - F.coalesce(discount, F.lit(0))


def nightly_share(net: Column, nights: Column) -> Column:
    """Net value spread evenly over the nights of a stay.

    Decimal division keeps 13 fractional digits, which makes every later sum
    exact and independent of how rows are partitioned.
    """
    return net / nights


def strict_sum(col: Column) -> Column:
    """A sum that is NULL when any input is NULL, and 0 over no rows.

    Spark's ``sum`` skips NULLs; the daily take and the headline total instead
    treat one missing percentage as an unknown total.
    """
    return F.when(F.count(col) == F.count(F.lit(1)), F.coalesce(F.sum(col), F.lit(0)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double with IEEE infinities.

    A nonzero value over zero is +/-Infinity by its sign; zero over zero and any
    NULL operand give NULL (never NaN, which would compare above every
    threshold).
    """
    num = numerator.cast("double")
    den = denominator.cast("double")
    return (
        F.when(den.isNull() | num.isNull(), F.lit(None).cast("double"))
        .when(den == 0, F.when(num > 0, F.lit(float("inf"))).when(num < 0, F.lit(float("-inf"))))
        .otherwise(F.try_divide(num, den))
    )


def percent_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100`` with the infinities of :func:`ratio`."""
    return ratio(numerator, denominator) * F.lit(100.0)


def lenient_number(text: Column) -> Column:
    """Text read as a double after trimming white space; anything else is NULL.

    Accepts an optional sign, digits, an optional decimal point with digits and
    an optional exponent.  Empty text, ``n/a``, ``NA`` and thousands separators
    give NULL instead of an error.
    """
    trimmed = F.regexp_replace(text, _EDGE_SPACE, "")
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def rate_key(rate: Column, scale: int = 12) -> Column:
    """A rate rounded half away from zero to ``scale`` places, as a decimal.

    Offered rates are computed in floating point (0.06999999999999999 for 7 %),
    so rates are compared through this key rather than as raw doubles.
    """
    return rate.cast(f"decimal({6 + scale},{scale})")


def lakhs(amount: Column, unit: float = 100000.0, digits: int = 2) -> Column:
    """An amount in display units (lakhs), rounded half to even."""
    return F.bround(amount / F.lit(unit), digits)


def plain_number_text(value: Column) -> Column:
    """A number as text without digit grouping or trailing zeros; NULL is 'NA'.

    ``12`` gives ``'12'``, ``0.5`` gives ``'0.5'``.  Adding zero turns a
    negative zero into zero so that it prints as ``'0'``.
    """
    text = F.call_function("format_number", value.cast("double") + F.lit(0.0), F.lit("0.##"))
    return F.coalesce(text, F.lit("NA"))
