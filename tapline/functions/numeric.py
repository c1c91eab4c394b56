"""Rounding and NULL-safe arithmetic."""

from pyspark.sql import Column, functions as F

from tapline.functions._cols import col


def round_half_away(c, scale: int = 0) -> Column:
    """Round to ``scale`` decimals, halves away from zero.

    Spark's ``round`` uses HALF_UP on the decimal form of the value, which is
    half away from zero; a double lying within floating error of a midpoint
    may go either way, as with any engine.
    """
    return F.round(col(c), scale)


def safe_divide(numerator, denominator) -> Column:
    """Ratio that is NULL when the numerator is NULL or the divisor is 0 or NULL."""
    den = col(denominator)
    return F.try_divide(col(numerator), F.when(den != 0, den))


def safe_add(*cols) -> Column:
    """Sum that treats NULL operands as 0."""
    total = F.coalesce(col(cols[0]), F.lit(0))
    for c in cols[1:]:
        total = total + F.coalesce(col(c), F.lit(0))
    return total


def safe_subtract(first, *rest) -> Column:
    """Difference that treats NULL operands as 0."""
    out = F.coalesce(col(first), F.lit(0))
    for c in rest:
        out = out - F.coalesce(col(c), F.lit(0))
    return out


def exact_mean_rounded(c, scale: int) -> Column:
    """Mean of values that already have at most ``scale`` decimals, rounded to
    ``scale`` decimals half away from zero, computed exactly.

    The values are summed as whole units of ``10**-scale`` (integers), so the
    result does not depend on summation order or partitioning; a mean lying
    exactly on a rounding midpoint always rounds away from zero.  NULL when
    there are no values.
    """
    unit = 10 ** scale
    units = F.round(col(c) * F.lit(unit)).cast("long")
    mean_units = F.try_divide(F.sum(units), F.count(col(c)))
    return F.round(mean_units) / F.lit(float(unit))


def parse_number(text) -> Column:
    """The number that a text writes in digits (``'3500.0'``), else NULL.

    Stricter than a cast, which also takes ``'NaN'``, ``'Infinity'`` and a
    number with a type suffix (``'5d'``).
    """
    c = col(text)
    return F.when(c.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), c.try_cast("double"))
