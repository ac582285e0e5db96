"""Exact means.

A floating-point sum depends on the order rows are added in, so the last
digits of a plain ``avg`` change with partitioning. Here a column with at most
``decimals`` decimal places is summed as an exact integer of scaled units
(a decimal of 38 digits where there are decimals); the mean is then one correctly rounded division (unrounded form) or an
exact integer half-up rounding (rounded form). Results do not depend on
partitioning, and 1.005 rounds to 1.01.

Values must be finite; they are rounded to ``decimals`` decimals first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def scaled_sum(column, decimals: int = 0) -> Column:
    """Exact sum of ``column * 10**decimals`` as a long, or a decimal where ``decimals`` > 0 (NULLs skipped)."""
    c = _col(column)
    if decimals == 0:
        return F.sum(c.cast("long"))
    return F.sum(F.rint(c * float(10**decimals)).cast("decimal(28,0)"))


def exact_mean(sum_col, count_col, decimals: int = 0) -> Column:
    """Unrounded mean from a scaled sum and a count; NULL when the count is 0."""
    return F.try_divide(_col(sum_col).cast("double"), _col(count_col) * float(10**decimals))


def rounded_mean(sum_name: str, count_name: str, decimals: int = 0, digits: int = 2) -> Column:
    """Mean rounded half up (away from zero) to ``digits`` places, exactly.

    ``sum_name`` and ``count_name`` name already-aggregated columns: the scaled
    sum (see :func:`scaled_sum`) and the count of non-NULL values.
    """
    s, n = f"`{sum_name}`", f"`{count_name}`"
    if digits >= decimals:
        num, den = f"({s} * {10 ** (digits - decimals)})", n
    else:
        num, den = s, f"({n} * {10 ** (decimals - digits)})"
    half_up = f"((2 * abs({num}) + {den}) div (2 * {den}))"
    units = f"(CASE WHEN {num} < 0 THEN -{half_up} ELSE {half_up} END)"
    return F.expr(f"CASE WHEN {n} > 0 THEN CAST({units} AS DOUBLE) / {10 ** digits} END")
