"""Integer arithmetic and numeric text with the warehouse's reporting rules.

Averages of whole-unit money are reported as whole numbers truncated toward
zero, and percentage shares are rounded half away from zero on exact
decimals, so that the same inputs print the same text on every engine.
All arithmetic stays exact: 38-digit decimals never pass through floating
point, whatever the size of the sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _exact_quotient(num: Column, den: Column) -> Column:
    """``num / den`` truncated toward zero, for exact decimals with ``den`` non-zero."""
    return F.call_function("div", num, den)


def trunc_div(numerator, denominator) -> Column:
    """Integer division truncated toward zero (``-7 / 2`` is ``-3``).

    NULL when either side is NULL or the divisor is 0.
    """
    num = _col(numerator).cast(_EXACT)
    den = F.when(_col(denominator) != F.lit(0), _col(denominator)).cast(_EXACT)
    return _exact_quotient(num, den).cast("long")


def trunc_mean(c) -> Column:
    """Aggregate: sum of the non-NULL values over their count, truncated toward zero."""
    return trunc_div(F.sum(_col(c)), F.count(_col(c)))


def percent_text(part, whole) -> Column:
    """``100 * part / whole`` rounded half away from zero to two decimals, as text plus ``%``.

    Trailing zeros and a bare point are dropped and no separators are written:
    3 of 6 gives ``50%``, 1 of 3 gives ``33.33%``.  A NULL part or whole
    gives ``%`` and a zero whole gives NULL.
    """
    p = _col(part).cast(_EXACT)
    w = _col(whole).cast(_EXACT)
    # hundredths of a percent, rounded half away from zero:
    #   sign * floor((20000 * |p| + |w|) / (2 * |w|)), all in exact decimals
    num = F.abs(p) * F.lit(20000) + F.abs(w)
    den = F.abs(F.when(w != F.lit(0), w)) * F.lit(2)
    hundredths = _exact_quotient(F.when((p < F.lit(0)) != (w < F.lit(0)), -num).otherwise(num),
                                 den)
    value = (hundredths / F.lit(100)).cast("decimal(38,2)")
    text = F.call_function("format_number", value, F.lit("0.##"))
    return F.when(w == F.lit(0), F.lit(None).cast("string")) \
        .otherwise(F.concat(F.coalesce(text, F.lit("")), F.lit("%")))
