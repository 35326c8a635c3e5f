"""Exact rounding of ratios.

Rates in the marts are ratios of integer totals rounded half away from zero,
the way SQL rounds exact numerics. Doing that in floating point gets ties wrong
(6 * 17 / 80 = 1.275 is 1.27499... as a double), so the integer case is done in
integer arithmetic and only the final, already rounded value becomes a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import col

_WIDE = "decimal(38,0)"


def exact_ratio(num: Column | str, den: Column | str, places: int) -> Column:
    """``num / den`` for integer operands, rounded half away from zero to ``places``.

    NULL when ``den`` is 0 or NULL. Computed as
    ``sign * ((2 * |num| * 10^k + |den|) div (2 * |den|)) / 10^k`` in 38-digit
    integers, so the result is the double nearest to the exactly rounded decimal.
    """
    scale = 10**places
    n = col(num).cast(_WIDE)
    d = F.nullif(col(den).cast(_WIDE), F.lit(0).cast(_WIDE))
    mag = F.call_function(
        "div",
        F.abs(n) * F.lit(2 * scale).cast(_WIDE) + F.abs(d),
        F.abs(d) * F.lit(2).cast(_WIDE),
    )
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -mag).otherwise(mag)
    return (signed.cast("double") / F.lit(float(scale))).cast("double")


def exact_decimal(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a decimal with 18 fractional digits; NULL when ``den`` is 0 or NULL.

    Used where a rate is multiplied and summed before rounding (league rates times
    a bowler's balls). Operands are integer totals.
    """
    n = col(num).cast("decimal(20,0)")
    d = F.nullif(col(den).cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))
    return n / d


def round_half_away(x: Column | str, places: int) -> Column:
    """Round a decimal half away from zero and return a double.

    The value is first snapped to 12 places, which absorbs the last-digit error of
    18-digit quotients, so an exact tie such as 1.25 still rounds to 1.3.
    """
    return F.round(F.round(col(x), 12), places).cast("double")


def round_half_even(x: Column | str, places: int) -> Column:
    """Round a double the way NumPy does: scale, round half to even, unscale."""
    scale = float(10**places)
    return F.rint(col(x) * F.lit(scale)) / F.lit(scale)
