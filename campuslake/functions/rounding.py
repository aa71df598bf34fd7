"""Exact means and ratios rounded half away from zero.

``avg`` over decimals rounds its quotient to a fixed scale before any further
``round``, which can move a result by one unit in the last place (a mean of
0.0049997 becomes 0.005000 and then 0.01). These helpers divide integers
exactly instead: for ``q = a / b`` rounded to ``k`` places they compute
``sign(q) * floor((2|a| 10^k + |b|) / (2|b|)) / 10^k`` with decimal(38,0)
arithmetic, which stays inside Spark's codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from campuslake.functions.values import as_col

_INT = "decimal(38,0)"


def _floor_div(a: Column, b: Column) -> Column:
    """Floor of a / b for non-negative integral a and positive integral b, exactly."""
    return ((a - a % b) / b).cast(_INT)


def rounded_units(num: Column | str, den: Column | str, scale: int, num_scale: int = 0,
                  den_scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, in units of 10^-scale.

    ``num`` and ``den`` are exact decimals with at most ``num_scale`` and ``den_scale``
    fractional digits (counts have none). Null when ``den`` is null or zero.
    """
    n_int = (as_col(num) * F.lit(10**num_scale)).cast(_INT)
    d_int = (as_col(den) * F.lit(10**den_scale)).cast(_INT)
    n = n_int * F.lit(10**den_scale)
    d = d_int * F.lit(10**num_scale)
    magnitude = _floor_div(F.abs(n) * F.lit(2 * 10**scale) + F.abs(d), F.abs(d) * F.lit(2))
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d != 0, magnitude * sign)


def units_to_double(units: Column, scale: int) -> Column:
    """A count of 10^-scale units as the nearest double (87 at scale 2 gives 0.87)."""
    return units.cast("double") / F.lit(float(10**scale))


def exact_mean(sum_col: Column | str, count_col: Column | str, scale: int, sum_scale: int) -> Column:
    """Exact mean of values whose exact sum has ``sum_scale`` digits, rounded to ``scale`` places, as double."""
    return units_to_double(rounded_units(sum_col, count_col, scale, sum_scale), scale)


def rate_complement(sum_col: Column | str, count_col: Column | str, sum_scale: int) -> Column:
    """``1 - mean`` where the mean is first rounded half away from zero to 2 places (0.125 gives 0.87)."""
    units = rounded_units(sum_col, count_col, 2, sum_scale)
    return units_to_double(F.lit(100) - units, 2)


def round_double(c: Column | str, scale: int) -> Column:
    """A double carried to 15 decimals, then rounded half away from zero to ``scale`` places."""
    return F.round(as_col(c).cast("decimal(38,15)"), scale).cast("double")
