"""Rounding and safe division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(value: Column | str, decimals: int) -> Column:
    """Round half away from zero to ``decimals`` places, as a double.

    Spark's ``round`` works on the shortest decimal form of the double, so a
    value printed as ``x.5`` rounds away from zero.
    """
    return F.round(_col(value).cast("double"), decimals)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
