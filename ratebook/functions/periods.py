"""Stable accident-year assignment from the policy id.

The source data has no date column, so each policy gets a reproducible
accident year from a hash of its id: the first 8 hex digits of the MD5 of the
id's decimal text, read as an unsigned number, modulo 100, then split by
cumulative weights. The same id always lands in the same year on every engine
that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Share of policies per accident year, in percent (must sum to 100).
DEFAULT_YEAR_WEIGHTS = {2017: 30, 2018: 35, 2019: 35}


def id_bucket(key: Column | str, buckets: int = 100) -> Column:
    """``unsigned(first 8 hex digits of md5(key as text)) % buckets`` as a long."""
    col = F.col(key) if isinstance(key, str) else key
    head = F.substring(F.md5(col.cast("string")), 1, 8)
    return F.conv(head, 16, 10).cast("long") % F.lit(buckets)


def accident_year(key: Column | str, weights: dict[int, int] | None = None) -> Column:
    """Accident year of ``key`` from cumulative bucket weights (30/35/35 by default)."""
    weights = dict(DEFAULT_YEAR_WEIGHTS if weights is None else weights)
    if sum(weights.values()) != 100:
        raise ValueError("year weights must sum to 100")
    bucket = id_bucket(key)
    years = sorted(weights)
    expr = None
    upper = 0
    for year in years[:-1]:
        upper += weights[year]
        expr = (F.when if expr is None else expr.when)(bucket < upper, F.lit(year))
    last = F.lit(years[-1])
    return (expr.otherwise(last) if expr is not None else last).cast("int")
