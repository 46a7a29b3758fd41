"""Exact continuous quantiles without gathering a column into one task.

Spark's exact ``percentile`` keeps a counter per distinct value and merges
them all in a single final task. Here the distinct values are range-partitioned
once, and the values at the wanted positions are read from their ranges. The
number of passes does not depend on the number of levels.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.operators.positions import SortedValues


def exact_quantiles(df: DataFrame, column: str, levels: list[float]) -> list[float | None]:
    """Continuous quantiles of the non-NULL values of ``column`` at ``levels``.

    With the m values sorted as x0..x(m-1) and h = (m-1)p, the quantile is
    x(floor h) + (h - floor h)(x(ceil h) - x(floor h)). Returns ``None`` for
    every level when there is no non-NULL value.
    """
    values = SortedValues(df.select(F.col(column).cast("double").alias("_v")), "_v")
    if not values.total:
        return [None] * len(levels)
    places = [(values.total - 1) * p for p in levels]
    # At most two values per level.
    found = values.holding([(math.floor(h), math.ceil(h) + 1) for h in places]).collect()

    def at(position: int) -> float:
        return next(r["value"] for r in found if r["first"] <= position < r["first"] + r["rows"])

    return [at(math.floor(h)) + (h - math.floor(h)) * (at(math.ceil(h)) - at(math.floor(h))) for h in places]
