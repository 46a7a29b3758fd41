"""Exact positions of rows in sorted order, found without sorting a table in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.sources.warehouse import ensure_checkpoint_dir


class SortedValues:
    """The distinct values of a column, cut into ascending ranges of similar size.

    A repeated value is one row with its count, so no range holds a hot value
    many times. The ranges are kept in the checkpoint folder; only their row
    counts, one per range, come to the driver. NULLs have no position.
    """

    def __init__(self, df: DataFrame, column: str):
        ensure_checkpoint_dir(df.sparkSession)
        counted = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        self.ranges = counted.repartitionByRange("value").withColumn("range", F.spark_partition_id()).checkpoint()
        self.total = 0
        self.spans: list[tuple[int, int, int]] = []
        for number, rows in self.ranges.groupBy("range").agg(F.sum("rows")).orderBy("range").collect():
            self.spans.append((number, self.total, self.total + rows))
            self.total += rows

    @staticmethod
    def covers(start: int, stop: int) -> Column:
        """Whether a value of :meth:`holding` has a row at one of the positions ``start .. stop-1``."""
        return (F.col("first") < F.lit(stop)) & (F.col("first") + F.col("rows") > F.lit(start))

    def holding(self, blocks: list[tuple[int, int]]) -> DataFrame:
        """``(value, rows, first)`` of the values at the 0-based positions ``start .. stop-1`` of any block.

        ``first`` is the position of the value's first row. Only the ranges
        that the blocks reach are ranked, each in its own task.
        """
        reached = [(n, start) for n, start, stop in self.spans if any(a < stop and start < b for a, b in blocks)]
        offsets = self.ranges.sparkSession.createDataFrame(reached, "range int, start long")
        before = Window.partitionBy("range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
        first = F.col("start") + F.coalesce(F.sum("rows").over(before), F.lit(0))
        # One row per range of the shuffle: a bounded broadcast.
        placed = self.ranges.join(F.broadcast(offsets), "range").select("value", "rows", first.alias("first"))
        return placed.where(reduce(Column.__or__, [self.covers(a, b) for a, b in blocks], F.lit(False)))
