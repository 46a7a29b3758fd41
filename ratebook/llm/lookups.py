"""Joins in which a few key values may hold most of the rows, or in which few rows have a match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A value with more than one in this many rows is common; there are at most as many common values.
SHARES = 1000
#: Bits in which keys are marked. All tasks get them, 64 to a row.
MARKS = 1 << 24


def look_up(rows: DataFrame, table: DataFrame, key: str, total: int) -> DataFrame:
    """Join ``table``, with one row per value of ``key``, to the rows; those without a match are left out.

    ``table`` has a column ``n`` with the number of rows of each value, which the result lacks, and ``total`` is their
    sum. Common values, fewer than ``SHARES``, are sent to all tasks, so that no task has to gather their rows.
    """
    common = F.broadcast(table.where(F.col("n") * SHARES > total).drop("n"))
    others = rows.join(common.select(key), key, "left_anti").join(table.drop("n"), key)
    return rows.join(common, key).unionByName(others)


def split(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be among the ``keys``, and those for which it surely is not.

    Each of the ``keys`` marks the bit that its hash names. Only rows with a marked bit then have to move for a join. That
    is nearly all rows if there are more ``keys`` than bits.
    """
    place = F.pmod(F.xxhash64(F.col(key).cast(keys.schema[key].dataType)), F.lit(MARKS))
    word, bit = F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")
    marks = keys.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    marked = (word == F.col("_word")) & (F.getbit("_bits", bit) == 1)
    return rows.join(F.broadcast(marks), marked, "left_semi"), rows.join(F.broadcast(marks), marked, "left_anti")


def leave_out(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is null or not among the ``keys``; most of them do not move."""
    near, far = split(rows, keys, key)
    return far.unionByName(near.join(keys, key, "left_anti"))
