"""Which rows may share their key with others, so that only these are shuffled with all their columns.

The keys in question are noted in a table of bits whose size is fixed: it is sent to every task, whatever the number
of keys. A key that is not noted there is surely not among them; one that is may still be another with the same bit,
so rows that match are always decided by a join or a grouping on the key itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Groups of 64 bits in a table of noted keys, at most about 50 MB in a task's memory.
BIT_GROUPS = 1 << 20

#: Rows of one column that a task groups by key, unless a single key has more.
KEYS_PER_TASK = 1_000_000


def _bit(key: str) -> tuple[Column, Column]:
    """The bit group of a key and its bit there; NULL is a key."""
    code = F.xxhash64(F.col(key))
    return F.pmod(code, F.lit(BIT_GROUPS)), F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(code, 58).cast("int"))


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """``(key, rows)``: how many rows each key has. Only the keys are shuffled, to as many tasks as they need."""
    keys = df.select(key)
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, keys.count() // KEYS_PER_TASK)
    return keys.repartition(tasks, key).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


def note_keys(keys: DataFrame, key: str) -> DataFrame:
    """The table of bits for the column ``key`` of ``keys``."""
    group, bit = _bit(key)
    return keys.groupBy(group.alias("_group")).agg(F.bit_or(bit).alias("_bits"))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """The table of bits for the keys that more than one row has."""
    return note_keys(key_counts(df, key).where("rows > 1"), key)


def split_by_noted(df: DataFrame, key: str, noted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose key may be noted, and those whose key surely is not."""
    group, bit = _bit(key)
    marked = df.join(F.broadcast(noted), group == F.col("_group"), "left")
    found = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return marked.where(found).select(*df.columns), marked.where(~found).select(*df.columns)


def keys_in_both(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """The rows of ``df``, best only its key columns, whose key ``other`` has too; NULL equals NULL."""
    return df.join(other.select(F.col(key).alias("_key")), F.col(key).eqNullSafe(F.col("_key")), "left_semi")


def without_keys(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose key is not in ``keys``; NULL equals NULL."""
    noted, others = split_by_noted(df, key, note_keys(keys, key))
    return others.unionByName(noted.join(keys.select(F.col(key).alias("_key")), F.col(key).eqNullSafe(F.col("_key")), "left_anti"))
