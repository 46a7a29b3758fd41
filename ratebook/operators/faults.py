"""Fault injection: corrupt a copy of the raw tables with known, id-ordered faults.

Used to exercise the cleaning rules: each fault lands on a fixed block of
policies in id order, so after staging one can check that exactly those rows
were repaired or removed. The input is never modified; the result is a new
DataFrame (and, in the jobs, a new table).

Positions are 0-based ranks of the rows sorted by ``IDpol``, found range by
range (see :class:`ratebook.operators.positions.SortedValues`). A block of n
positions holds at most n ids, which are broadcast to mark the rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.operators.positions import SortedValues
from ratebook.sources.schemas import RAW_CLAIM_COLUMNS, RAW_POLICY_COLUMNS


@dataclass(frozen=True)
class FaultRule:
    """Rewrite ``column`` with ``rewrite(value)`` for the ids at positions ``offset .. offset+count-1``."""

    column: str
    offset: int
    count: int
    rewrite: Callable[[Column], Column]


def _pad(c: Column) -> Column:
    return F.concat(F.lit("  "), c, F.lit("  "))


# The catalogue of policy faults, applied in this order.
POLICY_FAULTS = (
    FaultRule("Region", 100, 200, F.lower),
    FaultRule("Region", 300, 150, F.upper),
    FaultRule("Region", 450, 100, _pad),
    FaultRule("VehBrand", 550, 100, lambda c: F.concat(c, F.lit(" "))),
    FaultRule("DrivAge", 1500, 10, lambda c: F.lit(999).cast("long")),
    FaultRule("DrivAge", 1510, 10, lambda c: F.lit(-5).cast("long")),
    FaultRule("Exposure", 3000, 5, lambda c: F.lit(-0.5)),
    FaultRule("Exposure", 3005, 5, lambda c: F.lit(999.0)),
)

# Block of unmodified rows appended again as exact duplicates: (offset, count).
DUPLICATE_BLOCK = (300_000, 50)

# Number of leading claim positions whose policy ids get their amounts blanked.
NULL_AMOUNT_POSITIONS = 30


def inject_policy_faults(
    policies: DataFrame,
    rules: tuple[FaultRule, ...] = POLICY_FAULTS,
    duplicate_block: tuple[int, int] | None = DUPLICATE_BLOCK,
) -> DataFrame:
    """A faulted copy of the policy table.

    Each rule selects the ids at its positions of the input sorted by id and
    rewrites that column on every row with those ids, from the input's value;
    the last of several rules on a column counts, and null stays null. Then the unmodified input rows at the
    duplicate block's positions are appended again.
    """
    raw = policies.select(*RAW_POLICY_COLUMNS)
    order = SortedValues(raw, "IDpol")
    hits = [order.covers(r.offset, r.offset + r.count).alias(f"_hit{i}") for i, r in enumerate(rules)]
    ids = order.holding([(r.offset, r.offset + r.count) for r in rules]).select(F.col("value").alias("_id"), *hits)
    marked = raw.join(F.broadcast(ids), F.col("IDpol") == F.col("_id"), "left")
    values = {c: F.col(c) for c in RAW_POLICY_COLUMNS}
    for i, rule in enumerate(rules):
        hit = F.coalesce(F.col(f"_hit{i}"), F.lit(False)) & F.col(rule.column).isNotNull()
        values[rule.column] = F.when(hit, rule.rewrite(F.col(rule.column))).otherwise(values[rule.column])
    types = {f.name: f.dataType for f in raw.schema.fields}
    faulted = marked.select(*[values[c].cast(types[c]).alias(c) for c in RAW_POLICY_COLUMNS])
    if duplicate_block is None:
        return faulted
    return faulted.unionByName(_rows_at(raw, order, *duplicate_block))


def _rows_at(raw: DataFrame, order: SortedValues, offset: int, count: int) -> DataFrame:
    """The policy rows at positions ``offset .. offset+count-1``.

    An id that reaches beyond the block gives as many of its rows as lie
    inside, the first in order of the other columns.
    """
    inside = F.least(F.col("first") + F.col("rows"), F.lit(offset + count)) - F.greatest("first", F.lit(offset))
    ids = order.holding([(offset, offset + count)]).select(F.col("value").alias("_id"), inside.alias("_inside"))
    copies = Window.partitionBy("IDpol").orderBy(*[c for c in RAW_POLICY_COLUMNS if c != "IDpol"])
    ranked = raw.join(F.broadcast(ids), F.col("IDpol") == F.col("_id")).withColumn("_copy", F.row_number().over(copies))
    # The fixed limit lets Spark drop most rows of a much-repeated id before the shuffle.
    return ranked.where(F.col("_copy") <= F.lit(count)).where(F.col("_copy") <= F.col("_inside")).select(*RAW_POLICY_COLUMNS)


def inject_claim_faults(claims: DataFrame, positions: int = NULL_AMOUNT_POSITIONS) -> DataFrame:
    """A copy of the claim table where every claim of the ids at the first ``positions``
    positions (claims sorted by id) has a NULL amount. No row is added or removed."""
    raw = claims.select(*RAW_CLAIM_COLUMNS)
    first = SortedValues(raw, "IDpol").holding([(0, positions)])
    ids = first.select(F.col("value").alias("_id"), F.lit(True).alias("_hit"))
    marked = raw.join(F.broadcast(ids), raw["IDpol"] == ids["_id"], "left")
    return marked.select(
        "IDpol",
        F.when(F.coalesce(F.col("_hit"), F.lit(False)), F.lit(None).cast("double"))
        .otherwise(F.col("ClaimAmount"))
        .alias("ClaimAmount"),
    )
