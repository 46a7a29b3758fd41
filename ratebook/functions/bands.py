"""Rating bands as data: an ordered list of (test, bound, label) rules.

A band column is one ``CASE WHEN`` chain built from the rules. The first rule
that matches wins; a value no rule matches (including NULL) gets the final
``else`` label, so every row lands in exactly one band.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Band:
    """One band rule: ``value <op> bound`` gives ``label``."""

    op: str  # one of "lt", "le", "eq"
    bound: int
    label: str


def _test(value: Column, rule: Band) -> Column:
    if rule.op == "lt":
        return value < F.lit(rule.bound)
    if rule.op == "le":
        return value <= F.lit(rule.bound)
    if rule.op == "eq":
        return value == F.lit(rule.bound)
    raise ValueError(f"unknown band test {rule.op!r}")


def band_column(value: Column | str, rules: tuple[Band, ...], otherwise: str) -> Column:
    """First-match band label of ``value``; NULL and unmatched values get ``otherwise``."""
    col = F.col(value) if isinstance(value, str) else value
    expr = None
    for rule in rules:
        expr = (F.when if expr is None else expr.when)(_test(col, rule), F.lit(rule.label))
    return expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)


def band_labels(rules: tuple[Band, ...], otherwise: str) -> list[str]:
    """All labels of a band scheme, in rule order."""
    return [r.label for r in rules] + [otherwise]


# Driver age bands of the marts: below 25, 35, 45, 55, 65, 75, else 75+.
DRIVER_AGE_BANDS = (
    (
        Band("lt", 25, "1_18-24"),
        Band("lt", 35, "2_25-34"),
        Band("lt", 45, "3_35-44"),
        Band("lt", 55, "4_45-54"),
        Band("lt", 65, "5_55-64"),
        Band("lt", 75, "6_65-74"),
    ),
    "7_75+",
)

# The same driver age bands without the ordering prefix (raw-table reports).
DRIVER_AGE_BANDS_PLAIN = (
    (
        Band("lt", 25, "18-24"),
        Band("lt", 35, "25-34"),
        Band("lt", 45, "35-44"),
        Band("lt", 55, "45-54"),
        Band("lt", 65, "55-64"),
        Band("lt", 75, "65-74"),
    ),
    "75+",
)

# Vehicle age bands: at most 1, 5, 10, 15 years, else 16+.
VEHICLE_AGE_BANDS = (
    (
        Band("le", 1, "1_0-1"),
        Band("le", 5, "2_2-5"),
        Band("le", 10, "3_6-10"),
        Band("le", 15, "4_11-15"),
    ),
    "5_16+",
)

# Bonus-malus bands: exactly the floor of 50, at most 70, at most 100, else malus.
# The first test is an equality, so a (invalid) 49 falls into 2_51-70.
BONUS_MALUS_BANDS = (
    (
        Band("eq", 50, "1_floor (BM=50)"),
        Band("le", 70, "2_51-70"),
        Band("le", 100, "3_71-100"),
    ),
    "4_101+",
)

# Malus sub-bands that make up 4_101+: at most 125, 150, 200, else 200+.
BONUS_MALUS_SUBBANDS = (
    (
        Band("le", 125, "101-125"),
        Band("le", 150, "126-150"),
        Band("le", 200, "151-200"),
    ),
    "200+",
)


def driver_age_band(value: Column | str, prefixed: bool = True) -> Column:
    rules, other = DRIVER_AGE_BANDS if prefixed else DRIVER_AGE_BANDS_PLAIN
    return band_column(value, rules, other)


def vehicle_age_band(value: Column | str) -> Column:
    return band_column(value, *VEHICLE_AGE_BANDS)


def bonus_malus_band(value: Column | str) -> Column:
    return band_column(value, *BONUS_MALUS_BANDS)
