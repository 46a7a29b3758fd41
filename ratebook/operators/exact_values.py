"""Burning cost by exact rating value: optimal bands and a curve that never falls.

Spark sums the policies to one row per exact age or coefficient. These are whole
numbers of a small range (ages in years, coefficients up to a few hundred), so a
book of any size leaves some hundreds of rows, which are then cut or fitted.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Factors that are cut into bands, each with the most bands it may have.
BANDED = {"driv_age": 7, "veh_age": 5, "bonus_malus": 4}
#: Cuts whose explained differences lie this close, relatively, count as equal.
EQUAL = 1e-9


def value_totals(base: DataFrame, factors: list[str]) -> DataFrame:
    """Policies, exposure and capped losses per factor and exact value, from one pass; NULL values are left out."""
    named = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("int").alias("value")) for f in factors])
    return (
        base.select(F.inline(named), "exposure", "policy_loss_capped")
        .where("value is not null")
        .groupBy("factor", "value")
        .agg(F.count(F.lit(1)).alias("policy_count"), F.sum("exposure").alias("exposure"), F.sum("policy_loss_capped").alias("loss"))
    )


def best_cuts(policies: np.ndarray, exposure: np.ndarray, losses: np.ndarray, most: int, least: int) -> tuple[list[int], float]:
    """Ends (exclusive) of the bands of consecutive values that explain most, and the share of the differences they explain.

    ``explains[k, i]`` is the most that ``k`` bands can explain of the values from ``i`` on. Walking forward from the first
    value, each band ends at the first place from which the best total can still be reached.
    """
    size = len(policies)
    book_cost = losses.sum() / exposure.sum()
    before = [np.concatenate(([0], np.cumsum(x))) for x in (policies, exposure, losses)]

    def bands_from(first: int) -> np.ndarray:
        """What the bands that begin at ``first`` explain, by their last value; too small ones are ruled out."""
        count, years, loss = (x[first + 1 :] - x[first] for x in before)
        return np.where(count >= least, years * (loss / years - book_cost) ** 2, -np.inf)

    every = float((exposure * (losses / exposure - book_cost) ** 2).sum())
    if policies.sum() < least:
        most, least = 1, 0
    explains = np.full((most + 1, size + 1), -np.inf)
    explains[0, size] = 0.0
    for first in range(size - 1, -1, -1):
        own = bands_from(first)
        explains[1:, first] = (own + explains[:-1, first + 1 :]).max(axis=1)
    best = explains[:, 0].max()
    enough = best - EQUAL * abs(best)
    bands = int(np.flatnonzero(explains[:, 0] >= enough)[0])
    ends, first, so_far = [], 0, 0.0
    for left in range(bands - 1, -1, -1):
        own = so_far + bands_from(first)
        at = int(np.flatnonzero(own + explains[left, first + 1 :] >= enough)[0])
        so_far, first = float(own[at]), first + at + 1
        ends.append(first)
    return ends, so_far / every if every else None


def optimal_bands(base: DataFrame, factors: dict[str, int] | None = None, least_policies: int = 3000) -> DataFrame:
    """Cut each factor into the bands that explain most of the differences in burning cost.

    A band holds all policies from its lowest to its highest value, ``least_policies`` at least; a factor with fewer has
    one band. Among cuts that explain the same, the one with the fewest bands is taken, then the one whose first
    differing band ends lowest. ``explained`` is the share of what the exact values explain, NULL if they cost the same.
    """
    factors = BANDED if factors is None else factors
    out = []
    found = value_totals(base, list(factors)).orderBy("factor", "value").collect()
    for factor, most in factors.items():
        own = [row for row in found if row["factor"] == factor]
        if not own:
            continue
        policies, exposure, losses = (np.array([row[x] for row in own], dtype=float) for x in ("policy_count", "exposure", "loss"))
        ends, explained = best_cuts(policies, exposure, losses, most, least_policies)
        for band, (a, b) in enumerate(zip([0, *ends], ends, strict=False), 1):
            years = float(exposure[a:b].sum())
            out.append((factor, band, own[a]["value"], own[b - 1]["value"], int(policies[a:b].sum()), years, float(losses[a:b].sum()) / years, explained))
    return base.sparkSession.createDataFrame(
        out, "factor string, band int, lower int, upper int, policy_count long, earned_exposure double, burning_cost_capped double, explained double"
    )


def never_falling(exposure: list[float], losses: list[float]) -> list[float]:
    """The closest never-falling burning costs: neighbours that fall are pooled until none do."""
    pools: list[list[float]] = []  # exposure, losses, values
    for years, loss in zip(exposure, losses, strict=True):
        pools.append([years, loss, 1])
        while len(pools) > 1 and pools[-2][1] / pools[-2][0] > pools[-1][1] / pools[-1][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return [loss / years for years, loss, values in pools for _ in range(values)]


def bonus_malus_curve(base: DataFrame) -> DataFrame:
    """Burning cost of every exact bonus-malus coefficient, as it is and fitted so that it never falls; unrounded."""
    rows = value_totals(base, ["bonus_malus"]).orderBy("value").collect()
    fitted = never_falling([row["exposure"] for row in rows], [row["loss"] for row in rows])
    return base.sparkSession.createDataFrame(
        [(row["value"], row["policy_count"], row["exposure"], row["loss"] / row["exposure"], cost) for row, cost in zip(rows, fitted, strict=True)],
        "bonus_malus int, policy_count long, earned_exposure double, burning_cost_capped double, fitted_burning_cost double",
    )
