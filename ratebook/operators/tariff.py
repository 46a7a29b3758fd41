"""A multiplicative tariff: rating factors fitted jointly, and what follows from them.

Young drivers also have high bonus-malus coefficients, so one-way relativities
charge twice for what the two share. Here each factor's relativities are chosen
such that, for every level of every factor, expected losses equal actual ones
(the method of marginal totals). Spark sums the policies to the rating grid;
the fit needs only its cells, a fixed number however large the book is.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.numeric import ratio
from ratebook.operators.experience import rollup_cells, with_rating_bands

FACTORS = ("age_band", "veh_age_band", "bm_band")

# Factors searched for interactions, in reporting order.
SCANNED_FACTORS = (*FACTORS, "region", "area", "veh_gas", "veh_brand", "veh_power")

# Largest relative difference left between expected and actual losses of a level.
TOLERANCE = 1e-9
MAX_STEPS = 1000


@dataclass(frozen=True)
class Tariff:
    """A base burning cost and, per factor, the relativity of each level."""

    base_burning_cost: float
    relativities: dict[str, dict[str, float]]

    def relativity(self, factor: str) -> Column:
        """Relativity of a row's level of ``factor``; a level the tariff does not know counts as 1."""
        known = self.relativities[factor]
        if not known:
            return F.lit(1.0)
        return F.coalesce(F.create_map(*[F.lit(x) for pair in known.items() for x in pair])[F.col(factor)], F.lit(1.0))

    def premium(self) -> Column:
        """Annual risk premium of a row that has all factors as columns."""
        out = F.lit(self.base_burning_cost)
        for factor in self.relativities:
            out = out * self.relativity(factor)
        return out


def gathered(cells: DataFrame) -> DataFrame:
    """Rating-grid cells as a local table, so that fitting and reporting share one pass over the policies.

    The grid has 140 cells a year.
    """
    return cells.sparkSession.createDataFrame(cells.collect(), cells.schema)


def marginal_totals(member: np.ndarray, exposure: np.ndarray, losses: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """Logarithms of the level multipliers that make expected losses equal ``losses`` for every level.

    ``member`` tells which levels (columns) a cell (row) has; ``factors`` lists each factor's columns. In turn, every
    factor's levels are scaled to their losses; a Newton step follows where it comes closer still, which it does
    also when a cell's best price is zero and scaling alone would take very long.
    """

    def expected(logs: np.ndarray) -> np.ndarray:
        return exposure * np.exp(member @ logs)

    def deviation(logs: np.ndarray) -> float:
        return np.max(np.abs(expected(logs) @ member / losses - 1))

    logs, scale = np.zeros(len(losses)), 1 / np.sqrt(losses)
    for _ in range(MAX_STEPS):
        for columns in factors:
            logs[columns] += np.log(losses[columns] / (expected(logs) @ member)[columns])
        cells = expected(logs)
        curve = scale[:, None] * (member.T @ (cells[:, None] * member)) * scale
        with np.errstate(over="ignore", invalid="ignore"):
            closer = logs + scale * np.linalg.lstsq(curve, scale * (losses - cells @ member), rcond=1e-12)[0]
            if deviation(closer) < deviation(logs):
                logs = closer
        if deviation(logs) < TOLERANCE:
            return logs
    raise ArithmeticError(f"rating factors miss the losses of a level by {deviation(logs):.1e} after {MAX_STEPS} steps")


def fit_tariff(cells: DataFrame) -> Tariff:
    """Fit the tariff on unrounded rating-grid cells (any years, which are pooled).

    Each factor's exposure-weighted mean relativity is 1. Levels without losses
    get relativity 0. Without any losses the base is 0 and every relativity 1.
    """
    rows = rollup_cells(cells, list(FACTORS)).orderBy(*FACTORS).collect()
    levels = [(factor, level) for factor in FACTORS for level in sorted({row[factor] for row in rows})]
    exposure = np.array([row["_exposure"] for row in rows])
    losses = np.array([row["_loss"] for row in rows])
    if not losses.sum() > 0:
        return Tariff(0.0, {factor: {level: 1.0 for of, level in levels if of == factor} for factor in FACTORS})

    member = np.array([[row[factor] == level for factor, level in levels] for row in rows], dtype=float)
    level_losses = losses @ member
    costly = np.flatnonzero(level_losses > 0)
    priced = member @ (level_losses == 0) == 0  # the other cells cost nothing
    columns = [np.array([i for i, k in enumerate(costly) if levels[k][0] == factor]) for factor in FACTORS]
    multipliers = np.zeros(len(levels))
    multipliers[costly] = np.exp(marginal_totals(member[priced][:, costly], exposure[priced], level_losses[costly], columns))

    base, relativities = 1.0, {}
    for factor in FACTORS:
        own = [k for k, (of, _) in enumerate(levels) if of == factor]
        mean = float((exposure @ member)[own] @ multipliers[own] / exposure.sum())
        relativities[factor] = {levels[k][1]: float(multipliers[k] / mean) for k in own}
        base *= mean
    return Tariff(base, relativities)


def rating_factors(cells: DataFrame) -> DataFrame:
    """Each factor level's fitted relativity beside its one-way relativity, years pooled; unrounded."""
    cells = gathered(cells)
    tariff = fit_tariff(cells)
    book = Window.partitionBy("factor")  # at most seven levels
    levels = [F.struct(F.lit(factor).alias("factor"), F.col(factor).alias("level"), tariff.relativity(factor).alias("relativity")) for factor in FACTORS]
    return (
        cells.select("policy_count", "_exposure", "_loss", F.inline(F.array(*levels)))
        .groupBy("factor", "level", "relativity")
        .agg(F.sum("policy_count").alias("policy_count"), F.sum("_exposure").alias("earned_exposure"), F.sum("_loss").alias("_loss"))
        .withColumn("_book", ratio(F.sum("_loss").over(book), F.sum("earned_exposure").over(book)))
        .select(
            "factor",
            "level",
            "policy_count",
            "earned_exposure",
            "relativity",
            F.try_divide(ratio("_loss", "earned_exposure"), F.col("_book")).alias("one_way_relativity"),
            F.lit(tariff.base_burning_cost).alias("base_burning_cost"),
        )
    )


def price_policies(base: DataFrame, tariff: Tariff) -> DataFrame:
    """Every policy of the base with its bands, annual risk premium and expected loss; unrounded."""
    return with_rating_bands(base).withColumn("annual_risk_premium", tariff.premium()).select(
        "idpol",
        *FACTORS,
        "exposure",
        "annual_risk_premium",
        (F.col("exposure") * F.col("annual_risk_premium")).alias("expected_loss"),
        "policy_loss_capped",
    )


def rate_change_impact(base: DataFrame, cells: DataFrame, latest_year: int, tolerance: float = 0.20) -> DataFrame:
    """Every policy of ``latest_year`` under the tariff fitted on earlier years and under one fitted on all; unrounded.

    Without a ratio of the premiums (the current one is 0), any new premium calls for an increase. Without earlier
    policies there is no current tariff, and only the new premium is given.
    """
    cells = gathered(cells)
    earlier = cells.where(F.col("accident_year") < latest_year)
    current = F.lit(None).cast("double") if earlier.isEmpty() else fit_tariff(earlier).premium()
    new = fit_tariff(cells).premium()
    change = F.col("premium_ratio")
    action = (
        F.when(F.col("current_premium").isNull(), F.lit(None))
        .when(F.coalesce(change > 1 + tolerance, F.col("new_premium") > 0), F.lit("rate increase indicated"))
        .when(change < 1 - tolerance, F.lit("rate reduction opportunity"))
        .otherwise(F.lit("within tolerance"))
    )
    return (
        with_rating_bands(base.where(F.col("accident_year") == latest_year))
        .select("idpol", *FACTORS, current.alias("current_premium"), new.alias("new_premium"))
        .withColumn("premium_ratio", F.try_divide("new_premium", "current_premium"))
        .withColumn("pricing_action", action)
    )


def tariff_backtest(cells: DataFrame, fit_years: tuple[int, ...], test_year: int, groups: int = 10) -> DataFrame:
    """Expected against actual losses of ``test_year``, priced by a tariff fitted on ``fit_years`` alone.

    Policies are ordered by premium and dealt into ``groups`` of about equal
    exposure, from cheapest to dearest; equal premiums stay together, so a
    group may be absent. Policies in the same cell have the same premium, so
    the cells tell all.
    """
    cells = gathered(cells)
    tariff = fit_tariff(cells.where(F.col("accident_year").isin(*fit_years)))
    tested = cells.where(F.col("accident_year") == test_year).withColumn("premium", tariff.premium())
    prices = rollup_cells(tested, ["premium"])
    book = Window.partitionBy()  # a row per premium: at most one per cell of the grid
    below = F.sum("_exposure").over(book.orderBy("premium")) - F.col("_exposure") / 2
    position = below / F.sum("_exposure").over(book)
    return (
        prices.withColumn("risk_group", (F.floor(position * groups) + 1).cast("int"))
        .groupBy("risk_group")
        .agg(
            F.sum("policy_count").alias("policy_count"),
            F.sum("_exposure").alias("earned_exposure"),
            F.sum(F.col("_exposure") * F.col("premium")).alias("expected_losses"),
            F.sum("_loss").alias("actual_losses"),
        )
        .withColumn("actual_to_expected", ratio("actual_losses", "expected_losses"))
        .orderBy("risk_group")
    )


def factor_interactions(base: DataFrame, factors: tuple[str, ...] = SCANNED_FACTORS, thin_below: int = 500) -> DataFrame:
    """Cells of every pair of factors against what the two factors' own burning costs imply; unrounded.

    Policies are first summed by four factors at a time, which leaves a task
    some thousands of cells however many policies it reads; summed by all
    factors at once, most policies would have a cell of their own. The pairs
    are then summed from these cells. NULL is a level of its own.
    ``interaction`` above 1 means that the combination costs more than its
    factors alone explain.
    """
    factors = list(factors)
    couples = [factors[i : i + 2] for i in range(0, len(factors), 2)]
    # Any two factors are in at least one set: each set joins two couples.
    sets = [a + b for a, b in combinations(couples, 2)] or couples
    # As Spark numbers them: a bit for each factor, the first one highest, set where the factor is left out.
    numbers = [sum(1 << i for i, f in enumerate(reversed(factors)) if f not in chosen) for chosen in sets]
    levels = (
        with_rating_bands(base, factors)
        .select(*[F.col(f).cast("string").alias(f) for f in factors], "exposure", "policy_loss_capped")
        .groupingSets([[F.col(f) for f in chosen] for chosen in sets], *factors)
        .agg(
            F.grouping_id().alias("_set"),
            F.count(F.lit(1)).alias("policies"),
            F.sum("exposure").alias("exposure"),
            F.sum("policy_loss_capped").alias("loss"),
        )
    )

    def pair(a: str, b: str) -> Column:
        """The levels of two factors, from the first set that has both."""
        number = next(n for n, chosen in zip(numbers, sets, strict=True) if a in chosen and b in chosen)
        levels = F.struct(F.lit(a).alias("factor_1"), F.col(a).alias("level_1"), F.lit(b).alias("factor_2"), F.col(b).alias("level_2"))
        return F.when(F.col("_set") == number, levels)

    keys = ["factor_1", "level_1", "factor_2", "level_2"]
    cells = (
        levels.select(F.inline(F.array_compact(F.array(*[pair(a, b) for a, b in combinations(factors, 2)]))), "policies", "exposure", "loss")
        .groupBy(*keys)
        .agg(F.sum("policies").alias("policy_count"), F.sum("exposure").alias("earned_exposure"), F.sum("loss").alias("_loss"))
    )

    def pooled_cost(*level: str) -> Column:
        """Burning cost of a level among the cells of its pair of factors; without a level, of the book, which every pair adds up to."""
        own = Window.partitionBy("factor_1", "factor_2", *level)
        return ratio(F.sum("_loss").over(own), F.sum("earned_exposure").over(own))

    cost, implied = F.col("burning_cost_capped"), F.col("expected_burning_cost")
    return (
        cells.withColumns({"_book_cost": pooled_cost(), "_cost_1": pooled_cost("level_1"), "_cost_2": pooled_cost("level_2")})
        .withColumn("burning_cost_capped", ratio("_loss", "earned_exposure"))
        .withColumn("expected_burning_cost", F.try_divide(F.col("_cost_1") * F.col("_cost_2"), F.col("_book_cost")))
        .select(
            "factor_1",
            "level_1",
            "factor_2",
            "level_2",
            "policy_count",
            "earned_exposure",
            "burning_cost_capped",
            "expected_burning_cost",
            F.try_divide(cost, implied).alias("interaction"),
            (F.col("_loss") - F.col("earned_exposure") * implied).alias("excess_losses"),
            (F.col("policy_count") < thin_below).alias("thin"),
        )
    )
