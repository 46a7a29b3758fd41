"""A large-loss cap from the shape of the largest claims.

An observed high quantile rests on a handful of claims and jumps from year to year. Here a
generalised Pareto distribution is fitted to all claims above a threshold, and the cap is
read from the fitted tail. Given the ratio of its two parameters, shape over scale, the
likeliest shape is a mean over the claims, so the fit is a search for one number: each pass
over the tail tries many values of it at once, for all thresholds together.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.operators.quantiles import exact_quantiles

#: Quantiles at which the tail may begin. Caps that agree show that the choice does not matter.
TAIL_LEVELS = (0.90, 0.95, 0.975)

#: Searched ratios of shape to scale, as multiples of one over the mean excess.
LOWEST, HIGHEST = 1e-4, 1e9
TRIALS = 48
#: Each pass narrows the search about 24 times.
PASSES = 6


@dataclass(frozen=True)
class Tail:
    """Distribution of the excess over ``threshold``; shape 0 is the exponential distribution."""

    threshold: float
    claims: int
    shape: float
    scale: float

    def exceeded_by(self, share: float) -> float:
        """The amount that ``share`` of the tail's claims exceed."""
        if self.shape == 0:
            return self.threshold - self.scale * math.log(share)
        return self.threshold + self.scale * math.expm1(-self.shape * math.log(share)) / self.shape

    def mean_excess(self, amount: float) -> float | None:
        """By how much claims above ``amount`` exceed it on average; None if the tail is too heavy for a mean."""
        return (self.scale + self.shape * (amount - self.threshold)) / (1 - self.shape) if self.shape < 1 else None


def _log_means(tail: DataFrame, trials: dict[float, np.ndarray]) -> dict[float, np.ndarray]:
    """For each threshold and each of its ratios, the mean of ``ln(1 + ratio * excess)``."""
    tried = [F.struct(F.lit(u).alias("threshold"), F.lit(k).alias("trial"), F.lit(float(r)).alias("ratio")) for u, ratios in trials.items() for k, r in enumerate(ratios)]
    excess = F.col("amount") - F.col("threshold")
    sums = (
        tail.select("amount", "claims", F.inline(F.array(*tried)))
        .where(excess > 0)
        .groupBy("threshold", "trial")
        .agg((F.sum(F.col("claims") * F.log1p(F.col("ratio") * excess)) / F.sum("claims")).alias("mean"))
    )
    found = {u: np.zeros(len(ratios)) for u, ratios in trials.items()}
    for row in sums.collect():  # TRIALS rows per threshold
        found[row["threshold"]][row["trial"]] = row["mean"]
    return found


def fit_tails(tail: DataFrame, thresholds: list[float]) -> dict[float, Tail]:
    """The likeliest tail above each threshold that any claim exceeds.

    ``tail`` has distinct amounts with their number of ``claims``. Tails lighter than the exponential distribution
    count as exponential, which sets the cap higher rather than lower.
    """
    above = [F.when(F.col("amount") > u, F.col("claims")) for u in thresholds]
    sums = tail.agg(*[F.sum(n) for n in above], *[F.sum(n * (F.col("amount") - u)) for n, u in zip(above, thresholds, strict=True)]).first()
    counts = {u: sums[k] for k, u in enumerate(thresholds) if sums[k]}
    means = {u: sums[len(thresholds) + k] / sums[k] for k, u in enumerate(thresholds) if sums[k]}
    best = {u: (math.log(mean), 0.0, mean) for u, mean in means.items()}  # badness of the fit, shape, scale
    ranges = {u: (math.log(LOWEST / mean), math.log(HIGHEST / mean)) for u, mean in means.items()}
    for _ in range(PASSES if means else 0):
        trials = {u: np.exp(np.linspace(*ends, TRIALS)) for u, ends in ranges.items()}
        for u, shapes in _log_means(tail, trials).items():
            badness = np.log(shapes / trials[u]) + shapes
            k = int(np.argmin(badness))
            best[u] = min(best[u], (float(badness[k]), float(shapes[k]), float(shapes[k] / trials[u][k])))
            ranges[u] = tuple(np.log(trials[u][[max(k - 1, 0), min(k + 1, TRIALS - 1)]]))
    return {u: Tail(u, counts[u], shape, scale) for u, (_, shape, scale) in best.items()}


def tail_claim_cap(staged_claims: DataFrame, level: float = 0.999, tail_levels: tuple[float, ...] = TAIL_LEVELS) -> DataFrame:
    """The claim amount that a share ``1 - level`` of claims exceeds, by the tail fitted above each of ``tail_levels``.

    ``observed_quantile`` is the amount at ``level`` in the claims themselves, ``mean_excess`` what the cap takes off a
    claim above it on average (NULL if the fitted tail has no mean). Where no claim exceeds a threshold, or fewer than
    the share wanted, the tail says nothing about the cap, which is NULL.
    """
    *thresholds, observed = exact_quantiles(staged_claims, "claim_amount", [*tail_levels, level])
    fitted, total = {}, 0
    if observed is not None:
        amounts = staged_claims.where(F.col("claim_amount").isNotNull()).select(F.col("claim_amount").cast("double").alias("amount"))
        total = amounts.count()
        tail = amounts.where(F.col("amount") > min(thresholds)).groupBy("amount").agg(F.count(F.lit(1)).alias("claims")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            fitted = fit_tails(tail, sorted(set(thresholds)))
        finally:
            tail.unpersist()
    rows = []
    for start, threshold in zip(tail_levels, thresholds, strict=True):
        fit, cap = fitted.get(threshold), None
        if fit and (1 - level) * total <= fit.claims:
            cap = fit.exceeded_by((1 - level) * total / fit.claims)
        rows.append((start, threshold, fit.claims if fit else 0, fit and fit.shape, fit and fit.scale, cap, observed, None if cap is None else fit.mean_excess(cap)))
    schema = "tail_level double, threshold double, tail_claims long, shape double, scale double, claim_cap double, observed_quantile double, mean_excess double"
    return staged_claims.sparkSession.createDataFrame(rows, schema)
