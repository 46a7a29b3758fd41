"""A claim-frequency model on exact ages, bonus-malus and density.

Expected claims are exposure times the exponential of a weighted sum of terms. The
weights maximise the Poisson likelihood and are found by Newton steps: for each, Spark
adds up every policy's share of the gradient and of the curvature, 45 sums whatever the
size of the book, and the small system is solved where they arrive.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms of the model as expressions over the policy base.
TERMS = {
    "intercept": "1D",
    "driver_age": "driv_age / 10D",
    "driver_age_squared": "pow(driv_age / 10D, 2)",
    "vehicle_age": "veh_age / 10D",
    "vehicle_age_squared": "pow(veh_age / 10D, 2)",
    "driver_x_vehicle_age": "driv_age / 10D * veh_age / 10D",
    "log_bonus_malus": "ln(bonus_malus / 100D)",
    "log_density": "ln(density)",
}
MODELLED = ("driv_age", "veh_age", "bonus_malus", "density")

MAX_STEPS = 60
#: Largest change of any policy's expected claims, relatively, at which the fit ends.
TOLERANCE = 1e-8
#: Below this smallest eigenvalue of the scaled curvature, terms cannot be told apart.
SINGULAR = 1e-13


def policy_cells(base: DataFrame) -> DataFrame:
    """Exposure and claims summed over policies with equal values, which is all that the likelihood needs."""
    return (
        base.where("driv_age is not null and veh_age is not null and bonus_malus >= 1 and density >= 1")
        .groupBy(*MODELLED)
        .agg(F.count(F.lit(1)).alias("policies"), F.sum("exposure").alias("exposure"), F.sum("claim_count").cast("double").alias("claims"))
        .select("policies", "exposure", "claims", *[F.expr(term).alias(name) for name, term in TERMS.items()])
    )


def _sums(cells: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood, gradient and curvature at ``weights``."""
    names = list(TERMS)
    linear = sum((F.lit(float(w)) * F.col(x) for w, x in zip(weights, names, strict=True)), F.lit(0.0))
    rows = cells.withColumn("_linear", linear).withColumn("_expected", F.col("exposure") * F.exp("_linear"))
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    product: list[Column] = [F.sum(F.col("_expected") * F.col(names[i]) * F.col(names[j])) for i, j in pairs]
    found = rows.agg(F.sum(F.col("claims") * F.col("_linear") - F.col("_expected")), *[F.sum((F.col("claims") - F.col("_expected")) * F.col(x)) for x in names], *product).first()
    curvature = np.zeros((len(names), len(names)))
    for (i, j), value in zip(pairs, found[1 + len(names) :], strict=True):
        curvature[i, j] = curvature[j, i] = value
    return found[0], np.array(found[1 : 1 + len(names)]), curvature


def fit_frequency(cells: DataFrame) -> tuple[np.ndarray, np.ndarray] | None:
    """Weights and their standard errors; None without a unique finite solution."""
    totals = cells.agg(F.sum("claims"), F.sum("exposure"), *[F.max(F.abs(x)) for x in TERMS]).first()
    if not totals[0]:
        return None
    largest = np.array(totals[2:])
    weights = np.zeros(len(TERMS))
    weights[0] = np.log(totals[0] / totals[1])
    likelihood, gradient, curvature = _sums(cells, weights)
    for _ in range(MAX_STEPS):
        scale = np.sqrt(np.diag(curvature))
        if not (np.isfinite(scale).all() and (scale > 0).all()):
            return None
        scaled = curvature / np.outer(scale, scale)
        if np.linalg.eigvalsh(scaled)[0] < SINGULAR:
            return None
        inverse = np.linalg.inv(scaled) / np.outer(scale, scale)
        step = inverse @ gradient
        if np.abs(step) @ largest < TOLERANCE:
            return weights + step, np.sqrt(np.diag(inverse))
        for _ in range(MAX_STEPS):
            following = _sums(cells, weights + step)
            if np.isfinite(following[0]) and following[0] >= likelihood - 1e-9 * abs(likelihood):
                break
            step = step / 2
        weights, (likelihood, gradient, curvature) = weights + step, following
    return None


def claim_frequency_model(base: DataFrame) -> DataFrame:
    """Coefficient and standard error of each term; NULL where the claims leave them open.

    Policies that lack a value, or with a coefficient or density below 1, are left out. If a combination of terms can grow
    without end (no claims at all, or none among some kind of policy), there is no finite solution.
    """
    cells = policy_cells(base).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        policies = cells.agg(F.sum("policies")).first()[0] or 0
        fitted = fit_frequency(cells)
    finally:
        cells.unpersist()
    rows = [(name, *((float(fitted[0][k]), float(fitted[1][k])) if fitted else (None, None)), policies) for k, name in enumerate(TERMS)]
    return base.sparkSession.createDataFrame(rows, "term string, coefficient double, standard_error double, policy_count long")
