"""Caps from fitted tails: known distributions, a plain search over the likelihood, and claims without a tail."""

from __future__ import annotations

import numpy as np
import pytest

from ratebook.operators.tails import tail_claim_cap
from ratebook.plans import jobs
from ratebook.plans.book import PricingBook
from tests.conftest import data_dir


def claims(spark, amounts):
    return spark.createDataFrame([(k, None if x is None else float(x)) for k, x in enumerate(amounts)], "idpol long, claim_amount double")


def likelihood(excess: np.ndarray, shape: float, scale: float) -> float:
    if shape == 0:
        return -np.log(scale) - excess.mean() / scale
    return -np.log(scale) - (1 + 1 / shape) * np.log1p(shape * excess / scale).mean()


@pytest.mark.parametrize("shape", [0.25, 0.6, 1.3])
def test_recovers_a_known_tail(spark, shape):
    # Made-up claims: evenly spaced quantiles of a generalised Pareto distribution with scale 1000.
    left = (np.arange(20_000) + 0.5) / 20_000
    rows = tail_claim_cap(claims(spark, 1000 * (left**-shape - 1) / shape)).collect()
    cap = 1000 * (0.001**-shape - 1) / shape
    for row in rows:
        assert row["shape"] == pytest.approx(shape, abs=0.03)
        assert row["scale"] == pytest.approx(1000 + shape * row["threshold"], rel=0.03)
        assert row["claim_cap"] == pytest.approx(cap, rel=0.03)
        assert (row["mean_excess"] is None) == (shape > 1)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_no_other_tail_is_likelier(spark, name):
    amounts = np.array([r["claim_amount"] for r in PricingBook.open(spark, data_dir(name)).staged_claims.collect()])
    for row in jobs.tail_claim_cap(spark, data_dir(name)).collect():
        assert row["threshold"] == pytest.approx(np.quantile(amounts, row["tail_level"]))
        assert row["observed_quantile"] == pytest.approx(np.quantile(amounts, 0.999))
        excess = amounts[amounts > row["threshold"]] - row["threshold"]
        assert row["tail_claims"] == len(excess)
        found = likelihood(excess, row["shape"], row["scale"])
        others = [likelihood(excess, a, b) for a in np.linspace(0, 3, 61) for b in excess.mean() * np.geomspace(1e-3, 3, 120)]
        near = [likelihood(excess, max(row["shape"] + a, 0), row["scale"] * b) for a in (-1e-3, 0, 1e-3) for b in (0.999, 1, 1.001)]
        assert found >= max(others + near) - 1e-9


def test_tail_lighter_than_exponential_counts_as_exponential(spark):
    row = tail_claim_cap(claims(spark, range(1, 10_001))).first()
    assert row["shape"] == 0
    assert row["scale"] == pytest.approx(500, rel=0.01)
    assert row["claim_cap"] == pytest.approx(row["threshold"] + row["scale"] * np.log(100), rel=0.01)


@pytest.mark.parametrize("amounts", [[], [None], [5.0], [7.0] * 50])
def test_claims_without_a_tail(spark, amounts):
    rows = tail_claim_cap(claims(spark, amounts)).collect()
    observed = amounts[0] if amounts else None
    assert [tuple(r)[1:] for r in rows] == [(observed, 0, None, None, None, observed, None)] * 3
