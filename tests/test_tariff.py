"""Rating factors, prices, the backtest and the interaction scan, checked against their laws and plain Python."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratebook.operators import tariff
from ratebook.plans import build, jobs
from ratebook.plans.book import PricingBook
from ratebook.sources.warehouse import Warehouse
from tests.conftest import data_dir

CELLS = "accident_year int, age_band string, veh_age_band string, bm_band string, policy_count long, _exposure double, _loss double"


def level_sums(rows, value):
    out = defaultdict(float)
    for row in rows:
        for factor in tariff.FACTORS:
            out[factor, row[factor]] += value(row)
    return dict(out)


@pytest.mark.parametrize("book", ["sf0.001", "odd", "sf0.01"])
def test_prices_meet_the_losses_of_every_level(spark, scratch, book):
    folder = data_dir(book)
    priced = build.policy_risk_premium(spark, folder, warehouse=Warehouse(spark, f"{scratch}/wh-priced-{book}")).collect()
    assert sorted(r["idpol"] for r in priced) == sorted(r["idpol"] for r in PricingBook.open(spark, folder).staged_policies.select("idpol").collect())
    actual = level_sums(priced, lambda r: r["policy_loss_capped"])
    assert level_sums(priced, lambda r: r["expected_loss"]) == pytest.approx(actual, rel=1e-6)

    factors = jobs.rating_factors(spark, folder).collect()
    exposure = level_sums(priced, lambda r: r["exposure"])
    cost = sum(r["policy_loss_capped"] for r in priced) / sum(r["exposure"] for r in priced)
    assert {(r["factor"], r["level"]): r["earned_exposure"] for r in factors} == pytest.approx(exposure)
    assert {(r["factor"], r["level"]): r["one_way_relativity"] for r in factors} == pytest.approx({k: actual[k] / exposure[k] / cost for k in actual})
    for factor in tariff.FACTORS:
        own = [r for r in factors if r["factor"] == factor]
        assert sum(r["relativity"] * r["earned_exposure"] for r in own) == pytest.approx(sum(r["earned_exposure"] for r in own))
        assert sum(r["policy_count"] for r in own) == len(priced)
    relativity = {(r["factor"], r["level"]): r["relativity"] for r in factors}
    for row in priced[:200]:
        assert row["annual_risk_premium"] == pytest.approx(factors[0]["base_burning_cost"] * np.prod([relativity[f, row[f]] for f in tariff.FACTORS]))


def test_sparse_books_are_fitted_too():
    """Few claims leave cells whose best price is zero; scaling alone converges very slowly there."""
    random = np.random.default_rng(3)
    shape = (7, 5, 4)
    cells = np.array(list(np.ndindex(shape)))
    member = np.hstack([np.eye(n)[cells[:, k]] for k, n in enumerate(shape)])
    for claims in (1, 2, 3, 5, 8, 20, 60) * 8:
        losses = np.bincount(random.integers(0, len(cells), claims), random.lognormal(7, 2, claims), len(cells))
        exposure = random.lognormal(0, 2, len(cells)) * (random.random(len(cells)) < 0.6) + (losses > 0)
        costly = losses @ member > 0
        kept = member @ ~costly == 0
        factors = [np.flatnonzero(np.repeat(np.arange(3), shape)[costly] == k) for k in range(3)]
        own = member[kept][:, costly]
        logs = tariff.marginal_totals(own, exposure[kept], (losses @ member)[costly], factors)
        assert exposure[kept] * np.exp(own @ logs) @ own == pytest.approx((losses @ member)[costly], rel=1e-6)


def test_levels_and_books_without_losses(spark):
    rows = [(2017, "a", "x", "m", 2, 1.0, 50.0), (2017, "b", "x", "m", 1, 3.0, 0.0)]
    found = {r["level"]: r for r in tariff.rating_factors(spark.createDataFrame(rows, CELLS)).collect()}
    assert found["a"]["relativity"] == pytest.approx(4.0) and found["b"]["relativity"] == 0.0
    assert found["x"]["base_burning_cost"] == pytest.approx(12.5)
    free = tariff.rating_factors(spark.createDataFrame([r[:6] + (0.0,) for r in rows], CELLS)).collect()
    assert {(r["relativity"], r["one_way_relativity"], r["base_burning_cost"]) for r in free} == {(1.0, None, 0.0)}
    none = spark.createDataFrame([], CELLS)
    assert tariff.rating_factors(none).count() == tariff.tariff_backtest(none, (2017,), 2018).count() == 0


def test_backtest_never_sees_the_tested_year(spark):
    rows = [(2017, "a", "x", "m", 1, 1.0, 10.0), (2018, "b", "x", "m", 1, 1.0, 30.0)]
    test = [(2019, "a", "x", "m", 4, 6.0, 90.0), (2019, "b", "x", "m", 2, 2.0, 10.0), (2019, "new", "x", "m", 1, 2.0, 40.0)]
    found = [tuple(r) for r in tariff.tariff_backtest(spark.createDataFrame(rows + test, CELLS), (2017, 2018), 2019).collect()]
    # Premiums 10, 20 (an unknown level) and 30; middles of their exposure at 0.3, 0.7 and 0.9.
    assert [r[:2] for r in found] == [(4, 4), (8, 1), (10, 2)]
    assert [r[2:] for r in found] == [pytest.approx(x) for x in [(6.0, 60.0, 90.0, 1.5), (2.0, 40.0, 40.0, 1.0), (2.0, 60.0, 10.0, 1 / 6)]]


def test_backtest_covers_the_tested_year(spark):
    folder = data_dir("sf0.01")
    base = jobs.policy_base(spark, folder).where("accident_year = 2019")
    found = jobs.tariff_backtest(spark, folder).collect()
    assert sum(r["policy_count"] for r in found) == base.count()
    assert [r["risk_group"] for r in found] == sorted({r["risk_group"] for r in found} & set(range(1, 11)))


@pytest.mark.parametrize("book", ["odd", "sf0.001"])
def test_interactions_match_a_loop(spark, book):
    folder = data_dir(book)
    from ratebook.operators.experience import with_rating_bands

    policies = with_rating_bands(jobs.policy_base(spark, folder)).collect()
    text = lambda v: None if v is None else str(v)
    sums = defaultdict(lambda: [0, 0.0, 0.0])
    for row in policies:
        levels = [(f, text(row[f])) for f in tariff.SCANNED_FACTORS]
        for key in [(), *((x,) for x in levels), *combinations(levels, 2)]:
            own = sums[key]
            own[0] += 1
            own[1] += row["exposure"]
            own[2] += row["policy_loss_capped"]
    cost = {key: loss / exposure for key, (_, exposure, loss) in sums.items()}
    found = {((r["factor_1"], r["level_1"]), (r["factor_2"], r["level_2"])): r for r in jobs.factor_interaction_scan(spark, folder).collect()}
    assert set(found) == {key for key in sums if len(key) == 2}
    for key, row in found.items():
        count, exposure, loss = sums[key]
        implied = cost[key[:1]] * cost[key[1:]] / cost[()]
        assert (row["policy_count"], row["thin"]) == (count, count < 500)
        assert (row["earned_exposure"], row["burning_cost_capped"], row["expected_burning_cost"]) == pytest.approx((exposure, cost[key], implied))
        assert row["interaction"] == (pytest.approx(cost[key] / implied) if implied else None)
        assert row["excess_losses"] == pytest.approx(loss - exposure * implied, abs=1e-6 * max(loss, 1))


def test_policies_are_summed_by_few_factors_at_a_time(spark):
    # Made-up policies, no two of which agree in all factors.
    factors = ("a", "b", "c", "d", "e", "f")
    digits = [((F.col("id") / 4**i).cast("long") % 4).alias(f) for i, f in enumerate(factors)]
    policies = spark.range(0, 4**6, 1, 1).select(*digits, F.lit(1.0).alias("exposure"), F.col("id").cast("double").alias("policy_loss_capped"))
    cells = tariff.factor_interactions(policies, factors)
    assert [r["policy_count"] for r in cells.collect()] == [4**4] * 15 * 4**2
    # They are dealt out to the sets of four factors before anything is shuffled.
    plan = tariff.factor_interactions(policies, factors)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Expand ") > plan.rindex("Exchange hashpartitioning")
