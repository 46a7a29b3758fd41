"""Results without an SQL definition, checked against plain-Python computations."""

from __future__ import annotations

import math

import pytest

from ratebook.plans import build, jobs
from ratebook.plans.book import PricingBook
from ratebook.sources.warehouse import Warehouse
from tests.conftest import data_dir


def _path(b):
    out = [b]
    while out[-1] > 50 and len(out) - 1 < 25:
        out.append(max(50, (out[-1] * 95 + 50) // 100))
    return out


def _band(b):
    if b == 50:
        return "1_floor (BM=50)"
    if b <= 70:
        return "2_51-70"
    if b <= 100:
        return "3_71-100"
    return "4_101+"


@pytest.mark.parametrize("book", ["sf0.001", "odd"])
def test_bonus_malus_projection_matches_a_loop(spark, book):
    folder = data_dir(book)
    b = PricingBook.open(spark, folder)
    prices = {
        r["bm_band"]: r
        for r in b.mart_by_bonus_malus.where("accident_year = 2019").collect()
    }
    expected = []
    for p in b.staged_policies.select("idpol", "bonus_malus").collect():
        if p["bonus_malus"] is None:
            continue
        path = _path(p["bonus_malus"])
        entry = prices.get(_band(path[0]))
        for years, value in enumerate(path):
            price = prices.get(_band(value))
            bc = price["burning_cost_capped"] if price else None
            entry_bc = entry["burning_cost_capped"] if entry else None
            diff = None if bc is None or entry_bc is None else round(bc - entry_bc, 2)
            expected.append((p["idpol"], years, value, _band(value), bc, diff))
    got = [
        (r["idpol"], r["claim_free_years"], r["bm_value"], r["bm_band"], r["burning_cost_capped"], r["bc_vs_entry_eur"])
        for r in jobs.bonus_malus_projection(spark, folder).collect()
    ]
    def key(t):
        return (t[0], t[1])

    assert len(got) == len(expected)
    for g, e in zip(sorted(got, key=key), sorted(expected, key=key)):
        assert g[:5] == e[:5]
        assert (g[5] is None and e[5] is None) or math.isclose(g[5], e[5], abs_tol=0.0100001)


def test_approximate_quantiles_stay_within_their_rank_window(spark):
    folder = data_dir("sf0.01")
    row = jobs.severity_distribution_approx(spark, folder).first()
    exact = jobs.severity_distribution(spark, folder).first()
    amounts = sorted(
        r[0] for r in PricingBook.open(spark, folder).raw.claims.select("ClaimAmount").collect() if r[0] is not None
    )
    m = len(amounts)
    assert row["n_claims"] == exact["n_claims"]
    assert row["mean_claim"] == pytest.approx(exact["mean_claim"])
    assert row["max_claim"] == exact["max_claim"]
    last = -math.inf
    for name, p in [("p50", 0.5), ("p90", 0.9), ("p95", 0.95), ("p99", 0.99), ("p99_5", 0.995), ("p99_9", 0.999)]:
        v = row[name]
        ranks = [i + 1 for i, a in enumerate(amounts) if a == v]
        assert ranks, name
        assert any(abs(r - p * m) <= 0.001 * m + 1 for r in ranks), name
        assert v >= last
        last = v


def test_mart_key_check_passes_on_built_marts(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh-keycheck")
    rows = {r["table_name"]: (r["duplicate_keys"], r["passed"]) for r in build.mart_key_check(spark, data_dir("odd"), warehouse=wh).collect()}
    assert rows == {
        "mart_by_age": (0, True),
        "mart_by_bonus_malus": (0, True),
        "mart_age_by_vehicle_age": (0, True),
    }
