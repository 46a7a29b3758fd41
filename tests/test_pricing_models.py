"""Bands, curves, the frequency model, credibility, movements, repricing, spellings and drift against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from ratebook.operators import analysis, exact_values, frequency, spelling
from ratebook.plans import build, jobs
from ratebook.plans.book import PricingBook
from ratebook.sources.warehouse import Warehouse
from tests.conftest import data_dir

BASE = "driv_age int, veh_age int, bonus_malus int, density int, exposure double, claim_count long, policy_loss_capped double"


@pytest.fixture(scope="module")
def books(spark):
    """The policy bases of two books as rows."""
    return {name: PricingBook.open(spark, data_dir(name)).base.collect() for name in ("sf0.001", "odd")}


def explained_by(rows: list[tuple[int, float, float]], ends: tuple[int, ...], least: int) -> float:
    cost, total, first = sum(r[2] for r in rows) / sum(r[1] for r in rows), 0.0, 0
    for end in ends:
        band = rows[first:end]
        if sum(r[0] for r in band) < least:
            return -1.0
        years = sum(r[1] for r in band)
        total, first = total + years * (sum(r[2] for r in band) / years - cost) ** 2, end
    return total


def test_no_other_cut_explains_more():
    random = np.random.default_rng(5)
    for trial in range(60):
        size = int(random.integers(1, 10))
        rows = [(int(random.integers(1, 9)), float(random.uniform(0.5, 3)), float(random.choice([0, 5, 20, 21]))) for _ in range(size)]
        if trial % 3 == 0:
            rows = [(n, 1.0, float(round(loss, -1))) for n, _, loss in rows]  # many equal cuts
        least, most = int(random.integers(1, 12)), int(random.integers(1, 5))
        ends, share = exact_values.best_cuts(*(np.array([r[k] for r in rows], dtype=float) for k in range(3)), most, least)
        cuts = [(*inner, size) for k in range(most) for inner in combinations(range(1, size), k)] if sum(r[0] for r in rows) >= least else [(size,)]
        found = {cut: explained_by(rows, cut, least if len(cuts) > 1 or cuts[0] != (size,) else 0) for cut in cuts}
        best = max(found.values())
        equal = [cut for cut, value in found.items() if value >= best - 1e-9 * abs(best)]
        assert tuple(ends) == min(equal, key=lambda cut: (len(cut), cut))
        every = explained_by(rows, tuple(range(1, size + 1)), 0)
        assert share == (pytest.approx(best / every, abs=1e-9) if every else None)


def test_bands_cover_the_book(spark, books):
    found = jobs.optimal_rating_bands(spark, data_dir("odd")).collect()
    for factor, most in exact_values.BANDED.items():
        own = sorted((r for r in found if r["factor"] == factor), key=lambda r: r["band"])
        values = sorted(r[factor] for r in books["odd"] if r[factor] is not None)
        assert sum(r["policy_count"] for r in own) == len(values) and len(own) <= most
        assert (own[0]["lower"], own[-1]["upper"]) == (values[0], values[-1])
        assert all(a["upper"] < b["lower"] for a, b in zip(own, own[1:], strict=False))
        assert len(own) == 1 or min(r["policy_count"] for r in own) >= 3000


def test_bonus_malus_curve_is_the_closest_one(spark, books):
    rows = sorted(jobs.bonus_malus_curve(spark, data_dir("sf0.001")).collect())
    assert sum(r["policy_count"] for r in rows) == sum(r["bonus_malus"] is not None for r in books["sf0.001"])
    years, costs = [r["earned_exposure"] for r in rows], [r["burning_cost_capped"] for r in rows]
    mean = lambda a, b: sum(x * y for x, y in zip(years[a:b], costs[a:b], strict=True)) / sum(years[a:b])
    expected = [max(min(mean(a, b) for b in range(i + 1, len(rows) + 1)) for a in range(i + 1)) for i in range(len(rows))]
    assert [r["fitted_burning_cost"] for r in rows] == pytest.approx(expected)
    assert exact_values.never_falling([1.0, 2.0, 1.0], [1.0, 4.0, 9.0]) == [1.0, 2.0, 9.0]


def poisson_by_hand(terms: np.ndarray, exposure: np.ndarray, claims: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fit on orthonormal columns, which a plain Newton iteration solves well."""
    basis, turn = np.linalg.qr(terms * np.sqrt(exposure)[:, None])
    basis = basis / np.sqrt(exposure)[:, None]
    weights = np.linalg.lstsq(basis, np.full(len(basis), np.log(claims.sum() / exposure.sum())), rcond=None)[0]
    for _ in range(50):
        expected = exposure * np.exp(basis @ weights)
        curvature = basis.T @ (expected[:, None] * basis)
        weights = weights + np.linalg.solve(curvature, basis.T @ (claims - expected))
    back = np.linalg.inv(turn)
    return back @ weights, np.sqrt(np.diag(back @ np.linalg.inv(curvature) @ back.T))


def test_frequency_model_equals_a_single_machine_fit(spark):
    folder = data_dir("sf0.01")
    rows = [r for r in PricingBook.open(spark, folder).base.collect() if None not in (r["driv_age"], r["veh_age"], r["bonus_malus"], r["density"]) and min(r["bonus_malus"], r["density"]) >= 1]
    d, v = (np.array([r[x] for r in rows]) / 10 for x in ("driv_age", "veh_age"))
    terms = np.column_stack([np.ones(len(rows)), d, d**2, v, v**2, d * v, np.log([r["bonus_malus"] / 100 for r in rows]), np.log([r["density"] for r in rows])])
    weights, errors = poisson_by_hand(terms, np.array([r["exposure"] for r in rows]), np.array([float(r["claim_count"]) for r in rows]))
    found = {r["term"]: r for r in jobs.claim_frequency_model(spark, folder).collect()}
    assert [found[x]["coefficient"] for x in frequency.TERMS] == pytest.approx(weights.tolist(), rel=1e-6)
    assert [found[x]["standard_error"] for x in frequency.TERMS] == pytest.approx(errors.tolist(), rel=1e-6)
    assert {r["policy_count"] for r in found.values()} == {len(rows)}


def test_frequency_model_without_a_solution(spark):
    random = np.random.default_rng(2)
    made = [[int(random.integers(18, 90)), int(random.integers(0, 20)), int(random.integers(50, 150)), int(random.integers(1, 900)), 1.0, int(random.integers(0, 3)), 0.0] for _ in range(300)]
    cases = {
        "none": [],
        "no claims": [[*r[:5], 0, 0.0] for r in made],
        "one vehicle age": [[r[0], 3, *r[2:]] for r in made],
        "claims in the densest places alone": [[*r[:5], int(r[3] == 899), 0.0] for r in [*made, made[0][:3] + [899, 1.0, 1, 0.0]]],
    }
    for name, rows in cases.items():
        found = frequency.claim_frequency_model(spark.createDataFrame(rows, BASE)).collect()
        assert {(r["coefficient"], r["standard_error"], r["policy_count"]) for r in found} == {(None, None, len(rows))}, name
    assert frequency.claim_frequency_model(spark.createDataFrame(made, BASE)).where("coefficient is null").isEmpty()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_credibility_and_movements_equal_plain_sums(spark, name):
    book = PricingBook.open(spark, data_dir(name))
    cells = book.rating_cells.collect()
    yearly, whole = defaultdict(lambda: np.zeros(2)), defaultdict(lambda: np.zeros(2))
    for r in cells:
        yearly[r["age_band"], r["veh_age_band"], r["accident_year"]] += (r["_exposure"], r["_loss"])
        whole[r["age_band"], r["veh_age_band"]] += (r["_exposure"], r["_loss"])
    total = sum(whole.values())
    cost = lambda x: x[1] / x[0]
    within = sum(x[0] * (cost(x) - cost(whole[k[:2]])) ** 2 for k, x in yearly.items()) / (len(yearly) - len(whole))
    between = sum(x[0] * (cost(x) - cost(total)) ** 2 for x in whole.values()) - (len(whole) - 1) * within
    between = max(0.0, between / (total[0] - sum(x[0] ** 2 for x in whole.values()) / total[0]))
    found = {(r["age_band"], r["veh_age_band"]): r for r in jobs.credibility_burning_cost(spark, data_dir(name)).collect()}
    assert set(found) == set(whole)
    for key, x in whole.items():
        weight = between * x[0] / (between * x[0] + within) if between else 0.0
        assert found[key]["credibility"] == pytest.approx(weight)
        assert found[key]["credibility_cost"] == pytest.approx(weight * cost(x) + (1 - weight) * cost(total))

    moved = jobs.movement_drivers(spark, data_dir(name)).collect()
    books = {year: sum(np.array([r["_exposure"], r["_loss"]]) for r in cells if r["accident_year"] == year) for year in (2017, 2019)}
    assert sum(r["mix_effect"] + r["cost_effect"] for r in moved) == pytest.approx(cost(books[2019]) - cost(books[2017]))
    assert sum(r["share_2017"] for r in moved) == pytest.approx(1) == sum(r["share_2019"] for r in moved)


def test_credibility_of_a_known_book(spark):
    schema = "accident_year int, age_band string, veh_age_band string, bm_band string, policy_count long, _exposure double, _loss double"
    rows = [(2017, "a", "x", "m", 1, 1.0, 10.0), (2018, "a", "x", "m", 1, 1.0, 20.0), (2017, "b", "x", "m", 1, 1.0, 50.0), (2018, "b", "x", "m", 1, 1.0, 60.0)]
    found = {r["age_band"]: r for r in analysis.credibility_burning_cost(spark.createDataFrame(rows, schema)).collect()}
    # within = 4 x 25 / 2 = 50; between = (4 x 400 - 50) / (4 - 8 / 4) = 775; weight = 1550 / 1600.
    assert found["a"]["credibility"] == pytest.approx(0.96875) and found["a"]["credibility_cost"] == pytest.approx(15 * 0.96875 + 35 * 0.03125)
    assert {r["credibility"] for r in analysis.credibility_burning_cost(spark.createDataFrame(rows[::2], schema)).collect()} == {0.0}
    assert analysis.movement_drivers(spark.createDataFrame(rows, schema)).isEmpty()
    moved = analysis.movement_drivers(spark.createDataFrame(rows[:1] + rows[3:], schema), 2017, 2018).collect()
    assert sum(r["mix_effect"] + r["cost_effect"] for r in moved) == pytest.approx(50.0) and sum(r["cost_effect"] for r in moved) == 0


def test_repriced_policies(spark, scratch):
    folder, wh = data_dir("sf0.001"), Warehouse(spark, f"{scratch}/wh-repriced")
    found = build.rate_change_impact(spark, folder, warehouse=wh).collect()
    base = PricingBook.open(spark, folder).base
    assert Counter(r["idpol"] for r in found) == Counter(r["idpol"] for r in base.where("accident_year = 2019").collect())
    priced = {r["idpol"]: r["annual_risk_premium"] for r in build.policy_risk_premium(spark, folder, warehouse=wh).collect()}
    for r in found:
        assert r["new_premium"] == pytest.approx(priced[r["idpol"]])
        if r["current_premium"]:
            assert r["premium_ratio"] == pytest.approx(r["new_premium"] / r["current_premium"])
            assert r["pricing_action"] == ("rate increase indicated" if r["premium_ratio"] > 1.2 else "rate reduction opportunity" if r["premium_ratio"] < 0.8 else "within tolerance")
        else:
            assert r["premium_ratio"] is None and r["pricing_action"] == ("rate increase indicated" if r["new_premium"] > 0 else "within tolerance")
    first = build.rate_change_impact(spark, folder, latest_year=2017, warehouse=wh)
    assert {tuple(r) for r in first.select("current_premium", "premium_ratio", "pricing_action").distinct().collect()} == {(None, None, None)}


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_regions_equal_comparing_all_pairs(spark):
    names = {"ile": "Ile", "corse": "Corse", "horse": "Horse", "pays de la loire": "Pays de la Loire", "é": "E"}
    made = ["corse", " CORSE", "corze", "corsse", "crose", "orse", "norse", "", "x", "ie", "Pays  de la Loire", "pays-de-la-loire", "pays de loire", "é", "éa", " ILE\t", "a" * 300, None, "corze ", "héros"]
    found = spelling.misspelt_regions(spark.createDataFrame([(x,) for x in made], "Region string"), spark.createDataFrame(list(names.items()), "region_key string, region_canonical string"))
    forms = Counter(x.strip(" \t ").lower() for x in made if x is not None)
    expected = set()
    for form, count in forms.items():
        if form not in names:
            edits = {key: edit_distance(form, key) for key in names}
            best = min(edits.values())
            near = [names[key] for key, n in edits.items() if n == best] if best <= 2 else []
            expected.add((form, count, best if near else None, len(near), near[0] if len(near) == 1 else None))
    assert set(map(tuple, found.collect())) == expected


def share_distance(old: list, new: list) -> float:
    if isinstance(old[0], str):
        a, b = Counter(old), Counter(new)
        return sum(abs(a[x] / len(old) - b[x] / len(new)) for x in a | b) / 2
    rank = lambda x: (math.isnan(x), x)
    points = sorted({*map(rank, old), *map(rank, new)})
    below = lambda values: np.searchsorted(sorted(points.index(rank(x)) for x in values), range(len(points)), side="right") / len(values)
    return float(np.abs(below(old) - below(new)).max())


def test_drift_between_deliveries(spark, scratch):
    random = np.random.default_rng(4)
    schema = "number double, whole long, text string, missing string"
    make = lambda n, shift: [(float(random.normal(shift)) if i % 7 else math.nan, int(random.integers(0, 5 + shift)), random.choice(["a", "A", " a", "b"][shift:]).item() if i % 5 else None, None) for i in range(n)]
    parts = {1: make(6000, 0), 2: make(5000, 1), 3: make(3, 0), 4: []}
    wh = Warehouse(spark, f"{scratch}/wh-drift")
    for number in (3, 1, 4, 2, 2):  # in any order, and one of them again
        build.profile_delivery(wh, spark.createDataFrame(parts[number], schema).repartition(3), number)
    found = {(r["delivery"], r["column_name"]): r for r in build.delivery_drift(wh).collect()}
    assert set(found) == {(n, x) for n in (2, 3, 4) for x in ("number", "whole", "text", "missing")}
    for (number, name), row in found.items():
        column = ["number", "whole", "text", "missing"].index(name)
        old, new = ([r[column] for r in parts[n] if r[column] is not None] for n in (1, number))
        assert row["row_count"] == len(parts[number])
        assert row["null_share"] == (pytest.approx(1 - len(new) / len(parts[number])) if parts[number] else None)
        assert row["baseline_null_share"] == pytest.approx(1 - len(old) / len(parts[1]))
        assert row["distance"] == (pytest.approx(share_distance(old, new), abs=0.01) if old and new else None)
