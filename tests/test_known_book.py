"""Analyses of the marts of a book of 676,759 policies, with the answers worked out by hand."""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.operators import analysis, quality, reports

MEASURES = "policy_count long, earned_exposure double, total_capped_losses double, burning_cost_capped double, relativity double"

AGE_MART = [
    (2017, "1_18-24", 9044, 3740.5, 1207046.0, 322.7, 2.781),
    (2017, "2_25-34", 42190, 19314.1, 2236240.0, 115.78, 0.998),
    (2017, "3_35-44", 50962, 26111.6, 2861405.0, 109.58, 0.944),
    (2017, "4_45-54", 49151, 27034.0, 3233742.0, 119.62, 1.031),
    (2017, "5_55-64", 29621, 16800.3, 1569995.0, 93.45, 0.805),
    (2017, "6_65-74", 15115, 9574.6, 806390.0, 84.22, 0.726),
    (2017, "7_75+", 6672, 4695.4, 554852.0, 118.17, 1.018),
    (2018, "1_18-24", 10525, 4355.5, 1119959.0, 257.14, 2.216),
    (2018, "2_25-34", 49405, 22615.8, 2784913.0, 123.14, 1.061),
    (2018, "3_35-44", 59529, 30253.9, 3244433.0, 107.24, 0.924),
    (2018, "4_45-54", 57430, 31293.3, 3598926.0, 115.01, 0.991),
    (2018, "5_55-64", 34160, 19300.6, 1847470.0, 95.72, 0.825),
    (2018, "6_65-74", 17989, 11376.3, 1035332.0, 91.01, 0.784),
    (2018, "7_75+", 7743, 5458.6, 522292.0, 95.68, 0.825),
    (2019, "1_18-24", 10620, 4383.9, 1244184.0, 283.81, 2.446),
    (2019, "2_25-34", 49105, 22403.2, 2694313.0, 120.26, 1.036),
    (2019, "3_35-44", 59707, 30609.1, 3388899.0, 110.72, 0.954),
    (2019, "4_45-54", 57137, 31174.3, 3823231.0, 122.64, 1.057),
    (2019, "5_55-64", 35117, 19863.0, 1951654.0, 98.26, 0.847),
    (2019, "6_65-74", 17635, 11165.3, 1099254.0, 98.45, 0.848),
    (2019, "7_75+", 7902, 5601.5, 617599.0, 110.26, 0.95),
]

BONUS_MALUS_MART = [
    (2017, "1_floor (BM=50)", 114941, 67491.3, 5309166.0, 78.66, 0.678),
    (2017, "2_51-70", 44983, 22059.2, 3148590.0, 142.73, 1.23),
    (2017, "3_71-100", 40529, 16678.4, 3442476.0, 206.4, 1.779),
    (2017, "4_101+", 2302, 1041.5, 569438.0, 546.73, 4.711),
    (2018, "1_floor (BM=50)", 134081, 78304.2, 6003093.0, 76.66, 0.661),
    (2018, "2_51-70", 52984, 25906.0, 3470723.0, 133.97, 1.155),
    (2018, "3_71-100", 46985, 19190.2, 4014819.0, 209.21, 1.803),
    (2018, "4_101+", 2731, 1253.7, 664690.0, 530.2, 4.569),
    (2019, "1_floor (BM=50)", 134428, 78660.8, 6262794.0, 79.62, 0.686),
    (2019, "2_51-70", 53044, 26119.9, 3750205.0, 143.58, 1.237),
    (2019, "3_71-100", 46994, 19148.1, 4004833.0, 209.15, 1.802),
    (2019, "4_101+", 2757, 1271.5, 801302.0, 630.19, 5.431),
]

HEATMAP_ROWS = [
    (2019, "6_65-74", "1_0-1", 4080, 1669.6, 170432.0, 102.08, 0.88),
    (2019, "6_65-74", "2_2-5", 5467, 3472.9, 478490.0, 137.78, 1.187),
    (2019, "6_65-74", "3_6-10", 3966, 2964.0, 236572.0, 79.81, 0.688),
    (2019, "6_65-74", "4_11-15", 2830, 2104.8, 167046.0, 79.36, 0.684),
    (2019, "6_65-74", "5_16+", 1292, 953.9, 46714.0, 48.97, 0.422),
]


@pytest.fixture(scope="module")
def age_mart(spark) -> DataFrame:
    return spark.createDataFrame(AGE_MART, f"accident_year int, age_band string, {MEASURES}")


@pytest.fixture(scope="module")
def bonus_malus_mart(spark) -> DataFrame:
    return spark.createDataFrame(BONUS_MALUS_MART, f"accident_year int, bm_band string, {MEASURES}")


@pytest.fixture(scope="module")
def heatmap(spark) -> DataFrame:
    return spark.createDataFrame(HEATMAP_ROWS, f"accident_year int, age_band string, veh_age_band string, {MEASURES}")


def test_savings_on_the_way_to_the_floor(bonus_malus_mart):
    savings = [r["bc_vs_entry_eur"] for r in analysis.bonus_malus_path(bonus_malus_mart, start=130).collect()]
    assert list(dict.fromkeys(savings)) == [0.0, -421.04, -486.61, -550.57]


def test_no_band_moved_beyond_tolerance(age_mart):
    found = [(r["age_band"], r["bc_change_eur"], r["bc_change_pct"], r["pricing_action"]) for r in analysis.period_movement(age_mart).collect()]
    assert found[:2] == [("6_65-74", 14.23, 16.9, "within tolerance"), ("1_18-24", -38.89, -12.1, "within tolerance")]
    assert len(found) == 7 and {x[3] for x in found} == {"within tolerance"}


def test_one_outlier(heatmap):
    found = [(r["veh_age_band"], r["cell_bc"], r["age_band_avg_bc"], r["ratio_to_band_avg"]) for r in analysis.outlier_cells(heatmap).collect()]
    assert found == [("2_2-5", 137.78, 89.6, 1.538)]


def test_headline_figures(age_mart):
    assert tuple(reports.kpi_scorecard(age_mart, 2019).first()) == (118.36, 125200.3, "1_18-24", 1.599)


def test_bonus_malus_separates_risk_more_than_age(age_mart, bonus_malus_mart):
    found = reports.factor_spread({"bonus_malus": (bonus_malus_mart, "bm_band"), "driver_age": (age_mart, "age_band")}).collect()
    assert {r["factor"]: r["spread"] for r in found} == {"bonus_malus": 7.29, "driver_age": 3.12}


def test_years_are_balanced(spark):
    years = {2017: 202_755, 2018: 236_781, 2019: 237_223}
    staged = reduce(DataFrame.unionAll, [spark.range(n).select(F.lit(year).alias("accident_year")) for year, n in years.items()])
    found = quality.partition_balance(staged).first()
    assert (found["worst_year"], found["worst_deviation_pct"], found["passed"]) == (2017, 10.12, True)


def test_marts_that_disagree_fail(age_mart, bonus_malus_mart):
    """Both reconciling checks tolerate rounding, not a missing cell."""
    short = bonus_malus_mart.where("accident_year != 2019 or bm_band != '4_101+'")
    assert quality.exposure_reconcile(age_mart, bonus_malus_mart).first()["passed"] is True
    assert quality.exposure_reconcile(age_mart, short).first()["passed"] is False
    assert quality.marts_reconcile(age_mart, age_mart, age_mart).isEmpty()
    dearer = age_mart.withColumn("total_capped_losses", F.col("total_capped_losses") + 1)
    for marts in [(age_mart, short, age_mart), (age_mart, age_mart, dearer)]:
        assert quality.marts_reconcile(*marts).count() == 1


def test_repeated_mart_keys_fail(age_mart):
    keys = ["accident_year", "age_band"]
    repeated = age_mart.unionAll(age_mart.where("age_band = '7_75+'"))
    assert [tuple(r) for r in quality.mart_key_check({"whole": (age_mart, keys), "repeated": (repeated, keys)}).collect()] == [("whole", 0, True), ("repeated", 3, False)]


def test_too_many_missing_coefficients_fail(spark):
    table = lambda missing: spark.range(100).select(F.when(F.col("id") >= missing, 50).alias("bonus_malus"))
    assert [quality.null_rate_check(table(missing)).first()["passed"] for missing in (0, 5, 6)] == [True, True, False]
