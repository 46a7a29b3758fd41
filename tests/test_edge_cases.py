"""Hand-built books whose expected results are worked out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ratebook.operators import analysis
from ratebook.plans import jobs
from ratebook.sources.schemas import RAW_CLAIM_SCHEMA, RAW_POLICY_SCHEMA, REGION_LOOKUP_SCHEMA


def _policy(idpol, exposure, age, veh_age, bm, region, claim_nb=0):
    return (idpol, claim_nb, exposure, 6, veh_age, age, bm, "B1", "Regular", "C", 100, region)


@pytest.fixture(scope="module")
def edge_book(spark, scratch):
    """Seven policies and a few claims covering duplicates, padding, ranges and an orphan."""
    folder = f"{scratch}/edge_book"
    policies = [
        _policy(1, 1.0, 24, 1, 50, " alsace "),
        _policy(1, 1.0, 24, 1, 50, " alsace "),
        _policy(2, 0.5, 25, 2, 70, "ILE-DE-FRANCE"),
        _policy(3, 0.5, 100, 16, 101, "Atlantis"),
        _policy(4, 0.0, 40, 5, 100, "Alsace"),
        _policy(5, 1.01, 40, 5, 100, "Alsace"),
        _policy(6, 0.5, 17, 5, 100, "Alsace"),
        _policy(7, 0.5, None, 5, 100, "Alsace"),
    ]
    claims = [(1, 20000.0), (1, 10000.0), (2, None), (2, 0.0), (3, 500.0), (4, 900.0), (99, 700.0)]
    regions = [("alsace", "Alsace"), ("ile-de-france", "Ile-de-France")]
    spark.createDataFrame(policies, RAW_POLICY_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/policy_records.parquet"
    )
    spark.createDataFrame(claims, RAW_CLAIM_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/claim_records.parquet"
    )
    spark.createDataFrame(regions, REGION_LOOKUP_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/region_lookup.parquet"
    )
    return folder


def test_staging_keeps_three_valid_policies(spark, edge_book):
    rows = {r["idpol"]: r for r in jobs.policy_base(spark, edge_book).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1]["region"] == "Alsace" and rows[2]["region"] == "Ile-de-France"
    assert rows[3]["region"] == "Atlantis"
    assert rows[1]["claim_count"] == 2
    assert rows[1]["policy_loss_raw"] == pytest.approx(30000.0)
    assert rows[1]["policy_loss_capped"] == pytest.approx(26793.70)
    assert rows[2]["policy_loss_raw"] == 0.0 and rows[2]["has_claim"] == 0
    assert rows[3]["has_claim"] == 1


def test_age_mart_relativities(spark, edge_book):
    base = jobs.policy_base(spark, edge_book)
    totals = base.agg(F.sum("exposure").alias("e"), F.sum("policy_loss_capped").alias("l")).first()
    assert totals["e"] == pytest.approx(2.0)
    assert totals["l"] / totals["e"] == pytest.approx(13646.85)
    rel = {r["age_band"]: r["relativity"] for r in jobs.age_mart(spark, edge_book).collect()}
    assert rel == {"1_18-24": 1.963, "2_25-34": 0.0, "7_75+": 0.073}


def test_top_band_in_every_scheme(spark, edge_book):
    base = jobs.policy_base(spark, edge_book).where("idpol = 3")
    from ratebook.operators.experience import with_rating_bands

    row = with_rating_bands(base).first()
    assert (row["age_band"], row["veh_age_band"], row["bm_band"]) == ("7_75+", "5_16+", "4_101+")


def test_invalid_regions_and_orphans(spark, edge_book):
    assert [tuple(r) for r in jobs.invalid_regions(spark, edge_book).collect()] == [(3, "Atlantis")]
    orphans = [tuple(r) for r in jobs.orphan_claims(spark, edge_book).collect()]
    assert orphans == [(99, 1, 700.0)]
    portfolio = jobs.portfolio_burning_cost(spark, edge_book).first()
    assert portfolio["total_losses"] == pytest.approx(32100.0)


def test_rejected_rows_account_for_every_raw_row(spark, edge_book):
    rejected = {(r["IDpol"], r["reason"]) for r in jobs.rejected_policies_view(spark, edge_book).collect()}
    assert rejected == {(1, "duplicate"), (4, "exposure"), (5, "exposure"), (6, "driver_age"), (7, "driver_age")}
    claims = sorted(
        (r["IDpol"], r["reason"]) for r in jobs.rejected_claims_view(spark, edge_book).collect()
    )
    assert claims == [(2, "non_positive_amount"), (2, "null_amount")]


def test_quality_issue_counts_on_edge_book(spark, edge_book):
    counts = {r["issue"]: r["rows"] for r in jobs.quality_issue_counts(spark, edge_book).collect()}
    assert counts["duplicate_policy_rows"] == 1
    assert counts["region_padding"] == 2
    assert counts["region_case"] == 3  # two " alsace " rows and "ILE-DE-FRANCE"
    assert counts["bad_driver_age"] == 2
    assert counts["bad_exposure"] == 2
    assert counts["null_claim_amount"] == 1
    assert counts["orphan_claims"] == 1


def _path(spark, start, **kw):
    df = spark.range(1).select(analysis.bm_path(F.lit(start), **kw).alias("p"))
    return df.first()["p"]


def test_bonus_malus_path_rounds_half_up(spark):
    assert _path(spark, 130) == [
        130, 124, 118, 112, 106, 101, 96, 91, 86, 82, 78, 74, 70, 67, 64, 61, 58, 55, 52, 50,
    ]


def test_bonus_malus_path_floor_rule(spark):
    assert _path(spark, 130, rounding="floor") == [
        130, 123, 116, 110, 104, 98, 93, 88, 83, 78, 74, 70, 66, 62, 58, 55, 52, 50,
    ]


def test_bonus_malus_path_limits(spark):
    assert _path(spark, 50) == [50]
    assert _path(spark, 49) == [49]
    long_path = _path(spark, 350)
    assert len(long_path) == 26 and long_path[-1] > 50


def test_bonus_malus_path_matches_a_loop(spark):
    def brute(b):
        out = [b]
        while out[-1] > 50 and len(out) - 1 < 25:
            out.append(max(50, (out[-1] * 95 + 50) // 100))
        return out

    starts = list(range(40, 400, 7))
    df = spark.createDataFrame([(s,) for s in starts], "s int").select("s", analysis.bm_path(F.col("s")).alias("p"))
    for row in df.collect():
        assert row["p"] == brute(row["s"])


def test_period_movement_edges(spark):
    mart = spark.createDataFrame(
        [
            (2017, "a", 10.0, 100.0, 1.0), (2019, "a", 10.0, 120.0, 1.0),
            (2017, "b", 10.0, 0.0, 0.0), (2019, "b", 10.0, 5.0, 0.1),
            (2017, "c", 10.0, 100.0, 1.0), (2019, "c", 10.0, 79.0, 0.8),
            (2017, "d", 10.0, 100.0, 1.0),
        ],
        "accident_year int, age_band string, earned_exposure double, burning_cost_capped double, relativity double",
    )
    rows = {r["age_band"]: r for r in analysis.period_movement(mart).collect()}
    assert set(rows) == {"a", "b", "c"}
    assert rows["a"]["pricing_action"] == "within tolerance"
    assert rows["b"]["bc_change_pct"] is None and rows["b"]["pricing_action"] == "rate increase indicated"
    assert rows["c"]["pricing_action"] == "rate reduction opportunity"
    assert math.isclose(rows["c"]["bc_change_pct"], -21.0)


def test_pareto_crossing_cell_is_tail(spark):
    mart = spark.createDataFrame(
        [(2017, "x", "1", 50.0, 1.0), (2018, "x", "1", 30.0, 1.0), (2017, "y", "1", 15.0, 1.0), (2017, "z", "1", 5.0, 1.0)],
        "accident_year int, age_band string, veh_age_band string, total_capped_losses double, earned_exposure double",
    )
    rows = analysis.pareto_segments(mart).collect()
    assert [(r["age_band"], r["pareto_group"]) for r in rows] == [
        ("x", "core (in 80%)"), ("y", "tail (>80%)"), ("z", "tail (>80%)"),
    ]


def test_outlier_cells_strictly_above(spark):
    mart = spark.createDataFrame(
        [(2019, "a", "1", 300.0), (2019, "a", "2", 100.0), (2019, "a", "3", 100.0), (2019, "b", "1", 150.0)],
        "accident_year int, age_band string, veh_age_band string, burning_cost_capped double",
    ).withColumn("policy_count", F.lit(1).cast("long")).withColumn("earned_exposure", F.lit(1.0))
    rows = analysis.outlier_cells(mart).collect()
    assert [(r["age_band"], r["veh_age_band"], r["ratio_to_band_avg"]) for r in rows] == [("a", "1", 1.8)]


def test_schema_tests_find_failures(spark):
    df = spark.createDataFrame(
        [(1, "Regular"), (1, "Diesel"), (2, None), (None, "Electric"), (3, "Electric")], "idpol long, veh_gas string"
    )
    from ratebook.operators import quality

    nulls = {r["column_name"]: r["failures"] for r in quality.check_not_null(df, ["idpol", "veh_gas"]).collect()}
    assert nulls == {"idpol": 1, "veh_gas": 1}
    assert [tuple(r) for r in quality.check_unique(df, ["idpol"]).collect()] == [(1, 2)]
    bad = [tuple(r) for r in quality.check_accepted_values(df, "veh_gas", ["Regular", "Diesel"]).collect()]
    assert bad == [("Electric", 2)]
    empty = spark.createDataFrame([], "idpol long, veh_gas string")
    assert quality.check_unique(empty, ["idpol"]).count() == 0
    assert {r["failures"] for r in quality.check_not_null(empty, ["idpol"]).collect()} == {0}


def test_partition_balance_sees_missing_years_when_told(spark):
    from ratebook.operators import quality

    staged = spark.createDataFrame([(2017,)] * 10 + [(2018,)] * 10, "accident_year int")
    seen = quality.partition_balance(staged).first()
    assert seen["years"] == 2 and seen["passed"] is True
    expected = quality.partition_balance(staged, expected=[2017, 2018, 2019]).first()
    assert expected["years"] == 3 and expected["worst_year"] == 2019 and expected["passed"] is False
    empty = quality.partition_balance(spark.createDataFrame([], "accident_year int")).first()
    assert empty["years"] == 0 and empty["passed"] is False and empty["mean_rows"] is None


def test_materialize_view_and_table(spark, scratch):
    from ratebook.sources.warehouse import Warehouse, materialize

    df = spark.createDataFrame([(1, "a")], "k int, v string")
    assert materialize(df, "ratebook_test_view", "view").count() == 1
    wh = Warehouse(spark, f"{scratch}/wh-materialize")
    assert [tuple(r) for r in materialize(df, "t", "table", wh).collect()] == [(1, "a")]
    assert [tuple(r) for r in materialize(df, "t", "table", wh).collect()] == [(1, "a")]
