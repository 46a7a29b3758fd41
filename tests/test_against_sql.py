"""Every result that SQL can state must match its independent DuckDB definition."""

from __future__ import annotations

import duckdb
import pytest

from ratebook.plans import build, jobs
from ratebook.plans.book import PricingBook
from ratebook.plans import sql_definitions as sql
from ratebook.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.conftest import data_dir

# Result name -> Spark job. Jobs that publish tables write into a scratch warehouse.
SPARK_JOBS = {
    "load_policy_records": build.load_policy_records,
    "load_claim_records": build.load_claim_records,
    "stage_policies": build.stage_policies,
    "stage_claims": build.stage_claims,
    "capped_claims": jobs.capped_claims,
    "recompute_claim_cap": jobs.recompute_claim_cap,
    "policy_losses": jobs.policy_losses,
    "policy_base": jobs.policy_base,
    "rejected_policies": build.rejected_policies,
    "rejected_claims": build.rejected_claims,
    "table_row_counts": jobs.table_row_counts,
    "mart_by_age": build.mart_by_age,
    "mart_by_bonus_malus": build.mart_by_bonus_malus,
    "mart_age_by_vehicle_age": build.mart_age_by_vehicle_age,
    "segment_experience": jobs.segment_experience,
    "year_slice_age_mart": jobs.year_slice_age_mart,
    "year_slice_bonus_malus_mart": jobs.year_slice_bonus_malus_mart,
    "burning_cost_by_region": jobs.burning_cost_by_region,
    "frequency_severity_by_age": jobs.frequency_severity_by_age,
    "portfolio_trend_by_year": jobs.portfolio_trend_by_year,
    "frequency_severity_by_bonus_malus": jobs.frequency_severity_by_bonus_malus,
    "large_loss_excess": jobs.large_loss_excess,
    "capping_impact": jobs.capping_impact,
    "segment_credibility": jobs.segment_credibility,
    "bm_subband_counts": jobs.bm_subband_counts,
    "years_to_bonus_floor": jobs.years_to_bonus_floor,
    "portfolio_burning_cost": jobs.portfolio_burning_cost,
    "burning_cost_by_age": jobs.burning_cost_by_age,
    "burning_cost_by_age_capped": jobs.burning_cost_by_age_capped,
    "burning_cost_by_bonus_malus": jobs.burning_cost_by_bonus_malus,
    "burning_cost_heatmap": jobs.burning_cost_heatmap,
    "severity_distribution": jobs.severity_distribution,
    "top_youth_policy_losses": jobs.top_youth_policy_losses,
    "pareto_loss_segments": jobs.pareto_loss_segments,
    "bonus_malus_path": jobs.bonus_malus_path,
    "period_movement": jobs.period_movement,
    "outlier_cells": jobs.outlier_cells,
    "kpi_scorecard": jobs.kpi_scorecard,
    "segment_trend": jobs.segment_trend,
    "heatmap_pivot": jobs.heatmap_pivot,
    "factor_spread": jobs.factor_spread,
    "invalid_regions": jobs.invalid_regions,
    "marts_reconcile": jobs.marts_reconcile,
    "row_count_check": jobs.row_count_check,
    "bonus_malus_null_rate": jobs.bonus_malus_null_rate,
    "exposure_reconcile": jobs.exposure_reconcile,
    "partition_balance": jobs.partition_balance,
    "orphan_claims": jobs.orphan_claims,
    "quality_issue_counts": jobs.quality_issue_counts,
    "duplicate_policy_ids": jobs.duplicate_policy_ids,
    "claim_count_mismatch": jobs.claim_count_mismatch,
    "region_repair_log": jobs.region_repair_log,
    "mart_by_region_x_bonus_malus": build.mart_by_region_x_bonus_malus,
    "claim_size_bands": jobs.claim_size_bands,
    "burning_cost_intervals": jobs.burning_cost_intervals,
    "exposure_weighted_relativity_check": jobs.exposure_weighted_relativity_check,
}

BOOKS = ["sf0.01", "odd"]


def duckdb_rows(folder: str, query: str, tables: dict | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in ("policy_records", "claim_records", "region_lookup"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    for name, arrow_table in (tables or {}).items():
        con.register(name, arrow_table)
    cur = con.execute(query)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def test_every_sql_definition_has_a_job():
    assert set(sql.SQL_BY_RESULT) == set(SPARK_JOBS)


@pytest.mark.parametrize("book", BOOKS)
@pytest.mark.parametrize("name", sorted(SPARK_JOBS))
def test_result_matches_sql(spark, scratch, book, name):
    folder = data_dir(book)
    job = SPARK_JOBS[name]
    if job.__module__ == build.__name__:
        df = job(spark, folder, warehouse=Warehouse(spark, f"{scratch}/sql-{book}"))
    else:
        df = job(spark, folder)
    if name in sql.MART_ANALYSIS_PARTS:
        # Analyses read the published (rounded) marts: state them over the
        # marts Spark published, so a tie rounded differently by the two
        # engines in a mart cannot cascade into the analysis.
        book_ = PricingBook.open(spark, folder)
        marts = {
            "age_mart": book_.mart_by_age.toArrow(),
            "bm_mart": book_.mart_by_bonus_malus.toArrow(),
            "heatmap_mart": book_.mart_age_by_vehicle_age.toArrow(),
        }
        names, expected = duckdb_rows(folder, sql.over_given_marts(name), marts)
    else:
        names, expected = duckdb_rows(folder, sql.SQL_BY_RESULT[name])
    assert df.columns == names
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(sql.MART_ANALYSIS_PARTS))
def test_mart_analysis_full_sql_runs(name):
    """The self-contained SQL of each mart analysis (staging and marts included) runs."""
    names, rows = duckdb_rows(data_dir("sf0.001"), sql.SQL_BY_RESULT[name])
    assert names
