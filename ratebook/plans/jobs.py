"""Read-only results over a book folder: one function per result, ``(spark, folder) -> DataFrame``.

Each function opens the raw tables in ``folder`` with their declared
schemas, composes the operators and returns a lazy DataFrame; nothing is
written. Jobs that publish tables live in :mod:`ratebook.plans.build`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.operators import analysis, cleaning, exact_values, experience, frequency, losses, quality, reports, spelling, tails, tariff
from ratebook.plans.book import PricingBook

# ---------------------------------------------------------------------------
# Staging and losses
# ---------------------------------------------------------------------------


def capped_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Each valued claim with its raw and capped amount (cap 16,793.70)."""
    return PricingBook.open(spark, folder).capped_claims


def recompute_claim_cap(spark: SparkSession, folder: str, level: float = 0.99) -> DataFrame:
    """Valued claims capped at their own 99th percentile, the cap shown on every row."""
    book = PricingBook.open(spark, folder)
    return losses.cap_claims_at_quantile(book.staged_claims, level)


def tail_claim_cap(spark: SparkSession, folder: str, level: float = 0.999) -> DataFrame:
    """Large-loss cap at ``level`` from distributions fitted to the largest claims, one row per start of the tail."""
    return tails.tail_claim_cap(PricingBook.open(spark, folder).staged_claims, level)


def policy_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Per policy id with valued claims: claim count, raw and capped loss totals."""
    return PricingBook.open(spark, folder).policy_losses


def policy_base(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged policy once, with its claim totals and a claim flag."""
    return PricingBook.open(spark, folder).base


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the raw and staged tables side by side."""
    book = PricingBook.open(spark, folder)
    return quality.table_row_counts(
        {
            "claim_records": book.raw.claims,
            "policy_records": book.raw.policies,
            "stage_claims": book.staged_claims,
            "stage_policies": book.staged_policies,
        }
    )


# ---------------------------------------------------------------------------
# Experience on the cleaned base
# ---------------------------------------------------------------------------


def age_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The age mart computed from the raw book, without storing it."""
    return PricingBook.open(spark, folder).mart_by_age


def segment_experience(
    spark: SparkSession, folder: str, dims: tuple[str, ...] = ("area", "veh_gas")
) -> DataFrame:
    """Mart measures for any set of rating dimensions (default: area by fuel)."""
    book = PricingBook.open(spark, folder)
    return experience.segment_experience(book.base, list(dims)).orderBy(
        *[F.col(d).asc_nulls_first() for d in dims]
    )


def year_slice_age_mart(spark: SparkSession, folder: str, year: int = 2019) -> DataFrame:
    """The age mart over one accident year, relativities against that year alone."""
    book = PricingBook.open(spark, folder)
    return experience.mart_by_age(experience.year_slice(book.base, year))


def year_slice_bonus_malus_mart(spark: SparkSession, folder: str, year: int = 2019) -> DataFrame:
    """The bonus-malus mart over one accident year, relativities against that year alone."""
    book = PricingBook.open(spark, folder)
    return experience.mart_by_bonus_malus(experience.year_slice(book.base, year))


def burning_cost_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Mart measures per accident year and staged region."""
    return reports.burning_cost_by_region(PricingBook.open(spark, folder).base)


def frequency_severity_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Claim frequency and mean severity per accident year and driver age band."""
    return reports.frequency_severity(PricingBook.open(spark, folder).base)


def frequency_severity_by_bonus_malus(spark: SparkSession, folder: str) -> DataFrame:
    """Claim frequency and mean severity per accident year and bonus-malus band."""
    return reports.frequency_severity(PricingBook.open(spark, folder).base, ("accident_year", "bm_band"))


def large_loss_excess(spark: SparkSession, folder: str) -> DataFrame:
    """Per accident year: claims above the cap and the share of losses the cap removes."""
    book = PricingBook.open(spark, folder)
    return reports.large_loss_excess(book.base, book.capped_claims, book.claim_cap)


def claim_size_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Claims below the large-loss cap, at it and above five times it, per accident year."""
    book = PricingBook.open(spark, folder)
    return reports.claim_size_bands(book.base, book.capped_claims, book.claim_cap)


def burning_cost_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """95% confidence interval of each heatmap cell's burning cost, and whether the cell differs from the book."""
    return reports.burning_cost_intervals(PricingBook.open(spark, folder).base)


def rating_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Driver-age, vehicle-age and bonus-malus relativities, fitted jointly, beside the one-way ones."""
    return tariff.rating_factors(PricingBook.open(spark, folder).rating_cells)


def tariff_backtest(
    spark: SparkSession, folder: str, fit_years: tuple[int, ...] = (2017, 2018), test_year: int = 2019
) -> DataFrame:
    """Expected against actual losses of the latest year under a tariff fitted on the years before."""
    return tariff.tariff_backtest(PricingBook.open(spark, folder).rating_cells, fit_years, test_year)


def factor_interaction_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of all pairs of rating factors that cost more or less than the two factors alone imply."""
    return tariff.factor_interactions(PricingBook.open(spark, folder).base)


def portfolio_trend_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and capped burning cost, exposure and claim counts per accident year."""
    return reports.portfolio_trend_by_year(PricingBook.open(spark, folder).base)


def capping_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Uncapped against capped burning cost per driver age band, years pooled."""
    return reports.capping_impact(PricingBook.open(spark, folder).base)


def segment_credibility(spark: SparkSession, folder: str, min_policies: int = 500) -> DataFrame:
    """Policy count and book share per age by vehicle-age cell, flagging thin cells."""
    return reports.segment_credibility(PricingBook.open(spark, folder).base, min_policies=min_policies)


def bm_subband_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Policies and exposure in the malus sub-bands of 4_101+, flagging thin ones."""
    return reports.bm_subband_counts(PricingBook.open(spark, folder).staged_policies)


def years_to_bonus_floor(spark: SparkSession, folder: str) -> DataFrame:
    """Claim-free years each starting bonus-malus value in the book needs to reach 50."""
    return analysis.years_to_bonus_floor(PricingBook.open(spark, folder).staged_policies)


# ---------------------------------------------------------------------------
# Raw-table views
# ---------------------------------------------------------------------------


def portfolio_burning_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-book burning cost of the raw tables (orphan claims included)."""
    book = PricingBook.open(spark, folder)
    return experience.portfolio_burning_cost(book.raw.policies, book.raw.claims)


def burning_cost_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Uncapped burning cost by driver age band on the raw tables."""
    book = PricingBook.open(spark, folder)
    return experience.burning_cost_by_age(book.raw.policies, book.raw.claims)


def burning_cost_by_age_capped(spark: SparkSession, folder: str) -> DataFrame:
    """Capped burning cost by driver age band on the raw tables."""
    book = PricingBook.open(spark, folder)
    return experience.burning_cost_by_age_capped(book.raw.policies, book.raw.claims, book.claim_cap)


def burning_cost_by_bonus_malus(spark: SparkSession, folder: str) -> DataFrame:
    """Capped burning cost and index per bonus-malus band on the raw tables."""
    book = PricingBook.open(spark, folder)
    return experience.burning_cost_by_bonus_malus(book.raw.policies, book.raw.claims, book.claim_cap)


def burning_cost_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Capped burning cost per age by vehicle-age cell on the raw tables."""
    book = PricingBook.open(spark, folder)
    return experience.burning_cost_heatmap(book.raw.policies, book.raw.claims, book.claim_cap)


def severity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Exact claim-size distribution of the raw claims."""
    return experience.severity_distribution(PricingBook.open(spark, folder).raw.claims, exact=True)


def severity_distribution_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based claim-size quantiles with exact count, mean and maximum."""
    return experience.severity_distribution(PricingBook.open(spark, folder).raw.claims, exact=False)


def top_youth_policy_losses(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The young-driver policies with the largest uncapped claim totals."""
    book = PricingBook.open(spark, folder)
    return experience.top_policy_losses(book.raw.policies, book.raw.claims, max_age=25, k=k)


# ---------------------------------------------------------------------------
# Analyses of the published marts
# ---------------------------------------------------------------------------


def pareto_loss_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Age by vehicle-age cells ranked by pooled capped losses, core 80% marked."""
    return analysis.pareto_segments(PricingBook.open(spark, folder).mart_age_by_vehicle_age)


def bonus_malus_path(spark: SparkSession, folder: str, start: int = 130, year: int = 2019) -> DataFrame:
    """One driver's claim-free bonus-malus path, priced from the bonus-malus mart."""
    return analysis.bonus_malus_path(PricingBook.open(spark, folder).mart_by_bonus_malus, start, year)


def bonus_malus_projection(spark: SparkSession, folder: str, year: int = 2019) -> DataFrame:
    """Every staged policy's claim-free bonus-malus path, priced from the bonus-malus mart."""
    book = PricingBook.open(spark, folder)
    return analysis.bonus_malus_projection(book.staged_policies, book.mart_by_bonus_malus, year)


def period_movement(
    spark: SparkSession, folder: str, base_year: int = 2017, current_year: int = 2019
) -> DataFrame:
    """Year-on-year burning-cost movement per driver age band with a pricing action."""
    return analysis.period_movement(
        PricingBook.open(spark, folder).mart_by_age, "age_band", base_year, current_year
    )


def outlier_cells(spark: SparkSession, folder: str, ratio_limit: float = 1.5) -> DataFrame:
    """Heatmap cells above 1.5 times the plain mean of their age band and year."""
    return analysis.outlier_cells(PricingBook.open(spark, folder).mart_age_by_vehicle_age, ratio_limit=ratio_limit)


def kpi_scorecard(spark: SparkSession, folder: str, year: int = 2019) -> DataFrame:
    """Headline figures of one year from the age mart."""
    return reports.kpi_scorecard(PricingBook.open(spark, folder).mart_by_age, year)


def segment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Heatmap rolled up to accident year by driver age band."""
    return reports.segment_trend(PricingBook.open(spark, folder).mart_age_by_vehicle_age)


def heatmap_pivot(spark: SparkSession, folder: str, year: int = 2019) -> DataFrame:
    """Burning-cost matrix of one year: age bands down, vehicle-age bands across."""
    return reports.heatmap_pivot(PricingBook.open(spark, folder).mart_age_by_vehicle_age, year)


def factor_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Highest over lowest pooled band burning cost for driver age and bonus-malus."""
    book = PricingBook.open(spark, folder)
    return reports.factor_spread(
        {"age": (book.mart_by_age, "age_band"), "bonus_malus": (book.mart_by_bonus_malus, "bm_band")}
    )


def credibility_burning_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Each heatmap cell's burning cost, pulled towards the book as far as its own experience is unreliable."""
    return analysis.credibility_burning_cost(PricingBook.open(spark, folder).rating_cells)


def movement_drivers(spark: SparkSession, folder: str, base_year: int = 2017, current_year: int = 2019) -> DataFrame:
    """The change in the book's burning cost between two years, split into mix and cost per segment."""
    return analysis.movement_drivers(PricingBook.open(spark, folder).rating_cells, base_year, current_year)


def optimal_rating_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Driver age, vehicle age and bonus-malus cut into the bands that separate burning cost best."""
    return exact_values.optimal_bands(PricingBook.open(spark, folder).base)


def bonus_malus_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Burning cost of every exact bonus-malus coefficient, fitted so that a higher one never costs less."""
    return exact_values.bonus_malus_curve(PricingBook.open(spark, folder).base)


def claim_frequency_model(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of a Poisson model of claim counts on exact ages, bonus-malus and density."""
    return frequency.claim_frequency_model(PricingBook.open(spark, folder).base)


# ---------------------------------------------------------------------------
# Data quality
# ---------------------------------------------------------------------------


def misspelt_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Region spellings that the lookup does not know, with the name each most likely means."""
    book = PricingBook.open(spark, folder)
    return spelling.misspelt_regions(book.raw.policies, book.raw.regions)


def invalid_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Staged policies whose region is not a canonical name."""
    book = PricingBook.open(spark, folder)
    return quality.invalid_regions(book.staged_policies, book.raw.regions)


def marts_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """A row only when the three marts disagree on totals beyond tolerance."""
    book = PricingBook.open(spark, folder)
    return quality.marts_reconcile(book.mart_by_age, book.mart_by_bonus_malus, book.mart_age_by_vehicle_age)


def exposure_weighted_relativity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the relativities of each mart average, by exposure, to what its totals imply."""
    marts = PricingBook.open(spark, folder).marts_with_keys()
    return quality.weighted_relativity_check({name: mart for name, (mart, _) in marts.items()})


def row_count_check(
    spark: SparkSession, folder: str, baseline: int = quality.DEFAULT_ROW_BASELINE
) -> DataFrame:
    """Blocking check: staged policies at least 90% of the baseline count."""
    return quality.row_count_check(PricingBook.open(spark, folder).staged_policies, baseline)


def bonus_malus_null_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Blocking check: at most 5% of staged policies lack a bonus-malus value."""
    return quality.null_rate_check(PricingBook.open(spark, folder).staged_policies, "bonus_malus", 5.0)


def exposure_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Blocking check: age and bonus-malus marts agree on exposure within 1 policy-year."""
    book = PricingBook.open(spark, folder)
    return quality.exposure_reconcile(book.mart_by_age, book.mart_by_bonus_malus)


def partition_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Blocking check: no accident year's policy count strays over 50% from the mean."""
    return quality.partition_balance(PricingBook.open(spark, folder).staged_policies)


def orphan_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Raw claims whose policy id is in no raw policy row, per id."""
    book = PricingBook.open(spark, folder)
    return quality.orphan_claims(book.raw.claims, book.raw.policies)


def quality_issue_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows under each catalogued data-quality issue."""
    book = PricingBook.open(spark, folder)
    return quality.quality_issue_counts(book.raw.policies, book.raw.claims, book.raw.regions)


def duplicate_policy_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Raw policy ids loaded more than once, and whether the copies agree."""
    return quality.duplicate_policy_ids(PricingBook.open(spark, folder).raw.policies)


def claim_count_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Staged policies whose declared claim count disagrees with valued claims on file."""
    return quality.claim_count_mismatch(PricingBook.open(spark, folder).base)


def region_repair_log(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw region spelling, what staging makes of it, and how many rows have it."""
    book = PricingBook.open(spark, folder)
    return quality.region_repair_log(book.raw.policies, book.raw.regions)


def run_quality_tests(spark: SparkSession, folder: str) -> DataFrame:
    """The declared test suite over staged tables and marts, failing-row counts per test.

    All tests form one job, in which Spark reuses the shuffles the staged
    tables and marts share.
    """
    book = PricingBook.open(spark, folder)
    return quality.run_quality_tests(
        book.staged_policies, book.staged_claims, book.raw.regions, book.marts_with_keys()
    )


def rejected_claims_view(spark: SparkSession, folder: str) -> DataFrame:
    """Raw claims that staging drops, with the reason (not written)."""
    return cleaning.rejected_claims(PricingBook.open(spark, folder).raw.claims)


def rejected_policies_view(spark: SparkSession, folder: str) -> DataFrame:
    """Raw policy rows that staging drops, with the reason (not written)."""
    return cleaning.rejected_policies(PricingBook.open(spark, folder).raw.policies)
