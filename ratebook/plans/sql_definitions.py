"""Independent SQL definitions of the results, in DuckDB's dialect.

They state what each result should contain, over the raw tables registered
as views ``policy_records``, ``claim_records`` and ``region_lookup``, and
are used by the tests to cross-check the Spark jobs. The policy survivor of
a repeated id is the first row in ascending order of all other columns
(NULLs first), the same rule the Spark staging uses.
"""

from __future__ import annotations

# Blank characters trimmed from labels: space, tab, no-break space.
_BLANKS = "' ' || chr(9) || chr(160)"

STAGING_CTES = f"""
ranked_policies AS (
  SELECT *, row_number() OVER (
    PARTITION BY IDpol ORDER BY
      ClaimNb ASC NULLS FIRST, Exposure ASC NULLS FIRST, VehPower ASC NULLS FIRST,
      VehAge ASC NULLS FIRST, DrivAge ASC NULLS FIRST, BonusMalus ASC NULLS FIRST,
      VehBrand ASC NULLS FIRST, VehGas ASC NULLS FIRST, Area ASC NULLS FIRST,
      Density ASC NULLS FIRST, Region ASC NULLS FIRST) AS rn
  FROM policy_records
),
lookup AS (
  SELECT region_key, min(region_canonical) AS region_canonical FROM region_lookup GROUP BY region_key
),
kept AS (
  SELECT *, CAST(('0x' || substr(md5(CAST(IDpol AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 AS h
  FROM ranked_policies
  WHERE rn = 1 AND DrivAge BETWEEN 18 AND 100 AND Exposure > 0 AND Exposure <= 1
),
stage_policies AS (
  SELECT k.IDpol AS idpol, k.ClaimNb AS claim_nb, CAST(k.Exposure AS DOUBLE) AS exposure,
         CAST(k.VehPower AS INTEGER) AS veh_power, CAST(k.VehAge AS INTEGER) AS veh_age,
         CAST(k.DrivAge AS INTEGER) AS driv_age, CAST(k.BonusMalus AS INTEGER) AS bonus_malus,
         trim(k.VehBrand, {_BLANKS}) AS veh_brand, k.VehGas AS veh_gas, k.Area AS area,
         CAST(k.Density AS INTEGER) AS density,
         coalesce(l.region_canonical, trim(k.Region, {_BLANKS})) AS region,
         CAST(CASE WHEN k.h < 30 THEN 2017 WHEN k.h < 65 THEN 2018 ELSE 2019 END AS INTEGER) AS accident_year
  FROM kept k LEFT JOIN lookup l ON lower(trim(k.Region, {_BLANKS})) = l.region_key
),
stage_claims AS (
  SELECT IDpol AS idpol, CAST(ClaimAmount AS DOUBLE) AS claim_amount
  FROM claim_records WHERE ClaimAmount IS NOT NULL AND ClaimAmount > 0
),
capped_claims AS (
  SELECT idpol, claim_amount AS claim_amount_raw, least(claim_amount, CAST(16793.70 AS DOUBLE)) AS claim_amount_capped
  FROM stage_claims
),
policy_losses AS (
  SELECT idpol, count(*) AS claim_count, sum(claim_amount_raw) AS policy_loss_raw,
         sum(claim_amount_capped) AS policy_loss_capped
  FROM capped_claims GROUP BY idpol
),
policy_base AS (
  SELECT p.*, coalesce(l.claim_count, 0) AS claim_count,
         coalesce(l.policy_loss_raw, 0.0) AS policy_loss_raw,
         coalesce(l.policy_loss_capped, 0.0) AS policy_loss_capped,
         CASE WHEN l.idpol IS NOT NULL THEN 1 ELSE 0 END AS has_claim
  FROM stage_policies p LEFT JOIN policy_losses l ON p.idpol = l.idpol
),
banded AS (
  SELECT *,
    CASE WHEN driv_age < 25 THEN '1_18-24' WHEN driv_age < 35 THEN '2_25-34' WHEN driv_age < 45 THEN '3_35-44'
         WHEN driv_age < 55 THEN '4_45-54' WHEN driv_age < 65 THEN '5_55-64' WHEN driv_age < 75 THEN '6_65-74'
         ELSE '7_75+' END AS age_band,
    CASE WHEN veh_age <= 1 THEN '1_0-1' WHEN veh_age <= 5 THEN '2_2-5' WHEN veh_age <= 10 THEN '3_6-10'
         WHEN veh_age <= 15 THEN '4_11-15' ELSE '5_16+' END AS veh_age_band,
    CASE WHEN bonus_malus = 50 THEN '1_floor (BM=50)' WHEN bonus_malus <= 70 THEN '2_51-70'
         WHEN bonus_malus <= 100 THEN '3_71-100' ELSE '4_101+' END AS bm_band
  FROM policy_base
)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip().rstrip(",") for c in ctes) + "\n"


def _mart_sql(keys: list[str], where: str = "") -> str:
    k = ", ".join(keys)
    return f"""
cells AS (
  SELECT {k}, count(*) AS policy_count, sum(exposure) AS e, sum(policy_loss_capped) AS l
  FROM banded {where} GROUP BY {k}
)
""", f"""
SELECT {k}, policy_count, round(e, 1) AS earned_exposure, round(l, 0) AS total_capped_losses,
       round(l / e, 2) AS burning_cost_capped,
       round((l / e) / (sum(l) OVER () / sum(e) OVER ()), 3) AS relativity
FROM cells ORDER BY {k}
"""


def _mart(keys: list[str], where: str = "") -> str:
    cte, tail = _mart_sql(keys, where)
    return _with(STAGING_CTES, cte) + tail


def _mart_cte(name: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    return f"""
{name}_cells AS (
  SELECT {k}, count(*) AS policy_count, sum(exposure) AS e, sum(policy_loss_capped) AS l FROM banded GROUP BY {k}
),
{name} AS (
  SELECT {k}, policy_count, round(e, 1) AS earned_exposure, round(l, 0) AS total_capped_losses,
         round(l / e, 2) AS burning_cost_capped,
         round((l / e) / (sum(l) OVER () / sum(e) OVER ()), 3) AS relativity
  FROM {name}_cells
)
"""


# Analyses that read the published marts: name -> (extra CTEs, final SELECT), so
# they can also be run over marts given as tables.
MART_ANALYSIS_PARTS: dict[str, tuple[tuple[str, ...], str]] = {}


def _on_marts(name: str, ctes: tuple[str, ...], tail: str) -> str:
    MART_ANALYSIS_PARTS[name] = (ctes, tail)
    return _with(STAGING_CTES, AGE_MART_CTE, BM_MART_CTE, HEATMAP_MART_CTE, *ctes) + tail


def over_given_marts(name: str) -> str:
    """The SQL of a mart analysis over tables ``age_mart``, ``bm_mart`` and ``heatmap_mart``."""
    ctes, tail = MART_ANALYSIS_PARTS[name]
    return (_with(*ctes) if ctes else "") + tail


AGE_MART_CTE = _mart_cte("age_mart", ["accident_year", "age_band"])
BM_MART_CTE = _mart_cte("bm_mart", ["accident_year", "bm_band"])
HEATMAP_MART_CTE = _mart_cte("heatmap_mart", ["accident_year", "age_band", "veh_age_band"])

STAGE_POLICIES = _with(STAGING_CTES) + "SELECT * FROM stage_policies ORDER BY idpol"
STAGE_CLAIMS = _with(STAGING_CTES) + "SELECT * FROM stage_claims"
CAPPED_CLAIMS = _with(STAGING_CTES) + "SELECT * FROM capped_claims"
POLICY_LOSSES = _with(STAGING_CTES) + "SELECT * FROM policy_losses ORDER BY idpol"
POLICY_BASE = _with(STAGING_CTES) + "SELECT * FROM policy_base ORDER BY idpol"

MART_BY_AGE = _mart(["accident_year", "age_band"])
MART_BY_BONUS_MALUS = _mart(["accident_year", "bm_band"])
MART_AGE_BY_VEHICLE_AGE = _mart(["accident_year", "age_band", "veh_age_band"])
SEGMENT_EXPERIENCE_AREA_FUEL = _mart(["area", "veh_gas"])
BURNING_COST_BY_REGION = _mart(["accident_year", "region"])
YEAR_SLICE_AGE_MART = _mart(["accident_year", "age_band"], "WHERE accident_year = 2019")
YEAR_SLICE_BONUS_MALUS_MART = _mart(["accident_year", "bm_band"], "WHERE accident_year = 2019")

LOAD_POLICY_RECORDS = "SELECT * FROM policy_records"
LOAD_CLAIM_RECORDS = "SELECT * FROM claim_records"

TABLE_ROW_COUNTS = _with(STAGING_CTES) + """
SELECT 'claim_records' AS table_name, (SELECT count(*) FROM claim_records) AS row_count
UNION ALL SELECT 'policy_records', (SELECT count(*) FROM policy_records)
UNION ALL SELECT 'stage_claims', (SELECT count(*) FROM stage_claims)
UNION ALL SELECT 'stage_policies', (SELECT count(*) FROM stage_policies)
ORDER BY table_name
"""

REJECTED_CLAIMS = """
SELECT IDpol, ClaimAmount,
       CASE WHEN ClaimAmount IS NULL THEN 'null_amount' ELSE 'non_positive_amount' END AS reason
FROM claim_records WHERE ClaimAmount IS NULL OR ClaimAmount <= 0
"""

REJECTED_POLICIES = _with(STAGING_CTES) + """
SELECT IDpol, ClaimNb, Exposure, VehPower, VehAge, DrivAge, BonusMalus, VehBrand, VehGas, Area, Density, Region,
       CASE WHEN rn > 1 THEN 'duplicate'
            WHEN DrivAge IS NULL OR DrivAge < 18 OR DrivAge > 100 THEN 'driver_age'
            ELSE 'exposure' END AS reason
FROM ranked_policies
WHERE rn > 1 OR NOT coalesce(DrivAge BETWEEN 18 AND 100 AND Exposure > 0 AND Exposure <= 1, false)
"""

# Raw-table views: per-id claim totals joined to every raw policy row.
_RAW_LOSSES = """
raw_losses AS (
  SELECT IDpol, sum(ClaimAmount) AS loss,
         sum(CASE WHEN ClaimAmount IS NOT NULL THEN least(ClaimAmount, CAST(16793.70 AS DOUBLE)) END) AS loss_capped
  FROM claim_records GROUP BY IDpol
),
raw_rows AS (
  SELECT p.*, coalesce(r.loss, 0.0) AS loss, coalesce(r.loss_capped, 0.0) AS loss_capped,
    CASE WHEN DrivAge < 25 THEN '18-24' WHEN DrivAge < 35 THEN '25-34' WHEN DrivAge < 45 THEN '35-44'
         WHEN DrivAge < 55 THEN '45-54' WHEN DrivAge < 65 THEN '55-64' WHEN DrivAge < 75 THEN '65-74'
         ELSE '75+' END AS plain_age_band,
    CASE WHEN DrivAge < 25 THEN '1_18-24' WHEN DrivAge < 35 THEN '2_25-34' WHEN DrivAge < 45 THEN '3_35-44'
         WHEN DrivAge < 55 THEN '4_45-54' WHEN DrivAge < 65 THEN '5_55-64' WHEN DrivAge < 75 THEN '6_65-74'
         ELSE '7_75+' END AS age_band,
    CASE WHEN VehAge <= 1 THEN '1_0-1' WHEN VehAge <= 5 THEN '2_2-5' WHEN VehAge <= 10 THEN '3_6-10'
         WHEN VehAge <= 15 THEN '4_11-15' ELSE '5_16+' END AS veh_age_band,
    CASE WHEN BonusMalus = 50 THEN '1_floor (BM=50)' WHEN BonusMalus <= 70 THEN '2_51-70'
         WHEN BonusMalus <= 100 THEN '3_71-100' ELSE '4_101+' END AS bm_band
  FROM policy_records p LEFT JOIN raw_losses r ON p.IDpol = r.IDpol
)
"""

PORTFOLIO_BURNING_COST = """
SELECT l.total_losses, e.total_exposure, l.total_losses / nullif(e.total_exposure, 0) AS burning_cost_per_year
FROM (SELECT CAST(sum(ClaimAmount) AS DOUBLE) AS total_losses FROM claim_records) l,
     (SELECT CAST(sum(Exposure) AS DOUBLE) AS total_exposure FROM policy_records) e
"""

BURNING_COST_BY_AGE = _with(_RAW_LOSSES) + """
SELECT plain_age_band AS age_band, count(*) AS policy_count, sum(Exposure) AS earned_exposure,
       sum(loss) AS total_losses, sum(loss) / nullif(sum(Exposure), 0) AS burning_cost
FROM raw_rows GROUP BY plain_age_band ORDER BY age_band
"""

BURNING_COST_BY_AGE_CAPPED = _with(_RAW_LOSSES) + """
SELECT plain_age_band AS age_band, count(*) AS policy_count, sum(Exposure) AS earned_exposure,
       sum(loss_capped) AS total_capped_losses, sum(loss_capped) / nullif(sum(Exposure), 0) AS burning_cost_capped
FROM raw_rows GROUP BY plain_age_band ORDER BY age_band
"""

BURNING_COST_BY_BONUS_MALUS = _with(_RAW_LOSSES, """
cells AS (SELECT bm_band, count(*) AS policy_count, sum(Exposure) AS e, sum(loss_capped) AS l
          FROM raw_rows GROUP BY bm_band)
""") + """
SELECT bm_band, policy_count, round(e, 1) AS earned_exposure, round(l, 0) AS total_capped_losses,
       round(l / e, 2) AS burning_cost_capped,
       round(100 * (l / e) / (sum(l) OVER () / sum(e) OVER ()), 1) AS burning_cost_index
FROM cells ORDER BY bm_band
"""

BURNING_COST_HEATMAP = _with(_RAW_LOSSES, """
cells AS (SELECT age_band, veh_age_band, count(*) AS policy_count, sum(Exposure) AS e, sum(loss_capped) AS l
          FROM raw_rows GROUP BY age_band, veh_age_band)
""") + """
SELECT age_band, veh_age_band, policy_count, round(e, 1) AS earned_exposure, round(l, 0) AS total_capped_losses,
       round(l / e, 2) AS burning_cost_capped,
       round(100 * (l / e) / (sum(l) OVER () / sum(e) OVER ()), 1) AS relativity
FROM cells ORDER BY age_band, veh_age_band
"""

SEVERITY_DISTRIBUTION = """
SELECT count(*) AS n_claims, avg(ClaimAmount) AS mean_claim,
       quantile_cont(ClaimAmount, 0.5) AS p50, quantile_cont(ClaimAmount, 0.9) AS p90,
       quantile_cont(ClaimAmount, 0.95) AS p95, quantile_cont(ClaimAmount, 0.99) AS p99,
       quantile_cont(ClaimAmount, 0.995) AS p99_5, quantile_cont(ClaimAmount, 0.999) AS p99_9,
       max(ClaimAmount) AS max_claim
FROM claim_records
"""

TOP_YOUTH_POLICY_LOSSES = """
WITH totals AS (SELECT IDpol, sum(ClaimAmount) AS policy_total_loss FROM claim_records GROUP BY IDpol)
SELECT p.IDpol, p.DrivAge, p.Exposure, t.policy_total_loss
FROM policy_records p JOIN totals t ON p.IDpol = t.IDpol
WHERE p.DrivAge IS NOT NULL AND p.DrivAge < 25
ORDER BY t.policy_total_loss DESC NULLS LAST, p.IDpol, p.DrivAge, p.Exposure NULLS LAST
LIMIT 10
"""

RECOMPUTE_CLAIM_CAP = _with(STAGING_CTES) + """
, cap AS (SELECT quantile_cont(claim_amount, 0.99) AS cap FROM stage_claims)
SELECT idpol, claim_amount AS claim_amount_raw, least(claim_amount, cap) AS claim_amount_capped, cap
FROM stage_claims, cap
"""

PARETO_LOSS_SEGMENTS = _on_marts("pareto_loss_segments", ("""
pooled AS (SELECT age_band, veh_age_band, sum(total_capped_losses) AS s, sum(earned_exposure) AS x
           FROM heatmap_mart GROUP BY age_band, veh_age_band),
ranked AS (SELECT *, row_number() OVER (ORDER BY s DESC, age_band, veh_age_band) AS loss_rank,
                  sum(s) OVER (ORDER BY s DESC, age_band, veh_age_band ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
                  sum(s) OVER () AS total
           FROM pooled)
""",), """
SELECT CAST(loss_rank AS INTEGER) AS loss_rank, age_band, veh_age_band, round(s, 0) AS segment_losses_eur,
       round(100 * s / total, 2) AS pct_of_total, round(100 * run / total, 1) AS cumulative_pct,
       round(s / x, 2) AS burning_cost_capped,
       CASE WHEN run <= 0.80 * total THEN 'core (in 80%)' ELSE 'tail (>80%)' END AS pareto_group
FROM ranked ORDER BY loss_rank
""")

PERIOD_MOVEMENT = _on_marts("period_movement", (), """
SELECT a.age_band, a.earned_exposure AS exposure_2017_py, a.burning_cost_capped AS bc_2017,
       a.relativity AS relativity_2017, b.earned_exposure AS exposure_2019_py,
       b.burning_cost_capped AS bc_2019, b.relativity AS relativity_2019,
       round(b.burning_cost_capped - a.burning_cost_capped, 2) AS bc_change_eur,
       round(100 * (b.burning_cost_capped - a.burning_cost_capped) / nullif(a.burning_cost_capped, 0), 1) AS bc_change_pct,
       CASE WHEN a.burning_cost_capped = 0 THEN
              CASE WHEN b.burning_cost_capped > 0 THEN 'rate increase indicated'
                   WHEN b.burning_cost_capped < 0 THEN 'rate reduction opportunity' ELSE 'within tolerance' END
            WHEN (b.burning_cost_capped - a.burning_cost_capped) / a.burning_cost_capped > 0.20 THEN 'rate increase indicated'
            WHEN (b.burning_cost_capped - a.burning_cost_capped) / a.burning_cost_capped < -0.20 THEN 'rate reduction opportunity'
            ELSE 'within tolerance' END AS pricing_action
FROM age_mart a JOIN age_mart b ON a.age_band = b.age_band AND a.accident_year = 2017 AND b.accident_year = 2019
ORDER BY a.age_band
""")

OUTLIER_CELLS = _on_marts("outlier_cells", ("""
peers AS (SELECT *, avg(burning_cost_capped) OVER (PARTITION BY accident_year, age_band) AS m FROM heatmap_mart)
""",), """
SELECT accident_year, age_band, veh_age_band, burning_cost_capped AS cell_bc, round(m, 2) AS age_band_avg_bc,
       round(burning_cost_capped / m, 3) AS ratio_to_band_avg, policy_count, earned_exposure AS earned_exposure_py
FROM peers WHERE burning_cost_capped > 1.5 * m
ORDER BY accident_year, age_band, veh_age_band
""")

KPI_SCORECARD = _on_marts("kpi_scorecard", (), """
SELECT round(sum(total_capped_losses) / sum(earned_exposure), 2) AS portfolio_bc,
       round(sum(earned_exposure), 1) AS total_exposure,
       arg_min(age_band, (-burning_cost_capped, age_band)) AS top_band,
       round(max(relativity) - min(relativity), 3) AS relativity_spread
FROM age_mart WHERE accident_year = 2019
""")

SEGMENT_TREND = _on_marts("segment_trend", (), """
SELECT accident_year, age_band, sum(earned_exposure) AS earned_exposure, sum(total_capped_losses) AS total_capped_losses,
       round(sum(total_capped_losses) / sum(earned_exposure), 2) AS burning_cost_capped
FROM heatmap_mart GROUP BY accident_year, age_band ORDER BY accident_year, age_band
""")

HEATMAP_PIVOT = _on_marts("heatmap_pivot", (), """
SELECT age_band,
       max(burning_cost_capped) FILTER (WHERE veh_age_band = '1_0-1') AS veh_0_1,
       max(burning_cost_capped) FILTER (WHERE veh_age_band = '2_2-5') AS veh_2_5,
       max(burning_cost_capped) FILTER (WHERE veh_age_band = '3_6-10') AS veh_6_10,
       max(burning_cost_capped) FILTER (WHERE veh_age_band = '4_11-15') AS veh_11_15,
       max(burning_cost_capped) FILTER (WHERE veh_age_band = '5_16+') AS veh_16_plus
FROM heatmap_mart WHERE accident_year = 2019 GROUP BY age_band ORDER BY age_band
""")

FACTOR_SPREAD = _on_marts("factor_spread", ("""
pooled AS (
  SELECT 'age' AS factor, age_band AS band, sum(total_capped_losses) / sum(earned_exposure) AS bc
  FROM age_mart GROUP BY age_band
  UNION ALL
  SELECT 'bonus_malus', bm_band, sum(total_capped_losses) / sum(earned_exposure) FROM bm_mart GROUP BY bm_band
)
""",), """
SELECT factor, arg_min(band, (-bc, band)) AS highest_band, arg_min(band, (bc, band)) AS lowest_band,
       round(max(bc) / nullif(min(bc), 0), 2) AS spread
FROM pooled GROUP BY factor ORDER BY factor
""")

SEGMENT_CREDIBILITY = _with(STAGING_CTES) + """
SELECT age_band, veh_age_band, count(*) AS policy_count,
       count(*) / sum(count(*)) OVER () AS share_of_book, count(*) < 500 AS thin
FROM banded GROUP BY age_band, veh_age_band ORDER BY age_band, veh_age_band
"""

CAPPING_IMPACT = _with(STAGING_CTES) + """
SELECT age_band, sum(exposure) AS earned_exposure, sum(policy_loss_raw) / sum(exposure) AS burning_cost_raw,
       sum(policy_loss_capped) / sum(exposure) AS burning_cost_capped,
       100 * (1 - sum(policy_loss_capped) / nullif(sum(policy_loss_raw), 0)) AS reduction_pct
FROM banded GROUP BY age_band ORDER BY age_band
"""

FREQUENCY_SEVERITY_BY_AGE = _with(STAGING_CTES) + """
SELECT accident_year, age_band, count(*) AS policy_count, sum(exposure) AS earned_exposure,
       sum(claim_count) AS claim_count, sum(claim_count) / sum(exposure) AS claim_frequency,
       sum(policy_loss_raw) / nullif(sum(claim_count), 0) AS mean_severity
FROM banded GROUP BY accident_year, age_band ORDER BY accident_year, age_band
"""

FREQUENCY_SEVERITY_BY_BONUS_MALUS = _with(STAGING_CTES) + """
SELECT accident_year, bm_band, count(*) AS policy_count, sum(exposure) AS earned_exposure,
       sum(claim_count) AS claim_count, sum(claim_count) / sum(exposure) AS claim_frequency,
       sum(policy_loss_raw) / nullif(sum(claim_count), 0) AS mean_severity
FROM banded GROUP BY accident_year, bm_band ORDER BY accident_year, bm_band
"""

LARGE_LOSS_EXCESS = _with(STAGING_CTES, """
large AS (SELECT idpol, count(*) AS n FROM capped_claims WHERE claim_amount_raw > 16793.70 GROUP BY idpol)
""") + """
SELECT accident_year, count(*) AS policy_count, sum(claim_count) AS claim_count,
       coalesce(sum(l.n), 0) AS large_claims, sum(policy_loss_raw) AS total_raw_losses,
       sum(policy_loss_capped) AS total_capped_losses,
       sum(policy_loss_raw) - sum(policy_loss_capped) AS excess_over_cap,
       100 * (sum(policy_loss_raw) - sum(policy_loss_capped)) / nullif(sum(policy_loss_raw), 0) AS excess_share_pct
FROM policy_base b LEFT JOIN large l ON b.idpol = l.idpol
GROUP BY accident_year ORDER BY accident_year
"""

PORTFOLIO_TREND_BY_YEAR = _with(STAGING_CTES) + """
SELECT accident_year, count(*) AS policy_count, sum(exposure) AS earned_exposure, sum(claim_count) AS claim_count,
       sum(policy_loss_raw) AS total_raw_losses, sum(policy_loss_capped) AS total_capped_losses,
       sum(policy_loss_raw) / sum(exposure) AS burning_cost_raw,
       sum(policy_loss_capped) / sum(exposure) AS burning_cost_capped
FROM policy_base GROUP BY accident_year ORDER BY accident_year
"""

BM_SUBBAND_COUNTS = _with(STAGING_CTES, """
labels AS (SELECT * FROM (VALUES ('101-125', 1), ('126-150', 2), ('151-200', 3), ('200+', 4)) t(sub_band, o)),
malus AS (
  SELECT CASE WHEN bonus_malus <= 125 THEN '101-125' WHEN bonus_malus <= 150 THEN '126-150'
              WHEN bonus_malus <= 200 THEN '151-200' ELSE '200+' END AS sub_band, exposure
  FROM stage_policies WHERE bonus_malus > 100
)
""") + """
SELECT l.sub_band, count(m.sub_band) AS policy_count, coalesce(sum(m.exposure), 0.0) AS earned_exposure,
       count(m.sub_band) < 3000 AS thin
FROM labels l LEFT JOIN malus m ON l.sub_band = m.sub_band GROUP BY l.sub_band, l.o ORDER BY l.o
"""

INVALID_REGIONS = _with(STAGING_CTES) + """
SELECT idpol, region FROM stage_policies
WHERE region IS NOT NULL AND region NOT IN (SELECT region_canonical FROM region_lookup)
ORDER BY idpol
"""

MARTS_RECONCILE = _on_marts("marts_reconcile", ("""
t AS (
  SELECT (SELECT sum(earned_exposure) FROM age_mart) AS age_exposure,
         (SELECT sum(earned_exposure) FROM bm_mart) AS bm_exposure,
         (SELECT sum(earned_exposure) FROM heatmap_mart) AS heatmap_exposure,
         (SELECT sum(total_capped_losses) FROM age_mart) AS age_losses,
         (SELECT sum(total_capped_losses) FROM bm_mart) AS bm_losses,
         (SELECT sum(total_capped_losses) FROM heatmap_mart) AS heatmap_losses
)
""",), """
SELECT 'exposure or losses mismatch across marts' AS failure_reason, * FROM t
WHERE abs(age_exposure - bm_exposure) > 1.0 OR abs(age_exposure - heatmap_exposure) > 1.0
   OR abs(age_losses - bm_losses) > 5.0 OR abs(age_losses - heatmap_losses) > 5.0
""")

ROW_COUNT_CHECK = _with(STAGING_CTES) + """
SELECT count(*) AS row_count, CAST(676759 AS BIGINT) AS baseline, CAST(609083 AS BIGINT) AS floor,
       round(100.0 * count(*) / 676759, 2) AS pct_of_baseline, count(*) >= 609083 AS passed
FROM stage_policies
"""

BONUS_MALUS_NULL_RATE = _with(STAGING_CTES) + """
SELECT round(coalesce(100.0 * count(*) FILTER (WHERE bonus_malus IS NULL) / nullif(count(*), 0), 0), 4) AS null_rate_pct,
       5.0 AS threshold_pct,
       coalesce(100.0 * count(*) FILTER (WHERE bonus_malus IS NULL) / nullif(count(*), 0), 0) <= 5.0 AS passed
FROM stage_policies
"""

EXPOSURE_RECONCILE = _on_marts("exposure_reconcile", (), """
SELECT round(a, 2) AS age_mart_exposure_py, round(b, 2) AS bm_mart_exposure_py, round(abs(a - b), 6) AS absolute_diff_py,
       1.0 AS tolerance_py, coalesce(abs(a - b) <= 1.0, false) AS passed
FROM (SELECT (SELECT sum(earned_exposure) FROM age_mart) AS a, (SELECT sum(earned_exposure) FROM bm_mart) AS b)
""")

PARTITION_BALANCE = _with(STAGING_CTES, """
counts AS (SELECT accident_year, count(*) AS n FROM stage_policies GROUP BY accident_year),
dev AS (SELECT *, abs(n - avg(n) OVER ()) / avg(n) OVER () AS d, avg(n) OVER () AS m FROM counts)
""") + """
SELECT count(*) AS years, round(max(m), 1) AS mean_rows, CAST(arg_min(accident_year, (-d, accident_year)) AS INTEGER) AS worst_year,
       round(100 * max(d), 2) AS worst_deviation_pct, 50.0 AS threshold_pct,
       coalesce(count(*) > 0 AND max(d) <= 0.5, false) AS passed
FROM dev
"""

ORPHAN_CLAIMS = """
SELECT IDpol, count(*) AS claim_rows, sum(ClaimAmount) AS total_amount
FROM claim_records c WHERE NOT EXISTS (SELECT 1 FROM policy_records p WHERE p.IDpol = c.IDpol)
GROUP BY IDpol ORDER BY IDpol
"""

QUALITY_ISSUE_COUNTS = f"""
WITH lookup AS (SELECT region_key, min(region_canonical) AS region_canonical FROM region_lookup GROUP BY region_key),
p AS (SELECT p.*, l.region_key, l.region_canonical FROM policy_records p
      LEFT JOIN lookup l ON lower(trim(p.Region, {_BLANKS})) = l.region_key)
SELECT 'duplicate_policy_rows' AS issue, (SELECT count(*) - count(DISTINCT IDpol) FROM policy_records) AS rows
UNION ALL SELECT 'region_case', (SELECT count(*) FROM p WHERE region_key IS NOT NULL
                                 AND trim(Region, {_BLANKS}) <> region_canonical)
UNION ALL SELECT 'region_padding', (SELECT count(*) FROM policy_records WHERE Region <> trim(Region, {_BLANKS}))
UNION ALL SELECT 'brand_padding', (SELECT count(*) FROM policy_records WHERE VehBrand <> trim(VehBrand, {_BLANKS}))
UNION ALL SELECT 'bad_driver_age', (SELECT count(*) FROM policy_records WHERE DrivAge IS NULL OR DrivAge < 18 OR DrivAge > 100)
UNION ALL SELECT 'bad_exposure', (SELECT count(*) FROM policy_records WHERE Exposure IS NULL OR Exposure <= 0 OR Exposure > 1)
UNION ALL SELECT 'null_claim_amount', (SELECT count(*) FROM claim_records WHERE ClaimAmount IS NULL)
UNION ALL SELECT 'orphan_claims', (SELECT count(*) FROM claim_records c
                                   WHERE NOT EXISTS (SELECT 1 FROM policy_records q WHERE q.IDpol = c.IDpol))
"""

DUPLICATE_POLICY_IDS = """
WITH v AS (SELECT IDpol, count(*) AS copies FROM policy_records
           GROUP BY IDpol, ClaimNb, Exposure, VehPower, VehAge, DrivAge, BonusMalus, VehBrand, VehGas, Area, Density, Region)
SELECT IDpol, sum(copies) AS row_count, count(*) AS versions, count(*) > 1 AS conflicting
FROM v GROUP BY IDpol HAVING sum(copies) > 1 ORDER BY IDpol
"""

CLAIM_COUNT_MISMATCH = _with(STAGING_CTES) + """
SELECT idpol, claim_nb, claim_count, claim_count - claim_nb AS gap FROM policy_base
WHERE claim_nb IS NULL OR claim_nb <> claim_count ORDER BY idpol
"""

REGION_REPAIR_LOG = f"""
WITH lookup AS (SELECT region_key, min(region_canonical) AS region_canonical FROM region_lookup GROUP BY region_key),
spellings AS (SELECT Region AS raw_region, count(*) AS rows FROM policy_records GROUP BY Region)
SELECT s.raw_region, coalesce(l.region_canonical, trim(s.raw_region, {_BLANKS})) AS staged_region,
       CASE WHEN s.raw_region IS NULL THEN 'null'
            WHEN s.raw_region IN (SELECT region_canonical FROM region_lookup) THEN 'canonical'
            WHEN l.region_key IS NOT NULL THEN 'repaired' ELSE 'unknown' END AS status,
       s.rows
FROM spellings s LEFT JOIN lookup l ON lower(trim(s.raw_region, {_BLANKS})) = l.region_key
"""

BONUS_MALUS_PATH = _on_marts("bonus_malus_path", ("""
path AS (
  SELECT * FROM (
    WITH RECURSIVE steps(claim_free_years, bm_value) AS (
      SELECT 0, 130
      UNION ALL
      SELECT claim_free_years + 1, greatest(50, (bm_value * 95 + 50) // 100)
      FROM steps WHERE bm_value > 50 AND claim_free_years < 25
    ) SELECT * FROM steps)
),
priced AS (
  SELECT p.claim_free_years, p.bm_value,
         CASE WHEN p.bm_value = 50 THEN '1_floor (BM=50)' WHEN p.bm_value <= 70 THEN '2_51-70'
              WHEN p.bm_value <= 100 THEN '3_71-100' ELSE '4_101+' END AS bm_band
  FROM path p
)
""",), """
SELECT CAST(p.claim_free_years AS INTEGER) AS claim_free_years, CAST(p.bm_value AS INTEGER) AS bm_value, p.bm_band,
       m.burning_cost_capped, m.earned_exposure AS band_exposure_py, m.relativity,
       round(m.burning_cost_capped - first_value(m.burning_cost_capped) OVER (ORDER BY p.claim_free_years), 2) AS bc_vs_entry_eur
FROM priced p LEFT JOIN bm_mart m ON m.bm_band = p.bm_band AND m.accident_year = 2019
ORDER BY p.claim_free_years
""")

YEARS_TO_BONUS_FLOOR = _with(STAGING_CTES, """
starts AS (SELECT bonus_malus AS start_bm, count(*) AS policies FROM stage_policies
           WHERE bonus_malus IS NOT NULL GROUP BY bonus_malus),
paths AS (
  SELECT * FROM (
    WITH RECURSIVE steps(start_bm, y, b) AS (
      SELECT start_bm, 0, start_bm FROM starts
      UNION ALL
      SELECT start_bm, y + 1, greatest(50, (b * 95 + 50) // 100) FROM steps WHERE b > 50 AND y < 25
    ) SELECT * FROM steps)
)
""") + """
SELECT CAST(s.start_bm AS INTEGER) AS start_bm, s.policies,
       CAST((SELECT min(y) FROM paths p WHERE p.start_bm = s.start_bm AND p.b = 50) AS INTEGER) AS years_to_floor
FROM starts s ORDER BY start_bm
"""

_REGION_BM = ["accident_year", "region", "bm_band"]
MART_BY_REGION_X_BONUS_MALUS = _with(STAGING_CTES, _mart_sql(_REGION_BM)[0]) + """
SELECT accident_year, region, bm_band, policy_count, round(e, 1) AS earned_exposure, round(l, 0) AS total_capped_losses,
       round(l / e, 2) AS burning_cost_capped,
       round((l / e) / (sum(l) OVER () / sum(e) OVER ()), 3) AS relativity,
       round((l / e) / (nullif(sum(l) OVER same, 0) / sum(e) OVER same), 3) AS relativity_in_region
FROM cells WINDOW same AS (PARTITION BY accident_year, region)
"""

CLAIM_SIZE_BANDS = _with(STAGING_CTES, """
sized AS (
  SELECT accident_year, claim_amount_raw AS r, claim_amount_capped AS c,
         CASE WHEN claim_amount_raw < CAST(16793.70 AS DOUBLE) THEN '1_below_cap'
              WHEN claim_amount_raw <= CAST(83968.50 AS DOUBLE) THEN '2_at_cap' ELSE '3_above_5x_cap' END AS size_band
  FROM capped_claims JOIN policy_base USING (idpol)
),
years AS (SELECT accident_year, sum(exposure) AS py FROM policy_base GROUP BY accident_year),
names AS (SELECT unnest(['1_below_cap', '2_at_cap', '3_above_5x_cap']) AS size_band)
""") + """
SELECT y.accident_year, n.size_band, count(r) AS claim_count, coalesce(sum(r), 0) AS total_raw,
       coalesce(sum(c), 0) AS total_capped, 1000 * count(r) / any_value(py) AS claims_per_1000_py
FROM years y CROSS JOIN names n LEFT JOIN sized s ON s.accident_year = y.accident_year AND s.size_band = n.size_band
GROUP BY y.accident_year, n.size_band
"""

BURNING_COST_INTERVALS = _with(STAGING_CTES, """
costs AS (
  SELECT *, sum(policy_loss_capped) OVER cell / sum(exposure) OVER cell AS b,
         sum(policy_loss_capped) OVER () / sum(exposure) OVER () AS book
  FROM banded WINDOW cell AS (PARTITION BY age_band, veh_age_band)
),
errors AS (
  SELECT age_band, veh_age_band, count(*) AS n, any_value(b) AS b, any_value(book) AS book,
         CASE WHEN count(*) > 1
              THEN sqrt(count(*) / (count(*) - 1) * sum((policy_loss_capped - b * exposure) ** 2)) / sum(exposure) END AS se
  FROM costs GROUP BY age_band, veh_age_band
)
""") + """
SELECT age_band, veh_age_band, n AS policy_count, b AS burning_cost_capped, se AS standard_error,
       b - 1.96 * se AS lower, b + 1.96 * se AS upper, book NOT BETWEEN b - 1.96 * se AND b + 1.96 * se AS differs_from_book
FROM errors
"""

EXPOSURE_WEIGHTED_RELATIVITY_CHECK = _on_marts("exposure_weighted_relativity_check", ("""
cells AS (
  SELECT 'mart_by_age' AS table_name, accident_year, earned_exposure AS e, total_capped_losses AS l, relativity AS r FROM age_mart
  UNION ALL SELECT 'mart_by_bonus_malus', accident_year, earned_exposure, total_capped_losses, relativity FROM bm_mart
  UNION ALL SELECT 'mart_age_by_vehicle_age', accident_year, earned_exposure, total_capped_losses, relativity FROM heatmap_mart
),
whole AS (SELECT table_name, sum(l) / sum(e) AS cost FROM cells GROUP BY table_name),
periods AS (
  SELECT table_name, coalesce(CAST(accident_year AS VARCHAR), 'all') AS period, sum(e * r) / sum(e) AS weighted, sum(l) / sum(e) AS cost
  FROM cells GROUP BY GROUPING SETS ((table_name), (table_name, accident_year))
)
""",), """
SELECT table_name, period, weighted AS weighted_relativity, p.cost / w.cost AS expected, abs(weighted - p.cost / w.cost) <= 0.01 AS passed
FROM periods p JOIN whole w USING (table_name)
""")

# Results that SQL can state, by name.
SQL_BY_RESULT = {
    "load_policy_records": LOAD_POLICY_RECORDS,
    "load_claim_records": LOAD_CLAIM_RECORDS,
    "stage_policies": STAGE_POLICIES,
    "stage_claims": STAGE_CLAIMS,
    "capped_claims": CAPPED_CLAIMS,
    "recompute_claim_cap": RECOMPUTE_CLAIM_CAP,
    "policy_losses": POLICY_LOSSES,
    "policy_base": POLICY_BASE,
    "rejected_policies": REJECTED_POLICIES,
    "rejected_claims": REJECTED_CLAIMS,
    "table_row_counts": TABLE_ROW_COUNTS,
    "mart_by_age": MART_BY_AGE,
    "mart_by_bonus_malus": MART_BY_BONUS_MALUS,
    "mart_age_by_vehicle_age": MART_AGE_BY_VEHICLE_AGE,
    "segment_experience": SEGMENT_EXPERIENCE_AREA_FUEL,
    "year_slice_age_mart": YEAR_SLICE_AGE_MART,
    "year_slice_bonus_malus_mart": YEAR_SLICE_BONUS_MALUS_MART,
    "burning_cost_by_region": BURNING_COST_BY_REGION,
    "frequency_severity_by_age": FREQUENCY_SEVERITY_BY_AGE,
    "portfolio_trend_by_year": PORTFOLIO_TREND_BY_YEAR,
    "frequency_severity_by_bonus_malus": FREQUENCY_SEVERITY_BY_BONUS_MALUS,
    "large_loss_excess": LARGE_LOSS_EXCESS,
    "capping_impact": CAPPING_IMPACT,
    "segment_credibility": SEGMENT_CREDIBILITY,
    "bm_subband_counts": BM_SUBBAND_COUNTS,
    "years_to_bonus_floor": YEARS_TO_BONUS_FLOOR,
    "portfolio_burning_cost": PORTFOLIO_BURNING_COST,
    "burning_cost_by_age": BURNING_COST_BY_AGE,
    "burning_cost_by_age_capped": BURNING_COST_BY_AGE_CAPPED,
    "burning_cost_by_bonus_malus": BURNING_COST_BY_BONUS_MALUS,
    "burning_cost_heatmap": BURNING_COST_HEATMAP,
    "severity_distribution": SEVERITY_DISTRIBUTION,
    "top_youth_policy_losses": TOP_YOUTH_POLICY_LOSSES,
    "pareto_loss_segments": PARETO_LOSS_SEGMENTS,
    "bonus_malus_path": BONUS_MALUS_PATH,
    "period_movement": PERIOD_MOVEMENT,
    "outlier_cells": OUTLIER_CELLS,
    "kpi_scorecard": KPI_SCORECARD,
    "segment_trend": SEGMENT_TREND,
    "heatmap_pivot": HEATMAP_PIVOT,
    "factor_spread": FACTOR_SPREAD,
    "invalid_regions": INVALID_REGIONS,
    "marts_reconcile": MARTS_RECONCILE,
    "row_count_check": ROW_COUNT_CHECK,
    "bonus_malus_null_rate": BONUS_MALUS_NULL_RATE,
    "exposure_reconcile": EXPOSURE_RECONCILE,
    "partition_balance": PARTITION_BALANCE,
    "orphan_claims": ORPHAN_CLAIMS,
    "quality_issue_counts": QUALITY_ISSUE_COUNTS,
    "duplicate_policy_ids": DUPLICATE_POLICY_IDS,
    "claim_count_mismatch": CLAIM_COUNT_MISMATCH,
    "region_repair_log": REGION_REPAIR_LOG,
    "mart_by_region_x_bonus_malus": MART_BY_REGION_X_BONUS_MALUS,
    "claim_size_bands": CLAIM_SIZE_BANDS,
    "burning_cost_intervals": BURNING_COST_INTERVALS,
    "exposure_weighted_relativity_check": EXPOSURE_WEIGHTED_RELATIVITY_CHECK,
}
