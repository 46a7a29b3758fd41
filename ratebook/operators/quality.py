"""Data-quality checks.

Two kinds:

* *tests* return failing rows or counts (no rows / zero means pass), like
  schema tests on staged tables and marts;
* *blocking checks* return one row with a ``passed`` flag and the figures
  behind it; publication goes ahead only when all of them pass.

Checks on one table are fused into a single aggregate pass wherever possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.numeric import round_half_away
from ratebook.functions.text import strip_blanks
from ratebook.operators.cleaning import MAX_DRIVER_AGE, MIN_DRIVER_AGE
from ratebook.operators.shared_keys import key_counts, note_keys, repeated_keys, split_by_noted
from ratebook.sources.schemas import RAW_POLICY_COLUMNS

# Row-count baseline: staged policies of the original full book.
DEFAULT_ROW_BASELINE = 676_759


# ---------------------------------------------------------------------------
# Row-returning tests
# ---------------------------------------------------------------------------


def _side_by_side(tables: dict[str, DataFrame], sums: dict[str, str]) -> DataFrame:
    """One row holding ``sum(column)`` of each table as ``<tag>_<name>``.

    The tables' rows are tagged and unioned, then summed per tag with
    conditional aggregates: one pass, no join. An empty table gives NULLs.
    """
    parts = None
    for tag, df in tables.items():
        part = df.select(F.lit(tag).alias("_tag"), *[F.col(c).cast("double").alias(n) for n, c in sums.items()])
        parts = part if parts is None else parts.unionByName(part)
    return parts.agg(
        *[
            F.sum(F.when(F.col("_tag") == tag, F.col(n))).alias(f"{tag}_{n}")
            for tag in tables
            for n in sums
        ]
    )


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, failures)``: NULL count of each column, all counted in one pass."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(columns))
    return wide.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, failures)").select(
        "column_name", F.col("failures").cast("long")
    )


def check_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Non-NULL key values held by more than one row, with their row count (no rows: pass)."""
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return present.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def check_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Non-NULL values of ``column`` outside ``values``, with their row count (no rows: pass)."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(*values)).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def invalid_regions(staged: DataFrame, regions: DataFrame) -> DataFrame:
    """Staged policies whose non-NULL region is not exactly one of the canonical names."""
    canon = regions.select(F.col("region_canonical").alias("_canon")).distinct()
    return (
        staged.where(F.col("region").isNotNull())
        .join(canon, F.col("region") == F.col("_canon"), "left_anti")
        .select("idpol", "region")
    )


def marts_reconcile(
    age_mart: DataFrame,
    bm_mart: DataFrame,
    heatmap_mart: DataFrame,
    exposure_tol: float = 1.0,
    loss_tol: float = 5.0,
) -> DataFrame:
    """One row when the marts disagree on total exposure or capped losses beyond tolerance."""

    t = _side_by_side(
        {"age": age_mart, "bm": bm_mart, "heatmap": heatmap_mart},
        {"exposure": "earned_exposure", "losses": "total_capped_losses"},
    )
    bad = (
        (F.abs(F.col("age_exposure") - F.col("bm_exposure")) > exposure_tol)
        | (F.abs(F.col("age_exposure") - F.col("heatmap_exposure")) > exposure_tol)
        | (F.abs(F.col("age_losses") - F.col("bm_losses")) > loss_tol)
        | (F.abs(F.col("age_losses") - F.col("heatmap_losses")) > loss_tol)
    )
    return t.where(bad).select(
        F.lit("exposure or losses mismatch across marts").alias("failure_reason"),
        "age_exposure",
        "bm_exposure",
        "heatmap_exposure",
        "age_losses",
        "bm_losses",
        "heatmap_losses",
    )


def orphan_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Per claim id that matches no policy row: orphan rows and their non-NULL amount total.

    Claims are totalled per id and policy ids made distinct before the anti
    join, so a hot id on either side is one row by then.
    """
    per_id = claims.groupBy("IDpol").agg(
        F.count(F.lit(1)).cast("long").alias("claim_rows"),
        F.sum("ClaimAmount").cast("double").alias("total_amount"),
    )
    known = policies.select("IDpol").distinct()
    return per_id.join(known, "IDpol", "left_anti").select("IDpol", "claim_rows", "total_amount")


def duplicate_policy_ids(policies: DataFrame) -> DataFrame:
    """Policy ids loaded more than once: rows, distinct versions, and whether copies conflict.

    Only rows whose id may repeat are grouped with all their columns. Exact copies
    are collapsed first (grouping treats NULL as equal to NULL), then versions are
    counted per id: two partial-aggregating passes.
    """
    repeated, _ = split_by_noted(policies, "IDpol", repeated_keys(policies, "IDpol"))
    versions = repeated.groupBy(*RAW_POLICY_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("IDpol").agg(
        F.sum("_copies").cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("versions"),
    )
    return per_id.where(F.col("row_count") > 1).select(
        "IDpol", "row_count", "versions", (F.col("versions") > 1).alias("conflicting")
    )


def claim_count_mismatch(base: DataFrame) -> DataFrame:
    """Staged policies whose declared claim count differs from their valued claims on file."""
    differs = F.col("claim_nb").isNull() | (F.col("claim_nb") != F.col("claim_count"))
    return base.where(differs).select(
        "idpol",
        "claim_nb",
        "claim_count",
        (F.col("claim_count") - F.col("claim_nb")).cast("long").alias("gap"),
    )


def region_repair_log(policies: DataFrame, regions: DataFrame) -> DataFrame:
    """How each distinct raw region spelling is repaired by staging, with its row count."""
    spellings = policies.groupBy(F.col("Region").alias("raw_region")).agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )
    by_key = regions.groupBy(F.col("region_key").alias("_key")).agg(F.min("region_canonical").alias("_label"))
    canon = regions.select(F.col("region_canonical").alias("_canon")).distinct()
    j = spellings.join(by_key, F.lower(strip_blanks("raw_region")) == F.col("_key"), "left").join(
        canon, F.col("raw_region") == F.col("_canon"), "left"
    )
    status = (
        F.when(F.col("raw_region").isNull(), F.lit("null"))
        .when(F.col("_canon").isNotNull(), F.lit("canonical"))
        .when(F.col("_key").isNotNull(), F.lit("repaired"))
        .otherwise(F.lit("unknown"))
    )
    return j.select(
        "raw_region",
        F.coalesce(F.col("_label"), strip_blanks("raw_region")).alias("staged_region"),
        status.alias("status"),
        "rows",
    ).orderBy(F.col("rows").desc(), F.col("raw_region").asc_nulls_first())


def duplicate_key_count(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: the number of key values held by more than one row."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).cast("long").alias("duplicate_keys"))
    )


def mart_key_check(marts: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Per mart: key values held by more than one row; passes when there are none."""
    out = None
    for name, (mart, keys) in marts.items():
        row = duplicate_key_count(mart, keys).select(
            F.lit(name).alias("table_name"),
            "duplicate_keys",
            (F.col("duplicate_keys") == 0).alias("passed"),
        )
        out = row if out is None else out.unionByName(row)
    return out


# ---------------------------------------------------------------------------
# Counts
# ---------------------------------------------------------------------------


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` per table, sorted by name; an empty table counts 0."""
    out = None
    for name in sorted(tables):
        row = tables[name].agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = row if out is None else out.unionByName(row)
    return out


def _unpivot_counts(wide: DataFrame, names: list[str], label: str, value: str) -> DataFrame:
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {stack}) as ({label}, {value})").select(
        label, F.col(value).cast("long").alias(value)
    )


def quality_issue_counts(policies: DataFrame, claims: DataFrame, regions: DataFrame) -> DataFrame:
    """Raw rows under each catalogued issue; a row may count under several issues.

    One aggregate pass over each table (plus a distinct-id pass for duplicates
    and orphans), then unpivoted to ``(issue, rows)``.
    """
    lk = regions.groupBy(F.col("region_key").alias("_key")).agg(F.min("region_canonical").alias("_label"))
    trimmed_region = strip_blanks("Region")
    p = policies.join(lk, F.lower(trimmed_region) == F.col("_key"), "left")
    age = F.col("DrivAge")
    exp = F.col("Exposure")
    policy_counts = p.agg(
        F.count_if(F.col("_key").isNotNull() & (trimmed_region != F.col("_label"))).alias("region_case"),
        F.count_if(F.col("Region") != trimmed_region).alias("region_padding"),
        F.count_if(F.col("VehBrand") != strip_blanks("VehBrand")).alias("brand_padding"),
        F.count_if(age.isNull() | (age < MIN_DRIVER_AGE) | (age > MAX_DRIVER_AGE)).alias("bad_driver_age"),
        F.count_if(exp.isNull() | (exp <= 0) | (exp > 1)).alias("bad_exposure"),
    )
    repeats = key_counts(policies, "IDpol").agg((F.coalesce(F.sum("rows"), F.lit(0)) - F.count("IDpol")).alias("duplicate_policy_rows"))
    claimed, _ = split_by_noted(policies.select("IDpol"), "IDpol", note_keys(claims, "IDpol"))
    known = claimed.distinct()
    per_claim_id = claims.groupBy("IDpol").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("ClaimAmount").isNull()).alias("_null")
    )
    claim_counts = per_claim_id.join(known.select("IDpol", F.lit(True).alias("_known")), "IDpol", "left").agg(
        F.coalesce(F.sum("_null"), F.lit(0)).alias("null_claim_amount"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))), F.lit(0)).alias("orphan_claims"),
    )
    out = _unpivot_counts(repeats, ISSUES[:1], "issue", "rows")
    for counts, issues in ((policy_counts, ISSUES[1:6]), (claim_counts, ISSUES[6:])):
        out = out.unionByName(_unpivot_counts(counts, issues, "issue", "rows"))
    return out


# Catalogued raw-data issues, in report order.
ISSUES = [
    "duplicate_policy_rows",
    "region_case",
    "region_padding",
    "brand_padding",
    "bad_driver_age",
    "bad_exposure",
    "null_claim_amount",
    "orphan_claims",
]


# ---------------------------------------------------------------------------
# Blocking checks: one row with a pass flag
# ---------------------------------------------------------------------------


def row_count_check(staged: DataFrame, baseline: int = DEFAULT_ROW_BASELINE, min_ratio: float = 0.90) -> DataFrame:
    """Passes when the staged row count is at least ``int(baseline * min_ratio)``; growth never fails."""
    floor = int(baseline * min_ratio)
    return staged.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        "row_count",
        F.lit(int(baseline)).cast("long").alias("baseline"),
        F.lit(floor).cast("long").alias("floor"),
        round_half_away(F.col("row_count") * 100.0 / F.lit(float(baseline)), 2).alias("pct_of_baseline"),
        (F.col("row_count") >= F.lit(floor)).alias("passed"),
    )


def null_rate_check(df: DataFrame, column: str = "bonus_malus", max_pct: float = 5.0) -> DataFrame:
    """Passes when at most ``max_pct`` percent of rows have a NULL ``column`` (no rows: rate 0)."""
    rate = F.coalesce(
        F.try_divide(F.count_if(F.col(column).isNull()) * 100.0, F.count(F.lit(1)).cast("double")),
        F.lit(0.0),
    )
    return df.agg(rate.alias("_rate")).select(
        round_half_away("_rate", 4).alias("null_rate_pct"),
        F.lit(float(max_pct)).alias("threshold_pct"),
        (F.col("_rate") <= F.lit(max_pct)).alias("passed"),
    )


def exposure_reconcile(age_mart: DataFrame, bm_mart: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Passes when two marts' total exposures differ by at most ``tolerance`` policy-years."""
    both = _side_by_side({"_a": age_mart, "_b": bm_mart}, {"e": "earned_exposure"}).select(
        F.col("_a_e").alias("_a"), F.col("_b_e").alias("_b")
    )
    diff = F.abs(F.col("_a") - F.col("_b"))
    return both.select(
        round_half_away("_a", 2).alias("age_mart_exposure_py"),
        round_half_away("_b", 2).alias("bm_mart_exposure_py"),
        round_half_away(diff, 6).alias("absolute_diff_py"),
        F.lit(float(tolerance)).alias("tolerance_py"),
        F.coalesce(diff <= F.lit(tolerance), F.lit(False)).alias("passed"),
    )


def partition_balance(
    staged: DataFrame,
    column: str = "accident_year",
    max_deviation: float = 0.50,
    expected: list[int] | None = None,
) -> DataFrame:
    """Passes when no year's row count strays more than ``max_deviation`` from the mean over years.

    Only years present are seen, unless ``expected`` lists years that count as
    0 when missing. Empty input fails.
    """
    counts = staged.groupBy(F.col(column).alias("_year")).agg(F.count(F.lit(1)).alias("_n"))
    if expected:
        wanted = staged.sparkSession.createDataFrame([(int(y),) for y in expected], "_year int")
        counts = wanted.join(counts, "_year", "full").select("_year", F.coalesce("_n", F.lit(0)).alias("_n"))
    # One row per year: the mean over years is a window over those few rows.
    dev = counts.withColumn("_mean", F.avg("_n").over(Window.partitionBy()).cast("double")).withColumn(
        "_dev", F.try_divide(F.abs(F.col("_n") - F.col("_mean")), F.col("_mean"))
    )
    worst_key = F.struct(F.coalesce(-F.col("_dev"), F.lit(float("inf"))), F.col("_year"))
    summary = dev.agg(
        F.count(F.lit(1)).cast("long").alias("years"),
        F.first("_mean", ignorenulls=True).alias("_mean"),
        F.min_by("_year", worst_key).alias("worst_year"),
        F.max("_dev").alias("_worst"),
    )
    return summary.select(
        "years",
        round_half_away("_mean", 1).alias("mean_rows"),
        F.col("worst_year").cast("int").alias("worst_year"),
        round_half_away(F.col("_worst") * 100.0, 2).alias("worst_deviation_pct"),
        F.lit(max_deviation * 100.0).alias("threshold_pct"),
        F.coalesce((F.col("years") > 0) & (F.col("_worst") <= F.lit(max_deviation)), F.lit(False)).alias("passed"),
    )


# ---------------------------------------------------------------------------
# The declared test suite
# ---------------------------------------------------------------------------


def _not_null_counts(df: DataFrame, table: str, columns: list[str]) -> list[tuple[str, str, str, Column]]:
    return [("not_null", table, c, F.count_if(F.col(c).isNull())) for c in columns]


def _test_rows(df: DataFrame, tests: list[tuple[str, str, str | None, Column]]) -> DataFrame:
    """Evaluate several count expressions over ``df`` in one pass; one output row per test."""
    wide = df.agg(*[expr.cast("long").alias(f"_t{i}") for i, (_, _, _, expr) in enumerate(tests)])
    parts = []
    for i, (kind, table, column, _) in enumerate(tests):
        col_lit = "CAST(NULL AS STRING)" if column is None else f"'{column}'"
        parts.append(f"'{kind}', '{table}', {col_lit}, _t{i}")
    return wide.selectExpr(
        f"stack({len(tests)}, {', '.join(parts)}) as (test_name, table_name, column_name, failures)"
    )


def _outside_list(column: str, values: list) -> Column:
    """Distinct non-NULL values of ``column`` outside ``values``."""
    c = F.col(column)
    return F.count_distinct(F.when(c.isNotNull() & ~c.isin(*values), c))


def run_quality_tests(
    staged_policies: DataFrame,
    staged_claims: DataFrame,
    regions: DataFrame,
    marts: dict[str, tuple[DataFrame, list[str]]],
    years: tuple[int, ...] = (2017, 2018, 2019),
    fuels: tuple[str, ...] = ("Regular", "Diesel"),
) -> DataFrame:
    """Run every declared test and report ``failures`` and ``passed`` per test.

    ``marts`` maps a mart's name to ``(mart, key columns)``; the first mart is
    the anchor of the reconciliation test. Every test runs even if others fail;
    each table is scanned once for all of its column tests.
    """
    policy_tests = _not_null_counts(
        staged_policies,
        "stage_policies",
        ["idpol", "exposure", "driv_age", "bonus_malus", "region", "veh_gas", "accident_year"],
    ) + [
        ("accepted_values", "stage_policies", "veh_gas", _outside_list("veh_gas", list(fuels))),
        ("accepted_values", "stage_policies", "accident_year", _outside_list("accident_year", list(years))),
    ]
    results = [_test_rows(staged_policies, policy_tests)]
    results.append(_test_rows(staged_claims, _not_null_counts(staged_claims, "stage_claims", ["idpol", "claim_amount"])))
    for name, (mart, keys) in marts.items():
        cols = keys + ["earned_exposure", "burning_cost_capped"]
        tests = _not_null_counts(mart, name, cols) + [
            ("accepted_values", name, "accident_year", _outside_list("accident_year", list(years)))
        ]
        results.append(_test_rows(mart, tests))
    unique = (
        staged_policies.where(F.col("idpol").isNotNull())
        .groupBy("idpol")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).cast("long").alias("failures"))
        .select(
            F.lit("unique").alias("test_name"),
            F.lit("stage_policies").alias("table_name"),
            F.lit("idpol").alias("column_name"),
            "failures",
        )
    )
    regions_test = invalid_regions(staged_policies, regions).agg(
        F.count(F.lit(1)).cast("long").alias("failures")
    ).select(
        F.lit("valid_regions").alias("test_name"),
        F.lit("stage_policies").alias("table_name"),
        F.lit("region").alias("column_name"),
        "failures",
    )
    names = list(marts)
    anchor = names[0]
    frames = [marts[n][0] for n in names]
    reconcile = marts_reconcile(*frames[:3]).agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit("marts_reconcile").alias("test_name"),
        F.lit(anchor).alias("table_name"),
        F.lit(None).cast("string").alias("column_name"),
        "failures",
    )
    out = results[0]
    for r in results[1:] + [unique, regions_test, reconcile]:
        out = out.unionByName(r)
    return out.select(
        "test_name",
        "table_name",
        "column_name",
        F.col("failures").cast("long"),
        (F.col("failures") == 0).alias("passed"),
    )


def check_report(checks: dict[str, tuple[DataFrame, str | None, float]]) -> DataFrame:
    """Blocking checks in one report: ``(check_name, passed, observed, threshold)``.

    ``checks`` maps a name to ``(one-row check result, observed column or None, threshold)``.
    """
    out = None
    for name, (result, observed, threshold) in checks.items():
        obs = F.col(observed).cast("double") if observed else F.lit(None).cast("double")
        row = result.select(
            F.lit(name).alias("check_name"),
            F.col("passed").cast("boolean").alias("passed"),
            obs.alias("observed"),
            F.lit(float(threshold)).alias("threshold"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def weighted_relativity_check(marts: dict[str, DataFrame], tolerance: float = 0.01) -> DataFrame:
    """Whether each mart's relativities, weighted by exposure, average to what its own totals imply.

    Per mart one row for each accident year and one for ``all``, where 1 is
    expected. A mart without rows or losses has only its ``all`` row, which fails.
    """
    out = None
    for name, mart in marts.items():
        sums = [
            F.sum("earned_exposure").alias("_e"),
            F.sum("total_capped_losses").alias("_l"),
            F.sum(F.col("earned_exposure") * F.col("relativity")).alias("_er"),
        ]
        # A mart has one row per segment and year, so its years and totals are a handful of rows.
        years = mart.groupBy(F.col("accident_year").cast("string").alias("period")).agg(*sums)
        part = mart.agg(*sums).select(F.lit("all").alias("period"), "_e", "_l", "_er").unionByName(years)
        part = part.select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    book = Window.partitionBy("table_name")
    whole = F.max(F.when(F.col("period") == "all", F.try_divide(F.col("_l"), F.col("_e")))).over(book)
    placed = out.withColumn("_whole", whole).where((F.col("period") == "all") | (F.col("_whole") > 0))
    return placed.select(
        "table_name",
        "period",
        F.when(F.col("_whole") > 0, F.try_divide(F.col("_er"), F.col("_e"))).alias("weighted_relativity"),
        F.try_divide(F.try_divide(F.col("_l"), F.col("_e")), F.col("_whole")).alias("expected"),
    ).withColumn("passed", F.coalesce(F.abs(F.col("weighted_relativity") - F.col("expected")) <= tolerance, F.lit(False)))
