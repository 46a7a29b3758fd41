"""Report tables: dashboard figures and diagnostics of the book.

Mart-based reports read the rounded mart columns as published; base-based
reports aggregate the policy base directly (one hash aggregate each).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.bands import BONUS_MALUS_SUBBANDS, VEHICLE_AGE_BANDS, band_column, band_labels
from ratebook.functions.numeric import ratio, round_half_away
from ratebook.operators.experience import MART_SCALES, experience_cells, rollup_cells, segment_experience, with_rating_bands


def _top_label(label: str, value: str) -> F.Column:
    """The label with the highest value; ties go to the smallest label."""
    key = F.when(F.col(value).isNull(), F.lit(float("inf"))).otherwise(-F.col(value).cast("double"))
    return F.min_by(F.col(label), F.struct(key, F.col(label)))


def _bottom_label(label: str, value: str) -> F.Column:
    """The label with the lowest value; ties go to the smallest label."""
    key = F.when(F.col(value).isNull(), F.lit(float("inf"))).otherwise(F.col(value).cast("double"))
    return F.min_by(F.col(label), F.struct(key, F.col(label)))


def kpi_scorecard(age_mart: DataFrame, year: int = 2019) -> DataFrame:
    """One row for a year: portfolio BC, exposure, costliest age band, relativity spread."""
    rows = age_mart.where(F.col("accident_year") == F.lit(year))
    return rows.agg(
        round_half_away(ratio(F.sum("total_capped_losses"), F.sum("earned_exposure")), 2).alias("portfolio_bc"),
        round_half_away(F.sum("earned_exposure"), 1).alias("total_exposure"),
        _top_label("age_band", "burning_cost_capped").alias("top_band"),
        round_half_away(F.max("relativity") - F.min("relativity"), 3).alias("relativity_spread"),
    )


def segment_trend(heatmap_mart: DataFrame, dims: tuple[str, ...] = ("accident_year", "age_band")) -> DataFrame:
    """Roll the heatmap up to ``dims`` and recompute BC as a ratio of sums."""
    dims = list(dims)
    return (
        heatmap_mart.groupBy(*dims)
        .agg(
            F.sum("earned_exposure").cast("double").alias("earned_exposure"),
            F.sum("total_capped_losses").cast("double").alias("total_capped_losses"),
        )
        .withColumn(
            "burning_cost_capped",
            round_half_away(ratio("total_capped_losses", "earned_exposure"), 2),
        )
        .orderBy(*dims)
    )


# Column names of the pivoted vehicle-age bands, in band order.
PIVOT_COLUMNS = ["veh_0_1", "veh_2_5", "veh_6_10", "veh_11_15", "veh_16_plus"]


def heatmap_pivot(heatmap_mart: DataFrame, year: int = 2019) -> DataFrame:
    """BC matrix of one year: age bands down, vehicle-age bands across (NULL where no cell)."""
    labels = band_labels(*VEHICLE_AGE_BANDS)
    pivoted = (
        heatmap_mart.where(F.col("accident_year") == F.lit(year))
        .groupBy("age_band")
        .pivot("veh_age_band", labels)
        .agg(F.max("burning_cost_capped"))
    )
    return pivoted.select(
        "age_band", *[F.col(lbl).cast("double").alias(name) for lbl, name in zip(labels, PIVOT_COLUMNS)]
    ).orderBy("age_band")


def factor_spread(marts: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per rating factor: highest over lowest pooled band BC (years pooled, from published marts).

    ``marts`` maps a factor name to ``(mart, band column)``.
    """
    rows = []
    for factor, (mart, band) in marts.items():
        pooled = mart.groupBy(F.col(band).alias("_band")).agg(
            ratio(F.sum("total_capped_losses"), F.sum("earned_exposure")).alias("_bc")
        )
        rows.append(
            pooled.agg(
                _top_label("_band", "_bc").alias("highest_band"),
                _bottom_label("_band", "_bc").alias("lowest_band"),
                F.max("_bc").alias("_hi"),
                F.min("_bc").alias("_lo"),
            ).select(
                F.lit(factor).alias("factor"),
                "highest_band",
                "lowest_band",
                round_half_away(F.try_divide(F.col("_hi"), F.col("_lo")), 2).alias("spread"),
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def segment_credibility(
    base: DataFrame, dims: tuple[str, ...] = ("age_band", "veh_age_band"), min_policies: int = 500
) -> DataFrame:
    """Policy count and share of book per cell (years pooled), flagging thin cells."""
    dims = list(dims)
    cells = with_rating_bands(base, dims).groupBy(*dims).agg(F.count(F.lit(1)).alias("policy_count"))
    return (
        cells.withColumn("_book", F.sum("policy_count").over(Window.partitionBy()))
        .select(
            *dims,
            F.col("policy_count").cast("long"),
            ratio("policy_count", "_book").alias("share_of_book"),
            (F.col("policy_count") < F.lit(min_policies)).alias("thin"),
        )
        .orderBy(*dims)
    )


def capping_impact(base: DataFrame, dims: tuple[str, ...] = ("age_band",)) -> DataFrame:
    """Uncapped against capped BC per segment, with the percentage the cap removes."""
    dims = list(dims)
    cells = with_rating_bands(base, dims).groupBy(*dims).agg(
        F.sum("exposure").cast("double").alias("earned_exposure"),
        F.sum("policy_loss_raw").cast("double").alias("_raw"),
        F.sum("policy_loss_capped").cast("double").alias("_capped"),
    )
    return cells.select(
        *dims,
        "earned_exposure",
        ratio("_raw", "earned_exposure").alias("burning_cost_raw"),
        ratio("_capped", "earned_exposure").alias("burning_cost_capped"),
        (F.lit(100.0) * (F.lit(1.0) - F.try_divide(F.col("_capped"), F.col("_raw")))).alias("reduction_pct"),
    ).orderBy(*dims)


def frequency_severity(base: DataFrame, dims: tuple[str, ...] = ("accident_year", "age_band")) -> DataFrame:
    """Claim frequency per policy-year and mean claim size per segment; unrounded."""
    dims = list(dims)
    cells = with_rating_bands(base, dims).groupBy(*dims).agg(
        F.count(F.lit(1)).alias("policy_count"),
        F.sum("exposure").cast("double").alias("earned_exposure"),
        F.sum("claim_count").cast("long").alias("claim_count"),
        F.sum("policy_loss_raw").cast("double").alias("_raw"),
    )
    return cells.select(
        *dims,
        F.col("policy_count").cast("long"),
        "earned_exposure",
        "claim_count",
        ratio("claim_count", "earned_exposure").alias("claim_frequency"),
        ratio("_raw", "claim_count").alias("mean_severity"),
    ).orderBy(*dims)


def burning_cost_by_region(base: DataFrame) -> DataFrame:
    """Mart measures per accident year and staged region (unknown spellings are their own groups)."""
    keys = ["accident_year", "region"]
    return segment_experience(base, keys).orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def portfolio_trend_by_year(base: DataFrame) -> DataFrame:
    """Per accident year: counts, exposure, raw and capped losses and burning costs; unrounded."""
    cells = base.groupBy("accident_year").agg(
        F.count(F.lit(1)).cast("long").alias("policy_count"),
        F.sum("exposure").cast("double").alias("earned_exposure"),
        F.sum("claim_count").cast("long").alias("claim_count"),
        F.sum("policy_loss_raw").cast("double").alias("total_raw_losses"),
        F.sum("policy_loss_capped").cast("double").alias("total_capped_losses"),
    )
    return cells.select(
        "*",
        ratio("total_raw_losses", "earned_exposure").alias("burning_cost_raw"),
        ratio("total_capped_losses", "earned_exposure").alias("burning_cost_capped"),
    ).orderBy("accident_year")


def bm_subband_counts(staged: DataFrame, thin_below: int = 3000) -> DataFrame:
    """Policies and exposure in each malus sub-band of ``4_101+``; every sub-band gets a row.

    One pass: a conditional count and sum per sub-band, then unpivoted, so an
    empty sub-band still shows up with zero policies.
    """
    rules, other = BONUS_MALUS_SUBBANDS
    labels = band_labels(rules, other)
    malus = staged.where(F.col("bonus_malus") > 100).withColumn("_sub", band_column("bonus_malus", rules, other))
    aggs = []
    for i, lbl in enumerate(labels):
        hit = F.col("_sub") == F.lit(lbl)
        aggs.append(F.count_if(hit).alias(f"n{i}"))
        aggs.append(F.coalesce(F.sum(F.when(hit, F.col("exposure"))), F.lit(0.0)).alias(f"e{i}"))
    wide = malus.agg(*aggs)
    stack = ", ".join(f"'{lbl}', n{i}, e{i}" for i, lbl in enumerate(labels))
    long = wide.selectExpr(f"stack({len(labels)}, {stack}) as (sub_band, policy_count, earned_exposure)")
    return long.select(
        "sub_band",
        F.col("policy_count").cast("long"),
        F.col("earned_exposure").cast("double"),
        (F.col("policy_count") < F.lit(thin_below)).alias("thin"),
    )


def large_loss_excess(base: DataFrame, capped_claims: DataFrame, cap: float) -> DataFrame:
    """Per accident year: how much of the book's losses sits above the large-loss cap.

    Claims above the cap are counted per policy first (a small aggregate) and
    joined to the policy base, so only staged policies' claims count. Unrounded.
    """
    large = (
        capped_claims.where(F.col("claim_amount_raw") > F.lit(float(cap)))
        .groupBy(F.col("idpol").alias("_lid"))
        .agg(F.count(F.lit(1)).alias("_large"))
    )
    rows = base.join(large, base["idpol"] == large["_lid"], "left")
    cells = rows.groupBy("accident_year").agg(
        F.count(F.lit(1)).cast("long").alias("policy_count"),
        F.sum("claim_count").cast("long").alias("claim_count"),
        F.coalesce(F.sum("_large"), F.lit(0)).cast("long").alias("large_claims"),
        F.sum("policy_loss_raw").cast("double").alias("total_raw_losses"),
        F.sum("policy_loss_capped").cast("double").alias("total_capped_losses"),
    )
    excess = F.col("total_raw_losses") - F.col("total_capped_losses")
    return cells.select(
        "*",
        excess.alias("excess_over_cap"),
        (F.lit(100.0) * F.try_divide(excess, F.col("total_raw_losses"))).alias("excess_share_pct"),
    ).orderBy("accident_year")


def region_by_bonus_malus(base: DataFrame) -> DataFrame:
    """Mart measures per accident year, region and bonus-malus band.

    ``relativity`` is against the whole book; ``relativity_in_region`` is
    against the same region and year, so it shows how steep the malus loading
    is where overall costs differ. NULL where the region had no losses.
    """
    keys = ["accident_year", "region", "bm_band"]
    cells = experience_cells(base, keys)
    # One row per year and region; joined, so that a region's cells need not meet in one task.
    regions = rollup_cells(cells, keys[:2]).select(
        F.col("accident_year").alias("_year"), F.col("region").alias("_region"), ratio("_loss", "_exposure").alias("_region_bc")
    )
    same = F.col("accident_year").eqNullSafe(F.col("_year")) & F.col("region").eqNullSafe(F.col("_region"))
    book_cost = cells.agg(ratio(F.sum("_loss"), F.sum("_exposure"))).scalar()
    cost = ratio("_loss", "_exposure")
    return cells.join(regions, same).select(
        F.col("accident_year").cast("int").alias("accident_year"),
        "region",
        "bm_band",
        "policy_count",
        round_half_away("_exposure", MART_SCALES["earned_exposure"]).alias("earned_exposure"),
        round_half_away("_loss", MART_SCALES["total_capped_losses"]).alias("total_capped_losses"),
        round_half_away(cost, MART_SCALES["burning_cost_capped"]).alias("burning_cost_capped"),
        round_half_away(F.try_divide(cost, book_cost), MART_SCALES["relativity"]).alias("relativity"),
        round_half_away(F.try_divide(cost, F.col("_region_bc")), MART_SCALES["relativity"]).alias("relativity_in_region"),
    )


def claim_size_bands(base: DataFrame, capped_claims: DataFrame, cap: float) -> DataFrame:
    """Claims, amounts and frequency per accident year and claim size, measured in large-loss caps.

    Claims without a policy in ``base`` are left out; every year of the base
    has all three bands, also when empty. Sums are unrounded.
    """
    amount = F.col("claim_amount_raw")
    top = round(5 * cap, 2)
    bands = {"1_below_cap": amount < cap, "2_at_cap": (amount >= cap) & (amount <= top), "3_above_5x_cap": amount > top}
    sums = [
        total
        for i, hit in enumerate(bands.values())
        for total in (
            F.count_if(hit).alias(f"n{i}"),
            F.sum(F.when(hit, amount)).alias(f"raw{i}"),
            F.sum(F.when(hit, F.col("claim_amount_capped"))).alias(f"capped{i}"),
        )
    ]
    # Claims are summed per policy first, so an id with very many claims joins as one row.
    per_policy = capped_claims.groupBy(F.col("idpol").alias("_id")).agg(*sums)
    years = (
        base.select("idpol", "accident_year", "exposure")
        .join(per_policy, F.col("idpol") == F.col("_id"), "left")
        .groupBy("accident_year")
        .agg(F.sum("exposure").alias("_py"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in per_policy.columns[1:]])
    )
    rows = [
        F.struct(
            F.lit(band).alias("size_band"),
            F.col(f"n{i}").cast("long").alias("claim_count"),
            F.col(f"raw{i}").cast("double").alias("total_raw"),
            F.col(f"capped{i}").cast("double").alias("total_capped"),
        )
        for i, band in enumerate(bands)
    ]
    return years.select("accident_year", "_py", F.inline(F.array(*rows))).select(
        "accident_year", "size_band", "claim_count", "total_raw", "total_capped",
        ratio(F.col("claim_count") * 1000, "_py").alias("claims_per_1000_py"),
    )


def burning_cost_intervals(base: DataFrame, z: float = 1.96) -> DataFrame:
    """Each age by vehicle-age cell's burning cost with its confidence interval, all years pooled; unrounded.

    The standard error is that of a ratio of sums, from the policies' losses
    beyond what their exposure explains. A cell of one policy has no interval.
    """
    keys = ["age_band", "veh_age_band"]
    loss, exposure = F.col("policy_loss_capped"), F.col("exposure")
    cells = with_rating_bands(base, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("policy_count"),
        F.sum(loss).alias("_l"),
        F.sum(exposure).alias("_e"),
        F.sum(loss * loss).alias("_ll"),
        F.sum(loss * exposure).alias("_le"),
        F.sum(exposure * exposure).alias("_ee"),
    )
    book = Window.partitionBy()  # a cell per pair of bands: at most a few dozen rows
    cost, n = F.col("burning_cost_capped"), F.col("policy_count")
    squares = F.greatest(F.col("_ll") - 2 * cost * F.col("_le") + cost * cost * F.col("_ee"), F.lit(0.0))
    error = F.when(n > 1, F.sqrt(n / (n - 1) * squares) / F.col("_e"))
    return (
        cells.withColumns({"_book_l": F.sum("_l").over(book), "_book_e": F.sum("_e").over(book)})
        .withColumns({"burning_cost_capped": ratio("_l", "_e"), "_book": ratio("_book_l", "_book_e")})
        .withColumn("standard_error", error)
        .withColumns({"lower": cost - z * F.col("standard_error"), "upper": cost + z * F.col("standard_error")})
        .withColumn("differs_from_book", ~F.col("_book").between(F.col("lower"), F.col("upper")))
        .select(*keys, "policy_count", "burning_cost_capped", "standard_error", "lower", "upper", "differs_from_book")
    )
