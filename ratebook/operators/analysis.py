"""Pricing analyses on the published marts.

These read the rounded mart columns as published (the figures a pricing
actuary sees), not the policy base. Marts have one row per year and band, so
the windows here run over a handful of rows; none touches policy rows except
the bonus-malus projection, which prices paths once per distinct starting
value and then joins them to the policies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.bands import bonus_malus_band
from ratebook.functions.numeric import ratio, round_half_away
from ratebook.operators.experience import rollup_cells

# Claim-free bonus-malus rule: each claim-free year multiplies the coefficient
# by 95%, never going below the floor of 50, for at most 25 years.
BM_STEP_PERCENT = 95
BM_CEILING = 350
BM_FLOOR = 50
BM_MAX_YEARS = 25


def pareto_segments(
    mart: DataFrame,
    dims: tuple[str, ...] = ("age_band", "veh_age_band"),
    threshold: float = 0.80,
) -> DataFrame:
    """Rank segments by pooled capped losses and mark the core that makes up ``threshold``.

    Years are pooled per segment. Ranks break ties on the dimensions. The
    segment whose running total first exceeds the threshold is in the tail.
    The ordered window runs over the pooled segments, which are few.
    """
    dims = list(dims)
    pct = f"{threshold * 100:g}"
    cells = mart.groupBy(*dims).agg(
        F.sum("total_capped_losses").cast("double").alias("_s"),
        F.sum("earned_exposure").cast("double").alias("_x"),
    )
    order = Window.orderBy(F.col("_s").desc(), *[F.col(d).asc() for d in dims])
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        cells.withColumn("loss_rank", F.row_number().over(order).cast("int"))
        .withColumn("_run", F.sum("_s").over(running))
        .withColumn("_total", F.sum("_s").over(Window.partitionBy()))
    )
    return ranked.select(
        "loss_rank",
        *dims,
        round_half_away("_s", 0).alias("segment_losses_eur"),
        round_half_away(F.try_divide(F.col("_s") * 100.0, F.col("_total")), 2).alias("pct_of_total"),
        round_half_away(F.try_divide(F.col("_run") * 100.0, F.col("_total")), 1).alias("cumulative_pct"),
        round_half_away(ratio("_s", "_x"), 2).alias("burning_cost_capped"),
        F.when(F.col("_run") <= F.col("_total") * F.lit(threshold), F.lit(f"core (in {pct}%)"))
        .otherwise(F.lit(f"tail (>{pct}%)"))
        .alias("pareto_group"),
    ).orderBy("loss_rank")


def bm_path(
    start: Column,
    step_percent: int = BM_STEP_PERCENT,
    floor: int = BM_FLOOR,
    max_years: int = BM_MAX_YEARS,
    rounding: str = "half_up",
) -> Column:
    """Array of bonus-malus values for claim-free years 0, 1, ... starting at ``start``.

    While the value is above ``floor`` and fewer than ``max_years`` steps were
    taken, the next value is ``max(floor, round(value * step_percent / 100))``
    in integer arithmetic: half up by default, or ``rounding="floor"``.
    """
    offset = 50 if rounding == "half_up" else 0
    if rounding not in ("half_up", "floor"):
        raise ValueError("rounding must be 'half_up' or 'floor'")

    def step(acc, _i):
        last = F.element_at(acc, -1)
        nxt = F.greatest(
            F.lit(floor), F.floor((last * F.lit(step_percent) + F.lit(offset)) / F.lit(100)).cast("int")
        )
        return F.when(last > F.lit(floor), F.concat(acc, F.array(nxt))).otherwise(acc)

    first = F.array(start.cast("int"))
    if max_years <= 0:
        return first
    return F.aggregate(F.sequence(F.lit(1), F.lit(max_years)), first, step)


def _bm_prices(bm_mart: DataFrame, year: int) -> DataFrame:
    return bm_mart.where(F.col("accident_year") == F.lit(year)).select(
        F.col("bm_band").alias("_price_band"),
        F.col("burning_cost_capped").alias("_price_bc"),
        F.col("earned_exposure").alias("_price_exposure"),
        F.col("relativity").alias("_price_rel"),
    )


def priced_bm_paths(starts: DataFrame, bm_mart: DataFrame, year: int = 2019, **path_args) -> DataFrame:
    """Price the claim-free path of every row of ``starts`` (from its ``start_bm``), keeping its columns.

    A band with no mart row for ``year`` keeps its step with NULL prices.
    """
    paths = starts.select(
        *starts.columns, F.posexplode(bm_path(F.col("start_bm"), **path_args)).alias("claim_free_years", "bm_value")
    ).withColumns({"bm_band": bonus_malus_band("bm_value"), "_entry_band": bonus_malus_band("start_bm")})
    # One row per bonus-malus band: a bounded broadcast.
    prices = F.broadcast(_bm_prices(bm_mart, year))
    entries = F.broadcast(_bm_prices(bm_mart, year).select(F.col("_price_band").alias("_entry"), F.col("_price_bc").alias("_entry_bc")))
    priced = paths.join(prices, F.col("bm_band") == F.col("_price_band"), "left").join(
        entries, F.col("_entry_band") == F.col("_entry"), "left"
    )
    return priced.select(
        *starts.columns,
        F.col("claim_free_years").cast("int"),
        F.col("bm_value").cast("int"),
        "bm_band",
        F.col("_price_bc").cast("double").alias("burning_cost_capped"),
        F.col("_price_exposure").cast("double").alias("band_exposure_py"),
        F.col("_price_rel").cast("double").alias("relativity"),
        round_half_away(F.col("_price_bc") - F.col("_entry_bc"), 2).alias("bc_vs_entry_eur"),
    )


def bonus_malus_path(bm_mart: DataFrame, start: int = 130, year: int = 2019, **path_args) -> DataFrame:
    """One driver's claim-free bonus-malus path from ``start``, priced from the BM mart of ``year``."""
    starts = bm_mart.sparkSession.range(1).select(F.lit(int(start)).cast("int").alias("start_bm"))
    return priced_bm_paths(starts, bm_mart, year, **path_args).drop("start_bm").orderBy("claim_free_years")


def bonus_malus_projection(
    staged: DataFrame, bm_mart: DataFrame, year: int = 2019, **path_args
) -> DataFrame:
    """Claim-free path of every staged policy, priced from the BM mart of ``year``.

    Each policy row is exploded into its path of at most 26 steps and priced
    from the few band prices, so the policy table is never shuffled for it.
    """
    starts = staged.where(F.col("bonus_malus").isNotNull()).select(
        F.col("idpol").cast("long").alias("idpol"), F.col("bonus_malus").cast("int").alias("start_bm")
    )
    return priced_bm_paths(starts, bm_mart, year, **path_args).drop("start_bm")


def renew_bonus_malus(base: DataFrame) -> DataFrame:
    """Each policy's bonus-malus after one more year: 5% off without claims, a quarter more for each claim.

    The exact result is rounded once, halves up, and held between 50 and 350.
    A missing coefficient stays missing.
    """
    # 40 claims take any coefficient from 1 up to the ceiling; further claims change nothing.
    loadings = F.array(*[F.lit(1.25**n) for n in range(41)])
    claims = F.least(F.col("claim_count"), F.lit(40)).cast("int")
    old = F.col("bonus_malus")
    loaded = F.floor(old * F.element_at(loadings, claims + 1) + 0.5)
    new = F.when(claims > 0, loaded).otherwise(F.floor((old * BM_STEP_PERCENT + 50) / 100))
    held = F.when(old.isNotNull(), F.least(F.greatest(new, F.lit(BM_FLOOR)), F.lit(BM_CEILING))).cast("int")
    return base.select("idpol", F.col("claim_count").cast("long"), "bonus_malus", held.alias("next_bonus_malus")).withColumns(
        {"bm_band": bonus_malus_band("bonus_malus"), "next_bm_band": bonus_malus_band("next_bonus_malus")}
    )


def years_to_bonus_floor(staged: DataFrame, **path_args) -> DataFrame:
    """Claim-free years each starting coefficient in the book needs to reach the floor.

    ``years_to_floor`` is 0 for a start at the floor and NULL when the path
    never reaches it (it stops at the year limit, or starts below the floor).
    """
    floor = path_args.get("floor", BM_FLOOR)
    counts = (
        staged.where(F.col("bonus_malus").isNotNull())
        .groupBy(F.col("bonus_malus").cast("int").alias("start_bm"))
        .agg(F.count(F.lit(1)).alias("policies"))
    )
    pos = F.array_position(bm_path(F.col("start_bm"), **path_args), F.lit(floor))
    return counts.select(
        "start_bm",
        F.col("policies").cast("long"),
        F.when(pos > 0, pos - 1).cast("int").alias("years_to_floor"),
    ).orderBy("start_bm")


def period_movement(
    mart: DataFrame,
    segment: str = "age_band",
    base_year: int = 2017,
    current_year: int = 2019,
    tolerance: float = 0.20,
) -> DataFrame:
    """Compare each segment's burning cost between two years and flag the pricing action.

    The action uses the unrounded relative change with strict bounds; with a
    zero base the sign of the change decides. Segments missing from either
    year drop out.
    """
    def side(year: int) -> DataFrame:
        return mart.where(F.col("accident_year") == F.lit(year)).select(
            F.col(segment),
            F.col("earned_exposure").alias(f"exposure_{year}_py"),
            F.col("burning_cost_capped").alias(f"bc_{year}"),
            F.col("relativity").alias(f"relativity_{year}"),
        )

    b, c = f"bc_{base_year}", f"bc_{current_year}"
    joined = side(base_year).join(side(current_year), segment, "inner")
    change = F.col(c) - F.col(b)
    rel_change = F.try_divide(change, F.col(b))
    action = (
        F.when(F.col(b) == 0, F.when(change > 0, F.lit("rate increase indicated"))
               .when(change < 0, F.lit("rate reduction opportunity"))
               .otherwise(F.lit("within tolerance")))
        .when(rel_change > F.lit(tolerance), F.lit("rate increase indicated"))
        .when(rel_change < F.lit(-tolerance), F.lit("rate reduction opportunity"))
        .otherwise(F.lit("within tolerance"))
    )
    pct = round_half_away(F.try_divide(change * 100.0, F.col(b)), 1)
    return joined.select(
        segment,
        f"exposure_{base_year}_py",
        b,
        f"relativity_{base_year}",
        f"exposure_{current_year}_py",
        c,
        f"relativity_{current_year}",
        round_half_away(change, 2).alias("bc_change_eur"),
        pct.alias("bc_change_pct"),
        action.alias("pricing_action"),
    ).orderBy(F.abs(F.col("bc_change_pct")).desc_nulls_last(), segment)


def outlier_cells(
    mart: DataFrame, peers: tuple[str, ...] = ("accident_year", "age_band"), ratio_limit: float = 1.5
) -> DataFrame:
    """Cells whose burning cost is strictly above ``ratio_limit`` times their peers' plain mean.

    Peers share ``peers`` (the cell itself included); the mean is unweighted.
    One partitioned window replaces a correlated subquery per cell.
    """
    w = Window.partitionBy(*peers)
    with_mean = mart.withColumn("_peer_mean", F.avg("burning_cost_capped").over(w))
    out = with_mean.where(F.col("burning_cost_capped") > F.lit(ratio_limit) * F.col("_peer_mean"))
    return out.select(
        "accident_year",
        "age_band",
        "veh_age_band",
        F.col("burning_cost_capped").alias("cell_bc"),
        round_half_away("_peer_mean", 2).alias("age_band_avg_bc"),
        round_half_away(ratio("burning_cost_capped", "_peer_mean"), 3).alias("ratio_to_band_avg"),
        "policy_count",
        F.col("earned_exposure").alias("earned_exposure_py"),
    ).orderBy(F.col("ratio_to_band_avg").desc(), "accident_year", "age_band", "veh_age_band")


def credibility_burning_cost(cells: DataFrame, dims: tuple[str, ...] = ("age_band", "veh_age_band")) -> DataFrame:
    """Pull each segment's burning cost towards the book's as far as its own experience is unreliable; unrounded.

    ``cells`` are unrounded rating-grid cells. How much a segment's cost varies from year to year, against how much the
    segments differ, gives the weight of its own experience (Buhlmann-Straub). The weight is 0 where the segments do not
    differ or that cannot be computed. The windows run over the segments, a few dozen.
    """
    dims, book = list(dims), Window.partitionBy()
    exposure, cost = F.col("_exposure"), ratio("_loss", "_exposure")
    yearly = rollup_cells(cells, ["accident_year", *dims])
    own_cost = ratio(F.sum("_loss").over(Window.partitionBy(*dims)), F.sum("_exposure").over(Window.partitionBy(*dims)))
    yearly = yearly.withColumn("_apart", exposure * F.pow(cost - own_cost, F.lit(2)))
    segments = yearly.groupBy(*dims).agg(*[F.sum(x).alias(x) for x in ("policy_count", "_exposure", "_loss", "_apart")], F.count(F.lit(1)).alias("_years"))
    total = lambda x: F.sum(x).over(book)
    n = F.count(F.lit(1)).over(book)
    segments = segments.withColumns({"_book_cost": ratio(total("_loss"), total("_exposure")), "_within": F.try_divide(total("_apart"), total("_years") - n)})
    segments = segments.withColumn("_cost", cost)
    between = F.try_divide(
        total(exposure * F.pow(F.col("_cost") - F.col("_book_cost"), F.lit(2))) - (n - 1) * F.col("_within"),
        F.when(n > 1, total("_exposure") - F.try_divide(total(exposure * exposure), total("_exposure"))),
    )
    segments = segments.withColumn("_between", F.greatest(F.coalesce(between, F.lit(0.0)), F.lit(0.0)))
    weight = F.when(F.col("_between") > 0, F.col("_between") * exposure / (F.col("_between") * exposure + F.col("_within"))).otherwise(0.0)
    return segments.withColumn("credibility", weight).select(
        *dims,
        F.col("policy_count").cast("long").alias("policy_count"),
        exposure.alias("earned_exposure"),
        F.col("_cost").alias("burning_cost_capped"),
        "credibility",
        (F.col("credibility") * F.col("_cost") + (1 - F.col("credibility")) * F.col("_book_cost")).alias("credibility_cost"),
    )


def movement_drivers(
    cells: DataFrame, base_year: int = 2017, current_year: int = 2019, dims: tuple[str, ...] = ("age_band", "veh_age_band", "bm_band")
) -> DataFrame:
    """Split the change in the book's burning cost between two years into mix and cost, segment by segment; unrounded.

    A segment adds to the mix effect when more of the book moves where costs are above average, and to the cost effect
    when its own cost changes. A segment absent in one year keeps its cost of the other. All effects add up to the book's
    change; without policies in either year there are no rows. The window runs over the segments, 140 at most.
    """
    years, book = (base_year, current_year), Window.partitionBy()
    of = lambda column, year: F.sum(F.when(F.col("accident_year") == year, F.col(column)))
    sums = [of(column, year).alias(f"{column}_{year}") for column in ("_exposure", "_loss") for year in years]
    segments = cells.where(F.col("accident_year").isin(*years)).groupBy(*dims).agg(*sums)
    segments = segments.withColumns({f"_all{column}_{year}": F.sum(f"{column}_{year}").over(book) for column in ("_exposure", "_loss") for year in years})
    for year in years:
        exposure, loss, whole = F.col(f"_exposure_{year}"), F.col(f"_loss_{year}"), F.col(f"_all_exposure_{year}")
        segments = segments.withColumns(
            {f"share_{year}": F.coalesce(exposure / whole, F.lit(0.0)), f"bc_{year}": ratio(loss, exposure), f"_book_{year}": F.col(f"_all_loss_{year}") / whole}
        )
    (share_old, share_new), (old, new), (book_old, book_new) = ([F.col(f"{name}_{year}") for year in years] for name in ("share", "bc", "_book"))
    filled_old, filled_new = F.coalesce(old, new), F.coalesce(new, old)
    mix = (share_new - share_old) * ((filled_old + filled_new) / 2 - (book_old + book_new) / 2)
    return (
        segments.where(book_old.isNotNull() & book_new.isNotNull())
        .withColumns({"mix_effect": mix, "cost_effect": (share_old + share_new) / 2 * (filled_new - filled_old)})
        .select(*dims, *[f"{name}_{year}" for name in ("share", "bc") for year in years], "mix_effect", "cost_effect")
    )
