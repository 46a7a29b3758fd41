"""Loss experience by rating segment: burning cost, exposure and relativity.

Burning cost is a ratio of sums, ``sum(loss) / sum(exposure)``, never a mean
of ratios. Relativity is a segment's burning cost over the book's. Every
aggregate here is a hash aggregate with a map-side partial step; book totals
are a window over the (small) segment cells, so no step gathers policy rows
into a single partition. The three marts roll up from one aggregation of the
policy base to the finest rating grid.

Two families:

* experience on the cleaned policy base (the marts and their generalisation
  ``segment_experience``), and
* quick looks at the raw tables, before any cleaning, where every raw policy
  row counts and each is paired with its id's full claim total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.bands import bonus_malus_band, driver_age_band, vehicle_age_band
from ratebook.functions.numeric import ratio, round_half_away
from ratebook.operators.losses import DEFAULT_CLAIM_CAP
from ratebook.operators.quantiles import exact_quantiles

# Band columns that can be derived from the staged policy columns.
BAND_SOURCES = {
    "age_band": ("driv_age", lambda c: driver_age_band(c)),
    "veh_age_band": ("veh_age", lambda c: vehicle_age_band(c)),
    "bm_band": ("bonus_malus", lambda c: bonus_malus_band(c)),
}

# Published decimals of the mart measures.
MART_SCALES = {
    "earned_exposure": 1,
    "total_capped_losses": 0,
    "burning_cost_capped": 2,
    "relativity": 3,
}


def with_rating_bands(base: DataFrame, dims: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Add the band columns named in ``dims`` (all bands when ``dims`` is None)."""
    wanted = BAND_SOURCES if dims is None else {d: BAND_SOURCES[d] for d in dims if d in BAND_SOURCES}
    missing = {name: fn(F.col(src)) for name, (src, fn) in wanted.items() if name not in base.columns}
    return base.withColumns(missing) if missing else base


def _with_book_totals(cells: DataFrame, sums: dict[str, str]) -> DataFrame:
    """Attach book totals of the given cell columns (``{total_name: cell_col}``).

    Cells are one row per segment, already aggregated, so the totals are a
    window over all cells: the cells (a few hundred rows for a rating grid)
    meet in one partition, and the policy rows below them are computed once.
    """
    book = Window.partitionBy()
    return cells.withColumns({name: F.sum(col).over(book) for name, col in sums.items()})


def experience_cells(
    base: DataFrame,
    dims: list[str],
    loss: str = "policy_loss_capped",
    exposure: str = "exposure",
) -> DataFrame:
    """Unrounded cells: ``dims``, ``policy_count``, ``_exposure`` (E) and ``_loss`` (L)."""
    return with_rating_bands(base, dims).groupBy(*dims).agg(
        F.count(F.lit(1)).alias("policy_count"),
        F.sum(exposure).cast("double").alias("_exposure"),
        F.sum(loss).cast("double").alias("_loss"),
    )


# The finest rating grid: every mart is a roll-up of these cells.
RATING_GRID = ["accident_year", "age_band", "veh_age_band", "bm_band"]


def rating_cells(base: DataFrame, loss: str = "policy_loss_capped") -> DataFrame:
    """Unrounded cells of the finest rating grid, the one pass over the policy base that all marts share."""
    return experience_cells(base, RATING_GRID, loss)


def rollup_cells(cells: DataFrame, dims: list[str]) -> DataFrame:
    """Re-aggregate unrounded cells to coarser ``dims`` (sums of counts, exposure and loss)."""
    return cells.groupBy(*dims).agg(
        F.sum("policy_count").cast("long").alias("policy_count"),
        F.sum("_exposure").cast("double").alias("_exposure"),
        F.sum("_loss").cast("double").alias("_loss"),
    )


def cell_measures(
    cells: DataFrame, dims: list[str], rounded: bool = True, book_cost: Column | None = None
) -> DataFrame:
    """Mart measures from unrounded cells; relativity against ``book_cost``, else the totals over all cells."""
    if book_cost is None:
        cells = _with_book_totals(cells, {"_book_loss": "_loss", "_book_exposure": "_exposure"})
        book_cost = ratio("_book_loss", "_book_exposure")
    bc = ratio("_loss", "_exposure")
    rel = F.try_divide(bc, book_cost)
    measures = {
        "earned_exposure": F.col("_exposure"),
        "total_capped_losses": F.col("_loss"),
        "burning_cost_capped": bc,
        "relativity": rel,
    }
    out = [F.col(d) for d in dims] + [F.col("policy_count").cast("long").alias("policy_count")]
    for name, expr in measures.items():
        value = round_half_away(expr, MART_SCALES[name]) if rounded else expr.cast("double")
        out.append(value.alias(name))
    return cells.select(*out)


def segment_experience(
    base: DataFrame,
    dims: list[str] | tuple[str, ...],
    loss: str = "policy_loss_capped",
    rounded: bool = True,
) -> DataFrame:
    """Mart measures for any set of rating dimensions on the policy base.

    One row per distinct combination of ``dims`` present (NULL is a value):
    ``policy_count``, ``earned_exposure`` (E), ``total_capped_losses`` (L),
    ``burning_cost_capped`` (L/E) and ``relativity`` ((L/E) / (sum L / sum E)),
    with totals over all rows. Band dimensions (``age_band``, ``veh_age_band``,
    ``bm_band``) are derived on the fly; any staged column can be a dimension.
    """
    dims = list(dims)
    if set(dims) <= set(RATING_GRID):
        return cell_measures(rollup_cells(rating_cells(base, loss), dims), dims, rounded)
    # Free dimensions can have very many cells: they take the book's cost from a subquery and never meet in one task.
    book_cost = base.agg(ratio(F.sum(loss), F.sum("exposure"))).scalar()
    return cell_measures(experience_cells(base, dims, loss), dims, rounded, book_cost)


def _typed_mart(df: DataFrame, keys: list[str]) -> DataFrame:
    cols = [F.col(k).cast("int").alias(k) if k == "accident_year" else F.col(k) for k in keys]
    return df.select(*cols, *[c for c in df.columns if c not in keys]).orderBy(*keys)


AGE_MART_KEYS = ["accident_year", "age_band"]
BONUS_MALUS_MART_KEYS = ["accident_year", "bm_band"]
HEATMAP_MART_KEYS = ["accident_year", "age_band", "veh_age_band"]


def mart_from_cells(cells: DataFrame, keys: list[str]) -> DataFrame:
    """A mart rolled up from rating-grid cells (see :func:`rating_cells`)."""
    return _typed_mart(cell_measures(rollup_cells(cells, keys), keys), keys)


def mart_by_age(base: DataFrame) -> DataFrame:
    """Capped burning cost per accident year and driver age band."""
    return mart_from_cells(rating_cells(base), AGE_MART_KEYS)


def mart_by_bonus_malus(base: DataFrame) -> DataFrame:
    """Capped burning cost per accident year and bonus-malus band."""
    return mart_from_cells(rating_cells(base), BONUS_MALUS_MART_KEYS)


def mart_age_by_vehicle_age(base: DataFrame) -> DataFrame:
    """Capped burning cost per accident year, driver age band and vehicle age band (heatmap)."""
    return mart_from_cells(rating_cells(base), HEATMAP_MART_KEYS)


def year_slice(base: DataFrame, year: int | None) -> DataFrame:
    """Keep one accident year (``None`` keeps all); marts over a slice are relative to it alone."""
    return base if year is None else base.where(F.col("accident_year") == F.lit(year))


# ---------------------------------------------------------------------------
# Raw-table views (no cleaning)
# ---------------------------------------------------------------------------


def raw_claim_totals(claims: DataFrame, cap: float | None = None) -> DataFrame:
    """Per raw ``IDpol`` with claim rows: ``_id_loss`` = sum of non-NULL amounts, each capped if ``cap``.

    NULL amounts contribute nothing; an id whose amounts are all NULL has a
    NULL total.
    """
    amount = F.col("ClaimAmount")
    if cap is not None:
        amount = F.when(amount.isNull(), F.lit(None).cast("double")).otherwise(
            F.least(amount, F.lit(float(cap)))
        )
    return claims.groupBy("IDpol").agg(F.sum(amount).cast("double").alias("_id_loss"))


def raw_experience_cells(
    policies: DataFrame,
    claims: DataFrame,
    bands: dict[str, Column],
    cap: float | None = None,
) -> DataFrame:
    """Cells over raw policy rows: ``bands``, ``policy_count``, ``_exposure``, ``_loss``.

    Every raw policy row counts, repeats separately, each carrying its id's
    full claim total (0 when none); orphan claims count nowhere. The narrow
    policy rows meet the per-id claim totals in one join.
    """
    rows = policies.select("IDpol", "Exposure", *[e.alias(n) for n, e in bands.items()])
    return rows.join(raw_claim_totals(claims, cap), "IDpol", "left").groupBy(*bands).agg(
        F.count(F.lit(1)).cast("long").alias("policy_count"),
        F.sum("Exposure").cast("double").alias("_exposure"),
        F.coalesce(F.sum("_id_loss"), F.lit(0.0)).cast("double").alias("_loss"),
    )


def portfolio_burning_cost(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Whole-book burning cost from the raw tables: all raw amounts over all raw exposure.

    No key join, so claims without a policy count in the losses.
    """
    amounts = claims.select(F.col("ClaimAmount").alias("_amount"), F.lit(None).cast("double").alias("_exposure"))
    exposures = policies.select(F.lit(None).cast("double").alias("_amount"), F.col("Exposure").alias("_exposure"))
    totals = amounts.unionByName(exposures).agg(
        F.sum("_amount").cast("double").alias("total_losses"),
        F.sum("_exposure").cast("double").alias("total_exposure"),
    )
    return totals.select(
        "total_losses",
        "total_exposure",
        ratio("total_losses", "total_exposure").alias("burning_cost_per_year"),
    )


def burning_cost_by_age(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Uncapped burning cost by driver age band on the raw tables; unrounded."""
    cells = raw_experience_cells(policies, claims, {"age_band": driver_age_band("DrivAge", prefixed=False)})
    return cells.select(
        "age_band",
        "policy_count",
        F.col("_exposure").alias("earned_exposure"),
        F.col("_loss").alias("total_losses"),
        ratio("_loss", "_exposure").alias("burning_cost"),
    ).orderBy("age_band")


def burning_cost_by_age_capped(
    policies: DataFrame, claims: DataFrame, cap: float = DEFAULT_CLAIM_CAP
) -> DataFrame:
    """Capped burning cost by driver age band on the raw tables; unrounded."""
    cells = raw_experience_cells(
        policies, claims, {"age_band": driver_age_band("DrivAge", prefixed=False)}, cap
    )
    return cells.select(
        "age_band",
        "policy_count",
        F.col("_exposure").alias("earned_exposure"),
        F.col("_loss").alias("total_capped_losses"),
        ratio("_loss", "_exposure").alias("burning_cost_capped"),
    ).orderBy("age_band")


def _rounded_raw_segments(cells: DataFrame, keys: list[str], index_name: str, index_decimals: int) -> DataFrame:
    cells = _with_book_totals(cells, {"_book_loss": "_loss", "_book_exposure": "_exposure"})
    bc = ratio("_loss", "_exposure")
    index = F.try_divide(bc * F.lit(100.0), ratio("_book_loss", "_book_exposure"))
    return cells.select(
        *keys,
        "policy_count",
        round_half_away("_exposure", 1).alias("earned_exposure"),
        round_half_away("_loss", 0).alias("total_capped_losses"),
        round_half_away(bc, 2).alias("burning_cost_capped"),
        round_half_away(index, index_decimals).alias(index_name),
    ).orderBy(*keys)


def burning_cost_by_bonus_malus(
    policies: DataFrame, claims: DataFrame, cap: float = DEFAULT_CLAIM_CAP
) -> DataFrame:
    """Capped burning cost per bonus-malus band on the raw tables, with an index (100 = book)."""
    cells = raw_experience_cells(policies, claims, {"bm_band": bonus_malus_band("BonusMalus")}, cap)
    return _rounded_raw_segments(cells, ["bm_band"], "burning_cost_index", 1)


def burning_cost_heatmap(
    policies: DataFrame, claims: DataFrame, cap: float = DEFAULT_CLAIM_CAP
) -> DataFrame:
    """Capped burning cost per driver-age by vehicle-age cell on the raw tables (relativity x100)."""
    cells = raw_experience_cells(
        policies,
        claims,
        {"age_band": driver_age_band("DrivAge"), "veh_age_band": vehicle_age_band("VehAge")},
        cap,
    )
    return _rounded_raw_segments(cells, ["age_band", "veh_age_band"], "relativity", 1)


# Quantile levels of the claim-size distribution, with their column names.
SEVERITY_LEVELS = (
    ("p50", 0.5),
    ("p90", 0.9),
    ("p95", 0.95),
    ("p99", 0.99),
    ("p99_5", 0.995),
    ("p99_9", 0.999),
)


def severity_distribution(claims: DataFrame, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Claim-size distribution of the raw claims in one row.

    ``n_claims`` counts all rows; mean, quantiles and maximum use the non-NULL
    amounts. ``exact=True`` gives linearly interpolated continuous quantiles by
    distributed selection (:func:`ratebook.operators.quantiles.exact_quantiles`);
    ``exact=False`` reads them from the mergeable sketch of ``percentile_approx``
    in the same pass as the count, mean and maximum.
    """
    levels = [lv for _, lv in SEVERITY_LEVELS]
    aggs = [
        F.count(F.lit(1)).cast("long").alias("n_claims"),
        F.avg("ClaimAmount").cast("double").alias("mean_claim"),
        F.max("ClaimAmount").cast("double").alias("max_claim"),
    ]
    if exact:
        qs = exact_quantiles(claims, "ClaimAmount", levels)
        quantiles = [F.lit(q).cast("double").alias(name) for (name, _), q in zip(SEVERITY_LEVELS, qs)]
        row = claims.agg(*aggs)
    else:
        row = claims.agg(*aggs, F.percentile_approx(F.col("ClaimAmount"), levels, accuracy).alias("_q"))
        quantiles = [F.col("_q")[i].cast("double").alias(name) for i, (name, _) in enumerate(SEVERITY_LEVELS)]
    return row.select("n_claims", "mean_claim", *quantiles, "max_claim")


def top_policy_losses(
    policies: DataFrame, claims: DataFrame, max_age: int = 25, k: int = 10
) -> DataFrame:
    """The ``k`` young-driver policy rows with the largest uncapped claim totals.

    A policy row qualifies when its ``DrivAge`` is below ``max_age`` and its id
    has claim rows; repeated raw rows pair separately. Spark plans the
    ``orderBy().limit()`` as a distributed top-k.
    """
    totals = claims.groupBy("IDpol").agg(F.sum("ClaimAmount").cast("double").alias("policy_total_loss"))
    young = policies.where(F.col("DrivAge").isNotNull() & (F.col("DrivAge") < max_age)).select(
        "IDpol", "DrivAge", "Exposure"
    )
    return (
        young.join(totals, "IDpol", "inner")
        .orderBy(
            F.col("policy_total_loss").desc_nulls_last(),
            F.col("IDpol").asc(),
            F.col("DrivAge").asc(),
            F.col("Exposure").asc_nulls_last(),
        )
        .limit(k)
        .select("IDpol", "DrivAge", "Exposure", "policy_total_loss")
    )
