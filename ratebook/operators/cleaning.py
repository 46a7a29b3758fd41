"""Staging: turn raw policy and claim rows into clean, typed tables.

Policies are deduplicated by id *before* the validity filter (so a bad second
copy cannot hide a good first one, and vice versa), then filtered, conformed
to snake_case typed columns, given a canonical region and an accident year.
Claims are only filtered: the claim table has no key, so equal rows are
distinct claims and are never collapsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.periods import accident_year
from ratebook.functions.text import strip_blanks
from ratebook.operators.shared_keys import repeated_keys, split_by_noted
from ratebook.sources.schemas import RAW_POLICY_COLUMNS

# Validity ranges applied to the surviving row of each policy id.
MIN_DRIVER_AGE = 18
MAX_DRIVER_AGE = 100


def dedup_by_key(df: DataFrame, key: str, order_by: list[str] | None = None) -> DataFrame:
    """Keep one row per ``key``: the first in ascending order of ``order_by``.

    ``order_by`` defaults to every other column (NULLs first), so the survivor
    is a deterministic function of the rows, whatever their arrival order.
    A row that is alone with its key is kept where it is read; only the others
    are shuffled and sorted. For these, Spark plans ``row_number() == 1`` with a
    partial group limit before the shuffle, so a key that holds a large share of
    the rows is cut down to one row per input partition map-side and cannot
    overload one task.
    """
    order = order_by if order_by is not None else [c for c in df.columns if c != key]
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    repeated, alone = split_by_noted(df, key, repeated_keys(df, key))
    first = repeated.withColumn("_keep", F.row_number().over(w)).where(F.col("_keep") == 1).drop("_keep")
    return alone.unionByName(first)


def policy_is_valid(driv_age: Column | str = "DrivAge", exposure: Column | str = "Exposure") -> Column:
    """``18 <= age <= 100 and 0 < exposure <= 1``; a NULL in either fails."""
    age = F.col(driv_age) if isinstance(driv_age, str) else driv_age
    exp = F.col(exposure) if isinstance(exposure, str) else exposure
    valid = (
        age.between(MIN_DRIVER_AGE, MAX_DRIVER_AGE)
        & (exp > F.lit(0.0))
        & (exp <= F.lit(1.0))
    )
    return F.coalesce(valid, F.lit(False))


def filter_ranges(df: DataFrame, driv_age: str = "DrivAge", exposure: str = "Exposure") -> DataFrame:
    """Drop rows outside the driver-age and exposure ranges (never clamps)."""
    return df.where(policy_is_valid(driv_age, exposure))


def region_lookup_keys(regions: DataFrame) -> DataFrame:
    """The lookup as ``(_region_key, _region_label)``, one row per key."""
    return regions.groupBy(F.col("region_key").alias("_region_key")).agg(
        F.min("region_canonical").alias("_region_label")
    )


def canonicalize(df: DataFrame, column: str, regions: DataFrame, out: str | None = None) -> DataFrame:
    """Map ``lower(strip(value))`` to its canonical label.

    Values the lookup does not know stay as they are, stripped of blanks, and
    NULL stays NULL. The lookup is joined as a broadcast after a size check.
    """
    lk = region_lookup_keys(regions)
    joined = df.join(lk, F.lower(strip_blanks(column)) == F.col("_region_key"), "left")
    return joined.withColumn(
        out or column, F.coalesce(F.col("_region_label"), strip_blanks(column))
    ).drop("_region_key", "_region_label")


def conform_policies(df: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Raw policy columns to staged names and types; brand stripped of blanks.

    Fuel and area pass through untouched; region is canonicalised separately.
    Columns named in ``carry`` are passed through after the staged columns.
    """
    return df.select(
        F.col("IDpol").cast("long").alias("idpol"),
        F.col("ClaimNb").cast("long").alias("claim_nb"),
        F.col("Exposure").cast("double").alias("exposure"),
        F.col("VehPower").cast("int").alias("veh_power"),
        F.col("VehAge").cast("int").alias("veh_age"),
        F.col("DrivAge").cast("int").alias("driv_age"),
        F.col("BonusMalus").cast("int").alias("bonus_malus"),
        strip_blanks("VehBrand").alias("veh_brand"),
        F.col("VehGas").alias("veh_gas"),
        F.col("Area").alias("area"),
        F.col("Density").cast("int").alias("density"),
        F.col("Region").alias("region"),
        *[F.col(c) for c in carry],
    )


def stage_policies(
    policies: DataFrame, regions: DataFrame, year_weights: dict[int, int] | None = None
) -> DataFrame:
    """One valid, typed row per policy id, with canonical region and accident year.

    Steps: dedup by ``IDpol`` (only repeated ids are shuffled), range filter on the
    survivor, conform types, canonicalise the region against the broadcast
    lookup, and derive the accident year from a hash of the id.
    """
    survivors = dedup_by_key(policies.select(*RAW_POLICY_COLUMNS), "IDpol")
    staged = conform_policies(filter_ranges(survivors))
    staged = canonicalize(staged, "region", regions)
    return staged.withColumn("accident_year", accident_year("idpol", year_weights)).select(
        "idpol",
        "claim_nb",
        "exposure",
        "veh_power",
        "veh_age",
        "driv_age",
        "bonus_malus",
        "veh_brand",
        "veh_gas",
        "area",
        "density",
        "region",
        "accident_year",
    )


def stage_claims(claims: DataFrame) -> DataFrame:
    """Valued claims only: drop NULL and non-positive amounts; repeats are kept."""
    return claims.where(F.col("ClaimAmount").isNotNull() & (F.col("ClaimAmount") > 0)).select(
        F.col("IDpol").cast("long").alias("idpol"),
        F.col("ClaimAmount").cast("double").alias("claim_amount"),
    )


def rejected_claims(claims: DataFrame) -> DataFrame:
    """Raw claims that staging drops, tagged ``null_amount`` or ``non_positive_amount``."""
    return claims.where(F.col("ClaimAmount").isNull() | (F.col("ClaimAmount") <= 0)).select(
        "IDpol",
        "ClaimAmount",
        F.when(F.col("ClaimAmount").isNull(), F.lit("null_amount"))
        .otherwise(F.lit("non_positive_amount"))
        .alias("reason"),
    )


#: Copies of one row that a single task writes out.
COPIES_PER_TASK = 100_000

#: Most ids sent to every task, about 20 MB.
BROADCAST_IDS = 1_000_000


def removable_policies(policies: DataFrame) -> DataFrame:
    """At least the raw rows that staging may remove: those outside the ranges, and all rows of repeated ids.

    An id with one valid row is kept for certain, so such rows are passed over where they are read, and only the few
    others are shuffled with all their columns. If too many ids repeat to send them to every task, all rows go on.
    """
    repeated = policies.groupBy(F.col("IDpol").alias("_id")).agg((F.count(F.lit(1)) > 1).alias("_repeated")).where("_repeated")
    if repeated.count() > BROADCAST_IDS:
        return policies
    marked = policies.join(F.broadcast(repeated), F.col("IDpol").eqNullSafe(F.col("_id")), "left")
    return marked.where(F.col("_repeated") | ~policy_is_valid()).select(*policies.columns)


def rejected_policies(policies: DataFrame) -> DataFrame:
    """Raw policy rows that staging does not keep, each with the reason.

    Equal rows are counted as one version with its copies. Each id keeps one
    copy of its first version, as in :func:`stage_policies`; all other copies
    are ``duplicate``, and a survivor outside the ranges is ``driver_age`` or
    ``exposure``. An id's first version is a minimum, so no id is gathered in
    one task, and the copies of a much-repeated row are written out in blocks.
    """
    versions = removable_policies(policies).groupBy(*RAW_POLICY_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    version = F.struct(*[c for c in RAW_POLICY_COLUMNS if c != "IDpol"])
    first = versions.groupBy(F.col("IDpol").alias("_id")).agg(F.min(version).alias("_first"))
    survives = version.eqNullSafe(F.col("_first"))
    age_ok = F.coalesce(F.col("DrivAge").between(MIN_DRIVER_AGE, MAX_DRIVER_AGE), F.lit(False))
    fault = F.when(~age_ok, F.lit("driver_age")).when(~policy_is_valid(), F.lit("exposure"))
    removed = F.array(
        F.struct(F.lit("duplicate").alias("reason"), (F.col("_copies") - survives.cast("long")).alias("rows")),
        F.struct(fault.alias("reason"), (survives & fault.isNotNull()).cast("long").alias("rows")),
    )
    found = versions.join(first, F.col("IDpol").eqNullSafe(F.col("_id"))).select(*RAW_POLICY_COLUMNS, F.inline(removed))
    starts = F.sequence(F.lit(0).cast("long"), F.col("rows") - 1, F.lit(COPIES_PER_TASK).cast("long"))
    blocks = found.where(F.col("rows") > 0).withColumn("_start", F.explode(starts)).repartition("IDpol", "_start")
    copies = F.least(F.col("rows") - F.col("_start"), F.lit(COPIES_PER_TASK)).cast("int")
    return blocks.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), copies))).select(*RAW_POLICY_COLUMNS, "reason")
