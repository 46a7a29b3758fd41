"""Publishing jobs: load, stage, build, check, publish, refresh, export and merge.

Every job takes ``(spark, folder)`` (plus optional parameters), reads the raw
tables of ``folder`` and writes into that book's :class:`Warehouse`. Writes
replace whole tables, or only some year partitions, through Spark's commit
protocol, so re-running a job after a failure converges to the same stored
tables. Jobs return the stored result read back from the warehouse.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratebook.operators import analysis, cleaning, drift, experience, faults, quality, reports, tariff
from ratebook.plans.book import PricingBook
from ratebook.sources.files import write_sorted_csv
from ratebook.sources.schemas import MART_KEYS
from ratebook.sources.tables import read_claims, read_policies
from ratebook.sources.versioned import BUCKET, merge_by_key, read_merged
from ratebook.sources.warehouse import Warehouse

YEAR = "accident_year"
ALL_YEARS = (2017, 2018, 2019)

# Result names of the marts (as reported by checks) -> storage names.
MART_TABLES = {
    "mart_by_age": "mart_burning_cost_by_age",
    "mart_by_bonus_malus": "mart_burning_cost_by_bonus_malus",
    "mart_age_by_vehicle_age": "mart_age_x_vehage_heatmap",
}

# Where the row-count baseline of the last successful publication is kept.
BASELINE_TABLE = "_monitor_row_baseline"


# Profiles of deliveries, and the value counts of their text columns.
PROFILE_TABLES = {"delivery_profiles": drift.PROFILE, "delivery_values": drift.VALUES}


def _warehouse(spark: SparkSession, folder: str, warehouse: Warehouse | None) -> Warehouse:
    return warehouse or Warehouse.for_book(spark, folder)


def _publish(wh: Warehouse, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    wh.replace(df, name, partition_by)
    return wh.read_like(name, df)


# ---------------------------------------------------------------------------
# Loading, staging, quarantine
# ---------------------------------------------------------------------------


def load_policy_records(spark: SparkSession, folder: str, fmt: str = "parquet", warehouse=None) -> DataFrame:
    """Read the raw policy file with its declared schema and publish it unchanged."""
    return _publish(_warehouse(spark, folder, warehouse), read_policies(spark, folder, fmt), "raw_policy_records")


def load_claim_records(spark: SparkSession, folder: str, fmt: str = "parquet", warehouse=None) -> DataFrame:
    """Read the raw claim file with its declared schema and publish it unchanged."""
    return _publish(_warehouse(spark, folder, warehouse), read_claims(spark, folder, fmt), "raw_claim_records")


def stage_policies(spark: SparkSession, folder: str, warehouse=None) -> DataFrame:
    """Stage the raw policies and store them, partitioned by accident year."""
    book = PricingBook.open(spark, folder)
    return _publish(_warehouse(spark, folder, warehouse), book.staged_policies, "staged_policies", [YEAR])


def stage_claims(spark: SparkSession, folder: str, warehouse=None) -> DataFrame:
    """Stage the raw claims (valued claims only) and store them."""
    book = PricingBook.open(spark, folder)
    return _publish(_warehouse(spark, folder, warehouse), book.staged_claims, "staged_claims")


def rejected_policies(spark: SparkSession, folder: str, warehouse=None) -> DataFrame:
    """Quarantine the raw policy rows that staging removes, with the reason."""
    book = PricingBook.open(spark, folder)
    return _publish(
        _warehouse(spark, folder, warehouse), cleaning.rejected_policies(book.raw.policies), "rejected_policies"
    )


def rejected_claims(spark: SparkSession, folder: str, warehouse=None) -> DataFrame:
    """Quarantine the raw claims that staging drops, with the reason."""
    book = PricingBook.open(spark, folder)
    return _publish(
        _warehouse(spark, folder, warehouse), cleaning.rejected_claims(book.raw.claims), "rejected_claims"
    )


def inject_policy_faults(spark: SparkSession, folder: str, warehouse=None) -> DataFrame:
    """Write a faulted copy of the policy table as its own table; the input is untouched."""
    book = PricingBook.open(spark, folder)
    return _publish(
        _warehouse(spark, folder, warehouse), faults.inject_policy_faults(book.raw.policies), "policy_records_faulted"
    )


def inject_claim_faults(spark: SparkSession, folder: str, warehouse=None) -> DataFrame:
    """Write a copy of the claim table with blanked amounts on the lowest policy ids."""
    book = PricingBook.open(spark, folder)
    return _publish(
        _warehouse(spark, folder, warehouse), faults.inject_claim_faults(book.raw.claims), "claim_records_faulted"
    )


# ---------------------------------------------------------------------------
# Marts
# ---------------------------------------------------------------------------


def _mart_job(spark: SparkSession, folder: str, result: str, warehouse=None) -> DataFrame:
    book = PricingBook.open(spark, folder)
    mart = book.marts_with_keys()[result][0]
    return _publish(_warehouse(spark, folder, warehouse), mart, MART_TABLES[result], [YEAR])


def mart_by_age(spark: SparkSession, folder: str, warehouse=None) -> DataFrame:
    """Build the age mart from the raw book and store it partitioned by accident year."""
    return _mart_job(spark, folder, "mart_by_age", warehouse)


def mart_by_bonus_malus(spark: SparkSession, folder: str, warehouse=None) -> DataFrame:
    """Build the bonus-malus mart and store it partitioned by accident year."""
    return _mart_job(spark, folder, "mart_by_bonus_malus", warehouse)


def mart_age_by_vehicle_age(spark: SparkSession, folder: str, warehouse=None) -> DataFrame:
    """Build the age by vehicle-age heatmap mart and store it partitioned by accident year."""
    return _mart_job(spark, folder, "mart_age_by_vehicle_age", warehouse)


def mart_by_region_x_bonus_malus(spark: SparkSession, folder: str, warehouse=None) -> DataFrame:
    """Build the region by bonus-malus mart and store it partitioned by accident year."""
    mart = reports.region_by_bonus_malus(PricingBook.open(spark, folder).base)
    return _publish(_warehouse(spark, folder, warehouse), mart, "mart_region_x_bonus_malus", [YEAR])


def policy_risk_premium(spark: SparkSession, folder: str, warehouse=None) -> DataFrame:
    """Fit the tariff on the whole book, price every staged policy with it and store the priced book.

    The staged policies are held while the tariff is fitted, so pricing does not stage them again.
    """
    held, frames = PricingBook.open(spark, folder).hold()
    try:
        priced = tariff.price_policies(held.base, tariff.fit_tariff(held.rating_cells))
        return _publish(_warehouse(spark, folder, warehouse), priced, "priced_policies")
    finally:
        PricingBook.release(frames)


def rate_change_impact(spark: SparkSession, folder: str, latest_year: int = 2019, warehouse=None) -> DataFrame:
    """Price the latest year's policies under the current tariff and a refitted one, and store the repriced policies."""
    held, frames = PricingBook.open(spark, folder).hold()
    try:
        repriced = tariff.rate_change_impact(held.base, held.rating_cells, latest_year)
        return _publish(_warehouse(spark, folder, warehouse), repriced, "repriced_policies")
    finally:
        PricingBook.release(frames)


def profile_delivery(wh: Warehouse, rows: DataFrame, delivery: int) -> None:
    """Store the profile of a delivery's columns; profiling a delivery again replaces its own."""
    for name, part in zip(PROFILE_TABLES, drift.profile(rows), strict=True):
        wh.replace_partitions(part.withColumn("delivery", F.lit(delivery)), name, ["delivery"])


def delivery_drift(wh: Warehouse, baseline: int = 1) -> DataFrame:
    """Compare the stored profiles of all later deliveries with that of delivery ``baseline``."""
    stored = [wh.spark.read.schema(f"{schema}, delivery int").parquet(wh.path(name)) for name, schema in PROFILE_TABLES.items()]
    return drift.drift(*stored, baseline)


def renew_bonus_malus(spark: SparkSession, folder: str, warehouse=None) -> DataFrame:
    """Move every policy's bonus-malus on by one year from its claims, and store the renewed book."""
    renewed = analysis.renew_bonus_malus(PricingBook.open(spark, folder).base)
    return _publish(_warehouse(spark, folder, warehouse), renewed, "renewed_policies")


def _with_stored_cells(wh: Warehouse, book: PricingBook) -> PricingBook:
    """The book with its rating cells (a few hundred rows) written once, so that all marts share one staging pass."""
    return book.with_tables(rating_cells=_publish(wh, book.rating_cells, "rating_cells"))


def mart_key_check(spark: SparkSession, folder: str, warehouse=None) -> DataFrame:
    """Build and store the three marts, then check that no stored mart repeats a key."""
    wh = _warehouse(spark, folder, warehouse)
    book = _with_stored_cells(wh, PricingBook.open(spark, folder))
    stored = {}
    for result, (mart, keys) in book.marts_with_keys().items():
        stored[result] = (_publish(wh, mart, MART_TABLES[result], [YEAR]), keys)
    return quality.mart_key_check(stored)


def mart_audit(spark: SparkSession, marts: dict[str, DataFrame | None]) -> DataFrame:
    """``(table_name, row_count, years)`` per mart, sorted by name; a missing mart counts 0."""
    out = None
    for name in sorted(marts):
        mart = marts[name]
        if mart is None:
            row = spark.createDataFrame([(name, 0, 0)], "table_name string, row_count bigint, years bigint")
        else:
            row = mart.agg(
                F.count(F.lit(1)).cast("long").alias("row_count"),
                F.count_distinct(YEAR).cast("long").alias("years"),
            ).select(F.lit(name).alias("table_name"), "row_count", "years")
        out = row if out is None else out.unionByName(row)
    return out


# ---------------------------------------------------------------------------
# Blocking checks and gated publication
# ---------------------------------------------------------------------------


def stored_row_baseline(wh: Warehouse) -> int | None:
    """Staged row count recorded by the last successful publication, if any."""
    if not wh.exists(BASELINE_TABLE):
        return None
    row = wh.read(BASELINE_TABLE).agg(F.max("baseline").alias("b")).first()
    return None if row is None or row["b"] is None else int(row["b"])


def record_row_baseline(wh: Warehouse, staged_rows: int) -> None:
    wh.replace(wh.spark.createDataFrame([(int(staged_rows),)], "baseline bigint"), BASELINE_TABLE)


MONITOR_TABLE = "monitor_row_counts"


def monitor_row_count(wh: Warehouse, staged: DataFrame, delivery: int) -> DataFrame:
    """Judge a delivery's staged row count, log the outcome, and return the log.

    The baseline is the largest count of the earlier deliveries that passed, so
    small losses add up to a failure. Below 90% of it a delivery fails; without
    a baseline it passes. Judging a delivery again replaces its own entry.
    """
    schema = "delivery int, row_count long, baseline long, floor long, passed boolean"
    log = wh.spark.read.schema(schema).parquet(wh.path(MONITOR_TABLE)) if wh.exists(MONITOR_TABLE) else None
    earlier = log.where((F.col("delivery") < delivery) & F.col("passed")) if log else None
    baseline = earlier.agg(F.max("row_count")).first()[0] if earlier else None
    floor = None if baseline is None else baseline * 9 // 10
    rows = staged.count()
    entry = wh.spark.createDataFrame([(delivery, rows, baseline, floor, floor is None or rows >= floor)], schema)
    wh.replace_partitions(entry.coalesce(1), MONITOR_TABLE, ["delivery"])
    return wh.read_like(MONITOR_TABLE, entry)


def blocking_checks(
    staged_policies: DataFrame,
    age_mart: DataFrame,
    bm_mart: DataFrame,
    row_baseline: int,
) -> DataFrame:
    """The four blocking checks in one report: ``(check_name, passed, observed, threshold)``."""
    floor = int(row_baseline * 0.90)
    return quality.check_report(
        {
            "row_count_check": (quality.row_count_check(staged_policies, row_baseline), "row_count", floor),
            "bonus_malus_null_rate": (quality.null_rate_check(staged_policies), "null_rate_pct", 5.0),
            "exposure_reconcile": (quality.exposure_reconcile(age_mart, bm_mart), "absolute_diff_py", 1.0),
            "partition_balance": (quality.partition_balance(staged_policies), "worst_deviation_pct", 50.0),
        }
    )


_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("observed", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
    ]
)


def _evaluate(report: DataFrame) -> tuple[list[Row], bool]:
    """Run the checks (a few one-row aggregates) and bring the small report back."""
    rows = report.collect()
    return rows, bool(rows) and all(bool(r["passed"]) for r in rows)


def _resolve_baseline(wh: Warehouse, baseline: int | None) -> int:
    """The given baseline, else that of earlier builds; without either any count passes, so the floor is 0."""
    return int(baseline) if baseline is not None else stored_row_baseline(wh) or 0


def _stored_book(wh: Warehouse, book: PricingBook) -> PricingBook:
    """Write the staged tables, the policy base and its rating-grid cells once.

    The stored tables cut the lineage back to the raw files: the checks and the
    policy base read the stored staged tables and the three marts roll up from
    the stored cells instead of re-staging the raw tables.
    """
    staged = _publish(wh, book.staged_policies, "staged_policies", [YEAR])
    claims = _publish(wh, book.staged_claims, "staged_claims")
    stored = book.with_tables(staged_policies=staged, staged_claims=claims)
    base = _publish(wh, stored.base, "policy_base", [YEAR])
    stored = stored.with_tables(staged_policies=staged, staged_claims=claims, base=base)
    # The rating-grid cells (a few hundred rows) feed all three marts.
    cells = _publish(wh, stored.rating_cells, "rating_cells")
    return stored.with_tables(staged_policies=staged, staged_claims=claims, base=base, rating_cells=cells)


def gated_publish(
    spark: SparkSession,
    folder: str,
    row_baseline: int = quality.DEFAULT_ROW_BASELINE,
    warehouse=None,
) -> DataFrame:
    """Publish the three marts only if every blocking check passes; store and return the check report.

    All checks are evaluated before any write. When one fails, the stored
    marts stay exactly as they were.
    """
    wh = _warehouse(spark, folder, warehouse)
    book, held = PricingBook.open(spark, folder).hold()
    try:
        rows, ok = _evaluate(
            blocking_checks(book.staged_policies, book.mart_by_age, book.mart_by_bonus_malus, row_baseline)
        )
        if ok:
            for name, mart in book.marts().items():
                wh.replace(mart, name, [YEAR])
    finally:
        PricingBook.release(held)
    report = spark.createDataFrame(rows, _REPORT_SCHEMA)
    wh.replace(report, "blocking_check_report")
    return report


def _stored_marts(wh: Warehouse, templates: dict[str, DataFrame]) -> dict[str, DataFrame | None]:
    return {name: (wh.read_like(name, df) if wh.exists(name) else None) for name, df in templates.items()}


def full_build(
    spark: SparkSession, folder: str, row_baseline: int | None = None, warehouse=None
) -> DataFrame:
    """The whole build, from raw files to published marts and exports, with an audit.

    1. read the raw tables with their declared schemas;
    2. write the staged tables and the policy base (partitioned by year) and
       build the marts from the stored base, which every mart shares;
    3. write the marts as candidates and run the declared quality tests;
    4. run the blocking checks; only if all pass, publish the marts
       (partitioned by year), export them as CSV and record the row baseline.

    ``row_baseline`` defaults to the highest count of the successful
    publications; the first build establishes it. Returns
    ``(table_name, row_count, years)`` of the published marts.
    """
    wh = _warehouse(spark, folder, warehouse)
    stored_book = _stored_book(wh, PricingBook.open(spark, folder))
    staged, claims, book = stored_book.staged_policies, stored_book.staged_claims, stored_book
    candidates = {}
    for name, mart in stored_book.marts().items():
        candidates[name] = _publish(wh, mart, f"_candidate_{name}")
    by_result = {
        "mart_by_age": (candidates["mart_burning_cost_by_age"], MART_KEYS["mart_burning_cost_by_age"]),
        "mart_by_bonus_malus": (
            candidates["mart_burning_cost_by_bonus_malus"],
            MART_KEYS["mart_burning_cost_by_bonus_malus"],
        ),
        "mart_age_by_vehicle_age": (
            candidates["mart_age_x_vehage_heatmap"],
            MART_KEYS["mart_age_x_vehage_heatmap"],
        ),
    }
    wh.replace(
        quality.run_quality_tests(staged, claims, book.raw.regions, by_result), "quality_test_report"
    )
    baseline = _resolve_baseline(wh, row_baseline)
    rows, ok = _evaluate(
        blocking_checks(
            staged, candidates["mart_burning_cost_by_age"], candidates["mart_burning_cost_by_bonus_malus"], baseline
        )
    )
    wh.replace(spark.createDataFrame(rows, _REPORT_SCHEMA), "blocking_check_report")
    if ok:
        for name, mart in candidates.items():
            wh.replace(mart, name, [YEAR])
        _export(wh, {name: wh.read_like(name, mart) for name, mart in candidates.items()})
        # The highest accepted count stays the baseline, so that small losses add up to an alarm.
        record_row_baseline(wh, max(stored_row_baseline(wh) or 0, staged.count()))
    return mart_audit(spark, _stored_marts(wh, candidates))


def _check_year_has_policies(staged: DataFrame, years: tuple[int, ...]) -> None:
    present = {r[0] for r in staged.where(F.col(YEAR).isin(*years)).select(YEAR).distinct().collect()}
    missing = [y for y in years if y not in present]
    if missing:
        raise ValueError(f"refused: no staged policies for accident year(s) {missing}; nothing was changed")


def backfill_years(
    spark: SparkSession,
    folder: str,
    years: tuple[int, ...] = ALL_YEARS,
    row_baseline: int | None = None,
    warehouse=None,
) -> DataFrame:
    """Rebuild the listed accident years of the three stored marts in one run.

    The marts are computed over all years (relativities are against all-year
    totals) and only the listed year partitions are overwritten; the other
    years keep their stored rows. Blocking checks run before any write, and a
    listed year without staged policies is refused. Nothing is written before
    the checks pass; staging is held in memory (spilling to disk) meanwhile, so
    the checks and the marts share one staging pass. Re-running after a stop
    rewrites the same partitions with the same rows. Returns the stored age
    mart restricted to the listed years.
    """
    years = tuple(int(y) for y in years)
    wh = _warehouse(spark, folder, warehouse)
    book, held = PricingBook.open(spark, folder).hold()
    try:
        _check_year_has_policies(book.staged_policies, years)
        baseline = _resolve_baseline(wh, row_baseline)
        rows, ok = _evaluate(
            blocking_checks(book.staged_policies, book.mart_by_age, book.mart_by_bonus_malus, baseline)
        )
        if not ok:
            failed = [r["check_name"] for r in rows if not r["passed"]]
            raise RuntimeError(f"blocking checks failed, nothing written: {failed}")
        for name, mart in book.marts().items():
            wh.replace_partitions(mart.where(F.col(YEAR).isin(*years)), name, [YEAR])
    finally:
        PricingBook.release(held)
    age = wh.read_like("mart_burning_cost_by_age", book.mart_by_age)
    return age.where(F.col(YEAR).isin(*years)).orderBy(*MART_KEYS["mart_burning_cost_by_age"])


def refresh_year_partition(
    spark: SparkSession, folder: str, year: int = 2019, row_baseline: int | None = None, warehouse=None
) -> DataFrame:
    """Rebuild one accident year's rows in the three stored marts, keeping the other years."""
    return backfill_years(spark, folder, (int(year),), row_baseline, warehouse)


# ---------------------------------------------------------------------------
# Exports
# ---------------------------------------------------------------------------


def _export(wh: Warehouse, marts: dict[str, DataFrame]) -> None:
    for name, mart in marts.items():
        write_sorted_csv(mart, wh.path(f"exports/{name}"), MART_KEYS[name], experience.MART_SCALES)


def export_marts_csv(spark: SparkSession, folder: str, warehouse=None) -> DataFrame:
    """Export the three marts as sorted, headed CSV files and audit what was written.

    Each mart becomes one CSV file (in its own folder, replacing an earlier
    export) with numbers in plain decimal notation.
    """
    wh = _warehouse(spark, folder, warehouse)
    marts = _with_stored_cells(wh, PricingBook.open(spark, folder)).marts()
    _export(wh, marts)
    return mart_audit(spark, {name: read_exported_mart(spark, wh.path(f"exports/{name}"), mart) for name, mart in marts.items()})


def read_exported_mart(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read an exported mart back with the schema of ``like``."""
    return (
        spark.read.schema(like.schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# ---------------------------------------------------------------------------
# Incremental merge of staged policies
# ---------------------------------------------------------------------------

UPSERT_TABLE = "staged_policies_upserted"


def merge_staged_batch(
    spark: SparkSession,
    wh: Warehouse,
    raw_batch: DataFrame,
    regions: DataFrame,
    batch_id: str,
    table: str = UPSERT_TABLE,
    buckets: int = 16,
) -> None:
    """Stage a batch of raw policy rows and merge it into ``table`` by policy id.

    The batch's staged row replaces the stored row of the same id; ids the
    batch does not stage keep their stored row. Repeating a batch (also after
    a stop part-way) leaves the same table.
    """
    staged = cleaning.stage_policies(raw_batch, regions)
    merge_by_key(wh, table, staged, "idpol", batch_id, buckets)


def upsert_staged_policies(
    spark: SparkSession, folder: str, warehouse=None, years: tuple[int, ...] = ALL_YEARS, buckets: int = 16
) -> DataFrame:
    """Merge the whole raw policy table into an empty stored staged table, one batch per accident year.

    Each policy id belongs to exactly one accident year, so every id arrives in
    one batch, and staging the table once then slicing it by year gives the
    same batches as staging each year's raw rows on its own. The staged table
    is held in memory (spilling to disk) while the batches are merged. Each run
    starts over with batch ids of its own, so what a stopped run left is not used.
    Returns the stored table after the last merge; it equals the staged policies.
    """
    wh = _warehouse(spark, folder, warehouse)
    book = PricingBook.open(spark, folder)
    staged = book.staged_policies.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        schema = staged.schema
        empty = spark.createDataFrame([], T.StructType(list(schema.fields) + [T.StructField(BUCKET, T.IntegerType())]))
        wh.replace(empty, UPSERT_TABLE, [BUCKET])
        run = uuid.uuid4().hex
        for year in years:
            batch = staged.where(F.col(YEAR) == F.lit(int(year)))
            merge_by_key(wh, UPSERT_TABLE, batch, "idpol", f"{run}-{int(year)}", buckets)
    finally:
        staged.unpersist()
    return read_merged(wh, UPSERT_TABLE, schema)
