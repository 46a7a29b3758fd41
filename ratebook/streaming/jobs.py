"""Structured Streaming jobs that keep results current as raw rows arrive.

The raw tables are read as file streams (new files appended to a folder).
Per-policy state lives in Spark's state store: a streaming aggregation keyed
by policy id, run in ``update`` mode, emits each micro-batch only the
policies whose state changed. Each micro-batch is handed to
``foreachBatch``, which

1. for the mart and the issue counts, updates small running totals by the
   difference between the new and the previous state of the changed
   policies (:class:`CumulativeTable`), so a batch costs work in proportion
   to what changed, not to the whole book, and
2. merges the changed rows into a compacted per-policy snapshot
   (:class:`KeyedSnapshot`), saving their previous rows under the batch id
   so that a replayed batch computes the same difference.

Offsets and state are kept under the warehouse's progress folder; a restart
resumes from the last committed batch without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratebook.functions.periods import accident_year
from ratebook.functions.text import strip_blanks
from ratebook.operators import cleaning, experience, losses, quality
from ratebook.operators.shared_keys import KEYS_PER_TASK
from ratebook.sources.schemas import RAW_CLAIM_SCHEMA, RAW_POLICY_COLUMNS, RAW_POLICY_SCHEMA
from ratebook.sources.tables import CLAIM_TABLE, POLICY_TABLE, read_regions
from ratebook.sources.versioned import CumulativeTable, KeyedSnapshot
from ratebook.sources.warehouse import Warehouse

SURVIVOR_FIELDS = [c for c in RAW_POLICY_COLUMNS if c != "IDpol"]


def read_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Stream the rows of ``table`` that land in ``folder``: ``<table>.parquet`` as a file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(f"{folder}/{table}*.parquet")


# Per-policy state is as large as the policy table: keep it in RocksDB (local disk,
# bounded memory, checkpointed) rather than in executor heap.
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def _arrived_rows(spark: SparkSession, folder: str) -> int:
    """Policy and claim rows that are there when a stream starts, as the files' own counts tell."""
    rows = 0
    for table, schema in ((POLICY_TABLE, RAW_POLICY_SCHEMA), (CLAIM_TABLE, RAW_CLAIM_SCHEMA)):
        try:
            rows += spark.read.schema(schema).parquet(f"{folder}/{table}*.parquet").count()
        except AnalysisException:  # none yet
            continue
    return rows


def _run(agg: DataFrame, wh: Warehouse, name: str, handler, available_now: bool = True, first_rows: int = 0):
    """Start the stream. Its state has a part for every million of ``first_rows`` at least, and keeps these parts when restarted."""
    spark = agg.sparkSession
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", wh.progress_path(name))
        .foreachBatch(handler)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    # A query copies the session's settings when it starts, so the caller's own can be put back at once.
    chosen = {key: spark.conf.get(key, None) for key in (STATE_STORE_CONF, PARTITIONS_CONF)}
    if not chosen[STATE_STORE_CONF] or chosen[STATE_STORE_CONF].endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)
    parts = first_rows // KEYS_PER_TASK
    if parts > int(spark.conf.get(PARTITIONS_CONF)):
        spark.conf.set(PARTITIONS_CONF, str(parts))
    try:
        query = writer.start()
    finally:
        for key, value in chosen.items():
            if value:
                spark.conf.set(key, value)
            else:
                spark.conf.unset(key)
    if available_now:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------------------
# Per-policy claim totals
# ---------------------------------------------------------------------------

LOSS_SCHEMA = T.StructType(
    [
        T.StructField("idpol", T.LongType()),
        T.StructField("claim_count", T.LongType()),
        T.StructField("policy_loss_raw", T.DoubleType()),
        T.StructField("policy_loss_capped", T.DoubleType()),
    ]
)


def streaming_policy_losses(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None, cap: float = losses.DEFAULT_CLAIM_CAP
) -> DataFrame:
    """Per-policy claim totals kept current from the claim stream; returns the stored totals."""
    wh = warehouse or Warehouse.for_book(spark, folder)
    table = KeyedSnapshot(wh, "stream_policy_losses", "idpol", LOSS_SCHEMA)
    claims = read_stream(spark, folder, CLAIM_TABLE, RAW_CLAIM_SCHEMA)
    totals = losses.policy_losses(losses.cap_claims(cleaning.stage_claims(claims), cap))

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch, batch_id)

    _run(totals, wh, "policy_losses", handle)
    return table.current().select(*LOSS_SCHEMA.fieldNames())


# ---------------------------------------------------------------------------
# Per-policy state shared by the mart and the issue counts
# ---------------------------------------------------------------------------


def _policy_and_claim_events(spark: SparkSession, folder: str, regions: DataFrame, cap: float) -> DataFrame:
    """One stream of per-row contributions keyed by ``IDpol``, from both raw tables."""
    policies = read_stream(spark, folder, POLICY_TABLE, RAW_POLICY_SCHEMA)
    claims = read_stream(spark, folder, CLAIM_TABLE, RAW_CLAIM_SCHEMA)
    survivor = F.struct(*SURVIVOR_FIELDS)
    lk = cleaning.region_lookup_keys(regions)
    trimmed = strip_blanks("Region")
    p = policies.join(lk, F.lower(trimmed) == F.col("_region_key"), "left")
    age, exp = F.col("DrivAge"), F.col("Exposure")

    def flag(cond):
        return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("long")

    zero = F.lit(0).cast("long")
    p_events = p.select(
        "IDpol",
        survivor.alias("pol"),
        F.lit(1).cast("long").alias("policy_rows"),
        flag(F.col("_region_key").isNotNull() & (trimmed != F.col("_region_label"))).alias("region_case"),
        flag(F.col("Region") != trimmed).alias("region_padding"),
        flag(F.col("VehBrand") != strip_blanks("VehBrand")).alias("brand_padding"),
        flag(age.isNull() | (age < cleaning.MIN_DRIVER_AGE) | (age > cleaning.MAX_DRIVER_AGE)).alias("bad_driver_age"),
        flag(exp.isNull() | (exp <= 0) | (exp > 1)).alias("bad_exposure"),
        zero.alias("claim_rows"),
        zero.alias("null_claim_amount"),
        zero.alias("valued_claims"),
        F.lit(None).cast("double").alias("loss_raw"),
        F.lit(None).cast("double").alias("loss_capped"),
    )
    amount = F.col("ClaimAmount")
    valued = amount.isNotNull() & (amount > 0)
    c_events = claims.select(
        "IDpol",
        F.lit(None).cast(p_events.schema["pol"].dataType).alias("pol"),
        zero.alias("policy_rows"),
        zero.alias("region_case"),
        zero.alias("region_padding"),
        zero.alias("brand_padding"),
        zero.alias("bad_driver_age"),
        zero.alias("bad_exposure"),
        F.lit(1).cast("long").alias("claim_rows"),
        flag(amount.isNull()).alias("null_claim_amount"),
        flag(valued).alias("valued_claims"),
        F.when(valued, amount).alias("loss_raw"),
        F.when(valued, F.least(amount, F.lit(float(cap)))).alias("loss_capped"),
    )
    return p_events.unionByName(c_events)


def _policy_state(events: DataFrame) -> DataFrame:
    """Streaming state per ``IDpol``: surviving raw row, issue counts and valued-claim totals."""
    counters = [
        "policy_rows",
        "region_case",
        "region_padding",
        "brand_padding",
        "bad_driver_age",
        "bad_exposure",
        "claim_rows",
        "null_claim_amount",
        "valued_claims",
    ]
    # Rows are sorted to find an id's first one: after the shuffle by id, in parts of the state's size, not of the files'.
    return events.repartition("IDpol").groupBy("IDpol").agg(
        F.min("pol").alias("pol"),
        *[F.sum(c).cast("long").alias(c) for c in counters],
        F.sum("loss_raw").cast("double").alias("loss_raw"),
        F.sum("loss_capped").cast("double").alias("loss_capped"),
    )


#: What the issue counts need to know of an id.
ISSUE_COUNTERS = [
    "policy_rows",
    "region_case",
    "region_padding",
    "brand_padding",
    "bad_driver_age",
    "bad_exposure",
    "claim_rows",
    "null_claim_amount",
]


def _issue_state(events: DataFrame) -> DataFrame:
    """Streaming state per ``IDpol`` for the issue counts: only counters, which are summed without sorting the rows."""
    return events.repartition("IDpol").groupBy("IDpol").agg(*[F.sum(c).cast("long").alias(c) for c in ISSUE_COUNTERS])


def _base_rows(state: DataFrame, regions: DataFrame) -> DataFrame:
    """Policy-base rows (as in the batch policy base) from per-id state rows.

    A state row carries both the surviving raw policy row and the policy's
    valued-claim totals, so the base row is a projection of it (plus the
    broadcast region lookup); no join back to the batch is needed. Claims without
    a policy id belong to no policy, also not to one without an id.
    """
    own = lambda value, none: F.when(F.col("IDpol").isNotNull(), F.coalesce(F.col(value), none)).otherwise(none)
    raw = state.where(F.col("pol").isNotNull()).select(
        "IDpol",
        *[F.col(f"pol.{c}").alias(c) for c in SURVIVOR_FIELDS],
        own("valued_claims", F.lit(0).cast("long")).alias("claim_count"),
        own("loss_raw", F.lit(0.0)).alias("policy_loss_raw"),
        own("loss_capped", F.lit(0.0)).alias("policy_loss_capped"),
    )
    carried = ("claim_count", "policy_loss_raw", "policy_loss_capped")
    conformed = cleaning.conform_policies(cleaning.filter_ranges(raw), carry=carried)
    staged = cleaning.canonicalize(conformed, "region", regions)
    return staged.withColumn("accident_year", accident_year("idpol"))


CELL_SCHEMA = T.StructType(
    [
        T.StructField("accident_year", T.IntegerType()),
        T.StructField("age_band", T.StringType()),
        T.StructField("policy_count", T.LongType()),
        T.StructField("_exposure", T.DoubleType()),
        T.StructField("_loss", T.DoubleType()),
    ]
)


def _age_cells(base_rows: DataFrame, sign: int) -> DataFrame:
    cells = experience.experience_cells(base_rows, ["accident_year", "age_band"])
    return cells.select(
        "accident_year",
        "age_band",
        (F.col("policy_count") * sign).cast("long").alias("policy_count"),
        (F.col("_exposure") * sign).alias("_exposure"),
        (F.col("_loss") * sign).alias("_loss"),
    )


def _mart_from_cells(cells: DataFrame) -> DataFrame:
    """Mart measures from unrounded cell sums (empty cells dropped)."""
    cells = cells.where(F.col("policy_count") > 0)
    book = Window.partitionBy()
    j = cells.withColumn("_tl", F.sum("_loss").over(book)).withColumn("_te", F.sum("_exposure").over(book))
    bc = F.try_divide(F.col("_loss"), F.col("_exposure"))
    rel = F.try_divide(bc, F.try_divide(F.col("_tl"), F.col("_te")))
    return j.select(
        F.col("accident_year").cast("int"),
        "age_band",
        F.col("policy_count").cast("long"),
        F.round("_exposure", 1).alias("earned_exposure"),
        F.round("_loss", 0).alias("total_capped_losses"),
        F.round(bc, 2).alias("burning_cost_capped"),
        F.round(rel, 3).alias("relativity"),
    ).orderBy("accident_year", "age_band")


def streaming_mart_by_age(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None, cap: float = losses.DEFAULT_CLAIM_CAP
) -> DataFrame:
    """The age mart kept current from the policy and claim streams; returns the stored mart.

    Each batch adds, per cell, (new contribution - previous contribution) of
    the policies whose state changed; relativities are derived from the
    running cell sums when the mart is written.
    """
    wh = warehouse or Warehouse.for_book(spark, folder)
    regions = read_regions(spark, folder)
    state = _policy_state(_policy_and_claim_events(spark, folder, regions, cap))
    ids = KeyedSnapshot(wh, "stream_policy_state", "IDpol", state.schema)
    cells = CumulativeTable(
        wh, "stream_age_cells", ["accident_year", "age_band"], ["policy_count", "_exposure", "_loss"], CELL_SCHEMA
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch feeds several writes: keep it rather than re-running
        # the stateful aggregation for each of them.
        batch = batch.persist()
        try:
            previous = ids.previous_of(batch, batch_id)
            delta = _age_cells(_base_rows(batch, regions), 1).unionByName(
                _age_cells(_base_rows(previous, regions), -1)
            )
            cells.apply_delta(delta, batch_id)
            ids.apply(batch, batch_id)
        finally:
            batch.unpersist()
        wh.replace(_mart_from_cells(cells.totals()), "stream_mart_burning_cost_by_age", ["accident_year"])

    _run(state, wh, "mart_by_age", handle, first_rows=_arrived_rows(spark, folder))
    template = _mart_from_cells(spark.createDataFrame([], CELL_SCHEMA))
    if not wh.exists("stream_mart_burning_cost_by_age"):
        return template
    return wh.read_like("stream_mart_burning_cost_by_age", template).orderBy("accident_year", "age_band")


ISSUE_SCHEMA = T.StructType(
    [T.StructField("issue", T.StringType()), T.StructField("rows", T.LongType())]
)


def _issue_rows(state: DataFrame, sign: int) -> DataFrame:
    """Issue counts contributed by per-id state rows (multiplied by ``sign``).

    Rows without an id have none to be the first of, and no policy to belong to.
    """
    first = F.col("IDpol").isNotNull().cast("long")
    wide = state.agg(
        F.coalesce(F.sum(F.greatest(F.col("policy_rows") - first, F.lit(0))), F.lit(0)).alias("duplicate_policy_rows"),
        *[
            F.coalesce(F.sum(c), F.lit(0)).alias(c)
            for c in ["region_case", "region_padding", "brand_padding", "bad_driver_age", "bad_exposure", "null_claim_amount"]
        ],
        F.coalesce(F.sum(F.when((F.col("policy_rows") == 0) | F.col("IDpol").isNull(), F.col("claim_rows"))), F.lit(0)).alias("orphan_claims"),
    )
    stack = ", ".join(f"'{n}', `{n}`" for n in quality.ISSUES)
    return wide.selectExpr(f"stack({len(quality.ISSUES)}, {stack}) as (issue, rows)").select(
        "issue", (F.col("rows") * sign).cast("long").alias("rows")
    )


def streaming_quality_counts(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The catalogued issue counts kept current from the policy and claim streams.

    An orphan claim stops counting as an orphan once its policy arrives.
    """
    wh = warehouse or Warehouse.for_book(spark, folder)
    regions = read_regions(spark, folder)
    state = _issue_state(_policy_and_claim_events(spark, folder, regions, losses.DEFAULT_CLAIM_CAP))
    ids = KeyedSnapshot(wh, "stream_issue_counters", "IDpol", state.schema)
    counts = CumulativeTable(wh, "stream_issue_totals", ["issue"], ["rows"], ISSUE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            previous = ids.previous_of(batch, batch_id)
            delta = _issue_rows(batch, 1).unionByName(_issue_rows(previous, -1))
            counts.apply_delta(delta, batch_id)
            ids.apply(batch, batch_id)
        finally:
            batch.unpersist()

    _run(state, wh, "issue_counters", handle, first_rows=_arrived_rows(spark, folder))
    current = counts.totals()
    order = spark.createDataFrame([(n, i) for i, n in enumerate(quality.ISSUES)], "issue string, _o int")
    return (
        order.join(current, "issue", "left")
        .select("issue", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"), "_o")
        .orderBy("_o")
        .drop("_o")
    )
