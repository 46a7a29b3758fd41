"""Streaming results must end equal to their batch counterparts, across restarts and late files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratebook.operators import quality
from ratebook.plans import jobs
from ratebook.plans.book import PricingBook
from ratebook.sources.schemas import RAW_CLAIM_SCHEMA, RAW_POLICY_SCHEMA, REGION_LOOKUP_SCHEMA
from ratebook.sources.tables import RawBook
from ratebook.sources.warehouse import Warehouse
from ratebook.streaming import jobs as streaming
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def arriving_book(spark, scratch):
    """A copy of the odd book whose raw tables arrive as two files each."""
    src = PricingBook.open(spark, data_dir("odd")).raw
    folder = f"{scratch}/arriving"
    parts = {
        "policy_records": (src.policies, RAW_POLICY_SCHEMA),
        "claim_records": (src.claims, RAW_CLAIM_SCHEMA),
    }
    first, second = {}, {}
    for name, (df, _schema) in parts.items():
        a, b = df.randomSplit([0.5, 0.5], seed=7)
        first[name], second[name] = a, b
    src.regions.coalesce(1).write.mode("overwrite").parquet(f"{folder}/region_lookup.parquet")
    return folder, first, second


def _land(df, folder, name, part):
    # Each landing is one new file in the book folder, as an upstream feed would drop it.
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_landing_{name}_{part}")
    import glob
    import shutil

    (src,) = glob.glob(f"{folder}/_landing_{name}_{part}/part-*.parquet")
    shutil.copy(src, f"{folder}/{name}_{part}.parquet")


def test_streams_catch_up_with_late_files_and_restarts(spark, scratch, arriving_book):
    folder, first, second = arriving_book
    wh = Warehouse(spark, f"{scratch}/wh-stream")
    for name, df in first.items():
        _land(df, folder, name, "a")
    streaming.streaming_policy_losses(spark, folder, warehouse=wh).count()
    streaming.streaming_mart_by_age(spark, folder, warehouse=wh).count()
    streaming.streaming_quality_counts(spark, folder, warehouse=wh).count()
    for name, df in second.items():
        _land(df, folder, name, "b")
    # A policy table split over two files reads the same as the book.
    whole = PricingBook(
        RawBook(
            spark.read.schema(RAW_POLICY_SCHEMA).parquet(f"{folder}/policy_records_*.parquet"),
            spark.read.schema(RAW_CLAIM_SCHEMA).parquet(f"{folder}/claim_records_*.parquet"),
            spark.read.schema(REGION_LOOKUP_SCHEMA).parquet(f"{folder}/region_lookup.parquet"),
        )
    )
    losses = streaming.streaming_policy_losses(spark, folder, warehouse=wh)
    assert_same_rows(rows(losses), rows(whole.policy_losses))
    mart = streaming.streaming_mart_by_age(spark, folder, warehouse=wh)
    assert_same_rows(rows(mart), rows(whole.mart_by_age))
    counts = streaming.streaming_quality_counts(spark, folder, warehouse=wh)
    from ratebook.operators import quality

    expected = quality.quality_issue_counts(whole.raw.policies, whole.raw.claims, whole.raw.regions)
    assert_same_rows(rows(counts), rows(expected))
    # A restart with nothing new leaves the stored results as they are.
    again = streaming.streaming_mart_by_age(spark, folder, warehouse=wh)
    assert_same_rows(rows(again), rows(mart))
    # The state store that these streams choose is theirs alone.
    assert spark.conf.get(streaming.STATE_STORE_CONF, None) is None


@pytest.mark.parametrize("book", ["sf0.001", "odd"])
def test_streams_equal_batch_on_whole_books(spark, scratch, book):
    folder = data_dir(book)
    wh = Warehouse(spark, f"{scratch}/wh-stream-{book}")
    b = PricingBook.open(spark, folder)
    assert_same_rows(rows(streaming.streaming_policy_losses(spark, folder, warehouse=wh)), rows(b.policy_losses))
    assert_same_rows(rows(streaming.streaming_mart_by_age(spark, folder, warehouse=wh)), rows(b.mart_by_age))
    assert_same_rows(
        rows(streaming.streaming_quality_counts(spark, folder, warehouse=wh)),
        rows(jobs.quality_issue_counts(spark, folder)),
    )


def test_rows_without_an_id_count_as_in_the_batch_results(spark, scratch):
    folder, wh = f"{scratch}/no-ids", Warehouse(spark, f"{scratch}/wh-no-ids")
    source = PricingBook.open(spark, data_dir("sf0.001")).raw
    source.regions.coalesce(1).write.parquet(f"{folder}/region_lookup.parquet")
    valid = source.policies.where("DrivAge between 18 and 100 and Exposure > 0 and Exposure <= 1").limit(4)
    policies = valid.unionByName(valid.withColumn("IDpol", valid["IDpol"] * None)).coalesce(1)
    claims = spark.createDataFrame([(None, 100.0), (None, 70.0), (None, None), (-7, 5.0)], RAW_CLAIM_SCHEMA)
    for part in "ab":  # two deliveries, both with such rows
        _land(policies, folder, "policy_records", part)
        _land(claims, folder, "claim_records", part)
        streamed = [job(spark, folder, warehouse=wh) for job in (streaming.streaming_policy_losses, streaming.streaming_mart_by_age, streaming.streaming_quality_counts)]
        raw = RawBook(*(spark.read.schema(schema).parquet(f"{folder}/{name}_*.parquet") for name, schema in (("policy_records", RAW_POLICY_SCHEMA), ("claim_records", RAW_CLAIM_SCHEMA))), source.regions)
        book = PricingBook(raw)
        batch = [book.policy_losses, book.mart_by_age, quality.quality_issue_counts(raw.policies, raw.claims, raw.regions)]
        for found, expected in zip(streamed, batch, strict=True):
            assert sorted(rows(found.select(*expected.columns)), key=str) == sorted(rows(expected), key=str)


def test_state_is_sorted_after_the_shuffle_by_id(spark):
    from ratebook.sources.tables import read_policies

    counters = "policy_rows region_case region_padding brand_padding bad_driver_age bad_exposure claim_rows null_claim_amount valued_claims loss_raw loss_capped"
    policies = read_policies(spark, data_dir("sf0.001"))
    events = policies.select("IDpol", F.struct("Exposure", "Region").alias("pol"), *[F.lit(0).alias(c) for c in counters.split()])
    plan = streaming._policy_state(events)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange hashpartitioning") > plan.rindex("Aggregate(")


def test_issue_counters_are_summed_without_sorting(spark):
    events = spark.range(10).select(F.col("id").alias("IDpol"), *[F.lit(1).alias(c) for c in streaming.ISSUE_COUNTERS])
    plan = streaming._issue_state(events)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate(" in plan and "Sort" not in plan


def test_state_has_more_parts_for_more_rows(spark, scratch):
    folder, used = f"{scratch}/numbers", []
    spark.range(3).write.parquet(f"{folder}/numbers.parquet")
    counts = streaming.read_stream(spark, folder, "numbers", spark.range(1).schema).groupBy("id").count()
    before = spark.conf.get(streaming.PARTITIONS_CONF)
    note = lambda batch, _: used.append((batch.count(), batch.sparkSession.conf.get(streaming.PARTITIONS_CONF)))
    streaming._run(counts, Warehouse(spark, f"{scratch}/wh-numbers"), "numbers", note, first_rows=12_500_000)
    assert (3, "12") in used
    assert spark.conf.get(streaming.PARTITIONS_CONF) == before
