"""Laws that hold whatever the data: weighted relativity, partition independence, row accounting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratebook.plans import jobs
from ratebook.plans.book import PricingBook
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("book", ["sf0.01", "odd"])
def test_weighted_relativity_is_about_one(spark, book):
    folder = data_dir(book)
    b = PricingBook.open(spark, folder)
    for mart in (b.mart_by_age, b.mart_by_bonus_malus, b.mart_age_by_vehicle_age, jobs.year_slice_age_mart(spark, folder)):
        w = mart.agg((F.sum(F.col("relativity") * F.col("earned_exposure")) / F.sum("earned_exposure")).alias("w")).first()
        assert w["w"] == pytest.approx(1.0, abs=0.002)


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = PricingBook.open(spark, folder)
        base_few, mart_few = rows(few.base), rows(few.mart_age_by_vehicle_age)
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = PricingBook.open(spark, folder)
        assert_same_rows(rows(many.base), base_few)
        assert_same_rows(rows(many.mart_age_by_vehicle_age), mart_few)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("book", ["sf0.01", "odd"])
def test_every_raw_row_is_kept_or_rejected_once(spark, book):
    folder = data_dir(book)
    b = PricingBook.open(spark, folder)
    assert b.staged_policies.count() + jobs.rejected_policies_view(spark, folder).count() == b.raw.policies.count()
    assert b.staged_claims.count() + jobs.rejected_claims_view(spark, folder).count() == b.raw.claims.count()
    assert b.base.count() == b.staged_policies.count()
    assert b.mart_by_age.agg(F.sum("policy_count")).first()[0] == b.base.count()
    losses = b.policy_losses.agg(F.sum("claim_count"), F.sum("policy_loss_raw")).first()
    capped = b.capped_claims.agg(F.count(F.lit(1)), F.sum("claim_amount_raw")).first()
    assert losses[0] == capped[0] and losses[1] == pytest.approx(capped[1])
