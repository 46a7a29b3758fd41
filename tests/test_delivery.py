"""Tables that arrive in parts, empty books, failed writes and clashing fault rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratebook.operators.faults import FaultRule, inject_policy_faults
from ratebook.plans import build
from ratebook.sources.warehouse import Warehouse
from ratebook.streaming import jobs as streaming
from tests.compare import assert_same_rows
from tests.conftest import data_dir

TABLES = ("policy_records", "claim_records", "region_lookup")


def copy_book(spark, to: str, keep: float = 1.0, parts: int = 1) -> str:
    for table in TABLES:
        rows = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet")
        if table != "region_lookup":
            rows = rows.where(F.lit(keep) > 0).repartition(parts)
        rows.write.parquet(f"{to}/{table}.parquet")
    return to


def test_streams_read_tables_in_parts(spark, scratch):
    book = copy_book(spark, f"{scratch}/in_parts", parts=3)
    streamed = streaming.streaming_policy_losses(spark, book)
    expected = streaming.streaming_policy_losses(spark, data_dir("sf0.001"))
    assert streamed.count() > 0
    assert_same_rows(streamed.collect(), expected.collect())


def test_full_build_of_an_empty_book(spark, scratch):
    book = copy_book(spark, f"{scratch}/empty_book", keep=0)
    audit = build.full_build(spark, book).collect()
    assert [(row["row_count"], row["years"]) for row in audit] == [(0, 0)] * 3
    assert build.stage_policies(spark, book).count() == 0
    assert build.mart_by_age(spark, book).count() == 0


def test_a_failed_write_keeps_the_old_table(spark, scratch):
    warehouse = Warehouse(spark, f"{scratch}/failing")
    warehouse.replace(spark.range(5), "numbers")
    with pytest.raises(Exception, match="made up"):
        warehouse.replace(spark.range(5).select(F.raise_error(F.lit("made up")).cast("long").alias("id")), "numbers")
    assert warehouse.read("numbers").count() == 5


def test_fault_rules_use_the_input_value(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/policy_records.parquet").limit(5).withColumn("IDpol", F.lit(1).cast("long")).withColumn("DrivAge", F.lit(None).cast("long")).withColumn("Region", F.lit("Centre"))
    rules = (FaultRule("Region", 0, 2, F.upper), FaultRule("Region", 1, 2, lambda c: F.concat(c, F.lit(" "))), FaultRule("DrivAge", 0, 1, lambda c: F.lit(999)))
    rows = inject_policy_faults(raw, rules, duplicate_block=(1, 2)).collect()
    assert len(rows) == 7 and {row["DrivAge"] for row in rows} == {None}
    assert sorted(row["Region"] for row in rows) == ["Centre"] * 2 + ["Centre "] * 5


def test_comparison_rejects_counts_off_by_one():
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 10), (2, 20)], [(1, 11), (2, 20)])
