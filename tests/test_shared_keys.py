"""Rows that are alone with their key stay where they are read; the others are decided by the key itself."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratebook.operators import cleaning


def kept_together(df) -> bool:
    """Whether all rows with the same ``part`` are still in one partition."""
    places = df.groupBy("part", F.spark_partition_id().alias("place")).count().groupBy("part").count()
    return places.where("count > 1").count() == 0


def test_only_repeated_keys_are_shuffled_to_find_the_first_row(spark):
    rows = spark.range(0, 4000, 1, 4).select("id", F.spark_partition_id().alias("part"))
    assert kept_together(cleaning.dedup_by_key(rows, "id"))


def test_first_row_of_each_key_with_repeats_and_without_a_key(spark):
    # Made-up rows: ids 0 to 99 once, every tenth again with a smaller value, and three rows without an id.
    once = [(i, i) for i in range(100)]
    rows = spark.createDataFrame([*once, *[(i, i - 1) for i in range(0, 100, 10)], (None, 5), (None, 4), (None, 4)], "id long, value long")
    found = {(r["id"], r["value"]) for r in cleaning.dedup_by_key(rows, "id").collect()}
    assert found == {(i, i - 1 if i % 10 == 0 else i) for i in range(100)} | {(None, 4)}
    assert cleaning.dedup_by_key(rows, "id").count() == 101
