"""Merges after a stop, row baselines, and exact positions and quarantine on rows made up for the tests."""

from __future__ import annotations

import itertools
import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ratebook.operators import analysis, cleaning, faults
from ratebook.operators.positions import SortedValues
from ratebook.plans import build
from ratebook.plans.book import PricingBook
from ratebook.sources.schemas import RAW_POLICY_COLUMNS, RAW_POLICY_SCHEMA
from ratebook.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.conftest import data_dir

_number = itertools.count()


@pytest.fixture
def wh(spark, scratch):
    return Warehouse(spark, f"{scratch}/recovery-{next(_number)}")


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def policies(spark, ids, age=40):
    made = [(i, 0, 0.5, 5, 3, age, 50, "B1", "Diesel", "A", 10, f"Region {n}") for n, i in enumerate(ids)]
    return spark.createDataFrame(made, RAW_POLICY_SCHEMA)


def test_upsert_starts_over_after_a_stop(spark, wh, scratch, monkeypatch):
    folder, source = f"{scratch}/grown-book", data_dir("odd")
    for table in ("policy_records", "claim_records", "region_lookup"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    swap, calls = Warehouse.replace_partitions, []

    def stop_in_second(self, df, name, partition_by):
        calls.append(name)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        swap(self, df, name, partition_by)

    monkeypatch.setattr(Warehouse, "replace_partitions", stop_in_second)
    with pytest.raises(RuntimeError):
        build.upsert_staged_policies(spark, folder, warehouse=wh)
    monkeypatch.undo()
    policies(spark, range(90_000_000, 90_000_300)).write.mode("append").parquet(f"{folder}/policy_records.parquet")
    merged = build.upsert_staged_policies(spark, folder, warehouse=wh)
    assert_same_rows(rows(merged), rows(PricingBook.open(spark, folder).staged_policies))


def test_refresh_uses_the_baseline_of_earlier_builds_only(spark, wh):
    folder = data_dir("sf0.001")
    assert build.refresh_year_partition(spark, folder, warehouse=wh).count() > 0
    assert build.stored_row_baseline(wh) is None
    build.record_row_baseline(wh, 10_000_000)
    with pytest.raises(RuntimeError, match="row_count_check"):
        build.refresh_year_partition(spark, folder, warehouse=wh)


def test_positions_equal_a_sort(spark):
    keys = [5] * 40 + list(range(0, 90, 3)) + [None] * 4
    order = SortedValues(spark.createDataFrame([(k,) for k in keys], "k long").repartition(5), "k")
    ranked = sorted(k for k in keys if k is not None)
    assert order.total == len(ranked)
    for start, stop in [(0, 1), (1, 45), (41, 44), (60, 500), (500, 600)]:
        found = {r["value"]: (r["first"], r["rows"]) for r in order.holding([(start, stop)]).collect()}
        assert found == {k: (ranked.index(k), ranked.count(k)) for k in ranked[start:stop]}
    assert order.holding([]).count() == 0


def test_faults_on_an_id_that_crosses_block_boundaries(spark):
    raw = policies(spark, [1, 2, 3, 3, 3, 3, 4, 5])
    rules = (faults.FaultRule("Region", 1, 2, F.upper), faults.FaultRule("DrivAge", 3, 1, lambda c: F.lit(999)))
    found = faults.inject_policy_faults(raw, rules, duplicate_block=(4, 3)).collect()
    assert len(found) == 11
    assert {r["IDpol"] for r in found if r["Region"].isupper()} == {2, 3}
    assert {r["IDpol"] for r in found if r["DrivAge"] == 999} == {3}
    # Positions 4 to 6 hold two rows of id 3 and the row of id 4, appended as they were.
    count = lambda i: sum(r["IDpol"] == i for r in found)
    assert [count(i) for i in (1, 2, 3, 4, 5)] == [1, 1, 6, 2, 1]


def test_every_policy_row_is_staged_or_rejected_once(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "COPIES_PER_TASK", 7)
    same = policies(spark, [1])
    copied = same.crossJoin(spark.range(50)).drop("id")
    raw = copied.union(policies(spark, [1, 2, 2, 3])).union(policies(spark, [4, 4], age=17)).repartition(6)
    found = cleaning.rejected_policies(raw)
    assert found.columns == [*RAW_POLICY_COLUMNS, "reason"]
    counts = {(r["IDpol"], r["reason"]): r["count"] for r in found.groupBy("IDpol", "reason").count().collect()}
    assert counts == {(1, "duplicate"): 50, (2, "duplicate"): 1, (4, "duplicate"): 1, (4, "driver_age"): 1}


def test_small_losses_add_up_to_a_failed_delivery(spark, wh):
    for number, rows_ in enumerate([80, 100, 94, 88, 100], 1):
        log = build.monitor_row_count(wh, spark.range(rows_), number)
    expected = [(1, 80, None, None, True), (2, 100, 80, 72, True), (3, 94, 100, 90, True), (4, 88, 100, 90, False), (5, 100, 100, 90, True)]
    assert sorted(rows(log)) == expected
    assert sorted(rows(build.monitor_row_count(wh, spark.range(94), 3))) == expected


def test_renewed_bonus_malus_equals_exact_fractions(spark):
    made = [(i, n, bm) for i, (n, bm) in enumerate(itertools.product([0, 1, 2, 3, 5, 9000], [None, 49, 50, 54, 56, 70, 100, 130, 350, 400]))]
    base = spark.createDataFrame(made, "idpol long, claim_count long, bonus_malus int")
    for idpol, n, old, new, _, _ in analysis.renew_bonus_malus(base).collect():
        exact = old and old * (Fraction(5, 4) ** min(n, 50) if n else Fraction(19, 20))
        assert new == (exact and min(350, max(50, math.floor(exact + Fraction(1, 2))))), (n, old)


def test_the_old_table_stays_until_the_new_one_is_complete(spark, scratch, monkeypatch):
    wh = Warehouse(spark, f"{scratch}/wh-slots")
    wh.replace(spark.range(3), "numbers")
    wh.replace(wh.read("numbers").selectExpr("id + 10 as id"), "numbers")  # a table may be made from itself
    with monkeypatch.context() as stopped:
        stopped.setattr(Warehouse, "_make_current", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            wh.replace(spark.range(5), "numbers")
    with pytest.raises(Exception, match="(?i)divi"):
        wh.replace(spark.range(5).selectExpr("1 div (id - id) as id"), "numbers")
    assert sorted(rows(wh.read("numbers"))) == [(10,), (11,), (12,)]
    wh.replace(spark.range(1), "numbers")
    assert rows(wh.read("numbers")) == [(0,)]
