"""Publishing jobs: laws of refresh, backfill, gating, export, merge, faults and loading."""

from __future__ import annotations

import glob
import os

import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ratebook.plans import build, jobs
from ratebook.plans.book import PricingBook
from ratebook.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.conftest import data_dir

SMALL = "sf0.001"


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def wh(spark, scratch, request):
    return Warehouse(spark, f"{scratch}/wh-{request.node.name}")


def test_full_build_publishes_marts_and_audit(spark, wh):
    folder = data_dir(SMALL)
    audit = {r["table_name"]: (r["row_count"], r["years"]) for r in build.full_build(spark, folder, warehouse=wh).collect()}
    book = PricingBook.open(spark, folder)
    for name, mart in book.marts().items():
        assert audit[name] == (mart.count(), 3)
        assert_same_rows(rows(wh.read_like(name, mart)), rows(mart))
    report = {r["check_name"]: r["passed"] for r in wh.read("blocking_check_report").collect()}
    assert all(report.values())
    assert wh.read("quality_test_report").count() == 30


def test_full_build_stages_the_raw_tables_once(spark, wh, monkeypatch):
    read, replace = {}, Warehouse.replace
    monkeypatch.setattr(Warehouse, "replace", lambda self, df, name, *args: (read.update({name: df.inputFiles()}), replace(self, df, name, *args)))
    build.full_build(spark, data_dir(SMALL), warehouse=wh)
    assert read["policy_base"] and all(f"{wh.root}/staged_" in file for file in read["policy_base"])


def test_years_are_written_side_by_side_without_sorting(spark, wh, monkeypatch):
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *args: (seen.append(spark.conf.get(setting)), write(self, *args)))
    before = spark.conf.get(setting)
    made = spark.range(100).selectExpr("id", "cast(2000 + id % 20 as int) as accident_year")  # more years than open files
    wh.replace(made, "made", ["accident_year"])
    assert int(seen[0]) > 0 and spark.conf.get(setting) == before
    assert sorted(rows(wh.read_like("made", made))) == sorted(rows(made))


def test_backfill_of_all_years_equals_full_build(spark, wh, scratch):
    folder = data_dir(SMALL)
    other = Warehouse(spark, f"{scratch}/wh-backfill-other")
    build.full_build(spark, folder, warehouse=other)
    build.backfill_years(spark, folder, warehouse=wh)
    for name, mart in PricingBook.open(spark, folder).marts().items():
        assert_same_rows(rows(wh.read_like(name, mart)), rows(other.read_like(name, mart)))


def test_refresh_keeps_other_years(spark, wh):
    folder = data_dir(SMALL)
    build.full_build(spark, folder, warehouse=wh)
    book = PricingBook.open(spark, folder)
    age = book.mart_by_age
    # Mark the stored 2017 rows so that an overwrite would show.
    marked = wh.read_like("mart_burning_cost_by_age", age).withColumn("relativity", F.lit(-1.0))
    wh.replace_partitions(marked.where("accident_year = 2017"), "mart_burning_cost_by_age", ["accident_year"])
    out = build.refresh_year_partition(spark, folder, year=2019, warehouse=wh)
    assert_same_rows(rows(out), rows(age.where("accident_year = 2019")))
    stored = wh.read_like("mart_burning_cost_by_age", age)
    assert {r["relativity"] for r in stored.where("accident_year = 2017").collect()} == {-1.0}
    assert_same_rows(rows(stored.where("accident_year = 2018")), rows(age.where("accident_year = 2018")))
    # Running it again changes nothing.
    before = rows(stored)
    build.refresh_year_partition(spark, folder, year=2019, warehouse=wh)
    assert_same_rows(rows(wh.read_like("mart_burning_cost_by_age", age)), before)


def test_refresh_refuses_an_empty_year(spark, wh):
    with pytest.raises(ValueError):
        build.refresh_year_partition(spark, data_dir(SMALL), year=2016, warehouse=wh)
    assert not wh.exists("mart_burning_cost_by_age")


def test_gated_publish_writes_nothing_when_a_check_fails(spark, wh):
    folder = data_dir(SMALL)
    report = {r["check_name"]: r for r in build.gated_publish(spark, folder, warehouse=wh).collect()}
    assert set(report) == {"row_count_check", "bonus_malus_null_rate", "exposure_reconcile", "partition_balance"}
    assert report["row_count_check"]["passed"] is False
    assert report["row_count_check"]["threshold"] == 609083.0
    assert not wh.exists("mart_burning_cost_by_age")
    passing = build.gated_publish(spark, folder, row_baseline=1000, warehouse=wh)
    assert all(r["passed"] for r in passing.collect())
    assert wh.exists("mart_burning_cost_by_age")


def test_export_round_trip(spark, wh):
    folder = data_dir(SMALL)
    audit = build.export_marts_csv(spark, folder, warehouse=wh)
    assert audit.count() == 3
    for name, mart in PricingBook.open(spark, folder).marts().items():
        path = wh.path(f"exports/{name}")
        files = glob.glob(os.path.join(path.replace("file:", ""), "part-*.csv"))
        assert len(files) == 1
        text = open(files[0]).read()
        assert "E-" not in text and "E+" not in text and "E1" not in text
        back = build.read_exported_mart(spark, path, mart)
        assert_same_rows(rows(back), rows(mart))
        keys = list(mart.columns[: len(mart.columns) - 5])
        frame = pd.read_csv(files[0])
        assert list(frame.columns) == mart.columns
        assert frame[keys].values.tolist() == sorted(frame[keys].values.tolist())


def test_policy_faults_land_on_sorted_positions(spark, wh):
    folder = data_dir("sf0.01")
    raw = PricingBook.open(spark, folder).raw.policies
    faulted = build.inject_policy_faults(spark, folder, warehouse=wh)
    ids = raw.select("IDpol").toPandas()["IDpol"].sort_values(kind="stable").tolist()
    lower_ids = set(ids[100:300])
    got = faulted.where(F.col("IDpol").isin(list(lower_ids))).toPandas()
    regions = got["Region"].dropna()
    assert (regions == regions.str.lower()).all()
    age999 = set(faulted.where("DrivAge = 999").select("IDpol").toPandas()["IDpol"]) - set(
        raw.where("DrivAge = 999").select("IDpol").toPandas()["IDpol"]
    )
    assert age999 == set(ids[1500:1510]) - set(raw.where("DrivAge = 999").select("IDpol").toPandas()["IDpol"])
    # The table has fewer rows than the duplicate block's offset: nothing is appended.
    assert faulted.count() == raw.count()


def test_claim_faults_blank_whole_ids(spark, wh):
    folder = data_dir("sf0.01")
    raw = PricingBook.open(spark, folder).raw.claims
    faulted = build.inject_claim_faults(spark, folder, warehouse=wh)
    ids = sorted(raw.select("IDpol").toPandas()["IDpol"].tolist())
    blanked = set(ids[:30])
    f = faulted.toPandas()
    assert len(f) == raw.count()
    assert f[f["IDpol"].isin(blanked)]["ClaimAmount"].isna().all()
    untouched = raw.where(~F.col("IDpol").isin(list(blanked))).toPandas()
    kept = f[~f["IDpol"].isin(blanked)]
    assert sorted(map(str, untouched.values.tolist())) == sorted(map(str, kept.values.tolist()))


def test_csv_load_fails_on_a_bad_value(spark, scratch):
    from ratebook.sources.schemas import RAW_CLAIM_SCHEMA
    from ratebook.sources.tables import read_table

    path = f"{scratch}/bad_claims.csv"
    with open(path, "w") as fh:
        fh.write("IDpol,ClaimAmount\n1,10.5\nnot-a-number,3.0\n")
    with pytest.raises(Exception):
        read_table(spark, path, RAW_CLAIM_SCHEMA, "csv").collect()


def test_load_keeps_the_multiset(spark, wh):
    folder = data_dir("odd")
    loaded = build.load_policy_records(spark, folder, warehouse=wh)
    raw = PricingBook.open(spark, folder).raw.policies
    assert loaded.exceptAll(raw).count() == 0 and raw.exceptAll(loaded).count() == 0
