"""Physical-plan guards: the jobs stay on the JVM and never gather raw rows into one partition."""

from __future__ import annotations

import inspect
import re

import pytest

from ratebook.plans import jobs
from tests.conftest import data_dir

PYTHON_NODES = ("EvalPython", "PythonUDF", "InPandas", "FlatMapGroupsInPandas", "MapInPandas")

READ_ONLY_JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
)


# Jobs whose single-partition window runs over rows they generate themselves, with a fixed bound:
# one claim-free path has at most 26 rows.
BOUNDED_BY_CONSTRUCTION = {"bonus_malus_path"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def single_partition_inputs(plan: str) -> list[str]:
    """The operator directly below each ``Exchange SinglePartition`` in a plan tree string."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            depth = line.index("Exchange")
            for nxt in lines[i + 1 :]:
                m = re.search(r"[+:]- (\*\(\d+\) )?(\w+)", nxt)
                if m and nxt.index(m.group(0)) >= depth:
                    found.append(m.group(2))
                    break
    return found


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_and_no_raw_rows_in_one_partition(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = plan_text(df)
    assert not any(node in plan for node in PYTHON_NODES), plan
    if name in BOUNDED_BY_CONSTRUCTION:
        return
    for child in single_partition_inputs(plan):
        assert child in {"HashAggregate", "ObjectHashAggregate", "SortAggregate"}, (
            child,
            plan,
        )


def test_filters_and_columns_reach_the_scan(spark):
    df = jobs.top_youth_policy_losses(spark, data_dir("sf0.001"))
    plan = plan_text(df)
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "DrivAge" in line)
    assert "LessThan(DrivAge,25)" in scan
    assert "ReadSchema: struct<IDpol:bigint,Exposure:double,DrivAge:bigint>" in scan


@pytest.mark.parametrize("name", ["duplicate_policy_ids", "quality_issue_counts"])
def test_ids_are_counted_in_parts_of_bounded_size(spark, name):
    assert "REPARTITION_BY_NUM" in plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
