"""Exact quantiles by distributed selection against a brute-force sort."""

from __future__ import annotations

import math
import random

import pytest

from ratebook.operators.quantiles import exact_quantiles

LEVELS = [0.0, 0.001, 0.5, 0.9, 0.95, 0.99, 0.995, 0.999, 1.0]


def brute(values, p):
    xs = sorted(v for v in values if v is not None)
    h = (len(xs) - 1) * p
    lo, hi = math.floor(h), math.ceil(h)
    return xs[lo] + (h - lo) * (xs[hi] - xs[lo])


@pytest.mark.parametrize(
    "values",
    [
        [random.Random(1).lognormvariate(7, 1.5) for _ in range(5000)],
        # A flat settlement amount repeated on a third of the rows, plus NULLs, zeros and negatives.
        [250.0] * 3000 + [None] * 40 + [0.0] * 30 + [-5.0] * 3 + [float(i) for i in range(1, 6000)],
        [42.0],
        [1.0, 2.0],
    ],
)
def test_matches_a_sort(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_quantiles(df, "x", LEVELS)
    for p, g in zip(LEVELS, got):
        assert g == pytest.approx(brute(values, p), rel=1e-12, abs=1e-9)


def test_all_null_gives_none(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert exact_quantiles(df, "x", [0.5, 0.9]) == [None, None]
