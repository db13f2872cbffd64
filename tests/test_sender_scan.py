"""The chunked ordered scan equals the direct window plan on awkward inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fraudlens.operators.sender_scan import SCAN_COLUMNS, ordered_scan


def _rows(seed: int, n: int = 400):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        sender = "HOT" if rng.random() < 0.4 else f"S{rng.integers(0, 30)}"
        step = None if rng.random() < 0.08 else int(rng.integers(1, 12))
        value = None if rng.random() < 0.1 else float(rng.choice([1.0, 2.0, 2.0, rng.normal(5, 3)]))
        rows.append((int(rng.permutation(10_000)[0]) * 1000 + i, sender, step, value))
    return rows


def _same(a, b, tol=1e-9):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(b))


def _direct(df):
    """The same statistics from one plain window for each sender."""
    w = Window.partitionBy("sender").orderBy(F.col("step").asc_nulls_last(), "id")
    before, upto = w.rowsBetween(Window.unboundedPreceding, -1), w.rowsBetween(Window.unboundedPreceding, 0)
    return df.select(
        "id", F.row_number().over(w).alias("_rn"), F.lag("step").over(w).alias("_prev_order"),
        F.sum("v").over(upto).alias("_cum_sum"), F.count("v").over(before).alias("_prior_n"),
        F.avg("v").over(before).alias("_prior_mean"), F.stddev_samp("v").over(before).alias("_prior_std"))


def _assert_equals_direct(df, width):
    a = {r.id: r for r in ordered_scan(df, ["sender"], "step", "id", "v", chunk_width=width)
         .select("id", *SCAN_COLUMNS).collect()}
    b = {r.id: r for r in _direct(df).collect()}
    assert a.keys() == b.keys()
    for k in a:
        for c in SCAN_COLUMNS:
            assert _same(a[k][c], b[k][c]), (k, c, a[k][c], b[k][c])


@pytest.mark.parametrize("seed, width", [(1, 1), (2, 3), (3, 64), (4, 1 << 16)])
def test_scan_equals_plain_window(spark, seed, width):
    _assert_equals_direct(spark.createDataFrame(_rows(seed), "id long, sender string, step long, v double"), width)


@pytest.mark.parametrize("width", [1, 2, 1 << 16])
def test_equal_values_have_zero_spread_until_one_differs(spark, width):
    rows = [(100 * n + i, f"C{n}", i // 4, math.log1p(12345.67) if i < n else 3.3 + i)
            for n in range(3, 8) for i in range(12)]
    df = spark.createDataFrame(rows, "id long, sender string, step long, v double")
    _assert_equals_direct(df, width)
    out = ordered_scan(df, ["sender"], "step", "id", "v", chunk_width=width).collect()
    assert all(r._prior_std == 0.0 for r in out if 2 <= r.id % 100 <= r.id // 100)


def test_small_groups_are_shuffled_once(spark):
    """Only the count of rows by group and one window over them need an exchange."""
    df = spark.createDataFrame(_rows(5), "id long, sender string, step long, v double")
    out = ordered_scan(df, ["sender"], "step", "id", "v")
    assert out.count() == 400
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") <= 2, plan
