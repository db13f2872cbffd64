"""Global-order helpers and exact quantiles against direct computation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Row

from fraudlens.operators.ordered import global_lag, global_running_sum
from fraudlens.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("parts", [2, 30, 4096])
def test_quantiles_match_numpy(spark, parts, monkeypatch):
    rng = np.random.default_rng(7)
    # One key with heavy ties, one continuous, one of extremes, no key, plus a NULL that is skipped.
    values = {"a": rng.integers(0, 5, 500).astype(float), "b": rng.normal(size=301), None: np.array([3.0, 1.0])}
    if parts > 2:  # halving so wide a range takes too many rounds for a test
        values["c"] = np.array([-1.7e308, 0.0, 5e-324, 0.01, 2.0, 1e9, 1.7e308])
    rows = [Row(k=k, v=float(x)) for k, xs in values.items() for x in xs] + [Row(k="b", v=None)]
    df = spark.createDataFrame(rows, "k string, v double")
    monkeypatch.setattr("fraudlens.operators.quantiles.PARTS", parts)
    qs = [0.0, 0.25, 0.5, 0.9, 1.0] if parts > 30 else [0.25, 1.0]
    got = {(r.k, r.q): r.quantile for r in exact_quantiles(df, ["k"], "v", qs).collect()}
    assert len(got) == len(values) * len(qs)
    for key, xs in values.items():
        for q in qs:
            assert got[(key, q)] == pytest.approx(np.quantile(xs, q), rel=1e-12, abs=1e-12)


def test_running_sum_and_lag(spark):
    df = spark.createDataFrame([Row(k=f"s{i:03d}", x=i % 7) for i in range(200)])
    cum = {r.k: r._cum_x for r in global_running_sum(df, "k", ["x"], buckets=5).collect()}
    total = 0
    for i in range(200):
        total += i % 7
        assert cum[f"s{i:03d}"] == total
    lag = {r.k: r._lag_x for r in global_lag(df, "k", ["x"], buckets=5).collect()}
    assert lag["s000"] is None and all(lag[f"s{i:03d}"] == (i - 1) % 7 for i in range(1, 200))
    desc = {r.k: r._cum_x for r in global_running_sum(df, "k", ["x"], descending=True, buckets=4).collect()}
    assert desc["s199"] == 199 % 7 and desc["s000"] == sum(i % 7 for i in range(200))
