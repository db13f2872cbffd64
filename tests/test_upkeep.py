"""Cleaning and extending the history, and the drift of model inputs."""

from __future__ import annotations

import os
import random
import tempfile
from bisect import bisect_right

import pytest
from fraudlens.operators.drift import input_drift
from fraudlens.plans.tables import history


def test_drift_is_the_largest_difference(spark):
    rng = random.Random(11)
    old = [(rng.choice([None, 1.0, 2.5, -0.0, rng.random()]), 1, rng.choice("ab")) for _ in range(300)]
    new = [(rng.choice([0.0, 1.00000001, 3.0, rng.random() / 2]), 1, rng.choice(["b", "c", None])) for _ in range(170)]
    a, b = (spark.createDataFrame(rows, "x double, same int, kind string") for rows in (old, new))
    found = {r.input: tuple(r)[1:] for r in input_drift(a, b, ["x", "same"], ["kind"]).collect()}
    xs, ys = (sorted(-9e9 if r[0] is None else round(r[0], 6) for r in rows) for rows in (old, new))
    largest = max(abs(bisect_right(xs, v) / 300 - bisect_right(ys, v) / 170) for v in xs + ys)
    levels = sum(abs(sum(r[2] == k for r in old) / 300 - sum(r[2] == k for r in new) / 170) for k in ("a", "b", "c", None)) / 2
    assert found == {"x": (300, 170, pytest.approx(largest)), "same": (300, 170, 0), "kind": (300, 170, pytest.approx(levels))}
    assert {(r.new_rows, r.drift) for r in input_drift(a, b.limit(0), ["x"], ["kind"]).collect()} == {(0, None)}
