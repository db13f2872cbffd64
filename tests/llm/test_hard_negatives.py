"""Hard negatives against a search that scores all pairs of small made-up vectors."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudlens.llm.hard_negatives import BitPlanes, hard_negatives, whole_vectors
from fraudlens.llm.text_batches import share_code

SCHEMA = "vec_id long, vector array<long>, label int, score string, rank string"


def by_all_pairs(rows, positives=5, negatives=10):
    known = [(i, v, label) for i, v, label, *_ in rows if None not in (i, v, label)]
    out = set()
    for anchor, v, label in known:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, w, other in known if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:negatives]
            out |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("block_rows", [40, 1 << 14])
def test_equals_all_pairs(spark, block_rows):
    share_code(spark)
    rng = random.Random(4)
    rows = [(i, [rng.randint(-9, 12) for _ in range(19)], min(rng.randint(0, 5), 3), "x", "y") for i in range(300)]
    rows += [(i, rows[7][1], i % 2, "x", "y") for i in range(300, 380)]  # one vector many times
    rows += [(400, None, 1, None, None), (410, rows[0][1], None, None, None), (None, rows[0][1], 1, None, None),
             (420, [3, 4, 5], 1, None, None), (430, [], 2, None, None), (440, [10 ** 8] * 25, 3, None, None)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, block_rows=block_rows)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == by_all_pairs(rows)
    assert len(got) > 1000


def test_nothing_to_find(spark):
    rows = spark.createDataFrame([(0, [1, 2], 1, "", ""), (1, [1, 2], 2, "", "")], SCHEMA)
    assert hard_negatives(rows, F.col("vec_id") == 0).count() == 0
    assert hard_negatives(rows.limit(0), F.col("vec_id") == 0).count() == 0


def test_scores_are_inner_products():
    rng = np.random.default_rng(2)
    for low, high in ((-300, 300), (0, 2), (-(1 << 27), 1 << 27)):
        a, b = rng.integers(low, high, (7, 21)), rng.integers(low, high, (50, 21))
        assert (BitPlanes(b).scores(a) == a @ b.T).all()


def test_whole_vectors(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([float("nan")],), ([float("-inf")],), (None,), ([],)]
    df = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in df.select(whole_vectors(F.col("v"), 256)).collect()] == [[128, -1], None, None, None, None, []]
