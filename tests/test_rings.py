"""Connected components and fraud rings against a union of sets; the links are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fraudlens.operators import skew
from fraudlens.operators.components import connected_components
from fraudlens.operators.rings import fraud_rings


def by_union(links):
    ring = {}
    for a, b in links:
        for x in (a, b):
            if x is not None:
                ring.setdefault(x, {x})
        if a is not None and b is not None and ring[a] is not ring[b]:
            ring[a] |= ring[b]
            for x in ring[b]:
                ring[x] = ring[a]
    return ring


@pytest.fixture()
def links():
    rng = random.Random(6)
    out = [(f"n{rng.randint(0, 400)}", f"n{rng.randint(0, 400)}") for _ in range(230)]
    out += [(f"p{i:03}", f"p{i + 1:03}") for i in range(150)]  # a long path
    out += [("hub", f"h{i}") for i in range(300)] + [(f"h{i}", f"g{i}") for i in range(0, 300, 3)]
    return out + [("self", "self"), ("n1", None), (None, "alone"), (None, None), ("hub", "h1")]


@pytest.mark.parametrize("least_rows", [20, 10_000])
def test_components_equal_a_union(spark, links, least_rows, monkeypatch):
    monkeypatch.setattr(skew.join_lookup, "__defaults__", (least_rows,))
    df = spark.createDataFrame(links, "a string, b string")
    found = connected_components(df).collect()
    got = {r.node: r.component for r in found}
    want = {x: min(ring) for x, ring in by_union(links).items() if len(ring) > 1}
    assert len(found) == len(got) and got == want
    assert connected_components(df.limit(0)).count() == 0


def test_rings_count_each_fraud_once(spark, links):
    rng = random.Random(7)
    amounts = [rng.choice([1.5, 20.0, None, float("nan")]) for _ in links]
    rows = [(a, b, x, 1) for (a, b), x in zip(links, amounts)] + [("n1", "p000", 5.0, 0)]
    df = spark.createDataFrame(rows, "nameOrig string, nameDest string, amount double, isFraud int")
    ring = by_union(links)
    want = {}
    for account, members in ring.items():
        named = [x for (a, b), x in zip(links, amounts) if a in members or b in members]
        want[account] = (min(members), len(members), len(named), sum(x for x in named if x is not None and x == x))
    found = fraud_rings(df)
    assert found.columns == ["account", "ring_id", "ring_accounts", "ring_frauds", "ring_amount"]
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == want and found.count() == len(want)
    swapped = df.select(F.col("nameDest").alias("nameOrig"), F.col("nameOrig").alias("nameDest"), "amount", "isFraud")
    assert sorted(fraud_rings(swapped).collect()) == sorted(found.collect())
