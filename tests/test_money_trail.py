"""The trail of fraud money against a search along every chain; the transactions are made up for the tests."""

from __future__ import annotations

import random

import pytest

from fraudlens.operators.money_trail import money_trail

SCHEMA = "nameOrig string, nameDest string, step long, type string, isFraud int"


def by_chains(rows):
    """Follow each (account, step) by one more transaction until nothing new is found."""
    rows = [r for r in rows if r[2] is not None]
    sent = [r for r in rows if r[3] in ("TRANSFER", "CASH_OUT") and r[0] is not None]
    ends = {(r[1], r[2]) for r in rows if r[4] == 1 and r[1] is not None}
    moves, found, n = {}, set(), 0
    while ends - found:
        n += 1
        new = ends - found
        found |= new
        for account, _ in new:
            moves.setdefault(account, n)
        ends = {(r[1], r[2]) for a, s in new for r in sent if r[0] == a and r[2] >= s and r[1] is not None}
    first = {a: min(s for b, s in found if b == a) for a in moves}
    return {a: (first[a], moves[a], any(r[0] == a and r[2] >= first[a] for r in sent)) for a in moves}


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_trail_equals_a_search_of_all_chains(spark, limit):
    rng = random.Random(3)
    name = lambda: rng.choice([None, "", "a0 ", *[f"a{i}" for i in range(60)]])
    rows = [(name(), name(), rng.choice([None, *range(1, 40)]), rng.choice(["TRANSFER", "CASH_OUT", "PAYMENT", None]),
             rng.choice([0] * 40 + [1, None])) for _ in range(260)]
    # A long chain within one hour, and a short late way to its end.
    rows += [("thief", "p0", 5, "TRANSFER", 1)] + [(f"p{i}", f"p{i + 1}", 5, "TRANSFER", 0) for i in range(9)]
    rows += [("p0", "p9", 30, "CASH_OUT", 0), ("p9", None, 6, "CASH_OUT", 0), ("p9", "p9", 7, "TRANSFER", 0)]
    want = by_chains(rows)
    assert want["p9"] == (5, 2, True)
    df = spark.createDataFrame(rows, SCHEMA)
    found = money_trail(df, limit).collect()
    assert len(found) == len(want) and {r[0]: tuple(r)[1:] for r in found} == want
    assert sorted(money_trail(df.union(df), limit).collect()) == sorted(found)


def test_no_fraud_leaves_no_trail(spark):
    assert money_trail(spark.createDataFrame([("a", "b", 1, "TRANSFER", 0)], SCHEMA)).count() == 0
