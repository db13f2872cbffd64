"""Sampling and splitting: exact sizes, repeatability, independence of partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from fraudlens.operators.sampling import (
    kfold_assign,
    stratified_fraction,
    stratified_split,
    stratified_subsample,
    stratified_subsample_approx,
)
from fraudlens.plans.features import loaded_history


def _half_even(x: float) -> int:
    return round(x)


def test_subsample_sizes_and_repeatability(spark, sf_small):
    df = loaded_history(spark, sf_small)
    n0 = df.filter("isFraud = 0").count()
    n1 = df.filter("isFraud = 1").count()
    a = stratified_subsample(df, 0.1)
    b = stratified_subsample(df.repartition(3), 0.1)
    ids_a = {r.txn_id for r in a.select("txn_id").collect()}
    ids_b = {r.txn_id for r in b.select("txn_id").collect()}
    assert ids_a == ids_b
    assert a.filter("isFraud = 1").count() == n1
    assert a.filter("isFraud = 0").count() == _half_even(0.1 * n0)


def test_subsample_small_buckets(spark, sf_small):
    df = loaded_history(spark, sf_small).filter("isFraud = 0")
    for bits in (1, 4, 16):
        from fraudlens.operators.sampling import rank_segments
        out = rank_segments(df, [], lambda n: F.array(F.lit(100), F.lit(1000)), 7, "t", bits=bits)
        counts = {r._segment: r["count"] for r in out.groupBy("_segment").count().collect()}
        assert counts[0] == 100 and counts[1] == 900


def test_subsample_errors(spark):
    df = spark.createDataFrame([Row(txn_id=1, isFraud=0), Row(txn_id=2, isFraud=0)])
    for frac in (0, 1.5):
        with pytest.raises(ValueError):
            stratified_subsample(df, frac)
    with pytest.raises(ValueError):
        stratified_subsample(df, 0.5, target_col="label")
    with pytest.raises(ValueError):
        stratified_subsample(df, 0.5)


def test_approx_subsample_size(spark, sf_small):
    df = loaded_history(spark, sf_small)
    n0 = df.filter("isFraud = 0").count()
    out = stratified_subsample_approx(df, 0.1)
    k = out.filter("isFraud = 0").count()
    assert abs(k - 0.1 * n0) <= 5 * (0.09 * n0) ** 0.5 + 1
    assert out.filter("isFraud = 1").count() == df.filter("isFraud = 1").count()
    again = stratified_subsample_approx(df.repartition(5), 0.1)
    assert sorted(r.txn_id for r in out.collect()) == sorted(r.txn_id for r in again.collect())


def test_split_is_exact_disjoint_and_complete(spark, sf_small):
    df = loaded_history(spark, sf_small)
    out = stratified_split(df, 0.3)
    assert out.count() == df.count()
    assert out.select("txn_id").distinct().count() == df.count()
    for label in (0, 1):
        n = df.filter(F.col("isFraud") == label).count()
        assert out.filter((F.col("isFraud") == label) & F.col("is_test")).count() == _half_even(0.3 * n)
    again = stratified_split(df.repartition(7), 0.3)
    a = {r.txn_id for r in out.filter("is_test").collect()}
    b = {r.txn_id for r in again.filter("is_test").collect()}
    assert a == b


def test_fraction_and_folds(spark, sf_small):
    df = loaded_history(spark, sf_small)
    sub = stratified_fraction(df, 0.1, salt="tuning")
    for label in (0, 1):
        n = df.filter(F.col("isFraud") == label).count()
        assert sub.filter(F.col("isFraud") == label).count() == _half_even(0.1 * n)
    n = sub.count()
    folds = kfold_assign(sub, 3)
    sizes = {r.fold: r["count"] for r in folds.groupBy("fold").count().collect()}
    assert sizes == {f: n // 3 + (1 if f < n % 3 else 0) for f in range(3)}
    assert folds.count() == n


def test_folds_with_odd_sizes(spark):
    for n in (1, 2, 7, 10):
        df = spark.range(1, n + 1).withColumnRenamed("id", "txn_id")
        folds = kfold_assign(df, 3)
        sizes = {r.fold: r["count"] for r in folds.groupBy("fold").count().collect()}
        want = {f: n // 3 + (1 if f < n % 3 else 0) for f in range(3)}
        assert sizes == {f: c for f, c in want.items() if c}
