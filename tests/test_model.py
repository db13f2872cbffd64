"""Encoding, training, saving, scoring, PCA and tuning."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Row
from pyspark.sql import functions as F

from fraudlens.model import training
from fraudlens.model.encoding import FraudFeatureEncoder, fit_edges, fit_levels, fit_scaling, onehot_slots, scaled_expr
from fraudlens.operators.metrics import alert_summary
from fraudlens.plans import modeling
from fraudlens.plans.tables import history

SMALL = training.BoostedTreeSettings(max_iter=5, max_depth=3)


def test_scaling_worked_case(spark):
    df = spark.createDataFrame([Row(x=1.0, c=5.0), Row(x=2.0, c=5.0), Row(x=3.0, c=5.0)])
    stats = fit_scaling(df, ["x", "c"])
    out = [r for r in df.select(scaled_expr("x", *stats["x"]).alias("x"),
                                scaled_expr("c", *stats["c"]).alias("c")).collect()]
    assert [round(r.x, 6) for r in out] == [-1.224745, 0.0, 1.224745]
    assert [r.c for r in out] == [0.0, 0.0, 0.0]


def test_onehot_worked_case(spark):
    fit = spark.createDataFrame([Row(t="B"), Row(t="A"), Row(t="C"), Row(t=None)])
    levels = fit_levels(fit, "t")
    assert levels == ["A", "B", "C"]
    rows = spark.createDataFrame([Row(t=v) for v in ["A", "B", "C", "Z", None]])
    got = [r.v for r in rows.select(F.array(*onehot_slots("t", levels)).alias("v")).collect()]
    assert got == [[0, 0], [1, 0], [0, 1], [0, 0], [0, 0]]


def test_encoder_vector_layout(spark):
    # A quote inside a level checks that fitted statements escape it.
    df = spark.createDataFrame([Row(a=1.0, b=3.0, k="x'y"), Row(a=3.0, b=3.0, k="z")])
    model = FraudFeatureEncoder(numericCols=["a", "b"], categoricalCols=["k"]).fit(df)
    vecs = [r.v for r in model.transform(df).select(vector_to_array("features").alias("v")).collect()]
    assert vecs == [[-1.0, 0.0, 0.0], [1.0, 0.0, 1.0]]


def test_trees_learn_the_same_from_merged_rows(spark):
    # Made-up rows in uneven numbers, some of them with the same input and another label.
    draw = F.pmod(F.xxhash64("id"), F.lit(1000))
    rows = spark.range(2000).select(
        F.col("id").alias("txn_id"), F.floor(F.sqrt(draw / 3)).cast("double").alias("x"), F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("k"),
        ((draw > 700) & (F.col("id") % 7 > 0)).cast("int").alias("isFraud"), F.lit(2.0).alias("weight"))
    encoder = FraudFeatureEncoder(numericCols=["x"], categoricalCols=["k"], maxBins=32).fit(rows)
    encoded = encoder.transform(rows)
    merged = training.merge_equal_rows(encoded)
    assert merged.count() < 80 and merged.agg(F.sum("weight")).first()[0] == 4000.0
    trees = [training.boosted_trees(SMALL).fit(d).transform(encoded).select("txn_id", vector_to_array("probability")[1].alias("p"))
             for d in (encoded, merged)]
    a, b = ({r.txn_id: r.p for r in t.collect()} for t in trees)
    assert a == pytest.approx(b) and max(a.values()) > 0.8


def test_edges_follow_both_classes(spark):
    # Made-up values: frauds lie in the top thousandth, where quantiles of all rows would set one boundary at most.
    rows = spark.range(100_000).select(F.col("id").cast("double").alias("x"), (F.col("id") % 3).cast("double").alias("few"),
                                       (F.col("id") >= 99_900).cast("int").alias("isFraud"))
    edges = fit_edges(rows, ["x", "few"], "isFraud", 32)
    assert edges["few"] == [1.0, 2.0]
    assert len(edges["x"]) <= 31 and sum(e >= 99_900 for e in edges["x"]) == 15 and edges["x"] == sorted(set(edges["x"]))


def test_alert_summary_brute_force(spark):
    import pandas as pd
    rows = [  # includes a NULL step, a NULL type, a NULL prediction and a repeated row
        (1, "TRANSFER", 1, 0.9), (1, "TRANSFER", 0, 0.2), (1, "TRANSFER", 1, 0.9),
        (1, "CASH_OUT", 0, 0.1), (2, "CASH_OUT", None, None), (2, "CASH_OUT", 1, 0.7),
        (None, "PAYMENT", 0, 0.05), (3, None, 1, 0.99), (4, "DEBIT", None, None),
    ]
    df = spark.createDataFrame(rows, "step int, type string, predicted_isFraud int, "
                                     "fraud_probability double").repartition(3)
    got = alert_summary(df).toPandas()
    pdf = pd.DataFrame(rows, columns=["step", "type", "pred", "prob"])
    assert len(got) == len(pdf.groupby(["step", "type"], dropna=False))
    for (step, typ), g in pdf.groupby(["step", "type"], dropna=False):
        match = got[(got.step.isna() if pd.isna(step) else got.step == step)
                    & (got.type.isna() if pd.isna(typ) else got.type == typ)]
        assert len(match) == 1
        r = match.iloc[0]
        scored = g.pred.notna().sum()
        assert r.n_scored == scored and r.n_alerts == (g.pred == 1).sum()
        if scored:
            assert r.alert_rate == pytest.approx((g.pred == 1).sum() / scored)
            assert r.mean_probability == pytest.approx(g.prob.mean())
            assert r.max_probability == pytest.approx(g.prob.max())
        else:
            assert pd.isna(r.alert_rate) and pd.isna(r.mean_probability)


def test_pca_laws(spark, sf_tiny):
    pcs = np.array([r.pc for r in modeling.pca_features(spark, sf_tiny).collect()])
    scaled = np.array([[r[c] for c in r.__fields__[1:]]
                       for r in modeling.standard_scale(spark, sf_tiny).collect()])
    eig = np.sort(np.linalg.eigvalsh(np.cov(scaled, rowvar=False)))[::-1][:5]
    cov = np.cov(pcs, rowvar=False)
    assert np.allclose(np.diag(cov), eig, rtol=1e-6)
    assert np.allclose(cov - np.diag(np.diag(cov)), 0, atol=1e-6 * eig[0])


def test_standard_scale_laws(spark, sf_tiny):
    pdf = modeling.standard_scale(spark, sf_tiny).toPandas().drop(columns="txn_id")
    assert np.allclose(pdf.mean(), 0, atol=1e-9)
    assert all(abs(s - 1) < 1e-9 or s < 1e-12 for s in pdf.std(ddof=0))
