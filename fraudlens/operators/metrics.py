"""Evaluation of a fraud score against the label.

All functions take a table of ``(label, score)`` rows, so they evaluate a model's
probabilities or any other score the same way. Curves need counts of rows at or
above each threshold, a running sum in descending score order; it is computed on
the distinct scores (ties collapse in a partial aggregate) with the range-sliced
running sum of ``fraudlens.operators.ordered``, never in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.operators.ordered import global_running_sum

F1_EPSILON = 1e-6


def _score_counts(scored: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    return (scored.filter(F.col(score).isNotNull())
            .groupBy(*by, F.col(score).alias("threshold"))
            .agg(F.count_if(F.col(label) == 1).alias("_pos"),
                 F.count_if(F.col(label) == 0).alias("_neg")))


def pr_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Precision and recall at every distinct score t, predicting positive when
    score >= t. recall is NULL when there are no positives."""
    counts = _score_counts(scored, label, score)
    cum = global_running_sum(counts, "threshold", ["_pos", "_neg"], descending=True)
    positives = scored.filter(F.col(score).isNotNull()).agg(
        F.count_if(F.col(label) == 1).alias("p")).scalar()
    tp, fp = F.col("_cum__pos"), F.col("_cum__neg")
    return cum.select(
        "threshold", tp.alias("tp"), fp.alias("fp"),
        F.try_divide(tp, tp + fp).cast("double").alias("precision"),
        F.when(positives > 0, tp / positives).alias("recall"))


def f1_column(precision: str = "precision", recall: str = "recall",
              epsilon: float = F1_EPSILON):
    p, r = F.col(precision), F.col(recall)
    return F.lit(2.0) * p * r / (p + r + F.lit(epsilon))


def best_f1_threshold(curve: DataFrame, epsilon: float = F1_EPSILON) -> DataFrame:
    """The curve point with the highest ``2PR / (P + R + epsilon)``; exact ties go to
    the lowest threshold. One row, or none for an empty curve."""
    scored = curve.withColumn("f1", f1_column(epsilon=epsilon))
    return (scored.orderBy(F.col("f1").desc_nulls_last(), F.col("threshold").asc()).limit(1)
            .select("threshold", "precision", "recall", "f1"))


def apply_threshold(scored: DataFrame, threshold: float, score: str = "score",
                    out: str = "predicted") -> DataFrame:
    """Add the predicted label: 1 when score >= threshold, 0 below, NULL without a score."""
    s = F.col(score)
    return scored.withColumn(out, F.when(s.isNotNull(), (s >= F.lit(threshold)).cast("int")))


def confusion_matrix(scored: DataFrame, threshold: float, label: str = "label",
                     score: str = "score") -> DataFrame:
    """Counts of (actual, predicted) for both labels, empty cells as 0."""
    rows = scored.filter(F.col(score).isNotNull())
    pred = (F.col(score) >= F.lit(threshold)).cast("int")
    cells = [F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                      F.count_if((F.col(label) == a) & (pred == p)).cast("long").alias("count"))
             for a in (0, 1) for p in (0, 1)]
    return rows.agg(F.array(*cells).alias("_c")).select(F.inline("_c"))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, and macro and weighted
    averages from a confusion table; zero denominators give 0."""
    c = {(a, p): F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("count"))
                       .otherwise(0)) for a in (0, 1) for p in (0, 1)}
    wide = confusion.agg(*[v.alias(f"c{a}{p}") for (a, p), v in c.items()])

    def ratio(num, den):
        return F.coalesce(F.try_divide(num, den).cast("double"), F.lit(0.0))

    cols = {}
    for k in (0, 1):
        o = 1 - k
        tp, fp, fn = F.col(f"c{k}{k}"), F.col(f"c{o}{k}"), F.col(f"c{k}{o}")
        cols[f"p{k}"] = ratio(tp, tp + fp)
        cols[f"r{k}"] = ratio(tp, tp + fn)
        cols[f"s{k}"] = tp + fn
    wide = wide.withColumns(cols)
    for k in (0, 1):
        p, r = F.col(f"p{k}"), F.col(f"r{k}")
        wide = wide.withColumn(f"f{k}", ratio(2 * p * r, p + r))
    total = F.col("s0") + F.col("s1")
    correct = F.col("c00") + F.col("c11")

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("long").alias("support"))

    def avg(x):
        return (F.col(f"{x}0") + F.col(f"{x}1")) / 2

    def wavg(x):
        return ratio(F.col(f"{x}0") * F.col("s0") + F.col(f"{x}1") * F.col("s1"), total)

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", F.lit(None), F.lit(None), ratio(correct, total), total),
        row("macro avg", avg("p"), avg("r"), avg("f"), total),
        row("weighted avg", wavg("p"), wavg("r"), wavg("f"), total),
    )
    return wide.select(F.inline(rows))


def _area(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """ROC area from the positives and negatives at each score and the positives above it.

    Numbers of pairs exceed whole-number types on large tables, so they are products of doubles.
    """
    pos, neg = F.col("_pos").cast("double"), F.col("_neg").cast("double")
    return counts.groupBy(*by).agg(F.try_divide(F.sum(neg * (F.col("_above") + 0.5 * pos)), F.sum(pos) * F.sum(neg)).alias("roc_auc"))


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC area: the share of (positive, negative) pairs where the positive
    scores higher, ties counting one half. NULL without both classes.

    One row, or one for each value of the columns ``by``, which are not NULL."""
    counts = _score_counts(scored, label, score, by)
    cum = global_running_sum(counts, "threshold", ["_pos"], descending=True, partition_cols=by)
    above = F.col("_cum__pos") - F.col("_pos")
    return _area(cum.select(*by, "_pos", "_neg", above.alias("_above")), by)


def roc_auc_approx(scored: DataFrame, label: str = "label", score: str = "score",
                   bins: int = 2000, relative_error: float = 1e-4) -> DataFrame:
    """ROC area from equal-frequency score bins.

    Bins come from approximate quantiles of the score, so each holds about
    ``1 / bins`` of the rows; pairs inside one bin count one half, which bounds the
    error by about ``1 / bins``. Two scans and a table of ``bins`` rows.
    """
    rows = scored.filter(F.col(score).isNotNull()).select(
        F.col(label).alias("_label"), F.col(score).cast("double").alias("_score"))
    probs = [i / bins for i in range(1, bins)]
    cuts = rows.approxQuantile("_score", probs, relative_error) if probs else []
    splits = [float("-inf"), *(sorted(set(cuts)) or [0.0]), float("inf")]
    binned = Bucketizer(splits=splits, inputCol="_score", outputCol="_bin").transform(rows)
    counts = binned.groupBy(F.col("_bin").alias("threshold")).agg(
        F.count_if(F.col("_label") == 1).alias("_pos"),
        F.count_if(F.col("_label") == 0).alias("_neg"))
    cum = global_running_sum(counts, "threshold", ["_pos"], descending=True, buckets=1)
    above = F.col("_cum__pos") - F.col("_pos")
    return _area(cum.select("_pos", "_neg", above.alias("_above")))


def alert_summary(scored: DataFrame, prediction: str = "predicted_isFraud",
                  probability: str = "fraud_probability",
                  keys: tuple[str, ...] = ("step", "type")) -> DataFrame:
    """Alerts per (step, type) of scored rows, to follow the model's flag rate over time.

    Columns: the keys, ``n_scored`` (rows with a prediction), ``n_alerts`` (predicted 1),
    ``alert_rate`` (alerts over scored rows, NULL when none were scored) and the mean and
    maximum probability. NULL keys form their own group. One grouped aggregation, so each
    task pre-aggregates its rows before the shuffle and only one row per key and task moves.
    """
    pred = F.col(prediction)
    n_scored = F.count(pred).alias("n_scored")
    n_alerts = F.count_if(pred == 1).cast("long").alias("n_alerts")
    out = scored.groupBy(*keys).agg(n_scored, n_alerts,
                                    F.avg(probability).alias("mean_probability"),
                                    F.max(probability).alias("max_probability"))
    rate = F.when(F.col("n_scored") > 0, F.col("n_alerts") / F.col("n_scored"))
    return out.select(*keys, "n_scored", "n_alerts", rate.alias("alert_rate"),
                      "mean_probability", "max_probability")
