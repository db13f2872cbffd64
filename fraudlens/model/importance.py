"""How much a fitted model relies on each of its inputs."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.model.training import ModelMeta, fraud_probability
from fraudlens.operators.metrics import roc_auc
from fraudlens.operators.ordered import global_lag
from fraudlens.schema import ID, LABEL


def input_importance(rows: DataFrame, model: PipelineModel, meta: ModelMeta, seed: int = 42) -> DataFrame:
    """What the ROC area on ``rows`` loses when the values of one input are shuffled among them; one row for each input.

    All rows are put into one random order, and each takes the input's value from the row before it, the first from the last.
    So each value is used once. All inputs are shuffled by one pass over the rows, and all variants are scored together.
    Areas are NULL if the rows lack a class.
    """
    names = meta.input_columns
    placed = rows.select(LABEL, F.struct(*names).alias("own"), F.struct(F.xxhash64(F.lit(seed), ID), ID).alias("place"))
    lagged = global_lag(placed, "place", ["own"])
    last = placed.agg(F.max_by("own", "place")).scalar()
    lagged = lagged.withColumn("other", F.coalesce("_lag_own", last))
    variants = [F.struct(F.lit("").alias("shuffled"), F.col("own").alias("row"))] + [
        F.struct(F.lit(c).alias("shuffled"), F.struct(*[F.col("other" if c == d else "own")[d].alias(d) for d in names]).alias("row"))
        for c in names]
    scored = fraud_probability(model.transform(
        lagged.select(LABEL, F.inline(F.array(*variants))).select(LABEL, "shuffled", "row.*")))
    areas = {r.shuffled: r.roc_auc for r in roc_auc(scored, LABEL, "fraud_probability", by=["shuffled"]).collect()}
    whole, n = areas.get(""), rows.count()
    return rows.sparkSession.createDataFrame(
        [(c, n, whole, areas.get(c), None if whole is None else whole - areas[c]) for c in names],
        "input string, test_rows long, roc_auc double, shuffled_roc_auc double, importance double")
