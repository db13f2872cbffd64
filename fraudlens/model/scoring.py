"""Scoring transactions with a saved model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.model.training import ModelMeta, fraud_probability
from fraudlens.operators.features import engineer_features


def missing_inputs(df: DataFrame, meta: ModelMeta) -> list[str]:
    return [c for c in meta.input_columns if c not in df.columns]


def score_features(features: DataFrame, model: PipelineModel, meta: ModelMeta) -> DataFrame:
    """Append ``predicted_isFraud`` and ``fraud_probability`` to engineered rows.

    Raises ValueError naming the model inputs the rows lack instead of scoring."""
    missing = missing_inputs(features, meta)
    if missing:
        raise ValueError(f"Missing model input columns: {missing}")
    scored = fraud_probability(model.transform(features))
    predicted = (F.col("fraud_probability") >= F.lit(meta.threshold)).cast("int")
    return scored.select(*features.columns, predicted.alias("predicted_isFraud"),
                         "fraud_probability")


def score_transactions(rows: DataFrame, model: PipelineModel, meta: ModelMeta,
                       window_size: int = 6) -> DataFrame:
    """Engineer features of raw rows (no label needed), filling missing gaps with
    the model's saved gap fill, and score them."""
    features = engineer_features(rows, window_size, gap_fill=meta.gap_fill, require_label=False)
    return score_features(features, model, meta)
