"""Model jobs: input encoding views, training, tuning and batch scoring.

Each training run saves its model in a new folder under the shared
``spark.checkpoint.dir`` and appends it to a registry keyed by the table folder;
scoring jobs load the newest registered model (training one when there is none).
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.model import training, trials
from fraudlens.model.encoding import fit_levels, fit_scaling, onehot_slots, scaled_expr
from fraudlens.model.importance import input_importance
from fraudlens.model.scoring import score_transactions
from fraudlens.model.tuning import random_search
from fraudlens.operators.features import engineer_features
from fraudlens.operators.metrics import alert_summary
from fraudlens.operators.sampling import kfold_assign, stratified_fraction
from fraudlens.plans.features import history_features
from fraudlens.plans.tables import history, new_batch
from fraudlens.schema import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from fraudlens.session import job_folder, materialize

SEED = 42


def model_folder(spark: SparkSession, data_dir: str) -> str:
    """Folder holding this table folder's models and their registry."""
    return job_folder(spark, "fraud_model", data_dir)


def _registry(spark: SparkSession, data_dir: str) -> str:
    return posixpath.join(model_folder(spark, data_dir), "registry")


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(history_features(spark, data_dir))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven numeric model inputs centred and divided by population deviation."""
    df = _features(spark, data_dir)
    stats = fit_scaling(df, NUMERIC_INPUTS)
    return df.select("txn_id", *[scaled_expr(c, *stats[c]).alias(c) for c in NUMERIC_INPUTS])


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """type and tx_type one-hot, first level dropped, unknown levels all zero."""
    df = _features(spark, data_dir)
    levels = {c: fit_levels(df, c) for c in CATEGORICAL_INPUTS}
    return df.select("txn_id", *[
        F.array(*onehot_slots(c, levels[c])).cast("array<int>").alias(f"{c}_vec")
        for c in CATEGORICAL_INPUTS])


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model input vector per transaction, as an array of doubles."""
    df = _features(spark, data_dir)
    stats = fit_scaling(df, NUMERIC_INPUTS)
    levels = {c: fit_levels(df, c) for c in CATEGORICAL_INPUTS}
    parts = [scaled_expr(c, *stats[c]) for c in NUMERIC_INPUTS]
    for c in CATEGORICAL_INPUTS:
        parts += [s.cast("double") for s in onehot_slots(c, levels[c])]
    return df.select("txn_id", F.array(*parts).alias("features"))


def pca_features(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Projections of the scaled numeric inputs on their ``k`` leading principal axes."""
    df = _features(spark, data_dir)
    stats = fit_scaling(df, NUMERIC_INPUTS)
    scaled = df.select("txn_id", *[scaled_expr(c, *stats[c]).alias(c) for c in NUMERIC_INPUTS])
    vec = VectorAssembler(inputCols=NUMERIC_INPUTS, outputCol="_x").transform(scaled)
    model = PCA(k=k, inputCol="_x", outputCol="_pc").fit(vec)
    return model.transform(vec).select("txn_id", vector_to_array("_pc").alias("pc"))


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negatives over positives among the training rows of the stratified split."""
    split = training.split_rows(history_features(spark, data_dir), seed=SEED)
    out = split.filter(~F.col("is_test")).agg(
        F.count_if(F.col("isFraud") == 0).alias("n_neg"),
        F.count_if(F.col("isFraud") == 1).alias("n_pos"))
    return out.select("n_neg", "n_pos",
                      F.try_divide(F.col("n_neg"), F.col("n_pos")).cast("double").alias("scale_pos_weight"))


def keep_model(spark: SparkSession, data_dir: str, result: training.TrainingResult, kind: str) -> None:
    """Save a model in a new folder under ``kind`` as the one that scoring loads from now on."""
    path = posixpath.join(model_folder(spark, data_dir), kind, uuid.uuid4().hex)
    training.save_model(result, path)
    training.register_model(spark, _registry(spark, data_dir), path)


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted-tree classifier, save it, and report hold-out quality per class."""
    rows = history(spark, data_dir)
    gap = training.sender_gap_median(rows)
    result = training.train_boosted_trees(engineer_features(rows, gap_fill=gap), gap_fill=gap, seed=SEED)
    keep_model(spark, data_dir, result, "runs")
    return result.report


def trained_model(spark: SparkSession, data_dir: str, retrained: bool = True):
    """The saved model for this table folder, training it first when absent.

    With ``retrained=False``, the one trained on the history alone, also where a retrained model has replaced it.
    """
    within = "" if retrained else posixpath.join(model_folder(spark, data_dir), "runs")
    path = training.latest_model_path(spark, _registry(spark, data_dir), within)
    if path is None:
        train_fraud_model(spark, data_dir).collect()
        path = training.latest_model_path(spark, _registry(spark, data_dir), within)
    return training.load_model(spark, path)


def explain_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the saved model relies on each input, measured on the test rows of its split."""
    model, meta = trained_model(spark, data_dir, retrained=False)
    split = training.split_rows(history_features(spark, data_dir), seed=SEED)
    return input_importance(materialize(split.where("is_test")), model, meta, seed=SEED)


def tune_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random search of boosted-tree settings on a stratified tenth of the training rows."""
    split = training.split_rows(history_features(spark, data_dir), seed=SEED)
    train = split.filter(~F.col("is_test")).drop("is_test")
    subset = materialize(stratified_fraction(train, 0.1, seed=SEED, salt="tuning"))
    folded = materialize(kfold_assign(subset, 3, seed=SEED))
    return random_search(folded, n_folds=3, n_draws=10, seed=SEED, parallelism=8)


def score_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the unlabelled batch with the saved model and write the scored table."""
    model, meta = trained_model(spark, data_dir)
    scored = score_transactions(new_batch(spark, data_dir), model, meta)
    out = scored.select("txn_id", "step", "type", "amount", "nameOrig", "nameDest", "hour",
                        "tx_type", "log_amount", "tx_count_6hr", "cum_amount_sent",
                        "zscore_amount", "time_since_last_tx", "predicted_isFraud",
                        "fraud_probability")
    path = job_folder(spark, "scored_new_transactions", data_dir, uuid.uuid4().hex)
    out.write.parquet(path)
    return spark.read.parquet(path)


def scored_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts, alert rate and probabilities per hour step and type of the scored batch."""
    return alert_summary(score_new_transactions(spark, data_dir))


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest with balanced class weights; per-class test quality."""
    return training.train_random_forest(history_features(spark, data_dir), seed=SEED)


def backtest_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each week but the first, how well a model trained on the weeks before catches its frauds."""
    return trials.backtest(history(spark, data_dir), seed=SEED)


def compare_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out quality of the model with three lists of inputs; each model is saved with its list."""
    split = training.split_rows(history_features(spark, data_dir), seed=SEED)
    folder = job_folder(spark, "input_lists", data_dir, uuid.uuid4().hex)
    return trials.compare_inputs(
        materialize(trials.with_training_frauds(split)), seed=SEED,
        save=lambda name, result: training.save_model(result, posixpath.join(folder, name)))
