"""Training the fraud classifier and reporting its hold-out quality.

The training job:

1. engineers the per-sender features and checkpoints them (they are read by the
   split, the fit and the evaluation);
2. splits them into a stratified, seeded 30% test set and training rows, and the
   training rows again into fitting and validation rows;
3. fits class weighting, the input encoding and the classifier on the fitting
   rows only, as one Spark ML pipeline;
4. tunes the probability threshold for the best F1 on the validation rows;
5. reports per-class quality and ROC area on the test rows;
6. saves the encoding and classifier as one ``PipelineModel`` with the threshold,
   the input columns and the gap fill beside it.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.errors import AnalysisException
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.model.boosting import NO_CUT, BinnedBoostedTrees
from fraudlens.model.encoding import ClassWeigher, FraudFeatureEncoder, class_weights
from fraudlens.model.forest import BinnedForest
from fraudlens.operators import metrics
from fraudlens.operators.features import exact_median_gap
from fraudlens.operators.sampling import stratified_split, stratified_subsample
from fraudlens.schema import CATEGORICAL_INPUTS, ID, LABEL, NUMERIC_INPUTS
from fraudlens.session import ensure_checkpoint_dir, materialize, tasks_for_passes

DEFAULT_THRESHOLD = 0.5


@dataclass
class BoostedTreeSettings:
    """Classifier settings; by default 100 trees, learning rate 0.1, depth 10."""
    max_iter: int = 100
    step_size: float = 0.1
    max_depth: int = 10
    subsampling_rate: float = 1.0
    feature_subset_strategy: str = "all"
    max_bins: int = 32
    seed: int = 42


@dataclass
class ModelMeta:
    """What scoring needs besides the pipeline."""
    threshold: float = DEFAULT_THRESHOLD
    input_columns: list[str] = field(default_factory=lambda: NUMERIC_INPUTS + CATEGORICAL_INPUTS)
    gap_fill: float = 0.0


def boosted_trees(settings: BoostedTreeSettings, label: str = LABEL) -> GBTClassifier:
    return GBTClassifier(
        featuresCol="features", labelCol=label, weightCol="weight",
        maxIter=settings.max_iter, stepSize=settings.step_size, maxDepth=settings.max_depth,
        subsamplingRate=settings.subsampling_rate,
        featureSubsetStrategy=settings.feature_subset_strategy, maxBins=settings.max_bins,
        seed=settings.seed, cacheNodeIds=False, checkpointInterval=10)


def binned_trees(settings: BoostedTreeSettings, label: str = LABEL) -> Estimator:
    """Boosted trees for inputs that are cut into bins already.

    Those that draw rows or inputs at random, or need more bins than a byte can number, are Spark ML's.
    """
    if settings.subsampling_rate != 1 or settings.feature_subset_strategy != "all" or settings.max_bins >= NO_CUT:
        return boosted_trees(settings, label)
    return BinnedBoostedTrees(labelCol=label, maxIter=settings.max_iter, maxDepth=settings.max_depth, stepSize=settings.step_size)


def fraud_probability(scored: DataFrame) -> DataFrame:
    """Add ``fraud_probability`` from the model's probability vector."""
    return scored.withColumn("fraud_probability", vector_to_array("probability")[1])


def sender_gap_median(df: DataFrame) -> float:
    """Exact median step gap between consecutive transactions of a sender (0 if none)."""
    rows = df.filter(F.col("nameOrig").isNotNull())
    value = exact_median_gap(rows, ["nameOrig"]).first()["_median"]
    return float(value) if value is not None else 0.0


def quality_report(scored: DataFrame, threshold: float, label: str = LABEL,
                   score: str = "fraud_probability") -> DataFrame:
    """Per-class support, precision, recall and F1 at ``threshold``, with ROC area."""
    pairs = scored.select(F.col(label).alias("label"), F.col(score).alias("score"))
    pairs = materialize(pairs)
    report = metrics.classification_report(metrics.confusion_matrix(pairs, threshold))
    auc = metrics.roc_auc(pairs).scalar()
    return (report.filter(F.col("row").isin("0", "1"))
            .select(F.col("row").cast("int").alias("label"), "support", "precision", "recall", "f1",
                    F.lit(float(threshold)).alias("threshold"), auc.alias("roc_auc")))


def tune_threshold(scored: DataFrame, label: str = LABEL, score: str = "fraud_probability") -> float:
    """Threshold with the best F1 (with the small constant) on the given rows."""
    pairs = scored.select(F.col(label).alias("label"), F.col(score).alias("score"))
    best = metrics.best_f1_threshold(metrics.pr_curve(pairs)).first()
    return float(best.threshold) if best is not None and best.f1 is not None else DEFAULT_THRESHOLD


@dataclass
class TrainingResult:
    model: PipelineModel
    meta: ModelMeta
    report: DataFrame


def split_rows(features: DataFrame, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """Engineered rows, checkpointed once, with the stratified test flag.

    The split itself is a broadcast join with the small bucket table, so each
    consumer (training rows, test rows) re-reads the checkpointed rows cheaply.
    """
    return stratified_split(materialize(features), test_size, seed=seed)


def model_columns(features: DataFrame, *more: str, label: str = LABEL,
                  inputs: Sequence[str] = (*NUMERIC_INPUTS, *CATEGORICAL_INPUTS)) -> DataFrame:
    """Only what splitting, training and testing read of engineered rows, and the columns ``more``; others are not worth storing."""
    return features.select(*[c for c in features.columns if c in {ID, label, *inputs, *more}])


def merge_equal_rows(encoded: DataFrame, label: str = LABEL) -> DataFrame:
    """One row for all rows with the same label and model input, with the sum of their weights, spread for many passes.

    Trees fitted to all rows, without drawing from them, learn the same from both. The order of rows does not depend on that of
    ``encoded``.
    """
    merged = materialize(encoded.groupBy(label, "weight", vector_to_array("features").alias("_input"))
                         .agg(F.count("*").alias("_rows")))
    keys = ["_input", label, "weight"]
    return merged.repartition(tasks_for_passes(merged), *keys).sortWithinPartitions(*keys).select(
        label, (F.col("weight") * F.col("_rows")).alias("weight"), array_to_vector("_input").alias("features"))


def fit_boosted_trees(train: DataFrame, settings: BoostedTreeSettings | None = None, validation_size: float = 0.2,
                      seed: int = 42, label: str = LABEL, negative_fraction: float | None = None,
                      numeric: Sequence[str] = NUMERIC_INPUTS,
                      categorical: Sequence[str] = CATEGORICAL_INPUTS) -> tuple[PipelineModel, float]:
    """The encoding with boosted trees, and the threshold tuned on a part of the training rows held back for it.

    Raises ValueError with the names of inputs that the rows lack, before anything is trained.
    ``negative_fraction`` is explained at :func:`train_boosted_trees`.
    """
    missing = [c for c in (*numeric, *categorical) if c not in train.columns]
    if missing:
        raise ValueError(f"the rows to train on lack the model inputs {missing}")
    settings = settings or BoostedTreeSettings()
    ensure_checkpoint_dir(train.sparkSession)
    parts = materialize(stratified_split(train, validation_size, seed=seed, salt="validation"))
    fit_rows = parts.filter(~F.col("is_test")).drop("is_test")
    valid_rows = parts.filter(F.col("is_test")).drop("is_test")
    if negative_fraction is not None:
        fit_rows = materialize(stratified_subsample(fit_rows, negative_fraction, label, seed=seed))

    encoding = Pipeline(stages=[
        ClassWeigher(labelCol=label, balance="positive"),
        FraudFeatureEncoder(numericCols=list(numeric), categoricalCols=list(categorical), labelCol=label,
                            maxBins=settings.max_bins)]).fit(parts.drop("is_test"))
    encoded = encoding.transform(fit_rows)
    if negative_fraction is not None:
        encoded = encoded.withColumn("weight", F.when(F.col(label) == 0, F.col("weight") / negative_fraction)
                                     .otherwise(F.col("weight")))
    if settings.subsampling_rate == 1:
        encoded = merge_equal_rows(encoded, label)
    else:
        encoded = encoded.repartition(tasks_for_passes(encoded))
    model = PipelineModel([encoding.stages[1], binned_trees(settings, label).fit(encoded)])
    return model, tune_threshold(fraud_probability(model.transform(valid_rows)), label)


def train_boosted_trees(features: DataFrame, raw_history: DataFrame | None = None,
                        settings: BoostedTreeSettings | None = None, test_size: float = 0.3,
                        validation_size: float = 0.2, seed: int = 42, label: str = LABEL,
                        negative_fraction: float | None = None,
                        numeric: Sequence[str] = NUMERIC_INPUTS,
                        categorical: Sequence[str] = CATEGORICAL_INPUTS, gap_fill: float = 0.0) -> TrainingResult:
    """Fit the encoding and boosted trees, tune the threshold, report on test rows.

    ``numeric`` and ``categorical`` name the columns of ``features`` that the model reads, for
    example with a destination's earlier frauds among them; rows to score must have them too.

    Each tree level is a pass over the fitting rows, so on very large tables pass
    ``negative_fraction`` to fit on every fraud and an exact seeded fraction of the
    other training rows, each weighing for those left out. Scaling and class weight are
    fitted on all training rows. Validation and test rows are never subsampled.

    The model keeps ``gap_fill`` for rows to score, or the median gap of ``raw_history`` if that is given.
    """
    split = split_rows(model_columns(features, label=label, inputs=[*numeric, *categorical]), test_size, seed)
    if raw_history is not None:
        gap_fill = sender_gap_median(raw_history)
    return train_on_split(split, gap_fill, settings=settings, validation_size=validation_size, seed=seed, label=label,
                          negative_fraction=negative_fraction, numeric=numeric, categorical=categorical)


def train_on_split(split: DataFrame, gap_fill: float = 0.0, label: str = LABEL, numeric: Sequence[str] = NUMERIC_INPUTS,
                   categorical: Sequence[str] = CATEGORICAL_INPUTS, **options) -> TrainingResult:
    """Train on the rows without ``is_test`` and report on those with it (for ``options`` see :func:`fit_boosted_trees`)."""
    train, test = (split.filter(F.col("is_test") == flag).drop("is_test") for flag in (False, True))
    model, threshold = fit_boosted_trees(train, label=label, numeric=numeric, categorical=categorical, **options)
    meta = ModelMeta(threshold=threshold, gap_fill=gap_fill, input_columns=[*numeric, *categorical])
    return TrainingResult(model, meta, quality_report(fraud_probability(model.transform(test)), threshold, label))


def train_random_forest(features: DataFrame, test_size: float = 0.3, seed: int = 42,
                        num_trees: int = 100, max_depth: int = 10, threshold: float = 0.5,
                        label: str = LABEL) -> DataFrame:
    """Random forest with balanced class weights ``n / (2 * n_class)`` on the same
    split and encoding; per-class test quality at ``threshold``."""
    ensure_checkpoint_dir(features.sparkSession)
    split = split_rows(model_columns(features, label=label), test_size, seed)
    train = materialize(split.filter(~F.col("is_test")).drop("is_test"))
    test = split.filter(F.col("is_test")).drop("is_test")
    weights = class_weights(train, label, "both")
    encoding = FraudFeatureEncoder(labelCol=label, maxBins=BoostedTreeSettings.max_bins).fit(train)
    merged = merge_equal_rows(encoding.transform(train).withColumn("weight", F.lit(1.0)), label)
    forest = BinnedForest(labelCol=label, classWeights=[weights[0], weights[1]], numTrees=num_trees, maxDepth=max_depth, seed=seed)
    model = PipelineModel([encoding, forest.fit(merged)])
    report = quality_report(fraud_probability(model.transform(test)), threshold, label)
    return report.drop("threshold")


def save_model(result: TrainingResult, path: str, overwrite: bool = False) -> None:
    """Save the pipeline and its metadata under ``path``; an existing model there is
    replaced only with ``overwrite``."""
    spark = SparkSession.builder.getOrCreate()  # threads that train side by side have no active session
    writer = result.model.write()
    (writer.overwrite() if overwrite else writer).save(posixpath.join(path, "pipeline"))
    meta = spark.createDataFrame([(json.dumps(asdict(result.meta)),)], "meta string")
    meta.coalesce(1).write.mode("overwrite" if overwrite else "errorifexists").text(
        posixpath.join(path, "meta"))


def register_model(spark: SparkSession, registry: str, path: str) -> None:
    """Append a saved model's path to an append-only registry table."""
    row = spark.createDataFrame([(path,)], "path string").withColumn(
        "saved_at", F.current_timestamp())
    row.coalesce(1).write.mode("append").parquet(registry)


def latest_model_path(spark: SparkSession, registry: str, within: str = "") -> str | None:
    """The most recently registered model path that begins with ``within``, or None without one."""
    try:
        row = spark.read.parquet(registry).where(F.col("path").startswith(within)).orderBy(F.col("saved_at").desc()).first()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row.path if row is not None else None


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, ModelMeta]:
    """Load a saved pipeline and its metadata once."""
    model = PipelineModel.load(posixpath.join(path, "pipeline"))
    text = spark.read.text(posixpath.join(path, "meta")).first()[0]
    return model, ModelMeta(**json.loads(text))
