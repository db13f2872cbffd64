"""Sampling and splitting jobs over the labelled history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators.sampling import (
    kfold_assign,
    stratified_fraction,
    stratified_split,
    stratified_subsample,
    stratified_subsample_approx,
)
from fraudlens.plans.features import history_features, loaded_history
from fraudlens.schema import TRANSACTION_COLUMNS
from fraudlens.session import materialize

SEED = 42
TEST_SIZE = 0.3
TUNING_FRACTION = 0.1
FOLDS = 3


def subsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fraud plus exactly a seeded tenth of the non-fraud transactions."""
    return stratified_subsample(loaded_history(spark, data_dir), 0.1, seed=SEED).select(
        *TRANSACTION_COLUMNS)


def subsample_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fraud plus each non-fraud transaction kept with probability 0.1."""
    return stratified_subsample_approx(loaded_history(spark, data_dir), 0.1, seed=SEED).select(
        *TRANSACTION_COLUMNS)


def split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engineered history rows with the seeded stratified 30% test flag."""
    return stratified_split(materialize(history_features(spark, data_dir)), TEST_SIZE, seed=SEED)


def hold_out_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which engineered history rows are test rows."""
    return split_features(spark, data_dir).select("txn_id", "isFraud", "is_test")


def tuning_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engineered training rows of the tuning subset: a stratified, seeded tenth."""
    train = split_features(spark, data_dir).filter(~F.col("is_test"))
    return materialize(stratified_fraction(train, TUNING_FRACTION, seed=SEED, salt="tuning"))


def tuning_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and labels of the tuning subset."""
    return tuning_rows(spark, data_dir).select("txn_id", "isFraud")


def tuning_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three shuffled, unstratified cross-validation folds over the tuning subset."""
    return kfold_assign(tuning_subset(spark, data_dir), FOLDS, seed=SEED).select("txn_id", "fold")
