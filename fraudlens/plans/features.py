"""Jobs over the per-sender history features of the labelled table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators.features import (
    engineer_features,
    sender_stats_carryover,
    sender_tx_count_hours,
)
from fraudlens.operators.sender_profiles import sender_statistics, update_profiles
from fraudlens.plans.tables import history, new_batch
from fraudlens.schema import TRANSACTION_COLUMNS
from fraudlens.session import job_folder
from fraudlens.sources.stored import VersionedTable


def loaded_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled table as loaded: legacy flag dropped, NaN as NULL."""
    df = history(spark, data_dir)
    return df.select(*[c for c in TRANSACTION_COLUMNS if c in df.columns],
                     *[c for c in df.columns if c not in TRANSACTION_COLUMNS])


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sender history features of every complete labelled transaction (window 6)."""
    return engineer_features(history(spark, data_dir), window_size=6)


def sender_outliers(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` transactions most unusual for their own sender: largest absolute
    z-score of the log amount against the sender's earlier transactions, ties to
    the smaller ``txn_id``."""
    feats = history_features(spark, data_dir)
    top = feats.orderBy(F.abs("zscore_amount").desc(), F.col("txn_id").asc()).limit(k)
    return top.select("txn_id", "nameOrig", "step", "log_amount", "sender_mean",
                      "sender_std", "zscore_amount")


def hourly_sender_counts(spark: SparkSession, data_dir: str, hours: int = 6) -> DataFrame:
    """Per transaction, the sender's transactions in the last ``hours`` hours."""
    out = sender_tx_count_hours(history(spark, data_dir), hours)
    return out.select("txn_id", "nameOrig", "step", "tx_count_hours")


def carryover_sender_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry-over sender statistics: a sender's first row inherits the previous sender's."""
    return sender_stats_carryover(history(spark, data_dir))


def sender_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each sender from stored profiles of the history, updated by the new batch alone."""
    store = VersionedTable(spark, job_folder(spark, "sender_profiles", data_dir, uuid.uuid4().hex))
    update_profiles(store, history(spark, data_dir), "txns")
    update_profiles(store, new_batch(spark, data_dir), "new_txns")
    return sender_statistics(store.read())
