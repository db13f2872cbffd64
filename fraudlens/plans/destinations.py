"""Destination fraud-history jobs: annotate new or historical transactions with
the frauds their destination received in the labelled history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators.destinations import (
    cashout_after_transfer,
    dest_fraud_history_asof,
    flag_repeat_destinations,
    fraud_count_as_written,
    sender_dest_pair_history,
    transfer_then_cashout,
)
from fraudlens.plans.features import loaded_history
from fraudlens.plans.tables import history, new_batch
from fraudlens.schema import TRANSACTION_COLUMNS

NEW_COLUMNS = [c for c in TRANSACTION_COLUMNS if c != "isFraud"]


def repeat_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """New transactions flagged when their destination received fraud in the history."""
    out = flag_repeat_destinations(new_batch(spark, data_dir), history(spark, data_dir))
    return out.select(*NEW_COLUMNS, "is_repeat_perpetrator", "fraud_count_orig")


def repeat_destinations_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination fraud counts of new transactions, each fraud weighted by the distinct
    history steps at or after it."""
    out = fraud_count_as_written(new_batch(spark, data_dir), history(spark, data_dir))
    return out.select("txn_id", "nameDest", "is_repeat_perpetrator", "fraud_count_orig")


def prior_destination_frauds(spark: SparkSession, data_dir: str) -> DataFrame:
    """For new transactions, frauds at the destination in hours strictly before."""
    out = dest_fraud_history_asof(new_batch(spark, data_dir), history(spark, data_dir))
    return out.select("txn_id", "step", "nameDest", "is_repeat_perpetrator", "prior_fraud_count")


def recent_destination_frauds(spark: SparkSession, data_dir: str, window_hours: int = 168) -> DataFrame:
    """For new transactions, frauds at the destination in the last ``window_hours`` before."""
    out = dest_fraud_history_asof(new_batch(spark, data_dir), history(spark, data_dir), window_hours=window_hours)
    return out.select("txn_id", "step", "nameDest", "is_repeat_perpetrator", "prior_fraud_count")


def prior_destination_frauds_in_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For history transactions, frauds at the destination in hours strictly before."""
    rows = loaded_history(spark, data_dir)
    out = dest_fraud_history_asof(rows, history(spark, data_dir))
    return out.select("txn_id", "step", "nameDest", "isFraud", "is_repeat_perpetrator",
                      "prior_fraud_count")


def transfers_then_cashouts(spark: SparkSession, data_dir: str, hours: int = 6) -> DataFrame:
    """Each history transfer with the same sender's cash-outs in the next hours."""
    out = transfer_then_cashout(loaded_history(spark, data_dir), hours)
    return out.select("txn_id", "step", "nameOrig", "amount", "isFraud", "next_cashout_step",
                      "cashouts_within", "same_amount_cashouts")


def cashouts_after_transfers(spark: SparkSession, data_dir: str, hours: int = 6) -> DataFrame:
    """Each history cash-out with the same sender's transfers in the previous hours."""
    out = cashout_after_transfer(loaded_history(spark, data_dir), hours)
    return out.select("txn_id", "step", "nameOrig", "amount", "isFraud", "last_transfer_step",
                      "transfers_within", "same_amount_transfers")


def pair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every history transaction, earlier transactions and frauds between the same
    sender and destination, a leak-free input for repeated drains."""
    rows = loaded_history(spark, data_dir)
    out = sender_dest_pair_history(rows, history(spark, data_dir))
    return out.select("txn_id", "step", "nameOrig", "nameDest", "isFraud", "prior_pair_txns",
                      "prior_pair_frauds")
