"""Profiling jobs over the labelled history ``txns``.

Each job loads the table (legacy flag dropped, NaN as NULL) and returns one
profile. ``profile_report`` runs the whole pass and writes every profile as a
Parquet table under the shared job folder.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.columns import hour_of_day
from fraudlens.operators import profile
from fraudlens.plans.features import loaded_history
from fraudlens.schema import MONEY_COLUMNS
from fraudlens.session import job_folder

SUMMARY_COLUMNS = ["txn_id", "step", *MONEY_COLUMNS, "isFraud"]
CORRELATION_COLUMNS = ["step", *MONEY_COLUMNS, "isFraud"]
LEAKAGE_CANDIDATES = ["step", *MONEY_COLUMNS, "is_balance_drained", "max_tx_amount"]


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in each column of the loaded history."""
    return profile.null_counts(loaded_history(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and the type of each column of the loaded history."""
    return profile.table_profile(loaded_history(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of every numeric column."""
    return profile.numeric_summary(loaded_history(spark, data_dir), SUMMARY_COLUMNS)


def numeric_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric summary with approximate quartiles, for very large tables."""
    return profile.numeric_summary(loaded_history(spark, data_dir), SUMMARY_COLUMNS, approx=True)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlation of the numeric columns, label included."""
    return profile.correlation_matrix(loaded_history(spark, data_dir), CORRELATION_COLUMNS)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per label value: the class imbalance."""
    return profile.class_counts(loaded_history(spark, data_dir))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions that repeat an earlier one in every column but the id."""
    return profile.duplicate_row_count(loaded_history(spark, data_dir))


def counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per type and label."""
    return profile.counts_by(loaded_history(spark, data_dir), ["type", "isFraud"])


def counts_by_party_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per sender-destination kind and label."""
    return profile.counts_by_party_type(loaded_history(spark, data_dir))


def counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per hour of day and label; pairs that do not occur give no row."""
    df = loaded_history(spark, data_dir).filter(F.col("step").isNotNull())
    return profile.counts_by(df.withColumn("hour", hour_of_day("step").cast("long")),
                             ["hour", "isFraud"])


def distinct_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct non-NULL steps of the history, the time axis of the weighting
    used by the step-weighted destination counts."""
    return loaded_history(spark, data_dir).select("step").filter(F.col("step").isNotNull()).distinct()


def hourly_fraud_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per hour of day and label, with each label's share of its hour."""
    return profile.hourly_class_share(loaded_history(spark, data_dir))


def class_mean_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and exact median of amount and balances per label."""
    return profile.class_mean_median(loaded_history(spark, data_dir))


def class_mean_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and approximate median of amount and balances per label."""
    return profile.class_mean_median(loaded_history(spark, data_dir), approx=True)


def repeat_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat destinations and senders among frauds."""
    return profile.repeat_accounts(loaded_history(spark, data_dir))


def top_fraud_destinations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The destinations that received the most frauds."""
    return profile.top_accounts(loaded_history(spark, data_dir), "nameDest", k)


def top_fraud_senders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The senders with the most frauds."""
    return profile.top_accounts(loaded_history(spark, data_dir), "nameOrig", k)


def account_concentration(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The senders and destinations carrying the largest shares of all transactions."""
    return profile.account_concentration(loaded_history(spark, data_dir), k)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of log-scaled money columns per label for cash-outs and transfers."""
    return profile.class_distribution(loaded_history(spark, data_dir))


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint histograms of each pair of log-scaled money columns per label."""
    return profile.pair_density(loaded_history(spark, data_dir))


def fraud_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per type and share of frauds that empty the sender's balance."""
    return profile.fraud_rate_profile(loaded_history(spark, data_dir))


def leakage_screen(spark: SparkSession, data_dir: str, min_abs_corr: float = 0.5) -> DataFrame:
    """Candidate features that correlate too strongly with the label."""
    df = profile.flag_columns(loaded_history(spark, data_dir))
    return profile.leakage_screen(df, LEAKAGE_CANDIDATES, min_abs_corr)


def log10_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base-10 log of one plus amount and each balance, per transaction."""
    df = profile.log10_columns(loaded_history(spark, data_dir))
    return df.select("txn_id", *[f"log10_{c}" for c in MONEY_COLUMNS])


def balance_drained_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose amount equals the sender's whole opening balance."""
    df = profile.flag_columns(loaded_history(spark, data_dir))
    return df.select("txn_id", "is_balance_drained")


def max_amount_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions that move exactly the per-transaction limit."""
    df = profile.flag_columns(loaded_history(spark, data_dir))
    return df.select("txn_id", "max_tx_amount")


def profile_tables(df: DataFrame) -> dict[str, DataFrame]:
    """Every profile of one loaded table, by name."""
    flagged = profile.flag_columns(df)
    return {
        "table_profile": profile.table_profile(df),
        "null_counts": profile.null_counts(df),
        "numeric_summary": profile.numeric_summary(df, SUMMARY_COLUMNS),
        "correlation_matrix": profile.correlation_matrix(df, CORRELATION_COLUMNS),
        "class_counts": profile.class_counts(df),
        "duplicate_row_count": profile.duplicate_row_count(df),
        "counts_by_type": profile.counts_by(df, ["type", "isFraud"]),
        "class_mean_median": profile.class_mean_median(df),
        "class_distribution": profile.class_distribution(df),
        "pair_density": profile.pair_density(df),
        "hourly_fraud_share": profile.hourly_class_share(df),
        "counts_by_party_type": profile.counts_by_party_type(df),
        "repeat_accounts": profile.repeat_accounts(df),
        "top_fraud_destinations": profile.top_accounts(df, "nameDest"),
        "top_fraud_senders": profile.top_accounts(df, "nameOrig"),
        "account_concentration": profile.account_concentration(df),
        "fraud_rate_profile": profile.fraud_rate_profile(df),
        "leakage_screen": profile.leakage_screen(flagged, LEAKAGE_CANDIDATES),
    }


def write_profile_report(df: DataFrame, out_dir: str) -> DataFrame:
    """Write every profile of ``df`` as Parquet under ``out_dir``, which must not
    hold them yet; return an index of (table_name, path, row_count)."""
    spark = df.sparkSession
    index = []
    for name, table in profile_tables(df).items():
        path = posixpath.join(out_dir, name)
        table.write.parquet(path)
        index.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(index, "table_name string, path string, row_count long")


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole profiling pass over the history, written as a set of result tables."""
    out_dir = job_folder(spark, "profile_report", data_dir, uuid.uuid4().hex)
    return write_profile_report(loaded_history(spark, data_dir), out_dir).orderBy(
        F.col("table_name"))
