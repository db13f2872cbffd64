"""Jobs for those who investigate frauds: where the money went, and what was written about it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import money_trail, threads
from fraudlens.plans.tables import history, table_path


def fraud_money_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account that money from a fraud can have reached, with the earliest step, to freeze it in time."""
    return money_trail.money_trail(history(spark, data_dir))


def message_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mail about disputed transactions as conversations, by what each message quotes."""
    return threads.message_threads(spark.read.parquet(table_path(data_dir, "messages")))
