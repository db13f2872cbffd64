"""Locating and loading the tables a job reads."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from fraudlens.sources.transactions import load_transactions


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled history ``txns``, loaded and validated."""
    return load_transactions(spark, table_path(data_dir, "txns"))


def new_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unlabelled batch ``new_txns``."""
    return load_transactions(spark, table_path(data_dir, "new_txns"), require_label=False)


def inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """The physical lines of files delivered to the scoring folder."""
    return spark.read.parquet(table_path(data_dir, "inbox_lines"))
