"""Joins that stay balanced when a few keys hold many of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this share of all rows is hot, so there are fewer than 1,000 hot keys.
HOT_SHARE = 1e-3


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, least_rows: int = 10_000) -> DataFrame:
    """Inner join with a table that has each ``key`` at most once.

    Entries for hot keys (more than ``HOT_SHARE`` of the rows, and ``least_rows``) are sent to every task, so rows with such
    a key stay where they are. All other rows are shuffled by the key. ``rows`` are read twice and should be stored.
    """
    total = rows.count()
    if total <= least_rows:
        return rows.join(lookup, key)
    sizes = rows.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") > max(least_rows, HOT_SHARE * total))
    hot = [r[0] for r in sizes.select(key).collect() if r[0] is not None]
    if not hot:
        return rows.join(lookup, key)
    is_hot = F.col(key).isin(hot)
    return rows.where(is_hot).join(F.broadcast(lookup.where(is_hot)), key).unionByName(
        rows.where(~is_hot).join(lookup.where(~is_hot), key))
