"""One stored profile for each sender, brought up to date by each batch without its earlier transactions.

A profile holds statistics that can be merged: counts, sums, and squared deviations from the mean. The profiles of
two sets of rows merge into those of both together, in any order and however the rows were divided (but for the last digits of
sums). So a batch costs one aggregation of its own rows and one join with the profiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.columns import log_amount
from fraudlens.sources.stored import VersionedTable

#: ``n`` is the number of log amounts that are not NULL, ``m2`` the sum of their squared deviations from the mean.
PROFILE = ["nameOrig", "tx_count", "n", "total", "m2", "low", "high", "last_step"]


def summarize_senders(rows: DataFrame) -> DataFrame:
    """The profiles (see ``PROFILE``) of the given rows alone; rows without a sender are left out."""
    x = log_amount("amount")
    return rows.where(F.col("nameOrig").isNotNull()).groupBy("nameOrig").agg(
        F.count("*").alias("tx_count"), F.count(x).alias("n"), F.sum(x).alias("total"),
        F.coalesce(F.var_pop(x) * F.count(x), F.lit(0.0)).alias("m2"), F.min(x).alias("low"), F.max(x).alias("high"),
        F.max("step").cast("long").alias("last_step"))


def merge_profiles(a: DataFrame, b: DataFrame) -> DataFrame:
    """The profiles of the rows behind both tables together; senders in only one keep theirs."""
    a, b = a.alias("a"), b.alias("b")

    def both(name: str) -> tuple[Column, Column]:
        return F.col(f"a.{name}"), F.col(f"b.{name}")

    def added(name: str) -> Column:
        x, y = both(name)
        return F.coalesce(x + y, x, y).alias(name)

    (n, m), (total, other) = both("n"), both("total")
    apart = total / n - other / m  # NULL unless both have amounts
    between = F.coalesce(apart * apart * n * m / (n + m), F.lit(0.0))
    return a.join(b, F.col("a.nameOrig") == F.col("b.nameOrig"), "full").select(
        F.coalesce(*both("nameOrig")).alias("nameOrig"), added("tx_count"), added("n"), added("total"),
        (added("m2") + between).alias("m2"), F.least(*both("low")).alias("low"), F.greatest(*both("high")).alias("high"),
        F.greatest(*both("last_step")).alias("last_step"))


def update_profiles(store: VersionedTable, rows: DataFrame, batch: str) -> None:
    """Add a batch of transactions to the stored profiles; a batch that they already hold is not added again."""
    if store.has_taken(batch):
        return
    found, known = summarize_senders(rows), store.read()
    store.replace(found if known is None else merge_profiles(known, found), batch)


def sender_statistics(profiles: DataFrame) -> DataFrame:
    """What features need from the profiles: count, sum, mean and spread of log amounts, and the last step.

    The spread is the sample standard deviation, or 1 where there are fewer than two log amounts or all are equal.
    """
    spread = F.when((F.col("n") > 1) & (F.col("low") < F.col("high")), F.sqrt(F.col("m2") / (F.col("n") - 1)))
    return profiles.select(
        "nameOrig", "tx_count", F.col("total").alias("cum_amount_sent"),
        F.try_divide("total", "n").alias("sender_mean"), F.coalesce(F.nullif(spread, F.lit(0.0)), F.lit(1.0)).alias("sender_std"),
        "last_step")
