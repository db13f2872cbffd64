"""Accounts that money from frauds can have reached, directly or through later transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.schema import LABEL
from fraudlens.session import materialize

#: Transactions by which an account passes money on.
PASSING_TYPES = ("TRANSFER", "CASH_OUT")
#: Accounts reached in one round are sent to every task only up to this many bytes; beyond, both sides are shuffled.
SENT_TO_ALL_BYTES = 32 << 20


def money_trail(rows: DataFrame, sent_to_all_bytes: int = SENT_TO_ALL_BYTES) -> DataFrame:
    """``(account, first_step, moves, passed_on)`` for each account that fraud money can have reached.

    A fraud brings money to its destination at its step. An account passes it on with every transfer or cash-out that it
    sends at that step or later. ``first_step`` is the earliest arrival and ``moves`` the length of the shortest chain, the
    fraud included. ``passed_on`` tells whether the account sent any such transaction from ``first_step`` on. Rows without a
    step are left out, and a missing name is no account.

    Each round follows the money by one transaction from the accounts whose earliest arrival has changed. Of their
    transactions only those before the former arrival are new, so every transaction is followed once overall.
    """
    timed = rows.where(F.col("step").isNotNull()).withColumn("step", F.col("step").cast("long"))
    passing = timed.where(F.col("type").isin(*PASSING_TYPES) & F.col("nameOrig").isNotNull())
    sent = materialize(passing.where(F.col("nameDest").isNotNull()).select("nameOrig", "nameDest", "step").distinct())
    reached = materialize(timed.where((F.col(LABEL) == 1) & F.col("nameDest").isNotNull())
                          .groupBy(F.col("nameDest").alias("account")).agg(F.min("step").alias("first_step"))
                          .select("account", "first_step", F.lit(1).cast("long").alias("moves"),
                                  F.lit(None).cast("long").alias("former"), F.lit(True).alias("earlier")))
    moves = 1
    while size := reached.where("earlier").agg(F.sum(F.octet_length("account") + 16)).first()[0]:
        moves += 1
        starts = reached.where("earlier").select("account", "first_step", "former")
        starts = F.broadcast(starts) if size <= sent_to_all_bytes else starts
        arrivals = sent.join(starts, (F.col("nameOrig") == F.col("account")) & (F.col("step") >= F.col("first_step"))
                             & (F.col("former").isNull() | (F.col("step") < F.col("former"))))
        arrivals = arrivals.groupBy("nameDest").agg(F.min("step").alias("arrival"))
        reached = materialize(reached.join(arrivals, F.col("account") == F.col("nameDest"), "full").select(
            F.coalesce("account", "nameDest").alias("account"), F.least("first_step", "arrival").alias("first_step"),
            F.coalesce("moves", F.lit(moves)).cast("long").alias("moves"), F.col("first_step").alias("former"),
            F.coalesce(F.col("arrival") < F.col("first_step"), F.col("first_step").isNull()).alias("earlier")))
    last = passing.groupBy("nameOrig").agg(F.max("step").alias("last_sent"))
    return reached.join(last, F.col("account") == F.col("nameOrig"), "left").select(
        "account", "first_step", "moves", F.coalesce(F.col("last_sent") >= F.col("first_step"), F.lit(False)).alias("passed_on"))
