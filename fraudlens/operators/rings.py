"""Accounts linked by fraudulent transactions, as cases for investigators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.operators.components import connected_components
from fraudlens.operators.skew import join_lookup
from fraudlens.schema import LABEL
from fraudlens.session import materialize


def fraud_rings(rows: DataFrame) -> DataFrame:
    """``(account, ring_id, ring_accounts, ring_frauds, ring_amount)`` for each account that a fraud names.

    Sender and destination of a fraud belong to the same ring, and so do accounts linked through others. The ring is named after its
    smallest account. An account whose counterpart is unknown belongs to a ring too, if need be alone. Each fraud counts once,
    and missing amounts count as 0.
    """
    frauds = rows.where(F.col(LABEL) == 1)
    # Links and amounts of equal pairs are added up first, so busy pairs are one row from here on.
    pairs = materialize(frauds.groupBy("nameOrig", "nameDest").agg(
        F.count("*").alias("frauds"), F.sum(F.nanvl("amount", F.lit(None))).alias("amount")))
    found = connected_components(pairs, "nameOrig", "nameDest")
    accounts = pairs.select(F.explode(F.array("nameOrig", "nameDest")).alias("account")).where("account is not null").distinct()
    members = materialize(accounts.join(found.withColumnRenamed("node", "account"), "account", "left").select(
        "account", F.coalesce("component", "account").alias("ring_id")))
    by_account = pairs.groupBy(F.coalesce("nameOrig", "nameDest").alias("account")).agg(
        F.sum("frauds").alias("frauds"), F.sum("amount").alias("amount"))
    totals = members.join(by_account, "account", "left").groupBy("ring_id").agg(
        F.count("*").alias("ring_accounts"), F.sum("frauds").alias("ring_frauds"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("ring_amount"))
    return join_lookup(members, totals, "ring_id").select("account", "ring_id", "ring_accounts", "ring_frauds", "ring_amount")
