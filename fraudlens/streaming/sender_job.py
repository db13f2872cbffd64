"""Judge each transaction that arrives in the scoring folder against all that its sender did before.

What is known of each sender is kept as a stored profile (``fraudlens.operators.sender_profiles``), which starts with the
history. Each micro-batch

1. takes the rows of accepted files whose transactions are new, each transaction once, numbered in the order of arrival;
2. compares every row with its sender's profile and the sender's earlier rows in the batch;
3. writes the judged rows as the batch's part of the result, and then adds them to the profiles.

The profiles name the batches that they hold. A batch that was interrupted is judged again from the same profiles and
replaces its own part; one that was finished is skipped. So restarts change no row. Files must be delivered in the order of ``arrived_at``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlens.functions.columns import log_amount
from fraudlens.operators.ordered import global_running_sum
from fraudlens.operators.sender_profiles import update_profiles
from fraudlens.operators.sender_scan import ordered_scan
from fraudlens.session import ensure_checkpoint_dir, materialize
from fraudlens.sources.inbox import file_status, parse_rows
from fraudlens.sources.stored import VersionedTable, read_stored

JUDGED_OUTPUT = ["txn_id", "source_file", "line_no", "nameOrig", "past_count", "log_amount", "sender_mean", "sender_std", "zscore_amount"]
_ARRIVAL = ["arrived_at", "source_file", "line_no"]
#: Ids of a batch are sent to every task up to this number (8 bytes each), so that the history is not shuffled.
IDS_SENT_TO_ALL = 1 << 20


def without_known(rows: DataFrame, known: DataFrame | None) -> DataFrame:
    """The stored ``rows`` whose ``txn_id`` is not in ``known``, of which only the ids are read."""
    if known is None:
        return rows
    ids = rows.select("txn_id")
    ids = F.broadcast(ids) if rows.count() <= IDS_SENT_TO_ALL else ids
    return rows.join(known.select("txn_id").join(ids, "txn_id", "left_semi"), "txn_id", "left_anti")


def judge(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each row with its sender's number of earlier transactions and the mean and spread of their log amounts.

    Earlier are those behind ``profiles``, and rows of the same sender that arrived before. The spread is 1 where fewer than two
    log amounts are known or all are equal; without any, the z-score is 0.
    """
    placed = global_running_sum(rows.withColumns({"log_amount": log_amount("amount"), "one": F.lit(1).cast("long"), "all": F.lit(0)}),
                                _ARRIVAL, ["one"])
    scanned = ordered_scan(placed, ["nameOrig"], "all", "_cum_one", "log_amount")
    past = profiles.select("nameOrig", "tx_count", "n", "total", "m2", "low", "high")
    joined = scanned.join(past, "nameOrig", "left")

    n, m = F.coalesce("n", F.lit(0)), F.col("_prior_n")
    before = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(F.try_divide("total", "n"))
    here, spread = F.col("_prior_mean"), F.coalesce("_prior_std", F.lit(0.0))
    equal = (spread == 0) & F.coalesce(F.col("low") == F.col("high"), F.lit(True)) & F.coalesce(before == here, F.lit(True))
    mean = F.when(equal, F.coalesce(before, here)).otherwise(
        (n * F.coalesce(before, F.lit(0.0)) + m * F.coalesce(here, F.lit(0.0))) / (n + m))
    apart = F.coalesce(before - here, F.lit(0.0))
    squares = F.coalesce("m2", F.lit(0.0)) + spread * spread * (m - 1) + apart * apart * n * m / F.greatest(n + m, F.lit(1))
    std = F.when((n + m > 1) & ~equal, F.nullif(F.sqrt(squares / (n + m - 1)), F.lit(0.0)))
    judged = joined.withColumns({
        "past_count": F.coalesce("tx_count", F.lit(0)) + F.col("_rn") - 1,
        "sender_mean": mean, "sender_std": F.coalesce(std, F.lit(1.0))})
    score = F.when(F.col("sender_mean").isNull(), 0.0).otherwise((F.col("log_amount") - F.col("sender_mean")) / F.col("sender_std"))
    return judged.withColumn("zscore_amount", score).select(*JUDGED_OUTPUT, "amount", "step")


class SenderJudge:
    """The work on each micro-batch; ``history`` are the labelled transactions, read once into the profiles."""

    def __init__(self, history: DataFrame, out_dir: str, folder: str = "incoming"):
        self.history, self.folder = history, folder
        self.store = VersionedTable(history.sparkSession, posixpath.join(out_dir, "profiles"))
        self.path = posixpath.join(out_dir, "judged")
        update_profiles(self.store, history, "history")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        name, spark = f"batch {batch_id}", self.history.sparkSession
        if self.store.has_taken(name):
            return
        lines = materialize(batch)
        rows = parse_rows(lines, file_status(lines, self.folder), every_delivery=True)
        rows = rows.where(F.col("txn_id").isNotNull() & F.col("nameOrig").isNotNull())
        kept = ["txn_id", "nameOrig", "amount", "step", *_ARRIVAL]
        rows = materialize(rows.groupBy(F.col("txn_id").alias("id")).agg(F.min_by(F.struct(*kept), F.struct(*_ARRIVAL)).alias("row")).select("row.*"))
        judged = read_stored(spark, self.path)
        earlier = judged.where(F.col("batch_id") != str(batch_id)) if judged is not None else None
        rows = without_known(materialize(without_known(rows, self.history)), earlier)
        (judge(rows, self.store.read()).withColumn("batch_id", F.lit(str(batch_id))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.path))
        update_profiles(self.store, spark.read.parquet(self.path).where(F.col("batch_id") == str(batch_id)), name)


def start_sender_job(lines: DataFrame, history: DataFrame, out_dir: str, folder: str = "incoming",
                     available_now: bool = False, processing_time: str = "30 seconds") -> StreamingQuery:
    """Start the job over a streaming frame of inbox lines; ``out_dir`` keeps its state and result from run to run."""
    ensure_checkpoint_dir(history.sparkSession)
    writer = lines.writeStream.foreachBatch(SenderJudge(history, out_dir, folder)).option(
        "checkpointLocation", posixpath.join(out_dir, "checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def read_judged(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row for each new transaction judged so far."""
    return spark.read.parquet(posixpath.join(out_dir, "judged")).select(*JUDGED_OUTPUT)
