"""Score every accepted file delivered to the scoring folder.

The job reads inbox lines as a stream (``fraudlens.sources.inbox``), and for each
micro-batch:

1. classifies every delivery and appends the verdicts, with the time of processing, to
   a status table and the rejected ones to a rejects table, both partitioned by batch
   id, so a replayed batch overwrites its own rows and nothing else;
2. parses the accepted files, computes each file's per-sender history features
   with the file as its own group (row windows are not allowed on streaming
   frames, and a file must not see another file's rows however files are
   batched), and fills missing gaps with the model's saved gap fill;
3. scores the rows and writes CSV with a header, partitioned by source file with
   dynamic partition overwrite: one output per source file, and a file delivered
   again replaces its earlier output;
4. adds one row for each delivery to a log, with the time of scoring and the numbers of
   rows scored and flagged.

Files present at start are processed first; the checkpoint lets a restarted job
resume. The log is written last, and deliveries in it are not processed again, so
they keep their row even if a batch is replayed or the checkpoint is lost. A file that fails the checks is listed and
skipped; it never stops the stream.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlens.model.scoring import score_features
from fraudlens.model.training import ModelMeta
from fraudlens.operators.features import engineer_features
from fraudlens.session import ensure_checkpoint_dir
from fraudlens.sources.inbox import DELIVERY, file_status, latest_accepted, parse_rows
from fraudlens.sources.stored import append_new, read_stored

# Columns a file may lack; a row is only dropped for a NULL in a column its file has.
OPTIONAL_COLUMNS = ["txn_id", "newbalanceOrig", "oldbalanceDest", "newbalanceDest", "isFraud"]

FEATURE_OUTPUT = [
    "source_file", "line_no", "txn_id", "step", "type", "amount", "nameOrig", "oldbalanceOrg",
    "nameDest", "hour", "tx_type", "log_amount", "tx_count_6hr", "cum_amount_sent", "sender_mean",
    "sender_std", "zscore_amount", "time_since_last_tx", "is_first_tx",
]

SCORED_OUTPUT = [
    "source_file", "line_no", "txn_id", "step", "type", "amount", "nameOrig", "nameDest", "hour",
    "tx_type", "log_amount", "tx_count_6hr", "cum_amount_sent", "zscore_amount",
    "time_since_last_tx", "isFraud", "predicted_isFraud", "fraud_probability",
]

PREDICTION_SCHEMA = (
    "line_no int, txn_id bigint, step bigint, type string, amount double, nameOrig string, "
    "nameDest string, hour bigint, tx_type string, log_amount double, tx_count_6hr bigint, "
    "cum_amount_sent double, zscore_amount double, time_since_last_tx double, isFraud int, "
    "predicted_isFraud int, fraud_probability double")


def file_features(parsed: DataFrame, window_size: int = 6, gap_fill: float | None = None,
                  optional: Sequence[str] = OPTIONAL_COLUMNS, file_keys: Sequence[str] = ("source_file",)) -> DataFrame:
    """Per-sender history features of each file taken alone; ``file_keys`` tell files apart.

    Rows are ordered by step, then line number; missing gaps take the file's own
    median gap unless ``gap_fill`` is given. A row is dropped for a NULL in any
    column except ``sender_mean`` and columns its file does not have.
    """
    feats = engineer_features(parsed, window_size, gap_fill=gap_fill, group_keys=list(file_keys),
                              tie="line_no", require_label=False,
                              keep_null_columns=[*optional, "_present", "arrived_at"])
    present_ok = [F.col(c).isNotNull() | ~F.array_contains("_present", c) for c in optional]
    for cond in present_ok:
        feats = feats.filter(cond)
    return feats


class InboxScorer:
    """The per-batch work of the scoring job, holding the model loaded once."""

    def __init__(self, model: PipelineModel | None, meta: ModelMeta | None, out_dir: str,
                 folder: str = "incoming", window_size: int = 6):
        self.model, self.meta = model, meta
        self.out_dir, self.folder, self.window_size = out_dir, folder, window_size

    @property
    def status_path(self) -> str:
        return posixpath.join(self.out_dir, "status")

    @property
    def rejects_path(self) -> str:
        return posixpath.join(self.out_dir, "rejects")

    @property
    def predictions_path(self) -> str:
        return posixpath.join(self.out_dir, "predictions")

    @property
    def log_path(self) -> str:
        return posixpath.join(self.out_dir, "log")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        logged = read_stored(batch.sparkSession, self.log_path)
        if logged is not None:
            batch = batch.join(logged.select(*DELIVERY), DELIVERY, "left_anti")
        batch = batch.persist()
        status = file_status(batch, self.folder).withColumns({
            "processed_at": F.current_timestamp(), "batch_id": F.lit(batch_id)}).persist()
        writer = status.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch_id").parquet(self.status_path)
        (status.filter(F.col("status") == "rejected").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(self.rejects_path))
        if self.model is not None:
            scored = self.score(batch, status).persist()
            self.write_predictions(scored, status)
            append_new(self.log_rows(scored, status), self.log_path, DELIVERY)
            scored.unpersist()
        status.unpersist()
        batch.unpersist()

    def score(self, batch: DataFrame, status: DataFrame) -> DataFrame:
        """The scored rows of every accepted delivery, each taken alone."""
        parsed = parse_rows(batch, status.drop("batch_id"), every_delivery=True)
        feats = file_features(parsed, self.window_size, gap_fill=self.meta.gap_fill, file_keys=["source_file", "arrived_at"])
        return score_features(feats, self.model, self.meta).select(*SCORED_OUTPUT, "arrived_at")

    def write_predictions(self, scored: DataFrame, status: DataFrame) -> None:
        """Write the predictions of the latest delivery of each path.

        A file without any complete row gets one blank row, which replaces the
        predictions of an earlier delivery; read_predictions leaves it out.
        """
        latest = latest_accepted(status).withColumnRenamed("file_path", "source_file")
        rows = latest.join(scored, ["source_file", "arrived_at"], "left").select(*SCORED_OUTPUT)
        (rows.repartition("source_file").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").option("header", True).option("lineSep", "\n")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .partitionBy("source_file").csv(self.predictions_path))

    def log_rows(self, scored: DataFrame, status: DataFrame) -> DataFrame:
        """One row for each delivery; the last three columns are NULL unless it was accepted."""
        counts = scored.groupBy(F.col("source_file").alias("file_path"), "arrived_at").agg(
            F.count("*").alias("scored_rows"), F.sum("predicted_isFraud").alias("flagged_rows"))
        accepted = F.col("status") == "accepted"
        return status.join(counts, DELIVERY, "left").select(
            *DELIVERY, "status", "data_rows",
            *[F.when(accepted, F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in ("scored_rows", "flagged_rows")],
            F.when(accepted, F.current_timestamp()).alias("scored_at"))


def start_inbox_job(spark: SparkSession, lines: DataFrame, out_dir: str,
                    model: PipelineModel | None = None, meta: ModelMeta | None = None,
                    folder: str = "incoming", available_now: bool = False,
                    processing_time: str = "30 seconds") -> StreamingQuery:
    """Start the job over a streaming frame of inbox lines.

    Without a model it only classifies files. ``available_now`` processes what is
    present and stops, which suits scheduled runs and tests; otherwise it polls.
    """
    ensure_checkpoint_dir(spark)
    scorer = InboxScorer(model, meta, out_dir, folder)
    writer = (lines.writeStream.foreachBatch(scorer)
              .option("checkpointLocation", posixpath.join(out_dir, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()


def read_status(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(out_dir, "status")).drop("batch_id")


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(out_dir, "rejects")).drop("batch_id")


def read_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row for each file that was delivered, however often the job was restarted."""
    return spark.read.parquet(posixpath.join(out_dir, "log"))


def read_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    path = posixpath.join(out_dir, "predictions")
    df = (spark.read.schema(PREDICTION_SCHEMA + ", source_file string").option("header", True)
          .option("lineSep", "\n").csv(path))
    return df.filter(F.col("fraud_probability").isNotNull()).select(*SCORED_OUTPUT)
