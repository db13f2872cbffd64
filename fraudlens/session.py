"""Session settings and shared storage locations."""

from __future__ import annotations

import hashlib
import math
import posixpath

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins and
# partition counts at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "fraudlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that persist state (models, stream checkpoints, outputs) place it under
    this folder, which a cluster must name on storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` and ML checkpointing can use the shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(posixpath.join(root, "rdd"))
    return root


def job_folder(spark: SparkSession, kind: str, *parts: str) -> str:
    """A stable folder for one job's state, keyed by the job's inputs."""
    digest = hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:16]
    return posixpath.join(checkpoint_root(spark), "fraudlens", kind, digest)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used where a later step reads the same expensive rows more than once (counting
    then selecting); the rows survive the loss of the executors that computed them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


#: Rows of a task in work that passes over the same rows again and again: fewer cost more to start than to read, more fill its memory.
ROWS_OF_TASK = 25_000, 2_000_000


def tasks_for_passes(df: DataFrame, at_once: int = 1) -> int:
    """How many partitions suit ``df`` for an algorithm that passes over it many times, with a result from each task.

    One for each core, shared among ``at_once`` such jobs, as each further one costs its start and its result in every
    pass; fewer for small tables.
    """
    least, most = ROWS_OF_TASK
    n, cores = df.count(), df.sparkSession.sparkContext.defaultParallelism
    return max(1, min(max(2, cores // at_once), math.ceil(n / least)), math.ceil(n / most))
