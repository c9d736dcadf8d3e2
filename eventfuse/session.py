"""Session settings and the shared folder that jobs write sinks and checkpoints into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CONF_CHECKPOINT_DIR = "spark.checkpoint.dir"


def build_session(master: str | None = None, app: str = "eventfuse", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings these jobs assume: UTC, AQE with skew handling, no UI."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from `spark.checkpoint.dir`.

    When the setting is missing on a local-mode session (development and tests), a fresh
    local folder is created and set so that later calls reuse it. On a cluster the setting
    is required, since a machine-local folder would not survive the loss of an executor.
    """
    d = spark.conf.get(CONF_CHECKPOINT_DIR, None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CONF_CHECKPOINT_DIR} to a shared folder for this cluster")
        d = tempfile.mkdtemp(prefix="eventfuse-")
        spark.conf.set(CONF_CHECKPOINT_DIR, d)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job` under the shared folder; never reused."""
    return os.path.join(shared_dir(spark), "runs", f"{job}-{uuid.uuid4().hex}")
