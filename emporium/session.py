"""Session construction and shared storage locations."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC so date arithmetic on wall-clock
# timestamps never shifts, ANSI on (Spark 4 default), adaptive execution with
# skew-join splitting for the skewed seller, product and zip keys.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rank and quantile inputs are checkpointed; drop the files once unused.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# Target bytes per shuffle partition before adaptive coalescing.
SHUFFLE_BYTES_PER_PARTITION = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, cores: int) -> int:
    """Initial shuffle partitions for an input of ``input_bytes``: about
    256 MiB each, never fewer than twice the cores.  Adaptive execution
    coalesces small ones at runtime, so erring high is cheap."""
    return max(2 * cores, -(-input_bytes // SHUFFLE_BYTES_PER_PARTITION))


def build_session(master: str | None = None, app_name: str = "emporium",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and published tables.

    Uses the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a private folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="emporium-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, *parts: str) -> str:
    """Folder under the shared checkpoint area where jobs publish tables."""
    root = spark.conf.get("emporium.work.dir", None)
    if not root:
        base = checkpoint_dir(spark)
        # getCheckpointDir appends a per-application folder; publish beside it.
        root = os.path.join(os.path.dirname(base.rstrip("/")), "emporium")
    return os.path.join(root, *parts)
