"""Session helpers: time zone, shared work folder, run folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Stored times are UTC wall-clock values without a zone; every conversion
    from epoch numbers must not depend on the machine's zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) keep the
        # checkpoint folder in their configuration only.
        return None


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Derived tables, stream checkpoints and lineage cuts live below it, so that
    any executor can read them after a task or executor is lost.  A local
    session with no such folder gets a fresh temporary one; on a cluster, where
    executors do not share temporary folders, a missing one is an error."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or _context_checkpoint_dir(spark)
    if not root:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tessera-")
    if _context_checkpoint_dir(spark) is None:
        try:
            spark.sparkContext.setCheckpointDir(root)
        except Exception:
            # Without a local SparkContext the configured folder is used as is.
            return root.rstrip("/")
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job below the shared work root."""
    return f"{work_root(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"


# Settings these jobs are planned for on a large cluster: adaptive execution
# sizes shuffle partitions at run time and splits skewed join partitions;
# scans read splits of a size that keeps a task's input in executor memory.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.dynamicPartitionPruning.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply the cluster settings to a session builder; ``shuffle_partitions``
    is the initial partition count before adaptive coalescing (size it to the
    largest shuffle divided by about 200 MB)."""
    for key, value in CLUSTER_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
