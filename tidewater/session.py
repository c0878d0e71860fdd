"""Session settings the operators rely on, and where durable scratch data goes."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime options every job sets on the session it is given. Event times are
# epoch numbers rendered in UTC; AQE re-plans joins and coalesces partitions
# from measured shuffle sizes, and splits skewed join partitions.
RUNTIME_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}
#: Partitions a shuffle starts with, unless the session names more. Small ones are merged, but large ones
#: are never split, so with few of them a task's memory would grow with the input.
INITIAL_PARTITIONS = 400
_INITIAL = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime options the library expects and return the session."""
    for key, value in RUNTIME_OPTIONS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    if spark.conf.get(_INITIAL, None) is None:
        spark.conf.set(_INITIAL, str(max(INITIAL_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and intermediate tables.

    Read from ``spark.checkpoint.dir``. On a cluster it must be set to a folder
    every executor can reach; only a local-mode session without it gets a
    fresh folder under the system temporary directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    root = tempfile.mkdtemp(prefix="tidewater-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """The name of a new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
