"""Where jobs keep what they write.

Every job output lives under the shared folder the cluster names in
``spark.checkpoint.dir``, in a fresh sub-folder per call, so concurrent jobs
never collide and a lost executor can always re-read what a finished stage
wrote. Only a local session without that setting gets a private temporary
folder, set once for the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a temporary one only on a local
    master that has none."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        base = tempfile.mkdtemp(prefix="pregao-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one job's output."""
    return f"{shared_dir(spark)}/pregao/{name}-{uuid.uuid4().hex}"


def unique_table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Save a small intermediate table with ``checkpoint()`` in the shared
    checkpoint folder, so several later steps (scalar bounds, joins) read it
    instead of recomputing its lineage, and a lost executor re-reads it."""
    base = shared_dir(df.sparkSession)
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{base}/rdd-checkpoints")
    return df.checkpoint(eager=True)


def cluster_settings(input_bytes: int, cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for a job reading ``input_bytes`` on ``cores``
    cores: shuffle partitions so each holds about ``target_partition_bytes``
    (at least two waves of tasks), adaptive execution with skew splitting,
    and scan splits of the same size. Pass them to ``SparkSession.builder``.
    """
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
