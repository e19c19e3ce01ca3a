"""Where jobs keep state: the shared checkpoint folder named by the session.

Streaming checkpoints and lineage-cutting tables go under ``spark.checkpoint.dir``,
which on a cluster names shared storage that survives the loss of any executor.
A local session without the setting gets a fresh temporary folder; a cluster
session without it is refused, since a machine-local folder would not survive.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="lastro-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}/run-{uuid.uuid4().hex}"


# Settings these jobs are written for.  AQE re-plans joins from measured sizes,
# coalesces small shuffle partitions and splits skewed ones; the shuffle partition
# count is a starting point that AQE coalesces, so it is sized for the largest
# stage, about 128 MB per partition.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 128 * 1024 * 1024, minimum: int = 8) -> int:
    """Initial shuffle partition count for a stage reading ``input_bytes``."""
    return max(minimum, -(-input_bytes // target_bytes))


def configure(builder, input_bytes: int | None = None):
    """Apply the recommended settings to a ``SparkSession.builder``."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if input_bytes is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes)))
    return builder
