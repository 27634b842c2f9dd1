"""Output folders for jobs that write datasets before reading them back.

Jobs that must write (format conversion, compaction, stream sinks, lineage
cuts) place their output under the shared folder the cluster names in
``spark.checkpoint.dir``.  The setting is read from the running session; the
library never picks a machine-local folder on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder configured for checkpoints, without a trailing slash."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder on a shared file system "
            "(HDFS, S3, ...) that every executor can reach"
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder, unique to this call."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"
