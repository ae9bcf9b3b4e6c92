"""Session settings the jobs rely on, read from the caller's SparkSession."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; jobs keep scratch output under it.

    It must be a location every executor can reach (HDFS, an object store, a shared mount).
    On a local-mode session (one machine) with the setting absent, a new folder under the
    system temp folder is used instead; on a cluster the setting is required.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a shared folder the cluster can reach"
            )
        root = tempfile.mkdtemp(prefix="hitflow-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name for this run under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/hitflow/{purpose}/{uuid.uuid4().hex}"
