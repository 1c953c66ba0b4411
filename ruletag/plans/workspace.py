"""Where jobs write: a folder under the session's checkpoint directory.

The checkpoint directory (``spark.checkpoint.dir``) is the shared folder a cluster names
for reliable job output. Jobs create one fresh sub-folder per run. Only a local-mode
session without one gets a temporary folder on the local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, setting a local one only for local-mode sessions."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ruletag-checkpoints-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job."""
    return f"{checkpoint_root(spark)}/ruletag/{name}-{uuid.uuid4().hex[:12]}"
