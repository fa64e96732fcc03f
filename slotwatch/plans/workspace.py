"""Where jobs put the tables and files they write.

Jobs write under the cluster's shared checkpoint folder (the session setting
``spark.checkpoint.dir``, or the context's checkpoint directory), never under
a machine-local temporary folder. Only a local session with neither set gets
a fresh temporary folder registered as its checkpoint directory; on a cluster
that is an error, since executors could not share it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if configured:
        if not current.isDefined():
            # Set on the session after the context started: register it so
            # DataFrame checkpoints land there too.
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current.isDefined():
        return str(current.get()).rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="slotwatch-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    return str(current.get()).rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/slotwatch/{label}-{uuid.uuid4().hex[:12]}"
