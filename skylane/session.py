"""Session helpers: shared scratch folders and checkpoints."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    On a cluster this setting must point at storage every executor can reach, so a session without
    it is refused there. A session that runs on one machine only gets a fresh local folder.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[[^\]]*\])?", master):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors of {master} share")
        root = tempfile.mkdtemp(prefix="skylane-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint root, for one run of one job."""
    return f"{checkpoint_root(spark)}/skylane/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder and return the re-read copy.

    Used by iterative jobs so that a lost executor recomputes at most one iteration.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
