"""Shared storage locations: the cluster's checkpoint folder and job scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    On a cluster it must be configured (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``); only a local session gets a fresh
    temporary folder when none is set.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="submetrics-checkpoint-")
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError("Set spark.checkpoint.dir to a shared folder before running this job")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows, for instance a
    numbering that must not change if an executor is lost and a stage reruns.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
