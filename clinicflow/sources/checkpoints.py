"""Intermediate results kept in the folder that driver and executors share."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Where none is set, a local session gets a temporary one; a cluster must
    name one in ``spark.checkpoint.dir``.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured is None and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def saved(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and keep them, so that neither later steps nor a lost executor compute them again."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()
