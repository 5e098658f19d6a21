"""Shared work folders for materialised intermediate results and job state.

Jobs that must cut lineage or keep state write under the folder the cluster
names in ``spark.checkpoint.dir``: a shared file system every executor and
the driver can reach, so the data survives lost executors. The setting is
read from the session; only a local-mode session without it gets a fresh
temporary folder, the way tests run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up when a local session lacks one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getConf().get(CHECKPOINT_SETTING, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_SETTING} must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="ledgerline-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame reliably in the checkpoint folder.

    Later steps read the written data instead of recomputing the plan, and a
    lost executor does not lose it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_keys(keys: DataFrame) -> DataFrame:
    """Materialise a table of keys as Parquet files in the checkpoint folder.

    The planner knows the size of files. It broadcasts few keys, so that the
    wide rows they are joined with need no shuffle, and shuffles many.
    """
    folder = work_folder(keys.sparkSession, "keys")
    keys.write.parquet(folder)
    return keys.sparkSession.read.schema(keys.schema).parquet(folder)
