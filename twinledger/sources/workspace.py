"""Shared working folders.

Jobs that publish tables or cut lineage write under the folder the cluster
names in ``spark.checkpoint.dir``, which every executor can reach.  When it
is unset and Spark runs in local mode, a fresh temporary folder is created
and set as the session's checkpoint folder; on a cluster an unset value is
an error, because a machine-local folder would not survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local folder only in local mode when unset."""
    conf = spark.sparkContext.getConf()
    current = spark.sparkContext.getCheckpointDir() or conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    master = conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="twinledger-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def unique_table_name(name: str) -> str:
    """A catalog table name that no other run uses."""
    return f"{name}_{uuid.uuid4().hex[:12]}"


def stage(spark: SparkSession, df):
    """Materialise ``df`` once in the shared folder and continue from the written copy.

    Used where a result feeds several branches of a plan: the branches read
    the copy instead of each recomputing (and reshuffling) the input, and a
    lost executor recomputes nothing upstream of it.
    """
    shared_dir(spark)
    return df.checkpoint(eager=True)
