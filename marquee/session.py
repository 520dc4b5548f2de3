"""Where jobs keep the tables they write.

Jobs write their outputs (clean tables, quarantines, model stores, stream
progress) under a folder named after the run, inside the shared folder that the
cluster names in ``spark.checkpoint.dir``. On a cluster that setting must point
at shared storage; only a local session may fall back to a private folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing and the session runs in local mode, a fresh
    private folder is made and registered as the checkpoint folder, so that
    ``DataFrame.checkpoint()`` and the jobs agree on one place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs on a cluster")
    root = tempfile.mkdtemp(prefix="marquee-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder, unique to this call, under the shared storage root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{storage_root(spark)}/marquee/{label}-{stamp}-{uuid.uuid4().hex[:10]}"


def checkpointed(df):
    """``df.checkpoint()`` into the shared storage root, cutting the lineage.

    Used for small results that several later steps read (fitted model
    tables, translations read by both the scorer and the summariser), so
    they are computed once and a lost executor does not recompute the
    whole upstream plan.
    """
    storage_root(df.sparkSession)
    return df.checkpoint()
