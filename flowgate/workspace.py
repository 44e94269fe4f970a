"""Where jobs keep the files they make: a folder under the cluster's shared checkpoint dir.

The folder comes from the session (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``), which on a cluster names shared storage that
every executor and the driver can reach.  Nothing here falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session; an error when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to storage that the driver and every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path for one run of a job; nothing is created yet."""
    return f"{shared_root(spark)}/flowgate/{label}-{uuid.uuid4().hex}"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
