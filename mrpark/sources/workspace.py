"""The shared work folder where jobs write intermediate and final tables.

On a cluster this is the folder named by ``spark.checkpoint.dir``, which every
executor can reach.  Only a local session without that setting gets a private
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The session's shared work folder (``spark.checkpoint.dir``)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="mrpark-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the work folder."""
    return f"{work_dir(spark)}/mrpark/{job}/{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, job: str, key: str) -> str:
    """A folder for ``job`` that a rerun with the same ``key`` finds again."""
    return f"{work_dir(spark)}/mrpark/{job}/{key}"
