"""Where jobs write: a folder under the session's shared checkpoint directory.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can
reach, and jobs that write tables, CSV folders or manifests put them there.
A local session without that setting gets a fresh scratch folder; a cluster
session without it is an error, because a machine-local folder is not
visible to executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set for local sessions when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="petrofold-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under :func:`shared_dir`."""
    return os.path.join(shared_dir(spark), "runs", job, uuid.uuid4().hex)
