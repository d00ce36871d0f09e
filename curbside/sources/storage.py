"""Where jobs keep the tables they write during a run.

Jobs that write intermediate or result tables put them under the shared
folder the cluster names in ``spark.checkpoint.dir``, so that every executor
can read them and lineage can be cut there. Each run takes a new sub-folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class MissingWorkFolder(RuntimeError):
    """No shared folder is configured for tables written during a run."""


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        raise MissingWorkFolder("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
