"""Where jobs write their tables: the shared checkpoint folder of the cluster.

Jobs that save results, cut lineage or keep streaming state write under the
folder named by ``spark.checkpoint.dir``, which a cluster points at shared
storage, so a lost executor never takes a result with it. Only a local
session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A local session without one gets a new folder of its own; any other
    session must name one, since executors cannot share a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_DIR_KEY)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="trendspark-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path for a table of this run under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def finished_tables(spark: SparkSession, folder: str) -> list[str]:
    """Names of the tables under a folder that were written to their end, in order; none if there is no such folder.

    A table whose job was cut off has no success mark, so it is never read.
    """
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(mark.getPath().getParent().getName() for mark in found or [])


def step_name(step: int, kind: str = "table") -> str:
    """A fresh name for what a numbered step writes; names sort by step, then by kind."""
    return f"{step:010d}-{kind}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut a plan's lineage with a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
