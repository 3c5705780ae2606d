"""Where jobs keep their own files: output tables, commit tables, checkpoints.

Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir``, so that any executor, and a restarted driver, can
reach it. Only a session without that setting (a local run or a test) gets a
fresh folder of its own.
"""

from __future__ import annotations

import logging
import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up when it is missing.

    Read from ``spark.checkpoint.dir`` (or a folder already given to
    ``setCheckpointDir``). Without either, a local run gets a new temporary
    folder, registered as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="logcursor-")
        log.warning("spark.checkpoint.dir is unset; using %s (local runs only)", root)
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return posixpath.join(shared_root(spark).rstrip("/"), f"{job}-{uuid.uuid4().hex}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive lost executors, unlike local checkpoints.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
