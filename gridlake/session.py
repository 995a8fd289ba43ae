"""Session helpers: where a job may write shared intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` for this session.

    Jobs that write intermediate tables (lakes built from raw inputs, stream
    checkpoints, lineage cuts) put them here, because every executor of a
    cluster can reach it.  The folder also becomes the checkpoint folder of
    ``DataFrame.checkpoint``.  A session on a single machine (a ``local``
    master, where every task shares one disk) without the setting gets a
    private folder of its own; a cluster session without it is an error,
    since a machine-local folder would not survive the loss of its machine.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridlake-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every "
                "executor can reach (for example an object-store or HDFS prefix)"
            )
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh, never-used folder below :func:`shared_dir` for one job run."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
