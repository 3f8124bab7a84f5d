"""Session settings and the shared work folder.

Jobs that write (new snapshots, stream checkpoints, sinks) put their output
under the folder the cluster names in ``spark.checkpoint.dir``. Every run
takes a fresh sub-folder, so concurrent or repeated runs never collide and no
job ever writes over the data it reads.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_ROOT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """All times in the data are UTC; day and hour boundaries follow UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (session or cluster setting). Only a
    local-mode session without the setting gets a fresh local folder; on a
    cluster the setting is required, because executors must share the folder.
    """
    root = spark.conf.get(_ROOT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(_ROOT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {_ROOT_KEY} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tidewell-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder name for one run of ``job`` under the work root (created on first write)."""
    return f"{work_root(spark)}/tidewell/{job}/{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
