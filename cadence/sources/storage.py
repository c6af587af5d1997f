"""Where jobs keep their working data: stream checkpoints, staged and gold tables.

Work data lives under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor and a restarted Spark driver see the same
files.  A local session without the setting uses a folder under its warehouse directory,
and the setting is filled in for it; on a cluster its absence is an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_SUBDIR = "cadence"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set from the warehouse if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the Spark driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name``; nothing is ever reused by accident."""
    return f"{checkpoint_root(spark)}/{WORK_SUBDIR}/{name}/{uuid.uuid4().hex}"


def child_folders(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Sorted names of the folders under ``root`` that hold a path matching ``pattern`` (``folder/entry``)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{pattern}")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted({status.getPath().getParent().getName() for status in found or []})


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it to the reliable checkpoint folder.

    Used where several downstream aggregates reuse one expensive input, so a lost
    executor recomputes from the checkpoint rather than from the raw scan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
