"""Where jobs keep checkpoints, state tables, archives and logs.

Everything lives under the shared folder the cluster names in `spark.checkpoint.dir`
(or the folder given to `SparkContext.setCheckpointDir`).  The library never invents
a machine-local folder: on a cluster that folder must be shared by all executors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach."
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the same run has made below one of `new_run_folder`'s."""
    if not path.startswith(f"{checkpoint_root(spark)}/tidemark/"):
        raise ValueError(f"not made by a run of this library: {path}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, so runs never overwrite each other."""
    return f"{checkpoint_root(spark)}/tidemark/{name}-{uuid.uuid4().hex[:12]}"
