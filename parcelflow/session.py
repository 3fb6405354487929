"""Session helpers: building a session and finding shared work folders."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "parcelflow") -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution is on so that joins against small dimensions become
    broadcasts only after Spark has measured them, and skewed join partitions
    (one seller can hold a large share of all items) are split at run time.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write work tables need a shared folder"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/parcelflow/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_dir(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A fresh folder under the checkpoint root that is deleted at the end, also after a failure."""
    path = new_work_dir(spark, purpose)
    try:
        yield path
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
