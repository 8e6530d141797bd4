"""Session settings and run folders shared by the jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Read zone-less logger clock text and compute calendar dates in UTC.

    Logger lines carry local clock readings that are to be taken as UTC, and all
    day and hour buckets are UTC, so the session zone is pinned.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints, or the session's warehouse if it names none.

    Either is storage that all executors reach; a temporary folder would not be.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_KEY, None) or spark.conf.get("spark.sql.warehouse.dir")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return found


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a stored job, under the checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), "meteolake-runs", f"{name}-{uuid.uuid4().hex[:12]}")


class Folders:
    """Tables written in this run, which alone it may remove once they are spent."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.written: set[str] = set()

    def write(self, df: DataFrame, path: str) -> None:
        df.write.mode("overwrite").parquet(path)
        self.written.add(path)

    def remove(self, path: str) -> None:
        """Delete a folder if this object wrote it; others are left alone."""
        if path in self.written:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
            self.written.remove(path)
