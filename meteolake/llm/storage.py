"""Intermediate tables in the cluster's shared folder, which cut lineage and survive lost executors."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from meteolake.session import Folders, run_dir

CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def spent_shuffles_deleted(spark: SparkSession):
    """Let Spark delete each write's shuffle files as soon as it ends; the written table stands in for them."""
    before = spark.conf.get(CLEANUP_KEY, "false")
    spark.conf.set(CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP_KEY, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows once to a new folder and read them back from there."""
    spark, path = df.sparkSession, run_dir(df.sparkSession, name)
    with spent_shuffles_deleted(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """Intermediate tables that are deleted together once a result is stored without them."""

    def __init__(self, spark: SparkSession):
        self.folders = Folders(spark)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *failure) -> None:
        for path in list(self.folders.written):
            self.folders.remove(path)

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """Like the function ``stored``, for as long as the workspace is open."""
        path = run_dir(df.sparkSession, name)
        with spent_shuffles_deleted(df.sparkSession):
            self.folders.write(df, path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
