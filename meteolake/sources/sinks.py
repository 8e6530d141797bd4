"""Writing tables and logger-format text logs."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from meteolake.session import checkpoint_dir

# The header line of an exported station log.
LOG_HEADER = "Date,Time,Temperature,Humidity,Pressure"
CRLF = "\r\n"


def _balanced(df: DataFrame, partition_by) -> DataFrame:
    """Bring each folder's rows together; adaptive execution splits a large folder over several tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def save_runs(rows: DataFrame, save) -> None:
    """Call ``save(name, rows)`` in the tasks, once for each run of rows with the same ``_name``."""
    def run(batches):
        name, held = None, []
        for batch in batches:
            at = batch.schema.get_field_index("_name")
            runs, start = pc.run_end_encode(batch.column(at)), 0
            for found, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if held and found != name:
                    save(name, pa.Table.from_batches(held).drop_columns("_name"))
                    held = []
                name = found
                held.append(batch.slice(start, end - start))
                start = end
        if held:
            save(name, pa.Table.from_batches(held).drop_columns("_name"))
        yield pa.RecordBatch.from_pydict({"done": [True]})

    rows.mapInArrow(run, "done boolean").count()


def _mounted(spark: SparkSession, path: str) -> str | None:
    """The plain path of a folder on a mounted file system, or ``None`` for other storage."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = folder.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(folder).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def write_small_folders(df: DataFrame, path: str, partition_by) -> None:
    """Like :func:`write_table`, for tables with very many small folders named by numbers and dates.

    On mounted file systems, Hadoop's local writer starts several processes for each file
    to set its permissions, which takes far longer than writing a day's readings. So
    tasks write the Parquet files there themselves. A file is named by its task
    and appears when it is whole, so a task that runs again replaces its own files.
    """
    folder = _mounted(df.sparkSession, path)
    if folder is None:
        return write_table(df, path, partition_by)

    def save(name: str, rows: pa.Table) -> None:
        task = TaskContext.get()
        target = os.path.join(folder, name)
        os.makedirs(target, exist_ok=True)
        unfinished = os.path.join(target, f".{task.taskAttemptId()}.parquet")
        pq.write_table(rows, unfinished)
        os.replace(unfinished, os.path.join(target, f"part-{task.partitionId():05d}.parquet"))

    parts = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))) for c in partition_by]
    named = _balanced(df, partition_by).withColumn("_name", F.concat_ws("/", *parts)).drop(*partition_by)
    empty = df.sparkSession.createDataFrame([], df.schema).write.partitionBy(*partition_by)
    # The old table goes first; the mark of success comes last.
    empty.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    save_runs(named.sortWithinPartitions("_name"), save)
    empty.mode("append").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(path)


def write_table(df: DataFrame, path: str, partition_by=()) -> None:
    """Replace the table at ``path`` with ``df`` as Parquet, partitioned on disk; ``df`` is computed once."""
    _balanced(df, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """Read a stored Parquet table, or ``None`` when nothing is stored there yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.parquet(path)
        if schema is None:
            df.schema  # resolve now so a missing path fails here
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def overwrite_partitions(df: DataFrame, path: str, partition_by, placed: bool = False) -> None:
    """Replace only the partitions of ``path`` that ``df`` holds rows for; ``placed`` rows already lie together by folder."""
    (
        (df if placed else _balanced(df, partition_by)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _log_rows(records: DataFrame, headed: DataFrame, keys) -> DataFrame:
    """Header rows for the keys in ``headed``, then every record, in log order."""
    header = headed.select(
        *keys,
        F.lit(0).alias("_part"),
        F.lit(None).cast("timestamp").alias("datetime"),
        F.lit(None).cast("bigint").alias("line_id"),
        F.lit(LOG_HEADER).alias("value"),
    )
    body = records.select(*keys, F.lit(1).alias("_part"), "datetime", "line_id", F.col("record").alias("value"))
    order = [*keys, "_part", "datetime", "line_id"]
    return header.unionByName(body).repartitionByRange(*order).sortWithinPartitions(*order)


def write_station_logs(records: DataFrame, path: str, keys=("station_id",)) -> None:
    """Write logger-format text logs: per station one header line, then its records, CRLF endings.

    ``records`` has ``station_id``, ``datetime``, ``line_id`` and ``record``. A
    header row is added per station ahead of its records; the rows are
    range-partitioned on (station, order), so a large station spans several
    ordered part files of one folder and only its first part starts with the
    header. Reading a station folder's files in name order gives its log.
    """
    rows = _log_rows(records, records.select(*keys).distinct(), keys)
    rows.select(*keys, "value").write.mode("overwrite").partitionBy(*keys).option("lineSep", CRLF).text(path)


SEEN_FOLDER = "_stations"


def append_station_logs(records: DataFrame, path: str, batch: str, keys=("station_id",)) -> None:
    """Append one batch of records to per-station logs, with a header only where a log is new.

    Each batch lands in ``<station>/batch=<batch>/`` beside the earlier ones, so
    reading a station's files in path order gives its whole log when batch
    labels sort in arrival order (such as ``20250601T1200``). The stations
    holding a log, with the batch that started each, are kept in a small table
    under ``_stations`` (hidden from the text folders). The batch's folders are
    replaced, not added to, so rerunning a batch after a failure rewrites the
    same rows, header decision included.
    """
    spark = records.sparkSession
    seen_path = f"{path.rstrip('/')}/{SEEN_FOLDER}"
    present = records.select(*keys).distinct()
    seen = read_table(spark, seen_path)
    if seen is None:
        headed = present
    else:
        first = seen.groupBy(*keys).agg(F.min("first_batch").alias("_first"))
        headed = present.join(first, list(keys), "left").where(
            F.col("_first").isNull() | (F.col("_first") == batch)
        ).select(*keys)
    checkpoint_dir(spark)
    headed = headed.checkpoint(eager=True)
    rows = _log_rows(records, headed, keys).withColumn("batch", F.lit(batch))
    (
        rows.select(*keys, "batch", "value").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys, "batch")
        .option("lineSep", CRLF)
        .text(path)
    )
    headed.withColumn("first_batch", F.lit(batch)).write.mode("append").parquet(seen_path)
