"""Incremental jobs that keep stored tables current as new files and reports land.

Each batch works on its new input only, and on the dates that it touches:

1. new input = the batch minus what the processed-input log already lists;
2. parse the new files' lines and store their readings under (date, batch)
   folders of a readings store, replacing the batch's own folders;
3. recompute the touched dates in full from the stored readings (other date
   folders are pruned) and replace those dates of the table;
4. append the batch's ids to the processed-input log.

A date is always rebuilt from stored input, never from the table it replaces. So
a batch that stopped anywhere before step 4, even while the table was written, is
put right by running it again. A rerun of a finished batch changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from meteolake.operators import daily as D
from meteolake.operators import hourly as H
from meteolake.operators import rain as RN
from meteolake.operators import readings as R
from meteolake.plans.common import START
from meteolake.plans.ingest import READINGS_TABLE
from meteolake.session import checkpoint_dir, run_dir
from meteolake.sources import sinks, tables

FILES_LOG_SCHEMA = StructType([StructField("file_id", LongType(), False)])


def _processed(spark: SparkSession, store: str) -> DataFrame:
    found = sinks.read_table(spark, os.path.join(store, "processed"), FILES_LOG_SCHEMA)
    return found if found is not None else spark.createDataFrame([], FILES_LOG_SCHEMA)


def _record(spark: SparkSession, store: str, file_ids: DataFrame) -> None:
    file_ids.select(F.col("file_id").cast("bigint")).write.mode("append").parquet(
        os.path.join(store, "processed")
    )


READINGS_FOLDER = "readings"
READINGS_STORE = READINGS_TABLE + ", batch string"


BROADCAST_FILES = 4_000_000  # ids of new files that every executor may hold, about 200 MB


def _batch_label(new_files: DataFrame) -> tuple[str, int]:
    """A label fixed by the batch's set of files, so a rerun of the batch reuses it, and their number."""
    row = new_files.agg(
        F.count(F.lit(1)).alias("n"), F.min("file_id").alias("lo"),
        F.sum(F.xxhash64("file_id").cast("decimal(38,0)")).alias("h"),
    ).first()
    return f"{row['lo']}-{row['n']}-{abs(int(row['h'])) % (1 << 63):x}", row["n"]


def _new_lines(spark: SparkSession, store: str, batch_files: DataFrame, lines: DataFrame):
    """Add the readings of the batch's unprocessed files to the store.

    Returns the new files and every counted reading on the UTC dates that they
    touch, or ``None`` twice when no file is new.
    """
    processed = _processed(spark, store)
    checkpoint_dir(spark)
    new_files = (
        batch_files.select("file_id").distinct().join(processed, "file_id", "left_anti").checkpoint(eager=True)
    )
    if new_files.isEmpty():
        return None, None
    batch, n = _batch_label(new_files)
    # Spark doesn't know how small the checkpointed ids are, and would shuffle every line's text to them.
    fresh_lines = lines.join(F.broadcast(new_files) if n <= BROADCAST_FILES else new_files, "file_id", "left_semi")
    parsed = R.since(R.complete(R.coerce_readings(R.classify_lines(fresh_lines))), START)
    # Readings move once, to their date's folder; repeated lines meet there too.
    dated = R.reading_columns(parsed).withColumn("date", F.to_date("datetime")).repartition("date")
    fresh = dated.dropDuplicates(["date", "file_id", "line_id"]).withColumn("batch", F.lit(batch))
    readings_path = os.path.join(store, READINGS_FOLDER)
    sinks.overwrite_partitions(fresh, readings_path, ("date", "batch"), placed=True)
    stored = spark.read.schema(READINGS_STORE).parquet(readings_path)
    own = F.col("batch") == batch
    touched = _on_dates(stored, stored.where(own))
    # A stopped batch may have left readings under another label; its lines count
    # only once their files are processed, and then once. The batch's own readings
    # need neither check, so tasks can sum them up before anything is shuffled.
    earlier = touched.where(~own).join(processed, "file_id", "left_semi").dropDuplicates(["line_id"])
    return new_files, R.reading_columns(touched.where(own)).union(R.reading_columns(earlier))


def _on_dates(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The stored rows on the dates of the new ones.

    Dates are bounded by the calendar, not by the data, and as literals they
    prune the store's date folders at planning time.
    """
    dates = [r["date"] for r in new.select("date").distinct().collect()]
    return stored.where(F.col("date").isin(dates) if dates else F.lit(False))


HOURLY_TABLE_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "station_id", "type": "long", "nullable": True, "metadata": {}},
            {"name": "datetime", "type": "timestamp", "nullable": True, "metadata": {}},
            {"name": "date", "type": "date", "nullable": True, "metadata": {}},
            {"name": "hour", "type": "integer", "nullable": True, "metadata": {}},
            {"name": "temp", "type": "double", "nullable": True, "metadata": {}},
            {"name": "humid", "type": "double", "nullable": True, "metadata": {}},
            {"name": "pressure", "type": "double", "nullable": True, "metadata": {}},
        ],
    }
)

DAILY_TABLE_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [{"name": "station_id", "type": "long", "nullable": True, "metadata": {}},
                   {"name": "date", "type": "date", "nullable": True, "metadata": {}}]
        + [{"name": c, "type": "double", "nullable": True, "metadata": {}}
           for c in ("tmean", "hmean", "pmean", "pmax", "pmin", "pvar")],
    }
)


def _upsert(spark: SparkSession, store: str, batch_files: DataFrame, lines: DataFrame, summary) -> bool:
    new_files, readings = _new_lines(spark, store, batch_files, lines)
    if new_files is None:
        return False
    sinks.overwrite_partitions(summary(readings), os.path.join(store, "table"), ("date",))
    _record(spark, store, new_files)
    return True


def upsert_hourly(spark: SparkSession, store: str, batch_files: DataFrame, lines: DataFrame) -> bool:
    """Merge one batch of files into the stored hourly trimmed-mean table.

    Returns False when the batch held no unprocessed file.
    """
    return _upsert(spark, store, batch_files, lines, H.hourly_trimmed_mean)


def upsert_daily(spark: SparkSession, store: str, batch_files: DataFrame, lines: DataFrame) -> bool:
    """Merge one batch of files into the stored daily summary table."""
    return _upsert(spark, store, batch_files, lines, lambda readings: D.daily_summary(H.hourly_trimmed_mean(readings)))


LABEL_TABLE_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "station_id", "type": "long", "nullable": True, "metadata": {}},
            {"name": "date", "type": "date", "nullable": True, "metadata": {}},
            {"name": "report_id", "type": "long", "nullable": True, "metadata": {}},
            {"name": "published_at", "type": "timestamp", "nullable": True, "metadata": {}},
            {"name": "rain", "type": "double", "nullable": True, "metadata": {}},
            {"name": "target", "type": "integer", "nullable": True, "metadata": {}},
        ],
    }
)


def upsert_rain_labels(spark: SparkSession, store: str, reports: DataFrame) -> None:
    """Merge a batch of rain reports into the stored latest-label table.

    All labels are kept by date beside the table, and touched dates are rebuilt
    from them. The latest report per station and date is an associative,
    idempotent ``max``: batches may come in any grouping, and the repeated rows
    that a rerun stores change nothing.
    """
    labels = RN.rain_labels(reports).select(*LABEL_TABLE_SCHEMA.fieldNames())
    seen_path = os.path.join(store, "labels")
    labels.hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(seen_path)
    seen = spark.read.schema(LABEL_TABLE_SCHEMA).parquet(seen_path)
    sinks.overwrite_partitions(RN.latest_reports(_on_dates(seen, labels)), os.path.join(store, "table"), ("date",))


def read_store(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """The current contents of a stored incremental table."""
    found = sinks.read_table(spark, os.path.join(store, "table"), schema)
    found = found if found is not None else spark.createDataFrame([], schema)
    return found.select(*schema.fieldNames())


# Jobs as (spark, folder) functions: all landed input is one backlog, merged as
# one batch into a new store.


def arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Every file that delivered lines or is listed, with its arrival time.

    A listed file arrives at its upload time; a file known only from its lines
    arrives when its first line landed.
    """
    files = tables.log_files(spark, folder).select("file_id", "uploaded_at")
    landed = tables.log_lines(spark, folder).groupBy("file_id").agg(F.min("received_at").alias("_first"))
    return files.join(landed, "file_id", "full_outer").select(
        "file_id", F.coalesce("uploaded_at", "_first").alias("arrived_at")
    )


def _replay(spark: SparkSession, folder: str, upsert, name: str, schema: StructType) -> DataFrame:
    store = run_dir(spark, name)
    upsert(spark, store, arrivals(spark, folder), tables.log_lines(spark, folder))
    return read_store(spark, store, schema)


def hourly_trimmed_mean_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stored hourly trimmed means kept current file batch by file batch, here with every landed file."""
    return _replay(spark, folder, upsert_hourly, "hourly-upsert", HOURLY_TABLE_SCHEMA)


def daily_summary_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stored daily summary kept current file batch by file batch, here with every landed file."""
    return _replay(spark, folder, upsert_daily, "daily-upsert", DAILY_TABLE_SCHEMA)


def merge_rain_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every rain report merged into the latest-label table."""
    store = run_dir(spark, "rain-labels")
    upsert_rain_labels(spark, store, tables.rain_reports(spark, folder))
    return read_store(spark, store, LABEL_TABLE_SCHEMA)
