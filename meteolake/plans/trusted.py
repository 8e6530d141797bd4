"""Readings fit for use, with every rejected reading kept beside its reason."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators import quality as Q
from meteolake.operators import readings as R
from meteolake.plans.common import LINES_CTE
from meteolake.session import checkpoint_dir, run_dir
from meteolake.sources import sinks, tables

VALUES = ("station_id", "datetime", *R.MEASURES)
TRUSTED_COLUMNS = ("line_id", "station_id", "file_id", "datetime", *R.MEASURES, "copies")


def judged_readings(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Readings with the first ``reason`` to reject each by itself, or null; unregistered stations pass the clock check."""
    incomplete = reduce(lambda a, b: a | b, [F.col(m).isNull() for m in R.MEASURES])
    outside = reduce(lambda a, b: a | b, [~F.col(m).between(*Q.VALID_RANGES[m]) for m in R.MEASURES])
    known = registry.select("station_id", "installed_at", F.lit(True).alias("_known"))
    reason = (
        F.when(incomplete, "incomplete")
        .when(F.col("_known") & Q.clock_reason().isNotNull(), "clock")
        .when(outside, "range")
    )
    return readings.join(known, "station_id", "left").select(*R.READING_COLUMNS, reason.alias("reason"))


def trust_readings(lines: DataFrame, registry: DataFrame, out: str) -> str:
    """Write ``trusted``, ``rejected`` and ``quarantine`` tables under ``out``; returns the first one's path.

    Of equal readings the one with the smallest line id stays and counts its
    ``copies``. Copies are counted by an aggregation that starts before the
    shuffle, so a reading repeated without end never fills one task.
    """
    checkpoint_dir(lines.sparkSession)
    classified = R.classify_lines(lines)
    judged = judged_readings(R.coerce_readings(classified), registry).checkpoint(eager=True)
    passed = judged.where(F.col("reason").isNull())
    first = F.min(F.struct("line_id", "file_id"))
    trusted = passed.groupBy(*VALUES).agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
    path = os.path.join(out, "trusted")
    sinks.write_table(trusted.select("_first.*", *VALUES, "copies").select(*TRUSTED_COLUMNS), path)
    kept = lines.sparkSession.read.parquet(path).select("line_id")
    repeats = passed.join(kept, "line_id", "left_anti").withColumn("reason", F.lit("repeat"))
    sinks.write_table(judged.where(F.col("reason").isNotNull()).unionByName(repeats), os.path.join(out, "rejected"))
    sinks.write_table(R.coerce_quarantine(classified), os.path.join(out, "quarantine"))
    return path


def trusted_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Sort all readings into trusted and rejected ones in a new run folder and return the trusted ones."""
    lines, registry = tables.log_lines(spark, folder), tables.stations(spark, folder)
    return spark.read.parquet(trust_readings(lines, registry, run_dir(spark, "trusted")))


# Reference SQL (DuckDB) stating which readings are trusted.
TRUSTED_READINGS_SQL = "WITH " + LINES_CTE + """,
passed AS (
  SELECT r.* FROM readings r
  WHERE temp BETWEEN -40 AND 60 AND humid BETWEEN 0 AND 100 AND pressure BETWEEN 300 AND 1100
    AND NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = r.station_id
                    AND (r.datetime < s.installed_at AT TIME ZONE 'UTC' OR r.datetime > r.received_at))
)
SELECT min(line_id) AS line_id, station_id, arg_min(file_id, line_id) AS file_id, datetime, temp, humid, pressure, count(*) AS copies
FROM passed GROUP BY station_id, datetime, temp, humid, pressure"""
