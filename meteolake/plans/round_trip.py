"""Do exported station logs read back as the readings that were written?"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators import readings as R
from meteolake.session import checkpoint_dir, run_dir
from meteolake.sources import sinks, tables
from meteolake.sources.log_text import read_log_text
from meteolake.plans.ingest import export_records

VALUES = ("station_id", "datetime", *R.MEASURES)


def compared(written: DataFrame, read: DataFrame) -> DataFrame:
    """Per distinct reading, how often it was written, read, lost and read without having been written."""
    sides = written.select(*VALUES, F.lit(1).alias("w"), F.lit(0).alias("r")).unionByName(
        read.select(*VALUES, F.lit(0).alias("w"), F.lit(1).alias("r"))
    )
    counts = sides.groupBy(*VALUES).agg(F.sum("w").alias("n_written"), F.sum("r").alias("n_read"))
    return counts.withColumns({
        "n_lost": F.greatest(F.col("n_written") - F.col("n_read"), F.lit(0)),
        "n_extra": F.greatest(F.col("n_read") - F.col("n_written"), F.lit(0)),
    })


def log_round_trip(lines: DataFrame, out: str) -> DataFrame:
    """Export complete readings as text logs, read them back and count differences per station.

    The logs go to ``logs`` under ``out``, and the readings that did not survive,
    with the number of lost copies, to ``lost``.
    """
    spark, logs = lines.sparkSession, os.path.join(out, "logs")
    checkpoint_dir(spark)
    written = R.complete(R.coerce_readings(R.classify_lines(lines))).checkpoint(eager=True)
    if written.isEmpty():
        counts = compared(written, written)
    else:
        sinks.write_station_logs(export_records(written), logs)
        back = read_log_text(spark, logs, station_pattern="/station_id=(-?[0-9]+)/")
        counts = compared(written, R.coerce_readings(R.classify_lines(back))).checkpoint(eager=True)
    sinks.write_table(counts.where("n_lost > 0").select(*VALUES, "n_lost"), os.path.join(out, "lost"))
    return counts.groupBy("station_id").agg(*[F.sum(c).alias(c) for c in ("n_written", "n_read", "n_lost", "n_extra")])


def station_log_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Round trip of every station's log through text files in a new run folder."""
    return log_round_trip(tables.log_lines(spark, folder), run_dir(spark, "round-trip"))
