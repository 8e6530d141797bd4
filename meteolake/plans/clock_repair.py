"""Stored readings with usable times in spite of wrong logger clocks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meteolake.operators import clock_repair as C
from meteolake.operators import readings as R
from meteolake.session import checkpoint_dir, run_dir
from meteolake.sources import sinks, tables

REPAIRED_COLUMNS = ("line_id", "station_id", "file_id", "datetime", "repaired", *R.MEASURES)


def repair_clocks(lines: DataFrame, registry: DataFrame, out: str) -> tuple[str, str]:
    """Write right and repaired readings as one table and the runs that can't be repaired as another; returns both paths."""
    checkpoint_dir(lines.sparkSession)
    marked = C.clock_runs(R.coerce_readings(R.classify_lines(lines)), registry).checkpoint()
    moves = C.run_moves(marked).checkpoint()
    readings, lost = os.path.join(out, "readings"), os.path.join(out, "unrepaired")
    sinks.write_table(C.repaired_readings(marked, moves), readings)
    sinks.write_table(C.unrepaired_runs(marked, moves), lost)
    return readings, lost


def repaired_clock_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of wrong clocks with the latest time that their file's order and landing allow."""
    path, _ = repair_clocks(tables.log_lines(spark, folder), tables.stations(spark, folder), run_dir(spark, "clock-repair"))
    return spark.read.parquet(path).where("reason IS NOT NULL").select(*REPAIRED_COLUMNS)
