"""New times for readings whose logger clock was wrong.

A clock that starts anew after a power cut still counts seconds. Successive wrong
readings of a file therefore keep their spacing and move as one run, to the latest
place that the file's order and its landing time allow.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.operators.quality import clock_reason
from meteolake.operators.readings import READING_COLUMNS

FILE = ["station_id", "file_id"]
RUN = [*FILE, "run"]
MOVES = "station_id long, file_id long, run long, shift_s long"


def clock_runs(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Readings with their clock's ``reason`` for being wrong, or null, and the number of their ``run`` in the file.

    A run ends where the reason changes or a wrong clock falls back. Of repeated
    registry rows the earliest installation counts; unregistered stations are right.
    """
    installed = registry.groupBy("station_id").agg(F.min("installed_at").alias("installed_at"))
    judged = readings.join(installed, "station_id", "left").withColumn("reason", F.when(F.col("installed_at").isNotNull(), clock_reason()))
    order = Window.partitionBy(*FILE).orderBy("line_no", "line_id")
    fell = F.col("reason").isNotNull() & (F.col("datetime") < F.lag("datetime").over(order))
    starts = ~F.col("reason").eqNullSafe(F.lag("reason").over(order)) | F.coalesce(fell, F.lit(False))
    marked = judged.withColumn("_starts", starts.cast("long"))
    return marked.withColumn("run", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("_starts")


def _moves(runs: pd.DataFrame) -> pd.DataFrame:
    """Seconds by which each wrong run of one file moves, from the file's end backwards; none if it can't be repaired."""
    runs = runs.sort_values("run")
    ahead = runs.last_s.where(~runs.wrong).ffill().shift()
    following, shifts = None, []
    for run, before in zip(runs[::-1].itertuples(), ahead[::-1]):
        if not run.wrong:
            following = run.first_s
            continue
        end = run.received_s if following is None else min(run.received_s, following)
        start = run.first_s + end - run.last_s
        fits = start >= run.installed_s and not start < before
        shifts.append((run.station_id, run.file_id, run.run, end - run.last_s if fits else None))
        following = start if fits else following
    return pd.DataFrame(shifts, columns=[*RUN, "shift_s"]).astype({"shift_s": "Int64"})


def run_moves(marked: DataFrame) -> DataFrame:
    """Per wrong run its ``shift_s``, null where it would start before the installation or the last right reading ahead.

    Python sees one row per run, and only of files that hold a wrong one.
    """
    place = ("line_no", "line_id", "datetime", "received_at")
    runs = marked.groupBy(*RUN).agg(
        F.min(F.struct(*place)).alias("first"),
        F.max(F.struct(*place)).alias("last"),
        F.max(F.col("reason").isNotNull()).alias("wrong"),
        F.max("installed_at").alias("installed_at"),
    )
    runs = runs.withColumn("_any", F.max("wrong").over(Window.partitionBy(*FILE))).where("_any")
    seconds = runs.select(
        *RUN,
        "wrong",
        F.unix_seconds("first.datetime").alias("first_s"),
        F.unix_seconds("last.datetime").alias("last_s"),
        F.unix_seconds("last.received_at").alias("received_s"),
        F.coalesce(F.ceil(F.unix_micros("installed_at") / 1000000), F.lit(0)).alias("installed_s"),
    )
    return seconds.groupBy(*FILE).applyInPandas(_moves, MOVES)


def repaired_readings(marked: DataFrame, moves: DataFrame) -> DataFrame:
    """Right readings with their own time as ``repaired`` and those of movable runs with their new one."""
    shifted = F.timestamp_seconds(F.unix_seconds("datetime") + F.col("shift_s"))
    usable = marked.join(moves, RUN, "left").where("reason IS NULL OR shift_s IS NOT NULL")
    return usable.select(*READING_COLUMNS, "reason", F.when(F.col("reason").isNull(), F.col("datetime")).otherwise(shifted).alias("repaired"))


def unrepaired_runs(marked: DataFrame, moves: DataFrame) -> DataFrame:
    """One row per run that has no possible time: its reason, readings and logged span."""
    lost = marked.join(moves.where("shift_s IS NULL"), RUN)
    return lost.groupBy(*RUN, "reason").agg(
        F.count(F.lit(1)).alias("n_readings"), F.min("datetime").alias("first_datetime"), F.max("datetime").alias("last_datetime")
    )
