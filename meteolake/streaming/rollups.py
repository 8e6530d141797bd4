"""Streaming hourly and daily roll-ups that emit each hour or day once, when final.

Spark reduces every micro-batch to one partial result per station hour and merges it
with those of the hours still open. Time runs on arrival: the watermark is the latest
``received_at`` so far, and an hour or day is closed once that passes its end plus the
allowed lateness. Readings arriving later than that are left out, so a closed one can
never change or appear twice, and the result does not depend on batch boundaries.

The open hours of each batch and its output lie in folders named after the batch. A
batch that is replayed after a restart reads the same open hours and rewrites its own
folders, so nothing is lost or repeated.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteolake.operators import readings as R
from meteolake.operators.daily import daily_summary
from meteolake.operators.hour_parts import HOUR, hour_parts, merged_parts, trimmed_means
from meteolake.operators.hourly import hourly_columns, with_hour
from meteolake.session import Folders

LATENESS_MS = 6 * 3600 * 1000
HOUR_MS = 3600 * 1000
DAY_MS = 24 * HOUR_MS
BATCH_COLUMN = "batch_id"
BEGINNING = -(1 << 62)  # the watermark before any line has arrived


@dataclass
class Rollup:
    """A stream of landed lines and what becomes of the hours that close together."""

    lines: DataFrame
    start: str
    unit_ms: int
    finish: Callable[[DataFrame], DataFrame]

    def deadline(self, time: Column) -> Column:
        """Latest arrival, in milliseconds, that still counts for the hour or day of a time."""
        return (F.floor(F.unix_millis(time) / self.unit_ms) + 1) * self.unit_ms + LATENESS_MS


def hourly_stream(lines: DataFrame, start) -> Rollup:
    """Trimmed hourly means, each station hour emitted once when it is closed."""
    return Rollup(lines, start, HOUR_MS, lambda parts: hourly_columns(trimmed_means(parts)))


def daily_stream(lines: DataFrame, start) -> Rollup:
    """The daily summary, each station day emitted once when it is closed."""
    return Rollup(lines, start, DAY_MS, lambda parts: daily_summary(hourly_columns(trimmed_means(parts))))


def start_to_parquet(rollup: Rollup, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append closed hours or days to a Parquet table, each exactly once."""
    folders = Folders(rollup.lines.sparkSession)
    open_at = lambda batch: os.path.join(checkpoint, "open-hours", str(batch))
    arrived_at = lambda batch: os.path.join(checkpoint, "arrived", str(batch))

    def is_open(watermark: int) -> Column:
        return rollup.deadline(F.col(HOUR)) + 1 >= watermark

    def write_batch(lines: DataFrame, batch: int) -> None:
        spark = lines.sparkSession
        before = spark.read.parquet(arrived_at(batch - 1)).first().watermark if batch else BEGINNING
        arrived = Observation()
        lines = lines.observe(arrived, F.max(F.unix_millis("received_at")).alias("latest"))
        readings = with_hour(R.since(R.complete(R.coerce_readings(R.classify_lines(lines))), rollup.start))
        on_time = readings.where((F.unix_millis("received_at") <= rollup.deadline(F.col("datetime"))) & is_open(before))
        parts = hour_parts(on_time)
        if batch:
            earlier = spark.read.schema(parts.schema).parquet(open_at(batch - 1)).where(is_open(before))
            parts = merged_parts(parts.unionByName(earlier))
        folders.write(parts, open_at(batch))
        watermark = max(before, BEGINNING if arrived.get["latest"] is None else arrived.get["latest"])
        folders.write(spark.createDataFrame([(watermark,)], "watermark long"), arrived_at(batch))
        closed = spark.read.schema(parts.schema).parquet(open_at(batch)).where(~is_open(watermark))
        rollup.finish(closed).write.mode("overwrite").parquet(os.path.join(out, f"{BATCH_COLUMN}={batch}"))
        # A replay needs the open hours of the batch before; older ones are spent.
        folders.remove(open_at(batch - 2))

    writer = rollup.lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_parquet(rollup: Rollup, out: str, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    q = start_to_parquet(rollup, out, checkpoint)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def sink_path(base: str, name: str) -> tuple[str, str]:
    return os.path.join(base, name), os.path.join(base, f"{name}-checkpoint")
