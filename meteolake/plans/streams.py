"""Streaming jobs over the landed log lines, run until all available lines are processed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meteolake.plans.common import START
from meteolake.session import run_dir
from meteolake.sources import tables
from meteolake.streaming import ingest as SI
from meteolake.streaming import rollups as SR


def _source(spark: SparkSession, folder: str):
    """The landing folder's log_lines files as a stream source, with their schema."""
    schema = tables.log_lines(spark, folder).schema
    return SI.log_line_stream(spark, os.path.join(folder, f"{tables.LOG_LINES}[.]parquet"), schema)


def stream_ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landed lines into a durable readings table; returns the table."""
    out = run_dir(spark, "stream-ingest")
    q = SI.start_ingest(_source(spark, folder), out, os.path.join(out, "_checkpoint"))
    q.awaitTermination()
    return SI.read_ingested(spark, out)


def stream_hourly_trimmed_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Stream closed trimmed hours into an append-only table; returns the table."""
    base = run_dir(spark, "stream-hourly")
    out, ck = SR.sink_path(base, "hourly")
    SR.run_to_parquet(SR.hourly_stream(_source(spark, folder), START), out, ck)
    return spark.read.parquet(out).drop(SR.BATCH_COLUMN)


def stream_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stream closed station days into an append-only daily summary; returns the table."""
    base = run_dir(spark, "stream-daily")
    out, ck = SR.sink_path(base, "daily")
    SR.run_to_parquet(SR.daily_stream(_source(spark, folder), START), out, ck)
    return spark.read.parquet(out).drop(SR.BATCH_COLUMN)
