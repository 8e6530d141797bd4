"""Streaming ingest: keep a durable readings table current as log lines land.

The stream applies the same coerce parsing as the batch ingest. Each
micro-batch writes its readings and quarantined lines into folders named after
the batch id with ``overwrite``; a batch replayed after a restart rewrites its
own folders, so the table never loses or repeats a line. Progress lives in the
query's checkpoint. Late lines carry no special rule: every line is ingested.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteolake.operators import readings as R
from meteolake.session import use_utc

BATCH_COLUMN = "batch_id"


def log_line_stream(spark: SparkSession, source: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Landed log lines as a stream from the Parquet files under ``source`` (a path or glob).

    By default a micro-batch takes all files that have landed. Set
    ``files_per_trigger`` only where files land in arrival order: the roll-ups'
    watermark follows ``received_at``, and a later batch of earlier arrivals is late.
    """
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader).parquet(source)


def start_ingest(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream into ``out``/readings and ``out``/quarantine."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Both writes parse the landed files: cached lines would take many times their compressed size.
        classified = R.classify_lines(batch)
        readings = R.reading_columns(R.coerce_readings(classified))
        readings.write.mode("overwrite").parquet(os.path.join(out, "readings", f"{BATCH_COLUMN}={batch_id}"))
        bad = R.coerce_quarantine(classified)
        bad.write.mode("overwrite").parquet(os.path.join(out, "quarantine", f"{BATCH_COLUMN}={batch_id}"))

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """The readings table written by the ingest stream."""
    return spark.read.parquet(os.path.join(out, "readings")).drop(BATCH_COLUMN).select(*R.READING_COLUMNS)
