"""Streams equal their batch jobs whatever the batch boundaries, across restarts."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from meteolake.operators import daily as D
from meteolake.operators import hourly as H
from meteolake.operators import readings as R
from meteolake.plans.common import START
from meteolake.sources import tables
from meteolake.streaming import ingest as SI
from meteolake.streaming import rollups as SR
from tests.helpers import canon, close_rows, hour_lines, lines_df


def land_in_chunks(spark, lines, landing: str, chunks: int):
    """Write the lines as Parquet files in received_at order, one folder per arrival."""
    ordered = lines.withColumn("_k", F.ntile(chunks).over(Window.orderBy("received_at", "line_id")))
    for k in range(1, chunks + 1):
        ordered.where(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(os.path.join(landing, f"arrival-{k:03d}"))
        yield k


def test_ingest_stream_survives_restarts(spark, odd, scratch):
    lines = tables.log_lines(spark, odd)
    landing, out, ck = (os.path.join(scratch, n) for n in ("landing", "out", "ck"))
    for _ in land_in_chunks(spark, lines, landing, 4):
        # a fresh query per arrival: stop and restart from the same checkpoint
        q = SI.start_ingest(SI.log_line_stream(spark, os.path.join(landing, "*"), lines.schema), out, ck)
        q.awaitTermination()
    got = SI.read_ingested(spark, out)
    want = R.reading_columns(R.coerce_readings(R.classify_lines(lines)))
    assert got.count() == got.select("line_id").distinct().count()
    assert canon(got.collect()) == canon(want.collect())


def test_ingest_stream_caches_no_lines(spark, scratch, monkeypatch):
    def refuse(*_):
        raise AssertionError("a batch of landed lines was cached")

    landing, out, ck = (os.path.join(scratch, n) for n in ("landing", "out", "ck"))
    lines = lines_df(spark, hour_lines([20, 21], [50, 51]) + ["x"])
    lines.write.parquet(landing)
    monkeypatch.setattr(type(lines), "persist", refuse)
    SI.start_ingest(SI.log_line_stream(spark, landing, lines.schema), out, ck).awaitTermination()
    assert canon(SI.read_ingested(spark, out).select("line_id", "temp").collect()) == [(1, 20.0), (2, 21.0)]


def test_hourly_stream_emits_closed_on_time_hours_once(spark, odd, scratch):
    lines = tables.log_lines(spark, odd)
    landing, out, ck = (os.path.join(scratch, n) for n in ("landing", "out", "ck"))
    for _ in land_in_chunks(spark, lines, landing, 3):
        SR.run_to_parquet(SR.hourly_stream(SI.log_line_stream(spark, os.path.join(landing, "*"), lines.schema), START), out, ck)
    got = spark.read.parquet(out)
    assert got.count() == got.select("station_id", "datetime").distinct().count()
    complete = R.since(R.complete(R.coerce_readings(R.classify_lines(lines))), START)
    on_time = H.with_hour(complete).groupBy("station_id", F.col(H.HOUR).alias("datetime")).agg(
        F.max("received_at").alias("_last")
    ).where(F.col("_last") <= F.col("datetime") + F.expr("INTERVAL 7 HOURS"))
    batch = H.hourly_trimmed_mean(complete)
    want = batch.join(on_time, ["station_id", "datetime"], "left_semi")
    emitted = got.join(want.select("station_id", "datetime"), ["station_id", "datetime"], "left_semi")
    assert close_rows(canon(emitted.select(*H.HOURLY_COLUMNS).collect()), canon(want.select(*H.HOURLY_COLUMNS).collect()))
    assert got.join(batch, ["station_id", "datetime"], "left_anti").count() == 0


def test_hourly_stream_does_not_depend_on_batch_size(spark, odd, scratch):
    lines = tables.log_lines(spark, odd)
    landing = os.path.join(scratch, "landing")
    for _ in land_in_chunks(spark, lines, landing, 3):
        pass
    results = []
    for per_trigger in (1, 1000):
        out, ck = (os.path.join(scratch, f"{n}-{per_trigger}") for n in ("out", "ck"))
        stream = SI.log_line_stream(spark, os.path.join(landing, "*"), lines.schema, files_per_trigger=per_trigger)
        SR.run_to_parquet(SR.hourly_stream(stream, START), out, ck)
        got = spark.read.parquet(out)
        assert got.count() == got.select("station_id", "datetime").distinct().count()
        results.append(canon(got.select(*H.HOURLY_COLUMNS).collect()))
    assert close_rows(results[0], results[1])


def test_daily_stream_emits_on_time_days_once(spark, odd, scratch):
    lines = tables.log_lines(spark, odd)
    landing, out, ck = (os.path.join(scratch, n) for n in ("landing", "out", "ck"))
    for _ in land_in_chunks(spark, lines, landing, 4):
        SR.run_to_parquet(SR.daily_stream(SI.log_line_stream(spark, os.path.join(landing, "*"), lines.schema), START), out, ck)
    got = spark.read.parquet(out).select(*D.DAILY_COLUMNS)
    assert got.count() == got.select("station_id", "date").distinct().count() > 0
    complete = R.since(R.complete(R.coerce_readings(R.classify_lines(lines))), START)
    last = complete.groupBy("station_id", F.to_date("datetime").alias("date")).agg(F.max("received_at").alias("_last"))
    on_time = last.where(F.col("_last") <= F.col("date").cast("timestamp") + F.expr("INTERVAL 30 HOURS"))
    closed = lines.agg(F.max("received_at")).first()[0]
    on_time = on_time.where(F.col("date").cast("timestamp") + F.expr("INTERVAL 30 HOURS") < F.lit(closed) - F.expr("INTERVAL 1 SECOND"))
    want = D.daily_summary(H.hourly_trimmed_mean(complete)).join(on_time, ["station_id", "date"], "left_semi").select(*D.DAILY_COLUMNS)
    assert want.count() > 0
    emitted = got.join(want.select("station_id", "date"), ["station_id", "date"], "left_semi").select(*D.DAILY_COLUMNS)
    assert close_rows(canon(emitted.collect()), canon(want.collect()))
