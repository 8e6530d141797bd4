"""Incremental upserts equal the full recomputation, and reruns change nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from meteolake.operators import daily as D
from meteolake.operators import hourly as H
from meteolake.operators import rain as RN
from meteolake.plans import incremental as INC
from meteolake.plans.common import START, complete_readings
from meteolake.sources import tables
from tests.helpers import canon, close_rows, hour_lines, lines_df


def _batches(files, n):
    ids = [r["file_id"] for r in files.orderBy("arrived_at", "file_id").collect()]
    size = max(1, len(ids) // n)
    return [ids[i:i + size] for i in range(0, len(ids), size)]


def test_hourly_and_daily_upserts(spark, odd, scratch):
    files = INC.arrivals(spark, odd)
    lines = tables.log_lines(spark, odd)
    hourly_store, daily_store = os.path.join(scratch, "h"), os.path.join(scratch, "d")
    batches = _batches(files, 3)
    for ids in batches:
        batch = spark.createDataFrame([(i,) for i in ids], "file_id long")
        assert INC.upsert_hourly(spark, hourly_store, batch, lines)
        assert INC.upsert_daily(spark, daily_store, batch, lines)
    before = canon(INC.read_store(spark, hourly_store, INC.HOURLY_TABLE_SCHEMA).collect())
    rerun = spark.createDataFrame([(i,) for i in batches[-1]], "file_id long")
    assert not INC.upsert_hourly(spark, hourly_store, rerun, lines)
    assert canon(INC.read_store(spark, hourly_store, INC.HOURLY_TABLE_SCHEMA).collect()) == before
    complete = complete_readings(spark, odd, START)
    want_h = H.hourly_trimmed_mean(complete).select(*INC.HOURLY_TABLE_SCHEMA.fieldNames())
    assert close_rows(before, canon(want_h.collect()))
    want_d = D.daily_summary(H.hourly_trimmed_mean(complete)).select(*INC.DAILY_TABLE_SCHEMA.fieldNames())
    got_d = INC.read_store(spark, daily_store, INC.DAILY_TABLE_SCHEMA)
    assert close_rows(canon(got_d.collect()), canon(want_d.collect()))


def test_rain_merge_any_batching(spark, odd, scratch):
    reports = tables.rain_reports(spark, odd)
    want = canon(RN.latest_reports(RN.rain_labels(reports)).select(*INC.LABEL_TABLE_SCHEMA.fieldNames()).collect())
    one = os.path.join(scratch, "one")
    INC.upsert_rain_labels(spark, one, reports)
    many = os.path.join(scratch, "many")
    for k in range(3):
        INC.upsert_rain_labels(spark, many, reports.where(F.col("report_id") % 3 == k))
    INC.upsert_rain_labels(spark, many, reports.where(F.col("report_id") % 3 == 0))
    for store in (one, many):
        assert canon(INC.read_store(spark, store, INC.LABEL_TABLE_SCHEMA).collect()) == want


def test_rerun_after_a_stop_stores_readings_once(spark, odd, scratch):
    files = INC.arrivals(spark, odd)
    lines = tables.log_lines(spark, odd)
    store = os.path.join(scratch, "h")
    ids = _batches(files, 2)[0]
    batch = spark.createDataFrame([(i,) for i in ids], "file_id long")
    INC._new_lines(spark, store, batch, lines)  # readings stored, then the job stops before recording its files
    assert INC.upsert_hourly(spark, store, batch, lines)
    stored = spark.read.parquet(os.path.join(store, INC.READINGS_FOLDER))
    assert stored.count() == stored.select("line_id").distinct().count()
    complete = complete_readings(spark, odd, START).join(batch, "file_id", "left_semi")
    assert stored.count() == complete.count()
    want = H.hourly_trimmed_mean(complete).select(*INC.HOURLY_TABLE_SCHEMA.fieldNames())
    got = INC.read_store(spark, store, INC.HOURLY_TABLE_SCHEMA)
    assert close_rows(canon(got.collect()), canon(want.collect()))


def test_own_readings_of_a_batch_are_summed_up_before_any_shuffle(spark, scratch):
    lines = lines_df(spark, hour_lines([10, 20, 30], [1, 2, 3]))
    _, readings = INC._new_lines(spark, scratch, lines.select("file_id"), lines)
    plan = readings._jdf.queryExecution().executedPlan().toString().splitlines()
    assert any("Union" in line for line in plan)
    at = next(line.index(":") for line in plan if line.strip().startswith(":"))
    own = [line for line in plan if line[at : at + 1] == ":"]  # the union's first side
    assert any("Scan" in line for line in own) and not any("Exchange" in line for line in own)


def test_lines_of_new_files_move_once(spark, scratch, monkeypatch):
    plans = []
    write = INC.sinks.overwrite_partitions

    def kept(df, *args, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, *args, **options)

    monkeypatch.setattr(INC.sinks, "overwrite_partitions", kept)
    lines = lines_df(spark, hour_lines([10, 20, 30], [1, 2, 3]))
    repeated = lines.union(lines)
    _, readings = INC._new_lines(spark, scratch, lines.select("file_id"), repeated)
    assert plans[0].count("Exchange hashpartitioning") == 1
    assert readings.count() == 3
