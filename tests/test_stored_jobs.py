"""Stored jobs on small made-up lines, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from meteolake.operators import hourly as H
from meteolake.plans import climate, incremental, quality, rain, round_trip, trusted
from meteolake.sources import sinks
from tests.helpers import canon, hour_lines, lines_df


def test_small_folders_hold_one_plain_file_each(spark, scratch):
    rows = [(i, s, dt.date(2025, 6, d), dt.datetime(2025, 6, d, 1, i)) for i, (s, d) in enumerate([(1, 1), (1, 2), (-2, 1), (None, 1), (1, 1)])]
    df = spark.createDataFrame(rows, "line_id long, station_id long, date date, datetime timestamp")
    for _ in range(2):
        sinks.write_small_folders(df, scratch, ("station_id", "date"))
    assert canon(spark.read.schema(df.schema).parquet(scratch).select(df.columns).collect()) == canon(rows)
    found = [(os.path.relpath(folder, scratch), len(files)) for folder, _, files in os.walk(scratch) if "date=" in folder]
    assert sorted(found) == [(f"station_id={s}/date=2025-06-{d}", 1) for s, d in (("-2", "01"), ("1", "01"), ("1", "02"), ("__HIVE_DEFAULT_PARTITION__", "01"))]


def test_rejected_rows_are_quarantined(spark, scratch):
    strict = quality.strict_parse(lines_df(spark, ["2025-6-1,1:0:0,x,1,1", "2025-6-1,1:0:0,NA,1,1", ""]), os.path.join(scratch, "lines"))
    assert [(r.line_id, r.temp) for r in strict.collect()] == [(2, None)]
    assert [(r.line_id, r.status) for r in spark.read.parquet(os.path.join(scratch, "lines")).collect()] == [(1, "bad_number")]
    reports = spark.createDataFrame(
        [(1, 1, "20250601", "0.6", dt.datetime(2025, 6, 2)), (2, 1, "2025-06-01", "3", dt.datetime(2025, 6, 2))],
        "report_id long, station_id long, day_code string, rain string, published_at timestamp",
    )
    assert [(r.report_id, r.target) for r in rain.label_reports(reports, os.path.join(scratch, "reports")).collect()] == [(1, 1)]
    assert [r.report_id for r in spark.read.parquet(os.path.join(scratch, "reports")).collect()] == [2]


def test_resample_fills_gaps(spark):
    rows = [(1, i, dt.datetime(2025, 6, 1, h), t, 1.0, 1.0) for i, (h, t) in enumerate([(1, 10.0), (1, 20.0), (4, 5.0)])]
    readings = spark.createDataFrame(rows, "station_id long, line_id long, datetime timestamp, temp double, humid double, pressure double")
    got = sorted((r.datetime.hour, r.temp) for r in H.hourly_resample(readings).collect())
    assert got == [(1, 15.0), (2, None), (3, None), (4, 5.0)]


def test_upsert_restores_a_date_lost_while_the_table_was_written(spark, scratch):
    lines = lines_df(spark, hour_lines([10, 20, 30], [1, 2, 3])).unionByName(
        lines_df(spark, hour_lines([1, 2, 3], [1, 2, 3]), station_id=2, file_id=2, start_id=10))
    first, second = (spark.createDataFrame([(i,)], "file_id long") for i in (1, 2))
    incremental.upsert_hourly(spark, scratch, first, lines)
    shutil.rmtree(os.path.join(scratch, "table", "date=2025-06-01"))  # the second batch stopped after the old folder went
    incremental.upsert_hourly(spark, scratch, second, lines)
    got = incremental.read_store(spark, scratch, incremental.HOURLY_TABLE_SCHEMA).select("station_id", "temp")
    assert canon(got.collect()) == [(1, 20.0), (2, 2.0)]


def test_trusted_readings(spark, scratch):
    lines = lines_df(spark, [
        "2025-6-1,1:0:0,20,50,900", "2025-6-1,1:0:0,20,50,900", "2025-6-1,1:0:0,21,50,900", "2025-6-1,1:0:0,NA,50,900",
        "2025-6-3,1:0:0,20,50,900", "2025-6-1,1:0:0,99,50,900", "2025-6-1,1:0:0",
    ])
    registry = spark.createDataFrame([(1, dt.datetime(2025, 1, 1))], "station_id long, installed_at timestamp")
    kept = spark.read.parquet(trusted.trust_readings(lines, registry, scratch))
    assert canon(kept.select("line_id", "copies").collect()) == [(1, 2), (3, 1)]
    rejected = spark.read.parquet(os.path.join(scratch, "rejected")).select("line_id", "reason")
    assert canon(rejected.collect()) == [(2, "repeat"), (4, "incomplete"), (5, "clock"), (6, "range")]
    assert spark.read.parquet(os.path.join(scratch, "quarantine")).count() == 1


def test_log_round_trip(spark, scratch):
    lines = lines_df(spark, ["2025-6-1,1:0:0,20,50,900", "2025-6-1,1:0:0,20,50,900", "2025-6-1,2:0:0,20.125,50,900", "x"], station_id=5)
    assert canon(round_trip.log_round_trip(lines, scratch).collect()) == [(5, 3, 3, 1, 1)]
    assert [r.temp for r in spark.read.parquet(os.path.join(scratch, "lost")).collect()] == [20.125]


def test_monthly_climate(spark):
    day = dt.date
    days = spark.createDataFrame(
        [(1, day(2025, 6, 1), 10.0, 1.0, 900.0, 905.0, 895.0), (1, day(2025, 6, 9), 20.0, 3.0, 910.0, 912.0, 908.0)],
        "station_id long, date date, tmean double, hmean double, pmean double, pmax double, pmin double")
    labels = spark.createDataFrame(
        [(1, day(2025, 6, 1), 2.0, 1), (1, day(2025, 6, 2), None, 0), (1, day(2025, 7, 2), None, 0)], "station_id long, date date, rain double, target int")
    assert canon(climate.monthly_climate(days, labels).collect()) == canon([
        (1, day(2025, 6, 1), 2, 15.0, 2.0, 905.0, 895.0, 912.0, 1, 2.0, 2.0, 1),
        (1, day(2025, 7, 1), 0, None, None, None, None, None, 0, None, None, 0)])
