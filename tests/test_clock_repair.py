"""Repaired clocks on hand-worked, made-up log files."""

from __future__ import annotations

import datetime as dt

from meteolake.plans.clock_repair import repair_clocks, repaired_clock_readings
from meteolake.plans.quality import clock_anomalies
from tests.helpers import LANDED, lines_df

INSTALLED = dt.datetime(2025, 5, 1)


def repair(spark, scratch, times, installed=INSTALLED):
    """Logged times of one file -> repaired time per line id, and the runs given up as (readings, first time)."""
    lines = lines_df(spark, [f"{t.replace(' ', ',')},20.0,50.0,940.0" for t in times], received_at=LANDED.replace(microsecond=700000))
    registry = spark.createDataFrame([(1, installed)], "station_id long, installed_at timestamp")
    readings, lost = repair_clocks(lines, registry, scratch)
    found = {r.line_id: r.repaired.strftime("%m-%d %H:%M:%S") for r in spark.read.parquet(readings).collect()}
    return found, sorted((r.n_readings, r.first_datetime) for r in spark.read.parquet(lost).collect())


def test_runs_move_back_from_the_landing_and_from_each_other(spark, scratch):
    # The clock restarts twice after the right reading; the file lands on June 2 at 12:00.
    found, lost = repair(spark, scratch, ["2025-6-2 9:00:00", "2000-1-1 0:00:00", "2000-1-1 0:10:00", "2000-1-1 0:00:05", "2000-1-1 0:20:05"])
    assert found == {1: "06-02 09:00:00", 2: "06-02 11:30:00", 3: "06-02 11:40:00", 4: "06-02 11:40:00", 5: "06-02 12:00:00"}
    assert lost == []


def test_a_run_without_room_is_reported_and_skipped(spark, scratch):
    # Ten minutes lie between the right readings: the hour-long run has no place, the one before it still has.
    times = ["2025-6-2 9:00:00", "2000-1-1 0:00:00", "2000-1-1 0:05:00", "2000-1-1 0:00:00", "2000-1-1 1:00:00", "2025-6-2 9:10:00"]
    found, lost = repair(spark, scratch, times)
    assert found == {1: "06-02 09:00:00", 2: "06-02 09:05:00", 3: "06-02 09:10:00", 6: "06-02 09:10:00"}
    assert lost == [(2, dt.datetime(2000, 1, 1))]


def test_reasons_split_runs_and_installation_bounds_them(spark, scratch):
    # A clock ahead of the landing, then one far behind; the station was installed half an hour before the landing.
    times = ["2030-1-1 0:00:00", "2030-1-1 0:10:00", "2000-1-1 0:00:00", "2000-1-1 0:25:00"]
    found, lost = repair(spark, scratch, times, LANDED - dt.timedelta(minutes=30))
    assert found == {3: "06-02 11:35:00", 4: "06-02 12:00:00"}
    assert lost == [(2, dt.datetime(2030, 1, 1))]


def test_stored_table_of_a_file_that_began_with_a_wrong_clock(spark, odd):
    rows = sorted(repaired_clock_readings(spark, odd).collect(), key=lambda r: r.line_id)
    assert [r.line_id for r in rows] == sorted(r.line_id for r in clock_anomalies(spark, odd).collect()) and rows
    assert len({r.repaired - r.datetime for r in rows}) == 1
