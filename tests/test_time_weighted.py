"""Hourly means weighted by time, on hand-worked readings."""

from __future__ import annotations

import datetime as dt

from meteolake.operators.hourly import time_weighted_hourly_mean


def hours(spark, readings):
    """Hour of the day -> covered seconds and mean temperature of (clock time, temperature) readings."""
    rows = [(1, dt.datetime.fromisoformat(f"2025-06-01 {at}"), t, 50.0, 940.0) for at, t in readings]
    found = time_weighted_hourly_mean(spark.createDataFrame(rows, "station_id long, datetime timestamp, temp double, humid double, pressure double"))
    return {r.datetime.hour: (r.covered_s, round(r.temp, 9)) for r in found.collect()}


def test_uneven_readings_split_at_the_hour(spark):
    # 10:00 stands for 10 minutes, 10:10 for 30 at most, 10:50 for 10 in its hour and 15 in the next, 11:15 for 30.
    found = hours(spark, [("10:00:00", 10.0), ("10:10:00", 20.0), ("10:50:00", 40.0), ("11:15:00", 10.0)])
    assert found == {10: (3000, round((10 * 10 + 20 * 30 + 40 * 10) / 50, 9)), 11: (2700, round((40 * 15 + 10 * 30) / 45, 9))}


def test_an_hour_without_readings_draws_on_the_last_one_before_it(spark):
    assert hours(spark, [("10:59:59", 7.0)]) == {10: (1, 7.0), 11: (1799, 7.0)}
    assert hours(spark, [("10:30:00", 7.0)]) == {10: (1800, 7.0)}


def test_copies_count_once_and_different_readings_of_an_instant_as_their_mean(spark):
    found = hours(spark, [("10:00:00", 10.0), ("10:00:00", 10.0), ("10:00:00", 40.0), ("10:30:00", 5.0), ("10:30:00", 5.0)])
    assert found == {10: (3600, 15.0)}


def test_readings_are_sorted_once_and_not_held_in_hash_tables(spark):
    readings = spark.createDataFrame([], "station_id long, datetime timestamp, temp double, humid double, pressure double")
    plan = time_weighted_hourly_mean(readings.repartition(2))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("HashAggregate") == 2  # the hours' sums, before and after the last shuffle
