"""The day of a sensor's step against the feed, on made-up gaps."""

from __future__ import annotations

import datetime as dt

import pytest

from meteolake.operators.daily import drift_onset

DAY = dt.date(2025, 3, 1)


def onsets(spark, series):
    """Steps found in station series of (temperature gap, pressure gap) per day."""
    rows = [(s, DAY + dt.timedelta(2 * i), *gaps) for s, days in series.items() for i, gaps in enumerate(days)]
    found = drift_onset(spark.createDataFrame(rows, "station_id long, date date, t_diff double, p_gap double")).collect()
    return {(r.station_id, r.measure): (r.onset, r.mean_before, r.mean_after, r.share) for r in found}


def test_planted_step_flat_and_short_series(spark):
    step = [(0.5 if i < 20 else 2.0, None) for i in range(50)]
    found = onsets(spark, {1: step, 2: [(1.25, 3.0)] * 30, 3: [(float(i), 0.0) for i in range(13)], 4: [(float(i > 6), None) for i in range(14)]})
    assert set(found) == {(1, "temp"), (4, "temp")}
    assert found[1, "temp"] == (DAY + dt.timedelta(40), pytest.approx(0.5), pytest.approx(2.0), pytest.approx(1.0))
    assert found[4, "temp"][0] == DAY + dt.timedelta(14)


def test_missing_gaps_are_skipped_and_a_constant_changes_only_the_means(spark):
    gaps = [None if i % 5 == 0 else (i * 7 % 4) / 10 + (3.0 if i >= 31 else 0.0) for i in range(60)]
    moved = [None if g is None else g + 1000.0 for g in gaps]
    found = onsets(spark, {1: [(None, g) for g in gaps], 2: [(None, g) for g in moved]})
    one, two = found[1, "pressure"], found[2, "pressure"]
    assert one[0] == two[0] == DAY + dt.timedelta(62)
    assert two[1:] == pytest.approx((one[1] + 1000, one[2] + 1000, one[3]))


def test_equal_steps_take_the_first(spark):
    found = onsets(spark, {1: [(float(i // 10 % 2), None) for i in range(30)]})
    assert found[1, "temp"][0] == DAY + dt.timedelta(20)
