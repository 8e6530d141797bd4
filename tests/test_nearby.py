"""Nearest reporting stations against a brute-force search, on made-up positions and days."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from meteolake.operators.nearby import RADIUS_KM, neighbour_gaps

DAYS = "station_id long, date date, tmean double, hmean double, pmean double"
PLACES = "station_id long, latitude double, longitude double"
FIRST = dt.date(2025, 3, 1)


def apart(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * RADIUS_KM * math.asin(math.sqrt(min(1.0, h)))


def brute_force(days, places):
    """Per station and date its neighbour and distance, by measuring every pair."""
    found = {}
    for station, date, *_ in days:
        others = [(apart(places[station], places[s]), s) for s, d, *_ in days if d == date and s != station and s in places] if station in places else []
        if others:
            least = min(others)[0]
            found[station, date] = min((s, km) for km, s in others if km <= least + 0.001)
    return found


def check(spark, days, places, extra=()):
    rows = [(s, *p) for s, p in places.items()] + list(extra)
    got = neighbour_gaps(spark.createDataFrame(days, DAYS), spark.createDataFrame(rows, PLACES)).collect()
    want = brute_force(days, places)
    assert {(r.station_id, r.date): r.neighbour_id for r in got} == {k: v[0] for k, v in want.items()}
    for r in got:
        assert r.distance_km == pytest.approx(want[r.station_id, r.date][1], abs=1e-6)
    return {(r.station_id, r.date): r for r in got}


def test_equals_brute_force_at_cell_borders_poles_and_date_line(spark):
    rng = random.Random(5)
    places = {i: (math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for i in range(60)}
    places |= {60 + i: (48 + rng.gauss(0, 0.05), 11 + rng.gauss(0, 0.05)) for i in range(40)}
    places |= {100: (0.001, 0.0), 101: (-0.001, 0.0), 102: (10.0, 179.999), 103: (10.0, -179.999), 104: (10.0, 180.5)}
    places |= {105: (90.0, 0.0), 106: (89.99, 170.0), 107: (-90.0, 5.0), 108: (0.0, 90.0), 109: (0.0, 90.0), 110: (0.0, 90.000001)}
    days = [(s, FIRST + dt.timedelta(d), 1.0, 2.0, 3.0) for d in range(4) for s in places if rng.random() < (1.0, 0.5, 0.1, 0.03)[d]]
    found = check(spark, days, places)
    assert found[102, FIRST].neighbour_id == 103 and found[110, FIRST].neighbour_id == 108


def test_gaps_lone_days_and_unusable_positions(spark):
    lone = FIRST + dt.timedelta(1)
    days = [(1, FIRST, 20.0, 50.0, 900.0), (2, FIRST, 18.5, None, 910.0), (1, lone, 1.0, 1.0, 1.0), *[(s, FIRST, 0.0, 0.0, 0.0) for s in (3, 4, 5, 6)]]
    unusable = [(3, None, 0.0), (4, 91.0, 0.0), (5, 0.0, math.inf), (6, math.nan, 1.0)]
    found = check(spark, days, {1: (50.0, 10.0), 2: (-50.0, -170.0)}, unusable)
    assert set(found) == {(1, FIRST), (2, FIRST)}
    assert found[1, FIRST][4:] == (1.5, None, -10.0)
    assert found[1, FIRST].distance_km == pytest.approx(math.pi * RADIUS_KM)
