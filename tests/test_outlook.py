"""Next-day outlook and rolling skill, on made-up station days with known answers."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from meteolake.operators import features as FT
from meteolake.operators import models as M
from meteolake.plans import outlook as O

DAILY = "station_id long, date date, tmean double, hmean double, pmean double, pmax double, pmin double, pvar double"
REPORTS = "report_id long, station_id long, day_code string, rain string, published_at timestamp"
ROWS = "station_id long, date date, report_id long, target int, tmean_l1 double, hmean_l1 double, pmean_l1 double, pvar_l1 double, p_diff double"


def summaries(stations=3, days=60):
    pick = random.Random(4)
    return [(s, dt.date(2025, 3, 1) + dt.timedelta(d), pick.gauss(15, 4), pick.gauss(60, 9), pick.gauss(940, 5), 0.0, 0.0, pick.random() * 4)
            for s in range(stations) for d in range(days)]


def reports_for(daily, rainy):
    rows = [(s, d) for s, d, *_ in daily if s < 2]
    return [(i, s, d.strftime("%Y%m%d"), "3.5" if rainy(i) else "0", None) for i, (s, d) in enumerate(rows)]


def test_outlook_of_the_next_day(spark, scratch):
    daily = summaries()
    gone = {(2, dt.date(2025, 4, 28))}  # the day before station 2's latest one
    daily = [d for d in daily if d[:2] not in gone] + [(7, dt.date(2025, 3, 1), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)]
    reports = reports_for(daily, lambda i: i * 7 % 5 < 2)
    found = {r.station_id: r for r in O.rain_outlook(spark.createDataFrame(daily, DAILY), spark.createDataFrame(reports, REPORTS), scratch).collect()}
    assert set(found) == {0, 1, 2}  # station 2 has no reports, station 7 a single day
    own = sorted(d for d in daily if d[0] == 2)
    last, before = own[-1], own[-2]
    assert found[2].date == last[1] + dt.timedelta(1) and before[1] == last[1] - dt.timedelta(2)
    assert (found[2].tmean_l1, found[2].pvar_l1, found[2].p_diff) == (last[2], last[7], last[4] - before[4])

    # The stored training rows give the same logit by a plain Newton solve.
    train = spark.read.parquet(f"{scratch}/training").toPandas()
    assert len(train) == 2 * 58
    x = train[list(FT.SENSOR_LOGIT_FEATURES)].to_numpy()
    mean, deviation = x.mean(axis=0), x.std(axis=0)
    beta, _, converged = M.newton_logit(np.column_stack([np.ones(len(x)), (x - mean) / deviation]), train.target.to_numpy(float))
    assert converged
    for r in found.values():
        z = (np.array([r.tmean_l1, r.hmean_l1, r.pmean_l1]) - mean) / deviation
        assert r.logit == pytest.approx(1 / (1 + math.exp(-(beta[0] + z @ beta[1:]))), rel=1e-6)
        assert 0 <= r.tree <= 1 and 0 <= r.rf <= 1


@pytest.mark.parametrize("rainy", [lambda i: True, None])
def test_outlook_without_an_optimum_or_without_rows(spark, scratch, rainy):
    daily = summaries(2, 20)
    reports = reports_for(daily, rainy) if rainy else []
    found = O.rain_outlook(spark.createDataFrame(daily, DAILY), spark.createDataFrame(reports, REPORTS), scratch).collect()
    assert [r.logit for r in found] == [None, None]
    assert [r.tree for r in found] == ([1.0, 1.0] if rainy else [None, None])


@pytest.mark.parametrize("x, y, unique", [
    ([1, 2, 3, 4, 5, 6], [0, 0, 0, 1, 1, 1], False),  # separated
    ([1, 2, 3, 3, 5, 6], [0, 0, 0, 1, 1, 1], False),  # separated but for a tie
    ([1, 2, 3, 4, 5, 6], [0, 0, 1, 0, 1, 1], True),
    ([1, 2, 3, 4, 5, 900], [0, 1, 0, 1, 0, 1], True),
    ([2, 2, 2, 2, 2, 2], [0, 1, 0, 1, 0, 1], False),  # no slope can be told
])
def test_unique_optimum(spark, x, y, unique):
    table = FT.standardize(spark.createDataFrame([(float(a), b, "train") for a, b in zip(x, y)], "x double, target int, split string"), ["x"])
    assert M.has_unique_optimum(table, ["z_x"], M.fit_logit(table, ["z_x"], ["x"])) == unique


def test_skill_of_a_month_ignores_later_days(spark):
    pick = random.Random(9)
    rows = [(1, dt.date(2025, 1, 1) + dt.timedelta(d), d, int(pick.random() < 0.4), *[pick.gauss(0, 1) for _ in range(5)]) for d in range(110)]
    rows = [r for r in rows if r[1].month != 3]  # a month without rows
    skill = lambda some: {r.month: tuple(r)[1:] for r in O.monthly_skill(spark.createDataFrame(some, ROWS).coalesce(1)).collect()}
    whole = skill(rows)
    assert list(whole) == [dt.date(2025, 2, 1), dt.date(2025, 4, 1)]
    january, february = ([r[3] for r in rows if r[1].month == m] for m in (1, 2))
    n_train, n_test, base, *models = whole[dt.date(2025, 2, 1)]
    share = sum(january) / 31
    assert (n_train, n_test) == (31, 28) and base == pytest.approx(sum((share - y) ** 2 for y in february) / 28)
    assert all(0 <= m <= 1 for m in models)
    changed = [r if r[1].month < 3 else (*r[:3], 1 - r[3], *[v * 50 for v in r[4:]]) for r in rows]
    assert skill(changed)[dt.date(2025, 2, 1)] == whole[dt.date(2025, 2, 1)]
