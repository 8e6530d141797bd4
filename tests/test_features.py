"""Daily lags, rain labels, temporal split and training-only standardisation."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteolake.operators import daily as D
from meteolake.operators import features as FT
from meteolake.operators import rain as RN


def test_lags_count_present_days(spark):
    rows = [(1, dt.date(2024, 1, d), 0.0, 0.0, float(p), 0.0, 0.0, 1.0) for d, p in [(1, 940), (2, 942), (4, 939), (5, 945)]]
    daily = spark.createDataFrame(rows, "station_id long, date date, tmean double, hmean double, pmean double, pmax double, pmin double, pvar double")
    got = {r["date"].day: r for r in D.lag_features(daily).collect()}
    assert (got[4]["pmean_l1"], got[4]["p_diff"]) == (942.0, 2.0)
    assert (got[5]["pmean_l1"], got[5]["p_diff"]) == (939.0, -3.0)
    assert got[1]["pmean_l1"] is None and got[2]["p_diff"] is None


@pytest.mark.parametrize("n,train", [(1, 0), (10, 9), (11, 9), (28, 25), (53, 47)])
def test_split_sizes(spark, n, train):
    df = spark.range(n).select(F.lit(1).alias("station_id"), F.col("id").alias("k"))
    out = FT.temporal_split(df, ["k"]).collect()
    assert sum(r["split"] == "train" for r in out) == train
    assert all((r["split"] == "train") == (r["seq"] <= train) for r in out)


def test_rain_labels_and_day_codes(spark):
    # Made-up rain reports with the dirty forms official feeds use.
    rows = [
        (1, 7, "20250301", "0", dt.datetime(2025, 3, 2)),
        (2, 7, " 20250302 ", "0.5", dt.datetime(2025, 3, 3)),
        (3, 7, "20250303", " 0.6 ", dt.datetime(2025, 3, 4)),
        (4, 7, "20250304", "", dt.datetime(2025, 3, 5)),
        (5, 7, "20250305", "nan", dt.datetime(2025, 3, 6)),
        (6, 7, "20250306", "0,7", dt.datetime(2025, 3, 7)),
        (7, 7, "20250307.0", "1", dt.datetime(2025, 3, 8)),
        (8, 7, "2025-03-08", "1", dt.datetime(2025, 3, 9)),
        (9, 7, "2025031", "1", dt.datetime(2025, 3, 9)),
        (10, 7, "20250230", "1", dt.datetime(2025, 3, 9)),
        (11, 7, "20250303", "tr", dt.datetime(2025, 3, 10)),
    ]
    reports = spark.createDataFrame(rows, "report_id long, station_id long, day_code string, rain string, published_at timestamp")
    labels = {r["report_id"]: r for r in RN.rain_labels(reports).collect()}
    assert sorted(labels) == [1, 2, 3, 4, 5, 6, 11]
    assert [labels[i]["target"] for i in (1, 2, 3, 4, 5, 6)] == [0, 0, 1, 0, 0, 0]
    assert labels[6]["rain"] is None and labels[3]["rain"] == 0.6
    latest = {r["date"].day: r for r in RN.latest_reports(RN.rain_labels(reports)).collect()}
    assert latest[3]["report_id"] == 11 and latest[3]["target"] == 0
    val = RN.report_validation(reports).collect()[0]
    assert (val["n_reports"], val["bad_day"], val["bad_rain"], val["revised_days"]) == (11, 4, 4, 1)


def test_standardize_uses_training_rows_only(spark):
    rows = [(1, i, float(i), "train" if i < 4 else "test") for i in range(6)]
    df = spark.createDataFrame(rows, "station_id long, k long, x double, split string")
    a = {r["k"]: r["z_x"] for r in FT.standardize(df, ["x"]).collect()}
    changed = df.withColumn("x", F.when(F.col("split") == "test", F.col("x") * 100).otherwise(F.col("x")))
    b = {r["k"]: r["z_x"] for r in FT.standardize(changed, ["x"]).collect()}
    mean, sd = 1.5, (1.25) ** 0.5
    assert a[0] == pytest.approx((0 - mean) / sd) and a[0] == b[0] and a[3] == b[3]
    const = spark.createDataFrame([(1, i, 5.0, "train") for i in range(3)], "station_id long, k long, x double, split string")
    assert {r["z_x"] for r in FT.standardize(const, ["x"]).collect()} == {0.0}


def test_drift_trend_slope_per_week(spark):
    import datetime as dt

    from meteolake.operators.daily import drift_trend

    d0 = dt.date(2025, 6, 1)
    # made-up gaps: station 1 drifts by 0.1 °C a day with a missing pressure gap; station 2 has one day
    rows = [(1, d0 + dt.timedelta(days=i), 0.5 + 0.1 * i, None if i == 2 else -1.0) for i in range(5)]
    rows.append((2, d0, 0.3, 0.2))
    df = spark.createDataFrame(rows, "station_id bigint, date date, t_diff double, p_gap double")
    got = {r.station_id: r for r in drift_trend(df).collect()}
    assert got[1].n_days == 5 and got[1].first_date == d0 and got[1].last_date == d0 + dt.timedelta(days=4)
    assert abs(got[1].t_drift_per_week - 0.7) < 1e-9
    assert abs(got[1].mean_t_diff - 0.7) < 1e-9
    assert abs(got[1].p_drift_per_week) < 1e-12 and got[1].mean_p_gap == -1.0
    assert got[2].t_drift_per_week is None and got[2].p_drift_per_week is None
