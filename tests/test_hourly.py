"""The hourly trim: hand cases for ties, nulls and short hours, and the dense grid."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meteolake.operators import hourly as H
from meteolake.operators import readings as R
from meteolake.operators.hour_parts import hour_parts, merged_parts, trimmed_means
from tests.helpers import hour_lines, lines_df

CASES = [
    ("smallest valid hour", [10, 30, 20], [1, 2, 4], (20.0, 4.0)),
    ("too few readings", [10, 30], [1, 2], None),
    ("tied maximum", [10, 30, 30, 20], [1, 2, 4, 8], (25.0, 6.0)),
    ("tied minimum", [10, 10, 30, 20], [1, 2, 4, 8], (15.0, 5.0)),
    ("all equal", [5, 5, 5], [1, 2, 4], (5.0, 3.0)),
]


def coerce_hourly(spark, texts):
    readings = R.complete(R.coerce_readings(R.classify_lines(lines_df(spark, texts))))
    return H.hourly_trimmed_mean(readings).collect()


def strict_hourly(spark, texts):
    readings = R.strict_readings(R.classify_lines(lines_df(spark, texts)))
    return H.hourly_trimmed_mean(readings).collect()


@pytest.mark.parametrize("name,temps,humids,want", CASES)
def test_trim_cases(spark, name, temps, humids, want):
    got = coerce_hourly(spark, hour_lines(temps, humids))
    if want is None:
        assert got == []
    else:
        assert len(got) == 1
        assert (got[0]["temp"], got[0]["humid"]) == pytest.approx(want)


def test_null_temperature_strict_and_coerce(spark):
    texts = hour_lines([10, None, 30, 20], [1, 2, 4, 8])
    strict = strict_hourly(spark, texts)
    assert (strict[0]["temp"], strict[0]["humid"]) == pytest.approx((20.0, 5.0))
    coerce = coerce_hourly(spark, texts)
    # coerce keeps the three complete readings 10, 30, 20 and trims to the 20 with humid 8
    assert (coerce[0]["temp"], coerce[0]["humid"]) == pytest.approx((20.0, 8.0))


def test_coerce_drops_incomplete_rows_first(spark):
    texts = hour_lines([10, None, 30, 20, 15], [1, 2, 4, 8, 16])
    got = coerce_hourly(spark, texts)
    # complete rows: 10, 30, 20, 15 -> drop 30 and 10 -> (20 + 15) / 2, humid (8 + 16) / 2
    assert (got[0]["temp"], got[0]["humid"]) == pytest.approx((17.5, 12.0))


def test_strict_only_null_survives(spark):
    assert strict_hourly(spark, hour_lines([10, None, 30], [1, 2, 4])) == []


def test_extremes_and_trimmed_rows_agree(spark):
    texts = hour_lines([10, 30, 30, 20, 10], [1, 2, 4, 8, 16])
    readings = R.complete(R.coerce_readings(R.classify_lines(lines_df(spark, texts))))
    ext = H.hourly_extremes(readings).collect()[0]
    assert (ext["hot_line_id"], ext["max_temp"], ext["cold_line_id"], ext["min_temp"]) == (2, 30.0, 1, 10.0)
    kept = sorted(r["line_id"] for r in H.trimmed_readings(readings).collect())
    assert kept == [3, 4, 5]


def test_resample_fills_empty_hours(spark):
    texts = ["2025-6-1,1:10:0,10.00,50.00,940.00", "2025-6-1,3:10:0,12.00,52.00,942.00"]
    readings = R.complete(R.coerce_readings(R.classify_lines(lines_df(spark, texts))))
    rows = sorted(H.hourly_resample(readings).collect(), key=lambda r: r["datetime"])
    assert [r["datetime"].hour for r in rows] == [1, 2, 3]
    assert rows[1]["temp"] is None and rows[0]["temp"] == 10.0
    gaps = H.hourly_gaps(readings).collect()
    assert [(g["gap_start"].hour, g["gap_end"].hour, g["hours"]) for g in gaps] == [(2, 2, 1)]


def test_result_does_not_depend_on_partitioning(spark):
    texts = []
    for h in range(6):
        texts += hour_lines([10 + h, 30, 30, 20, 5, 5], [1, 2, 4, 8, 16, 32], hour=h)
    readings = R.complete(R.coerce_readings(R.classify_lines(lines_df(spark, texts))))
    one = sorted(H.hourly_trimmed_mean(readings.coalesce(1)).collect())
    many = sorted(H.hourly_trimmed_mean(readings.repartition(7)).collect())
    assert one == many


def test_a_corrupt_extreme_leaves_the_mean_exact(spark):
    from meteolake.operators import readings as R

    lines = lines_df(spark, hour_lines([10, 20, 30, 1e20], [50, 50, 50, 50]))
    row = H.hourly_trimmed_mean(R.complete(R.coerce_readings(R.classify_lines(lines)))).first()
    assert row["temp"] == 25.0


def test_partial_hours_merge_to_the_same_means_in_any_parts(spark):
    rows = [(1, i, t, h, 9.0) for i, (t, h) in enumerate([(20.0, 1.0), (1e20, 2.0), (10.0, 3.0), (30.0, 4.0), (10.0, 5.0)], 1)]
    table = spark.createDataFrame(rows, "station_id long, line_id long, temp double, humid double, pressure double").withColumn("hour_start", F.lit(0).cast("timestamp"))
    for cut in range(1, 5):
        parts = hour_parts(table.where(F.col("line_id") <= cut)).union(hour_parts(table.where(F.col("line_id") > cut)))
        row = trimmed_means(merged_parts(parts)).first()
        assert (row.temp, row.humid, row.pressure) == (20.0, 10 / 3, 9.0)


def test_values_with_many_digits_are_averaged_too(spark):
    temps = [0.123456789, 7.0, 7.00001, 1e15, -1e15, 3.5, 1e15]
    rows = [(1, i, t, t / 3, None) for i, t in enumerate(temps)]
    table = spark.createDataFrame(rows, "station_id long, line_id long, temp double, humid double, pressure double").withColumn("hour_start", F.lit(0).cast("timestamp"))
    row = trimmed_means(hour_parts(table.fillna(1.0, ["pressure"]))).first()
    left = [0.123456789, 7.0, 7.00001, 3.5, 1e15]
    assert row.temp == pytest.approx(sum(left) / 5) and row.humid == pytest.approx(sum(left) / 15)
