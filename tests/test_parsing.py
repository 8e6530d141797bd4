"""Line classification and typing under the strict and coerce rules."""

from __future__ import annotations

import datetime as dt

from meteolake.operators import readings as R
from tests.helpers import lines_df

# Made-up logger lines covering every status, including odd spacing and CRLF.
LINES = [
    "Date,Time,Temperature,Humidity,Pressure\r",  # header
    "",  # blank
    "   \r",  # blank after trimming
    "2025-3-5,7:3:9,11.50,62.25,938.75\r",  # reading
    "2025-03-05,07:03:09,11.50,62.25,938.75",  # padded reading
    "2025-3-5,7:3:10, 11.50 , NA ,nan",  # reading with two missing tokens
    "2025-3-5,7:3:11,,62.25,938.75",  # empty temp is missing
    "2025-3-5,7:3:12,abc,62.25,938.75",  # junk number
    "2025-3-5,7:3:13,2o.5,62.25,938.75",
    "2025-3-5,7:3:14,NaN,62.25,#VALUE!",
    "2025-2-30,7:3:9,11.50,62.25,938.75",  # impossible date
    "2025-3-32,7:3:9,11.50,62.25,938.75",
    "2025-3-5,24:0:0,11.50,62.25,938.75",  # impossible hour
    "2025-3-5,7:3:9,11.50,62.25,938.75,1",  # sixth field
    "2025-3-5,7:3",  # cut short
    "date,time,temp_c,rh_pct,press_hpa",  # lower-case header
    "-- ÿ@@#::1,,2,3",  # garbage
    "2025-3-5,7:3:15,-0.00,+62.25,1e3",  # exponent is not a plain decimal
]


def classified(spark):
    return {r["line_no"]: r for r in R.classify_lines(lines_df(spark, LINES)).collect()}


def test_statuses(spark):
    got = classified(spark)
    want = [
        "header", "blank", "blank", "reading", "reading", "reading", "reading", "bad_number",
        "bad_number", "bad_number", "bad_timestamp", "bad_timestamp", "bad_timestamp",
        "field_count", "field_count", "header", "field_count", "bad_number",
    ]
    assert [got[i + 1]["status"] for i in range(len(LINES))] == want


def test_missing_tokens_and_values(spark):
    got = classified(spark)
    assert got[6]["n_missing"] == 2 and got[6]["temp"] == 11.5 and got[6]["humid"] is None
    assert got[7]["n_missing"] == 1 and got[7]["temp"] is None
    assert got[4]["datetime"] == got[5]["datetime"] == dt.datetime(2025, 3, 5, 7, 3, 9)
    assert got[8]["n_missing"] == 0  # only strict readings count missing tokens


def test_coerce_keeps_bad_numbers_as_null(spark):
    df = R.coerce_readings(R.classify_lines(lines_df(spark, LINES)))
    rows = {r["line_no"]: r for r in df.collect()}
    assert set(rows) == {4, 5, 6, 7, 8, 9, 10, 18}
    assert rows[8]["temp"] is None and rows[8]["humid"] == 62.25
    assert rows[10]["temp"] is None and rows[10]["pressure"] is None
    assert rows[18]["temp"] == 0.0 and rows[18]["humid"] == 62.25 and rows[18]["pressure"] is None


def test_quarantine_split(spark):
    classified_df = R.classify_lines(lines_df(spark, LINES))
    strict_bad = {r["line_no"] for r in R.strict_quarantine(classified_df).collect()}
    coerce_bad = {r["line_no"] for r in R.coerce_quarantine(classified_df).collect()}
    assert coerce_bad == {11, 12, 13, 14, 15, 17}
    assert strict_bad == coerce_bad | {8, 9, 10, 18}


def test_a_line_is_parsed_once(spark):
    lines = spark.createDataFrame([(1, "2025-6-1,1:0:0,20,50,900")], "line_id long, line string").repartition(1)
    plan = R.classify_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("{4}-") == 1  # the date-time's pattern
