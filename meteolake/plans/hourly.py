"""Hourly jobs over the landed log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteolake.operators import hourly as H
from meteolake.operators import readings as R
from meteolake.plans.common import END, LINES_CTE, START, TRIMMED_CTE, classified_lines, complete_readings


def hourly_trimmed_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Per station hour, means after dropping the hottest and coldest complete reading."""
    return H.hourly_trimmed_mean(complete_readings(spark, folder, START))


def hourly_trimmed_mean_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly trim under strict parsing: null measures count and each mean skips them."""
    strict = R.since(R.strict_readings(classified_lines(spark, folder)), START)
    return H.hourly_trimmed_mean(strict)


def hourly_reading_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Complete readings per station hour and whether the hour meets the minimum of three."""
    return H.hourly_reading_counts(complete_readings(spark, folder, START))


def hourly_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """The reading ids the hourly trim removes, with their temperatures."""
    return H.hourly_extremes(complete_readings(spark, folder, START))


def trimmed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The complete readings that survive the hourly trim."""
    return H.trimmed_readings(complete_readings(spark, folder, START))


def hourly_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Dense hourly grid of plain means per station over the study window."""
    return H.hourly_resample(complete_readings(spark, folder, START, END))


def hourly_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of empty hours inside each station's active span."""
    return H.hourly_gaps(complete_readings(spark, folder, START, END))


def time_weighted_hourly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly means weighted by the time each reading stands for, for loggers that record at uneven intervals."""
    return H.time_weighted_hourly_mean(complete_readings(spark, folder, START))


# Reference SQL (DuckDB) stating what each hourly job returns.
HOURLY_TRIMMED_MEAN_SQL = "WITH " + TRIMMED_CTE + "\nSELECT * FROM hourly"

HOURLY_TRIMMED_MEAN_STRICT_SQL = "WITH " + LINES_CTE + """,
s AS (
  SELECT *, date_trunc('hour', datetime) AS hour_start,
         count(*) OVER (PARTITION BY station_id, date_trunc('hour', datetime)) AS n,
         count(temp) OVER (PARTITION BY station_id, date_trunc('hour', datetime)) AS nt,
         row_number() OVER (PARTITION BY station_id, date_trunc('hour', datetime) ORDER BY temp DESC NULLS LAST, line_id) AS rh,
         row_number() OVER (PARTITION BY station_id, date_trunc('hour', datetime) ORDER BY temp ASC NULLS LAST, line_id) AS rc
  FROM strict_readings WHERE datetime >= TIMESTAMP '2025-03-01 00:00:00'
),
g AS (
  SELECT station_id, hour_start AS datetime, CAST(hour_start AS DATE) AS date,
         CAST(hour(hour_start) AS INTEGER) AS hour,
         avg(temp) AS temp, avg(humid) AS humid, avg(pressure) AS pressure
  FROM s WHERE n >= 3 AND nt > 0 AND NOT (temp IS NOT NULL AND (rh = 1 OR rc = 1))
  GROUP BY station_id, hour_start
)
SELECT * FROM g WHERE temp IS NOT NULL AND humid IS NOT NULL AND pressure IS NOT NULL"""

HOURLY_READING_COUNTS_SQL = "WITH " + LINES_CTE + """
SELECT station_id, date_trunc('hour', datetime) AS datetime, count(*) AS n_readings, count(*) >= 3 AS eligible
FROM complete GROUP BY 1, 2"""

HOURLY_EXTREMES_SQL = "WITH " + TRIMMED_CTE + """
SELECT station_id, hour_start AS datetime,
       max(CASE WHEN rh = 1 THEN line_id END) AS hot_line_id, max(CASE WHEN rh = 1 THEN temp END) AS max_temp,
       max(CASE WHEN rc = 1 THEN line_id END) AS cold_line_id, max(CASE WHEN rc = 1 THEN temp END) AS min_temp
FROM ranked WHERE n >= 3 GROUP BY station_id, hour_start"""

TRIMMED_READINGS_SQL = "WITH " + TRIMMED_CTE + """
SELECT line_id, station_id, hour_start, datetime, temp, humid, pressure
FROM ranked WHERE n >= 3 AND rh > 1 AND rc > 1"""

HOURLY_RESAMPLE_SQL = "WITH " + LINES_CTE + """,
m AS (
  SELECT station_id, date_trunc('hour', datetime) AS h, avg(temp) AS temp, avg(humid) AS humid,
         avg(pressure) AS pressure
  FROM complete_window GROUP BY 1, 2
),
grid AS (
  SELECT station_id, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM m GROUP BY 1
)
SELECT g.station_id, g.h AS datetime, m.temp, m.humid, m.pressure
FROM grid g LEFT JOIN m ON m.station_id = g.station_id AND m.h = g.h"""

HOURLY_GAPS_SQL = "WITH " + LINES_CTE + """,
h AS (SELECT DISTINCT station_id, date_trunc('hour', datetime) AS h FROM complete_window),
n AS (SELECT station_id, h, lead(h) OVER (PARTITION BY station_id ORDER BY h) AS nx FROM h)
SELECT station_id, h + INTERVAL 1 HOUR AS gap_start, nx - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', h, nx) - 1 AS BIGINT) AS hours
FROM n WHERE nx IS NOT NULL AND date_diff('hour', h, nx) > 1"""

TIME_WEIGHTED_HOURLY_MEAN_SQL = "WITH " + LINES_CTE + """,
instants AS (
  SELECT station_id, datetime, avg(temp) AS temp, avg(humid) AS humid, avg(pressure) AS pressure
  FROM (SELECT DISTINCT station_id, datetime, temp, humid, pressure FROM complete) GROUP BY 1, 2
),
spans AS (
  SELECT *, least(datetime + INTERVAL 30 MINUTE,
                  coalesce(lead(datetime) OVER (PARTITION BY station_id ORDER BY datetime), TIMESTAMP '9999-01-01')) AS until
  FROM instants
),
pieces AS (
  SELECT *, date_trunc('hour', datetime) + k * INTERVAL 1 HOUR AS h FROM spans, (VALUES (0), (1)) AS v(k)
),
weighed AS (
  SELECT *, date_diff('second', greatest(datetime, h), least(until, h + INTERVAL 1 HOUR)) AS s FROM pieces
)
SELECT station_id, h AS datetime, CAST(sum(s) AS BIGINT) AS covered_s, sum(temp * s) / sum(s) AS temp,
       sum(humid * s) / sum(s) AS humid, sum(pressure * s) / sum(s) AS pressure
FROM weighed WHERE s > 0 GROUP BY 1, 2"""
