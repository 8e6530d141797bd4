"""Shared inputs of the jobs: parsed readings and the default study window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteolake.operators import readings as R
from meteolake.sources import tables

# Default study window of the station network: readings from March to August 2025.
START = "2025-03-01 00:00:00"
END = "2025-09-01 00:00:00"
# The station feed window is closed: its last day is taken at 00:00.
FEED_END = "2025-08-31 00:00:00"


def classified_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every log line with its strict status and parsed fields."""
    return R.classify_lines(tables.log_lines(spark, folder))


def coerce_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings under the coerce rules, nulls kept."""
    return R.coerce_readings(classified_lines(spark, folder))


def complete_readings(spark: SparkSession, folder: str, start=START, end=None) -> DataFrame:
    """Coerce readings with every measure present, from ``start`` (before ``end``)."""
    df = R.complete(coerce_readings(spark, folder))
    return R.since(df, start) if end is None else R.between_times(df, start, end)


# Reference SQL (DuckDB dialect) over the landing tables, used to check the
# jobs. LINES_CTE classifies every log line as the strict rules say; the
# per-query statements in the plan modules build on it.
DECIMAL_SQL = r"'[+-]?[0-9]+(\.[0-9]+)?'"
MISSING_SQL = "('', 'na', 'nan')"


def _number_ok(f: str) -> str:
    return f"(regexp_full_match({f}, {DECIMAL_SQL}) OR lower({f}) IN {MISSING_SQL})"


def _number(f: str) -> str:
    return f"CASE WHEN regexp_full_match({f}, {DECIMAL_SQL}) THEN CAST({f} AS DOUBLE) END"


LINES_CTE = rf"""
lines_clean AS (
  SELECT l.*, trim(regexp_replace(line, '\r$', ''), ' ') AS c FROM log_lines l
),
lines_fields AS (
  SELECT *, len(p) AS nf, trim(p[1], ' ') AS f0, trim(p[2], ' ') AS f1,
         trim(p[3], ' ') AS f2, trim(p[4], ' ') AS f3, trim(p[5], ' ') AS f4
  FROM (SELECT *, string_split(c, ',') AS p FROM lines_clean)
),
lines_ts AS (
  SELECT *, CASE WHEN regexp_full_match(f0, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                  AND regexp_full_match(f1, '[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
             THEN try_strptime(f0 || ' ' || f1, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM lines_fields
),
classified AS (
  SELECT line_id, station_id, file_id, line_no, received_at AT TIME ZONE 'UTC' AS received_at, line,
    CASE WHEN c = '' THEN 'blank'
         WHEN lower(f0) = 'date' THEN 'header'
         WHEN nf <> 5 THEN 'field_count'
         WHEN ts IS NULL THEN 'bad_timestamp'
         WHEN NOT ({_number_ok('f2')} AND {_number_ok('f3')} AND {_number_ok('f4')}) THEN 'bad_number'
         ELSE 'reading' END AS status,
    (CASE WHEN lower(f2) IN {MISSING_SQL} THEN 1 ELSE 0 END
     + CASE WHEN lower(f3) IN {MISSING_SQL} THEN 1 ELSE 0 END
     + CASE WHEN lower(f4) IN {MISSING_SQL} THEN 1 ELSE 0 END) AS miss,
    ts AS datetime,
    {_number('f2')} AS temp, {_number('f3')} AS humid, {_number('f4')} AS pressure
  FROM lines_ts
),
readings AS (
  SELECT line_id, station_id, file_id, line_no, datetime, temp, humid, pressure, received_at
  FROM classified WHERE status IN ('reading', 'bad_number')
),
strict_readings AS (
  SELECT line_id, station_id, file_id, line_no, datetime, temp, humid, pressure, received_at
  FROM classified WHERE status = 'reading'
),
complete AS (
  SELECT * FROM readings
  WHERE temp IS NOT NULL AND humid IS NOT NULL AND pressure IS NOT NULL
    AND datetime >= TIMESTAMP '2025-03-01 00:00:00'
),
complete_window AS (
  SELECT * FROM complete WHERE datetime < TIMESTAMP '2025-09-01 00:00:00'
)"""

TRIMMED_CTE = LINES_CTE + """,
ranked AS (
  SELECT *, date_trunc('hour', datetime) AS hour_start,
         count(*) OVER (PARTITION BY station_id, date_trunc('hour', datetime)) AS n,
         row_number() OVER (PARTITION BY station_id, date_trunc('hour', datetime) ORDER BY temp DESC, line_id) AS rh,
         row_number() OVER (PARTITION BY station_id, date_trunc('hour', datetime) ORDER BY temp ASC, line_id) AS rc
  FROM complete
),
hourly AS (
  SELECT station_id, hour_start AS datetime, CAST(hour_start AS DATE) AS date,
         CAST(hour(hour_start) AS INTEGER) AS hour,
         avg(temp) AS temp, avg(humid) AS humid, avg(pressure) AS pressure
  FROM ranked WHERE n >= 3 AND rh > 1 AND rc > 1
  GROUP BY station_id, hour_start
),
daily AS (
  SELECT station_id, date, avg(temp) AS tmean, avg(humid) AS hmean, avg(pressure) AS pmean,
         max(pressure) AS pmax, min(pressure) AS pmin, max(pressure) - min(pressure) AS pvar
  FROM hourly GROUP BY station_id, date
),
lags AS (
  SELECT station_id, date,
         lag(tmean) OVER w AS tmean_l1, lag(hmean) OVER w AS hmean_l1, lag(pmean) OVER w AS pmean_l1,
         lag(pvar) OVER w AS pvar_l1, lag(pmean) OVER w - lag(pmean, 2) OVER w AS p_diff
  FROM daily WINDOW w AS (PARTITION BY station_id ORDER BY date)
)"""

RAIN_CTE = r"""
reports AS (
  SELECT report_id, station_id, published_at AT TIME ZONE 'UTC' AS published_at, rain AS rain_text,
         CASE WHEN regexp_full_match(trim(day_code, ' '), '[0-9]{8}')
              THEN CAST(try_strptime(trim(day_code, ' '), '%Y%m%d') AS DATE) END AS date,
         CASE WHEN regexp_full_match(trim(rain, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(trim(rain, ' ') AS DOUBLE) END AS rain
  FROM rain_reports
),
labels AS (
  SELECT report_id, station_id, date, rain, CASE WHEN rain > 0.5 THEN 1 ELSE 0 END AS target, published_at
  FROM reports WHERE date IS NOT NULL
),
latest AS (
  SELECT station_id, date, report_id, published_at, rain, target FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, date ORDER BY published_at DESC, report_id DESC) AS k
    FROM labels) WHERE k = 1
)"""

FEED_CTE = """
feed AS (
  SELECT row_id, station_id, date AT TIME ZONE 'UTC' AS datetime,
         CAST(date AT TIME ZONE 'UTC' AS DATE) AS day,
         CASE WHEN isnan(tavg) THEN NULL ELSE tavg END AS tmean,
         CASE WHEN isnan(pres) THEN NULL ELSE pres END AS pmean,
         CASE WHEN prcp > 0 THEN 1 ELSE 0 END AS target
  FROM station_days
  WHERE date AT TIME ZONE 'UTC' BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2025-08-31 00:00:00'
),
feed_lags AS (
  SELECT row_id, station_id, day, tmean, pmean, target,
         lag(tmean) OVER w AS tmean_l1, lag(pmean) OVER w AS pmean_l1,
         lag(pmean) OVER w - lag(pmean, 2) OVER w AS p_diff
  FROM feed WINDOW w AS (PARTITION BY station_id ORDER BY datetime, row_id)
),
feed_model AS (
  SELECT * FROM feed_lags
  WHERE tmean IS NOT NULL AND pmean IS NOT NULL AND tmean_l1 IS NOT NULL
    AND pmean_l1 IS NOT NULL AND p_diff IS NOT NULL
),
feed_days AS (
  SELECT station_id, CAST(date AT TIME ZONE 'UTC' AS DATE) AS date,
         avg(CASE WHEN isnan(tavg) THEN NULL ELSE tavg END) AS tavg,
         avg(CASE WHEN isnan(pres) THEN NULL ELSE pres END) AS pres,
         max(CASE WHEN isnan(prcp) THEN NULL ELSE prcp END) AS prcp
  FROM station_days GROUP BY 1, 2
)"""
