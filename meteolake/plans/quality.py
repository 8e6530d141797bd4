"""Quality, coverage and fleet reports over lines, files and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteolake.operators import approx as AP
from meteolake.operators import quality as Q
from meteolake.operators import readings as R
from meteolake.operators import series as S
from meteolake.operators import hourly as H
from meteolake.plans.common import END, LINES_CTE, START, TRIMMED_CTE, classified_lines, coerce_readings, complete_readings
from meteolake.session import run_dir
from meteolake.sources import log_files as LF
from meteolake.sources import sinks, tables


def validate_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Strict status of every landed line and its count of missing number tokens."""
    return classified_lines(spark, folder).select(
        "line_id", "station_id", "file_id", "line_no", "status", "n_missing"
    )


def strict_parse(lines: DataFrame, quarantine: str) -> DataFrame:
    """Typed readings of the lines that pass strict validation; failing lines are written to ``quarantine``."""
    classified = R.classify_lines(lines)
    sinks.write_table(R.strict_quarantine(classified), quarantine)
    return R.reading_columns(R.strict_readings(classified))


def parse_readings_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly parsed readings, missing numbers null, with failing lines quarantined in a new run folder."""
    return strict_parse(tables.log_lines(spark, folder), run_dir(spark, "strict-quarantine"))


def log_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per uploaded file: lines by strict status and its span of reading times."""
    return Q.file_report(tables.log_files(spark, folder), classified_lines(spark, folder))


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings recorded more than once for a station, with copy and file counts."""
    return Q.duplicate_readings(coerce_readings(spark, folder))


def duplicate_file_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads whose whole content repeats an earlier upload of the same station."""
    return Q.duplicate_files(tables.log_files(spark, folder), tables.log_lines(spark, folder))


def clock_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Readings dated before installation or after they landed."""
    return Q.clock_anomalies(coerce_readings(spark, folder), tables.stations(spark, folder))


def out_of_range_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with physically implausible values, one row per bad measure."""
    return Q.out_of_range(coerce_readings(spark, folder))


def orphan_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest files that delivered no lines and lines whose file is unknown."""
    return Q.orphan_files(tables.log_files(spark, folder), tables.log_lines(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per station day: readings landing more than 6 hours and 7 days late."""
    return Q.late_arrivals(R.since(coerce_readings(spark, folder), START))


def reading_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: spacing between consecutive distinct reading times."""
    readings = R.between_times(coerce_readings(spark, folder), START, END)
    return Q.reading_intervals(readings, tables.stations(spark, folder))


def station_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered station: files, lines, readings and active period."""
    return Q.station_activity(
        tables.stations(spark, folder), tables.log_files(spark, folder), classified_lines(spark, folder), START
    )


def approx_reading_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: approximate 5th, 50th and 95th percentiles of each measure."""
    return AP.reading_quantiles(complete_readings(spark, folder, START))


def approx_daily_active_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: estimated distinct stations with complete readings, and exact readings."""
    return AP.daily_active_stations(complete_readings(spark, folder, START, END))


def select_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Log files whose name matches the loggers' naming pattern; fails when none does."""
    return LF.select_log_files(tables.log_files(spark, folder), LF.DEFAULT_PATTERN)


def hourly_series_long(spark: SparkSession, folder: str) -> DataFrame:
    """Long series of trimmed hourly means, three metrics per station hour."""
    hourly = H.hourly_trimmed_mean(complete_readings(spark, folder, START))
    return S.series_long(hourly, ["station_id"], R.MEASURES)


def resampled_series_long(spark: SparkSession, folder: str) -> DataFrame:
    """Long series of the dense untrimmed hourly grid, empty hours kept as nulls."""
    grid = H.hourly_resample(complete_readings(spark, folder, START, END))
    return S.series_long(grid, ["station_id"], R.MEASURES)


# Reference SQL (DuckDB) stating what each quality job returns.
VALIDATE_LOG_LINES_SQL = "WITH " + LINES_CTE + """
SELECT line_id, station_id, file_id, line_no, status,
       CAST(CASE WHEN status = 'reading' THEN miss ELSE 0 END AS INTEGER) AS n_missing
FROM classified"""

PARSE_READINGS_STRICT_SQL = "WITH " + LINES_CTE + """
SELECT line_id, station_id, file_id, line_no, datetime, temp, humid, pressure FROM strict_readings"""

INGEST_READINGS_SQL = "WITH " + LINES_CTE + """
SELECT line_id, station_id, file_id, line_no, datetime, temp, humid, pressure FROM readings"""

LOG_FILE_REPORT_SQL = "WITH " + LINES_CTE + """,
pf AS (
  SELECT file_id, count(*) AS n_lines,
         count(*) FILTER (WHERE status = 'reading') AS n_readings,
         count(*) FILTER (WHERE status IN ('field_count', 'bad_timestamp', 'bad_number')) AS n_bad,
         bool_or(status = 'header') AS has_header,
         min(datetime) FILTER (WHERE status = 'reading') AS first_reading,
         max(datetime) FILTER (WHERE status = 'reading') AS last_reading
  FROM classified GROUP BY 1
)
SELECT f.file_id, f.station_id, f.file_name, coalesce(pf.n_lines, 0) AS n_lines,
       coalesce(pf.n_readings, 0) AS n_readings, coalesce(pf.n_bad, 0) AS n_bad,
       coalesce(pf.has_header, false) AS has_header, pf.first_reading, pf.last_reading
FROM log_files f LEFT JOIN pf ON pf.file_id = f.file_id"""

DUPLICATE_READINGS_SQL = "WITH " + LINES_CTE + """
SELECT station_id, datetime, temp, humid, pressure, count(*) AS copies,
       count(DISTINCT file_id) AS files, min(line_id) AS first_line_id
FROM readings GROUP BY station_id, datetime, temp, humid, pressure HAVING count(*) >= 2"""

DUPLICATE_FILE_UPLOADS_SQL = """
WITH content AS (
  SELECT l.file_id, count(*) AS n_lines, list(l.line ORDER BY l.line_no) AS lines,
         list(l.line_no ORDER BY l.line_no) AS nos
  FROM log_lines l JOIN log_files f ON f.file_id = l.file_id GROUP BY l.file_id
),
sets AS (
  SELECT f.file_id, f.station_id, f.uploaded_at AT TIME ZONE 'UTC' AS uploaded_at, c.n_lines,
         first_value(f.file_id) OVER (PARTITION BY f.station_id, c.n_lines, c.lines, c.nos
                                      ORDER BY f.uploaded_at, f.file_id) AS original_file_id
  FROM log_files f JOIN content c ON c.file_id = f.file_id
)
SELECT file_id, station_id, original_file_id, n_lines, uploaded_at FROM sets WHERE file_id <> original_file_id"""

CLOCK_ANOMALIES_SQL = "WITH " + LINES_CTE + """
SELECT r.line_id, r.station_id, r.file_id, r.datetime, r.received_at,
       CASE WHEN r.datetime < s.installed_at AT TIME ZONE 'UTC' THEN 'before_install' ELSE 'future' END AS reason
FROM readings r JOIN stations s ON s.station_id = r.station_id
WHERE r.datetime < s.installed_at AT TIME ZONE 'UTC' OR r.datetime > r.received_at"""

OUT_OF_RANGE_READINGS_SQL = "WITH " + LINES_CTE + """
SELECT line_id, station_id, datetime, 'temp' AS measure, temp AS value FROM readings
WHERE temp < -40 OR temp > 60
UNION ALL
SELECT line_id, station_id, datetime, 'humid', humid FROM readings WHERE humid < 0 OR humid > 100
UNION ALL
SELECT line_id, station_id, datetime, 'pressure', pressure FROM readings WHERE pressure < 300 OR pressure > 1100"""

ORPHAN_LOG_FILES_SQL = """
WITH pl AS (SELECT file_id, min(station_id) AS station_id, count(*) AS n FROM log_lines GROUP BY 1)
SELECT f.file_id, f.station_id, 'empty' AS kind, CAST(0 AS BIGINT) AS n_lines
FROM log_files f WHERE NOT EXISTS (SELECT 1 FROM pl WHERE pl.file_id = f.file_id)
UNION ALL
SELECT pl.file_id, pl.station_id, 'unlisted', pl.n FROM pl
WHERE NOT EXISTS (SELECT 1 FROM log_files f WHERE f.file_id = pl.file_id)"""

LATE_ARRIVALS_SQL = "WITH " + LINES_CTE + """,
d AS (
  SELECT station_id, CAST(datetime AS DATE) AS date,
         epoch_us(received_at) / 1e6 - epoch_us(datetime) / 1e6 AS delay
  FROM readings WHERE datetime >= TIMESTAMP '2025-03-01 00:00:00'
)
SELECT station_id, date, count(*) AS n_readings, count(*) FILTER (WHERE delay > 6 * 3600) AS n_late_6h,
       count(*) FILTER (WHERE delay > 7 * 86400) AS n_late_7d, max(delay) / 3600.0 AS max_delay_hours
FROM d GROUP BY 1, 2"""

READING_INTERVALS_SQL = "WITH " + LINES_CTE + """,
t AS (
  SELECT DISTINCT station_id, datetime FROM readings
  WHERE datetime >= TIMESTAMP '2025-03-01 00:00:00' AND datetime < TIMESTAMP '2025-09-01 00:00:00'
),
g AS (
  SELECT station_id, epoch(lead(datetime) OVER (PARTITION BY station_id ORDER BY datetime)) - epoch(datetime) AS gap
  FROM t
),
o AS (
  SELECT station_id, gap, row_number() OVER (PARTITION BY station_id ORDER BY gap) AS k,
         count(*) OVER (PARTITION BY station_id) AS n
  FROM g WHERE gap IS NOT NULL
)
SELECT o.station_id, max(n) AS n_intervals, CAST(max(gap) FILTER (WHERE k = CAST(ceil(n / 2.0) AS BIGINT)) AS BIGINT) AS median_s,
       CAST(max(gap) AS BIGINT) AS max_s, max(s.cadence_s) AS cadence_s
FROM o LEFT JOIN stations s ON s.station_id = o.station_id GROUP BY o.station_id"""

STATION_ACTIVITY_SQL = "WITH " + LINES_CTE + """,
nf AS (SELECT station_id, count(*) AS n FROM log_files GROUP BY 1),
nl AS (SELECT station_id, count(*) AS n FROM log_lines GROUP BY 1),
nr AS (
  SELECT station_id, count(*) AS n,
         min(datetime) FILTER (WHERE datetime >= TIMESTAMP '2025-03-01 00:00:00') AS first_reading,
         max(datetime) FILTER (WHERE datetime >= TIMESTAMP '2025-03-01 00:00:00') AS last_reading,
         count(DISTINCT CAST(datetime AS DATE)) FILTER (WHERE datetime >= TIMESTAMP '2025-03-01 00:00:00') AS active_days
  FROM readings GROUP BY 1
)
SELECT s.station_id, s.station_code, coalesce(nf.n, 0) AS n_files, coalesce(nl.n, 0) AS n_lines,
       coalesce(nr.n, 0) AS n_readings, nr.first_reading, nr.last_reading, coalesce(nr.active_days, 0) AS active_days
FROM stations s LEFT JOIN nf ON nf.station_id = s.station_id LEFT JOIN nl ON nl.station_id = s.station_id
LEFT JOIN nr ON nr.station_id = s.station_id"""

SELECT_LOG_FILES_SQL = r"""
SELECT file_id, station_id, file_name, uploaded_at AT TIME ZONE 'UTC' AS uploaded_at FROM log_files
WHERE regexp_full_match(file_name, 'st[^/]*/L[^/]*\.txt')"""

HOURLY_SERIES_LONG_SQL = "WITH " + TRIMMED_CTE + """
SELECT station_id, datetime, 'temp' AS metric, temp AS value FROM hourly
UNION ALL SELECT station_id, datetime, 'humid', humid FROM hourly
UNION ALL SELECT station_id, datetime, 'pressure', pressure FROM hourly"""

RESAMPLED_SERIES_LONG_SQL = "WITH " + LINES_CTE + """,
m AS (
  SELECT station_id, date_trunc('hour', datetime) AS h, avg(temp) AS temp, avg(humid) AS humid,
         avg(pressure) AS pressure
  FROM complete_window GROUP BY 1, 2
),
grid AS (SELECT station_id, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM m GROUP BY 1),
g AS (
  SELECT g.station_id, g.h AS datetime, m.temp, m.humid, m.pressure
  FROM grid g LEFT JOIN m ON m.station_id = g.station_id AND m.h = g.h
)
SELECT station_id, datetime, 'temp' AS metric, temp AS value FROM g
UNION ALL SELECT station_id, datetime, 'humid', humid FROM g
UNION ALL SELECT station_id, datetime, 'pressure', pressure FROM g"""
