"""Daily jobs: summaries, coverage and sensor-versus-feed comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators import daily as D
from meteolake.operators import feed as FD
from meteolake.operators import hourly as H
from meteolake.operators import nearby as N
from meteolake.plans.common import FEED_CTE, LINES_CTE, TRIMMED_CTE, END, START, complete_readings
from meteolake.session import checkpoint_dir
from meteolake.sources import tables


def hourly_trimmed(spark: SparkSession, folder: str) -> DataFrame:
    return H.hourly_trimmed_mean(complete_readings(spark, folder, START))


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per station day: means of trimmed hourly values, pressure extremes and range."""
    return D.daily_summary(hourly_trimmed(spark, folder))


def sensor_lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Previous present day's sensor means and range, and the two-day pressure trend."""
    return D.lag_features(daily_summary(spark, folder))


def station_daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per station day: complete readings, occupied hours and hours with three or more."""
    return D.daily_coverage(complete_readings(spark, folder, START, END))


def sensor_vs_station_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor daily means beside the official feed's, with their differences."""
    feed = FD.feed_day_means(tables.station_days(spark, folder))
    joined = daily_summary(spark, folder).join(feed, ["station_id", "date"], "inner")
    return joined.select(
        "station_id",
        "date",
        "tmean",
        "tavg",
        (F.col("tmean") - F.col("tavg")).alias("t_diff"),
        "pmean",
        "pres",
        (F.col("pmean") - F.col("pres")).alias("p_gap"),
    )


def station_drift_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: mean sensor-minus-feed gaps and how fast they grow, for calibration review."""
    return D.drift_trend(sensor_vs_station_daily(spark, folder))


def drift_onset(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and measure, the day its sensors most clearly stepped away from the official feed."""
    return D.drift_onset(sensor_vs_station_daily(spark, folder))


def neighbour_station_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's daily means against the nearest station reporting that day, to spot faults without an official feed."""
    checkpoint_dir(spark)
    return N.neighbour_gaps(daily_summary(spark, folder).checkpoint(), tables.stations(spark, folder))


# Reference SQL (DuckDB) stating what each daily job returns.
DAILY_SUMMARY_SQL = "WITH " + TRIMMED_CTE + "\nSELECT * FROM daily"

SENSOR_LAG_FEATURES_SQL = "WITH " + TRIMMED_CTE + "\nSELECT * FROM lags"

STATION_DAILY_COVERAGE_SQL = "WITH " + LINES_CTE + """,
h AS (SELECT station_id, date_trunc('hour', datetime) AS h, count(*) AS n FROM complete_window GROUP BY 1, 2)
SELECT station_id, CAST(h AS DATE) AS date, CAST(sum(n) AS BIGINT) AS n_readings,
       CAST(count(*) AS INTEGER) AS hours_with_readings,
       CAST(count(*) FILTER (WHERE n >= 3) AS INTEGER) AS hours_eligible
FROM h GROUP BY 1, 2"""

SENSOR_VS_STATION_DAILY_SQL = "WITH " + TRIMMED_CTE + "," + FEED_CTE + """
SELECT d.station_id, d.date, d.tmean, f.tavg, d.tmean - f.tavg AS t_diff,
       d.pmean, f.pres, d.pmean - f.pres AS p_gap
FROM daily d JOIN feed_days f ON f.station_id = d.station_id AND f.date = d.date"""

STATION_DRIFT_TREND_SQL = "WITH " + TRIMMED_CTE + "," + FEED_CTE + """,
cmp AS (
  SELECT d.station_id, d.date, d.tmean - f.tavg AS t_diff, d.pmean - f.pres AS p_gap
  FROM daily d JOIN feed_days f ON f.station_id = d.station_id AND f.date = d.date
)
SELECT station_id, count(*) AS n_days, min(date) AS first_date, max(date) AS last_date,
       avg(t_diff) AS mean_t_diff,
       regr_slope(t_diff, CAST(date - DATE '1970-01-01' AS DOUBLE)) * 7 AS t_drift_per_week,
       avg(p_gap) AS mean_p_gap,
       regr_slope(p_gap, CAST(date - DATE '1970-01-01' AS DOUBLE)) * 7 AS p_drift_per_week
FROM cmp GROUP BY station_id"""


# Every split of a station's gaps is measured by the variances of its two parts.
DRIFT_ONSET_SQL = "WITH " + TRIMMED_CTE + "," + FEED_CTE + """,
cmp AS (
  SELECT d.station_id, d.date, d.tmean - f.tavg AS t_diff, d.pmean - f.pres AS p_gap
  FROM daily d JOIN feed_days f ON f.station_id = d.station_id AND f.date = d.date
),
gaps AS (
  SELECT station_id, 'temp' AS measure, date, t_diff AS gap FROM cmp WHERE t_diff IS NOT NULL
  UNION ALL SELECT station_id, 'pressure', date, p_gap FROM cmp WHERE p_gap IS NOT NULL
),
splits AS (
  SELECT a.station_id, a.measure, b.date AS onset,
         avg(a.gap) FILTER (WHERE a.date < b.date) AS mean_before, avg(a.gap) FILTER (WHERE a.date >= b.date) AS mean_after,
         1 - (count(*) FILTER (WHERE a.date < b.date) * var_pop(a.gap) FILTER (WHERE a.date < b.date)
              + count(*) FILTER (WHERE a.date >= b.date) * var_pop(a.gap) FILTER (WHERE a.date >= b.date))
             / (count(*) * var_pop(a.gap)) AS share
  FROM gaps a JOIN gaps b ON b.station_id = a.station_id AND b.measure = a.measure
  GROUP BY a.station_id, a.measure, b.date
  HAVING count(*) FILTER (WHERE a.date < b.date) >= 7 AND count(*) FILTER (WHERE a.date >= b.date) >= 7
         AND max(a.gap) - min(a.gap) > 1e-9
),
best AS (SELECT *, max(share) OVER (PARTITION BY station_id, measure) AS top FROM splits)
SELECT station_id, measure, onset, mean_before, mean_after, share
FROM best WHERE share >= top - 1e-9 QUALIFY row_number() OVER (PARTITION BY station_id, measure ORDER BY onset) = 1"""

# Every pair of stations is measured here.
NEIGHBOUR_STATION_CHECK_SQL = "WITH " + TRIMMED_CTE + """,
places AS (
  SELECT station_id, min({'lat': latitude, 'lon': longitude}) AS place FROM stations
  WHERE latitude BETWEEN -90 AND 90 AND isfinite(longitude) GROUP BY 1
),
placed AS (SELECT d.*, radians(place.lat) AS lat, radians(place.lon) AS lon FROM daily d JOIN places USING (station_id)),
pairs AS (
  SELECT a.station_id, a.date, b.station_id AS neighbour_id,
         2 * 6371 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS distance_km,
         a.tmean - b.tmean AS t_gap, a.hmean - b.hmean AS h_gap, a.pmean - b.pmean AS p_gap
  FROM placed a JOIN placed b ON a.date = b.date AND a.station_id <> b.station_id
),
nearest AS (SELECT *, min(distance_km) OVER (PARTITION BY station_id, date) AS least_km FROM pairs)
SELECT station_id, date, neighbour_id, distance_km, t_gap, h_gap, p_gap FROM nearest
WHERE distance_km <= least_km + 0.001
QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY neighbour_id) = 1"""
