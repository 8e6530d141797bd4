"""Monthly climate summaries from a station's own sensors and the official rainfall."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.plans.common import RAIN_CTE, TRIMMED_CTE
from meteolake.plans.daily import daily_summary
from meteolake.plans.rain import latest_rain_labels


def monthly_climate(days: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per station and month with a sensor day or a rain report.

    Every day weighs the same in the means, and missing days are not estimated.
    Both sides are reduced to months before they are joined.
    """
    keys = ["station_id", F.trunc("date", "month").alias("month")]
    sensors = days.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sensor_days"),
        *[F.avg(c).alias(c) for c in ("tmean", "hmean", "pmean")],
        F.min("pmin").alias("pmin"), F.max("pmax").alias("pmax"),
    )
    rain = labels.groupBy(*keys).agg(
        F.count("rain").alias("rain_days"), F.sum("rain").alias("rain_total"), F.max("rain").alias("rain_max"),
        F.sum(F.col("target").cast("long")).alias("wet_days"),
    )
    both = sensors.join(rain, ["station_id", "month"], "full_outer")
    return both.na.fill(0, ["sensor_days", "rain_days", "wet_days"])


def monthly_climate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly means, pressure extremes, rain totals and wet days of every station."""
    return monthly_climate(daily_summary(spark, folder), latest_rain_labels(spark, folder))


# Reference SQL (DuckDB) stating what the report returns.
MONTHLY_CLIMATE_SQL = "WITH " + TRIMMED_CTE + "," + RAIN_CTE + """,
s AS (SELECT station_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS sensor_days, avg(tmean) AS tmean,
             avg(hmean) AS hmean, avg(pmean) AS pmean, min(pmin) AS pmin, max(pmax) AS pmax FROM daily GROUP BY 1, 2),
r AS (SELECT station_id, CAST(date_trunc('month', date) AS DATE) AS month, count(rain) AS rain_days, sum(rain) AS rain_total,
             max(rain) AS rain_max, count(*) FILTER (WHERE target = 1) AS wet_days FROM latest GROUP BY 1, 2)
SELECT station_id, month, coalesce(sensor_days, 0) AS sensor_days, tmean, hmean, pmean, pmin, pmax,
       coalesce(rain_days, 0) AS rain_days, rain_total, rain_max, coalesce(wet_days, 0) AS wet_days
FROM s FULL JOIN r USING (station_id, month)"""
