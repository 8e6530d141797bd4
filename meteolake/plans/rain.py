"""Rain-report jobs: labels, latest revisions, validation and source agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions import parsing as P
from meteolake.operators import feed as FD
from meteolake.operators import rain as RN
from meteolake.plans.common import FEED_CTE, RAIN_CTE
from meteolake.session import run_dir
from meteolake.sources import sinks, tables


def label_reports(reports: DataFrame, quarantine: str) -> DataFrame:
    """One rain label per report with a readable day; the other reports are written to ``quarantine``."""
    sinks.write_table(RN.bad_day_reports(reports), quarantine)
    return RN.rain_labels(reports).select(*RN.LABEL_COLUMNS)


def rain_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Rain labels, 1 when rain is above 0.5 mm, with unreadable days quarantined in a new run folder."""
    return label_reports(tables.rain_reports(spark, folder), run_dir(spark, "rain-quarantine"))


def latest_rain_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The latest published report per station and day."""
    return RN.latest_reports(RN.rain_labels(tables.rain_reports(spark, folder)))


def rain_report_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: reports, unreadable days, unreadable amounts and revised days."""
    return RN.report_validation(tables.rain_reports(spark, folder))


def rain_source_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per station day: the report label beside the label implied by feed precipitation."""
    latest = latest_rain_labels(spark, folder)
    feed = FD.feed_day_means(tables.station_days(spark, folder)).select("station_id", "date", "prcp")
    joined = latest.join(feed, ["station_id", "date"], "inner")
    feed_target = P.rain_flag(F.col("prcp"), FD.FEED_RAIN_THRESHOLD)
    return joined.select(
        "station_id",
        "date",
        "rain",
        "prcp",
        F.col("target").alias("report_target"),
        feed_target.alias("feed_target"),
        (F.col("target") == feed_target).alias("agree"),
    )


# Reference SQL (DuckDB) stating what each rain job returns.
RAIN_LABELS_SQL = "WITH " + RAIN_CTE + "\nSELECT report_id, station_id, date, rain, target FROM labels"

LATEST_RAIN_LABELS_SQL = "WITH " + RAIN_CTE + "\nSELECT * FROM latest"

RAIN_REPORT_VALIDATION_SQL = "WITH " + RAIN_CTE + r""",
d AS (SELECT station_id, date, count(*) AS n FROM reports WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT r.station_id, count(*) AS n_reports,
       count(*) FILTER (WHERE r.date IS NULL) AS bad_day,
       count(*) FILTER (WHERE r.date IS NOT NULL
                        AND NOT regexp_full_match(trim(r.rain_text, ' '), '[+-]?[0-9]+(\.[0-9]+)?')) AS bad_rain,
       coalesce(max(x.revised), 0) AS revised_days
FROM reports r
LEFT JOIN (SELECT station_id, count(*) FILTER (WHERE n > 1) AS revised FROM d GROUP BY 1) x
  ON x.station_id = r.station_id
GROUP BY r.station_id"""

RAIN_SOURCE_AGREEMENT_SQL = "WITH " + RAIN_CTE + "," + FEED_CTE + """
SELECT l.station_id, l.date, l.rain, f.prcp, l.target AS report_target,
       CASE WHEN f.prcp > 0 THEN 1 ELSE 0 END AS feed_target,
       l.target = CASE WHEN f.prcp > 0 THEN 1 ELSE 0 END AS agree
FROM latest l JOIN feed_days f ON f.station_id = l.station_id AND f.date = l.date"""
