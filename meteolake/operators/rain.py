"""Official rain reports: parsing, labels, revisions and quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions import parsing as P

# Reported rain strictly above this amount (mm) makes a rainy day.
RAIN_THRESHOLD = 0.5
LABEL_COLUMNS = ("report_id", "station_id", "date", "rain", "target")


def parse_reports(reports: DataFrame) -> DataFrame:
    """Add the report's ``date`` (null for an unreadable day code) and ``rain_value``."""
    return reports.withColumns(
        {"date": P.day_code_date(F.col("day_code")), "rain_value": P.decimal_or_null(F.col("rain"))}
    )


def rain_labels(reports: DataFrame, threshold: float = RAIN_THRESHOLD) -> DataFrame:
    """One label row per report with a valid day; a missing amount is dry."""
    parsed = parse_reports(reports)
    return parsed.where(F.col("date").isNotNull()).select(
        "report_id",
        "station_id",
        "date",
        F.col("rain_value").alias("rain"),
        P.rain_flag(F.col("rain_value"), threshold).alias("target"),
        "published_at",
    )


def bad_day_reports(reports: DataFrame) -> DataFrame:
    """Reports whose day code cannot be read, for quarantine."""
    return parse_reports(reports).where(F.col("date").isNull()).select(
        "report_id", "station_id", "day_code", "rain", "published_at",
        F.lit("bad_day_code").alias("reason"),
    )


def latest_reports(labels: DataFrame) -> DataFrame:
    """The latest published report per station and day (ties to the larger id).

    A ``max`` over ``struct(published_at, report_id, ...)`` is associative and
    idempotent, so merging batches in any grouping gives the same table.
    """
    best = F.max(
        F.struct(
            F.col("published_at"), F.col("report_id"), F.col("rain"), F.col("target")
        )
    ).alias("_best")
    return labels.groupBy("station_id", "date").agg(best).select(
        "station_id",
        "date",
        F.col("_best.report_id").alias("report_id"),
        F.col("_best.published_at").alias("published_at"),
        F.col("_best.rain").alias("rain"),
        F.col("_best.target").alias("target"),
    )


def report_validation(reports: DataFrame) -> DataFrame:
    """Per station: report count, unreadable days and amounts, revised days."""
    parsed = parse_reports(reports).withColumn(
        "_bad_rain",
        F.col("date").isNotNull() & ~P.is_decimal(F.trim(F.col("rain"))),
    )
    per_day = parsed.groupBy("station_id", "date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("_bad_rain"), 1)).alias("_bad_rain"),
    )
    return per_day.groupBy("station_id").agg(
        F.sum("_n").alias("n_reports"),
        F.coalesce(F.sum(F.when(F.col("date").isNull(), F.col("_n"))), F.lit(0)).alias("bad_day"),
        F.sum("_bad_rain").alias("bad_rain"),
        F.count(F.when(F.col("date").isNotNull() & (F.col("_n") > 1), 1)).alias("revised_days"),
    )
