"""Landing tables of the station network, read as Parquet.

Each loader pins the session zone to UTC (logger clock text is read as UTC) and
returns the table lazily, so Catalyst prunes columns and pushes filters into
the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meteolake.session import use_utc

LOG_LINES = "log_lines"
LOG_FILES = "log_files"
RAIN_REPORTS = "rain_reports"
STATION_DAYS = "station_days"
STATIONS = "stations"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landing table ``<folder>/<name>.parquet``."""
    use_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw logger lines: line_id, station_id, file_id, line_no, received_at, line."""
    return read_table(spark, folder, LOG_LINES)


def log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Upload manifest: file_id, station_id, file_name, device_serial, uploaded_at, line_ending."""
    return read_table(spark, folder, LOG_FILES)


def rain_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Official daily rain reports: report_id, station_id, day_code, rain, published_at."""
    return read_table(spark, folder, RAIN_REPORTS)


def station_days(spark: SparkSession, folder: str) -> DataFrame:
    """Daily station feed: row_id, station_id, date, tavg, tmin, tmax, prcp, wspd, pres."""
    return read_table(spark, folder, STATION_DAYS)


def stations(spark: SparkSession, folder: str) -> DataFrame:
    """Station registry: station_id, station_code, name, position, installed_at, cadence_s, firmware."""
    return read_table(spark, folder, STATIONS)
