"""Daily feeds from spreadsheet workbooks, checked row by row against the same feeds' tables."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.functions import parsing as P
from meteolake.operators.feed import FEED_RAIN_THRESHOLD
from meteolake.operators.rain import RAIN_THRESHOLD, parse_reports
from meteolake.session import run_dir
from meteolake.sources import sinks, tables
from meteolake.sources.workbooks import cell_of, tab_rows

STATION, RAIN = "station", "rain"
COMPARED = ["feed", "station_id", "date", "tmean", "pmean", "rain"]
WORKBOOK_COLUMNS = ["workbook_id", "row_no", "feed", "station_id", "date", "tmean", "pmean", "rain", "target", "in_table"]
FEED_TABLE = "workbook_id long, row_no int, feed string, station_id long, date date, tmean double, pmean double, rain double, target int, in_table boolean"
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?\z"


def feed_rows(books: DataFrame) -> DataFrame:
    """Every row of the workbooks with its day and measures under model names; ``date`` is null where no real date is given."""
    date, station = cell_of("date"), F.col("feed") == STATION
    iso = F.trim(date["text"])
    iso_day = F.when(date["number"].isNull() & iso.rlike(ISO_DAY), F.try_to_date(F.substring(iso, 1, 10), "yyyy-MM-dd"))
    amount = lambda name: P.nan_to_null(F.coalesce(cell_of(name)["number"], P.decimal_or_null(cell_of(name)["text"])))
    rain = F.when(station, amount("prcp")).otherwise(amount("rain"))
    return tab_rows(books).select(
        "workbook_id", "row_no", "feed", "station_id", "cells",
        F.when(station, F.coalesce(date["date"], iso_day)).otherwise(P.day_code_date(date["text"])).alias("date"),
        F.when(station, amount("tavg")).alias("tmean"), F.when(station, amount("pres")).alias("pmean"), rain.alias("rain"))


def table_rows(station_days: DataFrame, rain_reports: DataFrame) -> DataFrame:
    """Both feeds' tables in the shape of the workbooks' rows, with the id of the row."""
    days = station_days.select(
        F.lit(STATION).alias("feed"), "station_id", F.to_date("date").alias("date"), P.nan_to_null(F.col("tavg")).alias("tmean"),
        P.nan_to_null(F.col("pres")).alias("pmean"), P.nan_to_null(F.col("prcp")).alias("rain"), F.col("row_id").alias("table_id"))
    none = F.lit(None).cast("double")
    reports = parse_reports(rain_reports).select(
        F.lit(RAIN).alias("feed"), "station_id", "date", none.alias("tmean"), none.alias("pmean"), F.col("rain_value").alias("rain"),
        F.col("report_id").alias("table_id"))
    return days.union(reports).where(F.col("date").isNotNull())


def matched(from_books: DataFrame, from_tables: DataFrame) -> DataFrame:
    """Rows of both sides with ``in_book`` and ``in_table``: whether either side has an equal row.

    Equal rows of both sides meet in one window, so each side is shuffled once for
    both answers. Nulls are equal. A row has a ``workbook_id`` or a ``table_id``.
    """
    both = from_books.withColumn("book", F.lit(True)).unionByName(from_tables.withColumn("book", F.lit(False)), allowMissingColumns=True)
    same = Window.partitionBy(*COMPARED)
    return both.select("*", F.bool_or("book").over(same).alias("in_book"), F.bool_or(~F.col("book")).over(same).alias("in_table"))


@dataclass
class WorkbookFeed:
    rows_path: str
    quarantine_path: str
    unmatched_path: str


def workbook_feed(books: DataFrame, station_days: DataFrame, rain_reports: DataFrame, out: str) -> WorkbookFeed:
    """Stores the workbooks' rows, the rows and workbooks that can't be used, and table rows that no workbook has.

    The quarantine holds non-empty rows without a real date (``bad_date``) and
    workbooks that can't be opened (``unreadable``). Empty rows are skipped.
    """
    paths = WorkbookFeed(*(os.path.join(out, name) for name in ("rows", "quarantine", "unmatched")))
    spark, parsed = books.sparkSession, os.path.join(out, "parsed")
    sinks.write_table(feed_rows(books), parsed)  # workbooks are opened once for both outputs
    rows = spark.read.parquet(parsed)
    given = F.array_join(F.transform("cells", lambda c: F.concat_ws("=", c["name"], c["text"])), "; ")
    reason = F.when(F.col("row_no").isNull(), "unreadable").otherwise("bad_date")
    bad = rows.where(F.col("row_no").isNull() | (F.col("date").isNull() & (F.size("cells") > 0)))
    sinks.write_table(bad.select("workbook_id", "row_no", "feed", "station_id", given.alias("cells"), reason.alias("reason")), paths.quarantine_path)

    pairs = os.path.join(out, "compared")
    sinks.write_table(matched(rows.where(F.col("date").isNotNull()).drop("cells"), table_rows(station_days, rain_reports)), pairs)
    compared = spark.read.parquet(pairs)
    target = F.when(F.col("feed") == STATION, P.rain_flag(F.col("rain"), FEED_RAIN_THRESHOLD)).otherwise(P.rain_flag(F.col("rain"), RAIN_THRESHOLD))
    sinks.write_table(compared.where("book").withColumn("target", target).select(*WORKBOOK_COLUMNS), paths.rows_path)
    sinks.write_table(compared.where("NOT book AND NOT in_book").select("table_id", *COMPARED), paths.unmatched_path)
    return paths


def workbook_station_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Reads both feeds from their workbooks into a new run folder; returns the rows, marked where the tables agree."""
    found = workbook_feed(tables.read_table(spark, folder, "workbooks"), tables.station_days(spark, folder), tables.rain_reports(spark, folder),
                          run_dir(spark, "workbook-feed"))
    return spark.read.schema(FEED_TABLE).parquet(found.rows_path)
