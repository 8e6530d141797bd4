"""Data-quality reports over landed lines, files and readings.

Each report aggregates before it joins: per-file, per-station or per-day
partial aggregates are small, so joins against the manifest or registry move
little data and a station holding a large share of lines is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions import parsing as P
from meteolake.operators.readings import MEASURES, as_timestamp

# Inclusive plausible ranges per measure: temp °C, humid %, pressure hPa.
VALID_RANGES = {"temp": (-40.0, 60.0), "humid": (0.0, 100.0), "pressure": (300.0, 1100.0)}
BAD_STATUSES = (P.FIELD_COUNT, P.BAD_TIMESTAMP, P.BAD_NUMBER)


def file_report(files: DataFrame, classified: DataFrame) -> DataFrame:
    """Per uploaded file: lines by strict status and the span of its reading times."""
    per_file = classified.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("status") == P.READING, 1)).alias("n_readings"),
        F.count(F.when(F.col("status").isin(*BAD_STATUSES), 1)).alias("n_bad"),
        F.max(F.col("status") == P.HEADER).alias("has_header"),
        F.min(F.when(F.col("status") == P.READING, F.col("datetime"))).alias("first_reading"),
        F.max(F.when(F.col("status") == P.READING, F.col("datetime"))).alias("last_reading"),
    )
    joined = files.select("file_id", "station_id", "file_name").join(per_file, "file_id", "left")
    return joined.select(
        "file_id",
        "station_id",
        "file_name",
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce("n_readings", F.lit(0)).alias("n_readings"),
        F.coalesce("n_bad", F.lit(0)).alias("n_bad"),
        F.coalesce("has_header", F.lit(False)).alias("has_header"),
        "first_reading",
        "last_reading",
    )


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Groups of equal readings (station, time and values; nulls equal) seen twice or more.

    Two aggregation levels (per file, then per group) count distinct files
    without a distinct aggregate.
    """
    keys = ["station_id", "datetime", *MEASURES]
    per_file = readings.groupBy(*keys, "file_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("line_id").alias("_first")
    )
    groups = per_file.groupBy(*keys).agg(
        F.sum("_n").alias("copies"),
        F.count(F.lit(1)).alias("files"),
        F.min("_first").alias("first_line_id"),
    )
    return groups.where(F.col("copies") >= 2)


def duplicate_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Uploads whose whole content repeats an earlier upload of the same station.

    Each file is reduced to a fingerprint: its line count plus two independent
    sums of hashes of ``(line_no, line)``. Files sharing station and
    fingerprint are candidate copies; the earliest upload (then smaller id) is
    the original. Every candidate is then confirmed exactly by joining its
    lines to the original's on ``line_no`` and comparing the text, so a hash
    collision can never report a false copy. Only per-file rows and the lines
    of candidate copies and their originals reach the line-by-line shuffle,
    never pairs of files' lines.
    """
    known = lines.select("file_id", "line_no", "line")
    h1 = F.xxhash64(F.col("line_no"), F.col("line"))
    h2 = F.hash(F.col("line"), F.col("line_no"))
    prints = known.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(h1.cast("decimal(38,0)")).alias("_h1"),
        F.sum(h2.cast("decimal(38,0)")).alias("_h2"),
    )
    fp = files.select("file_id", "station_id", "uploaded_at").join(prints, "file_id", "inner")
    w = Window.partitionBy("station_id", "n_lines", "_h1", "_h2")
    first = F.min(F.struct("uploaded_at", "file_id")).over(w)
    candidates = fp.withColumn("_orig", first.getField("file_id")).where(
        F.col("file_id") != F.col("_orig")
    )
    copy_lines = known.join(candidates.select("file_id", "_orig"), "file_id", "inner")
    originals = candidates.select(F.col("_orig").alias("file_id")).distinct()
    orig_lines = known.join(originals, "file_id", "left_semi").select(
        F.col("file_id").alias("_orig"), "line_no", F.col("line").alias("_orig_line")
    )
    matched = (
        copy_lines.join(orig_lines, ["_orig", "line_no"], "inner")
        .where(F.col("line") == F.col("_orig_line"))
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("_matched"))
    )
    confirmed = candidates.join(matched, "file_id", "inner").where(
        F.col("_matched") == F.col("n_lines")
    )
    return confirmed.select(
        "file_id", "station_id", F.col("_orig").alias("original_file_id"), "n_lines", "uploaded_at"
    )


def clock_reason() -> Column:
    """Why a reading's clock can't be right, from ``datetime``, ``installed_at`` and ``received_at``; else null."""
    return F.when(F.col("datetime") < F.col("installed_at"), F.lit("before_install")).when(
        F.col("datetime") > F.col("received_at"), F.lit("future")
    )


def clock_anomalies(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Readings dated before their station's installation or after the line landed."""
    joined = readings.join(registry.select("station_id", "installed_at"), "station_id", "inner")
    return joined.select(
        "line_id", "station_id", "file_id", "datetime", "received_at", clock_reason().alias("reason")
    ).where(F.col("reason").isNotNull())


def out_of_range(readings: DataFrame, ranges=None) -> DataFrame:
    """One row per reading and measure whose value lies outside its valid range."""
    ranges = ranges or VALID_RANGES
    long = readings.select(
        "line_id",
        "station_id",
        "datetime",
        F.inline(
            F.array(
                *[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES]
            )
        ),
    )
    bad = None
    for m, (lo, hi) in ranges.items():
        cond = (F.col("measure") == m) & ((F.col("value") < lo) | (F.col("value") > hi))
        bad = cond if bad is None else bad | cond
    return long.where(F.col("value").isNotNull() & bad)


def orphan_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """File ids found in only one of the manifest and the landed lines."""
    per_file = lines.groupBy("file_id").agg(
        F.min("station_id").alias("_line_station"), F.count(F.lit(1)).alias("_n")
    )
    listed = files.select("file_id", F.col("station_id").alias("_file_station"), F.lit(True).alias("_listed"))
    joined = listed.join(per_file, "file_id", "full_outer")
    kind = F.when(F.col("_n").isNull(), F.lit("empty")).when(F.col("_listed").isNull(), F.lit("unlisted"))
    return joined.select(
        "file_id",
        F.coalesce("_file_station", "_line_station").alias("station_id"),
        kind.alias("kind"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_lines"),
    ).where(F.col("kind").isNotNull())


def late_arrivals(readings: DataFrame) -> DataFrame:
    """Per station and day: readings landing more than 6 hours and 7 days late."""
    delay_s = (F.unix_micros("received_at") - F.unix_micros("datetime")) / 1e6
    staged = readings.select("station_id", F.to_date("datetime").alias("date"), delay_s.alias("_d"))
    return staged.groupBy("station_id", "date").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count(F.when(F.col("_d") > 6 * 3600, 1)).alias("n_late_6h"),
        F.count(F.when(F.col("_d") > 7 * 86400, 1)).alias("n_late_7d"),
        (F.max("_d") / 3600.0).alias("max_delay_hours"),
    )


def reading_intervals(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Per station: count, lower median and maximum of seconds between distinct reading times.

    Intervals inside a day come from a window per (station, day), which holds
    at most one row per second of the day. The interval across each day
    boundary comes from a window over the per-day first and last times, one row
    per day. The lower median is then exact from a histogram of interval
    lengths, so no station's intervals are ever gathered into one task.
    """
    times = readings.select("station_id", "datetime").distinct().withColumn(
        "_day", F.to_date("datetime")
    )
    secs = F.unix_seconds("datetime")
    wd = Window.partitionBy("station_id", "_day").orderBy("datetime")
    inside = times.select(
        "station_id", (F.lead(secs).over(wd) - secs).alias("_gap")
    ).where(F.col("_gap").isNotNull())
    days = times.groupBy("station_id", "_day").agg(
        F.min("datetime").alias("_lo"), F.max("datetime").alias("_hi")
    )
    ws = Window.partitionBy("station_id").orderBy("_day")
    across = days.select(
        "station_id",
        (F.lead(F.unix_seconds("_lo")).over(ws) - F.unix_seconds("_hi")).alias("_gap"),
    ).where(F.col("_gap").isNotNull())
    gaps = inside.unionByName(across)
    hist = gaps.groupBy("station_id", "_gap").agg(F.count(F.lit(1)).alias("_c"))
    wc = Window.partitionBy("station_id").orderBy("_gap").rowsBetween(Window.unboundedPreceding, 0)
    wt = Window.partitionBy("station_id")
    cum = hist.select(
        "station_id",
        "_gap",
        F.sum("_c").over(wc).alias("_cum"),
        F.sum("_c").over(wt).alias("_n"),
    )
    stats = cum.groupBy("station_id").agg(
        F.max("_n").alias("n_intervals"),
        F.min(F.when(F.col("_cum") >= F.ceil(F.col("_n") / 2), F.col("_gap"))).alias("median_s"),
        F.max("_gap").alias("max_s"),
    )
    return stats.join(registry.select("station_id", "cadence_s"), "station_id", "left").select(
        "station_id",
        F.col("n_intervals").cast("bigint"),
        F.col("median_s").cast("bigint"),
        F.col("max_s").cast("bigint"),
        "cadence_s",
    )


def station_activity(registry: DataFrame, files: DataFrame, classified: DataFrame, start) -> DataFrame:
    """Per registered station: files, lines, coerce readings and the active period."""
    is_reading = F.col("status").isin(P.READING, P.BAD_NUMBER)
    recent = is_reading & (F.col("datetime") >= as_timestamp(start))
    per_day = classified.groupBy(
        "station_id", F.when(recent, F.to_date("datetime")).alias("_day")
    ).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count(F.when(is_reading, 1)).alias("_readings"),
        F.min(F.when(recent, F.col("datetime"))).alias("_first"),
        F.max(F.when(recent, F.col("datetime"))).alias("_last"),
    )
    per_station = per_day.groupBy("station_id").agg(
        F.sum("_lines").alias("n_lines"),
        F.sum("_readings").alias("n_readings"),
        F.min("_first").alias("first_reading"),
        F.max("_last").alias("last_reading"),
        F.count("_day").alias("active_days"),
    )
    per_files = files.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_files"))
    out = registry.select("station_id", "station_code").join(per_files, "station_id", "left").join(
        per_station, "station_id", "left"
    )
    return out.select(
        "station_id",
        "station_code",
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("n_readings", F.lit(0)).cast("bigint").alias("n_readings"),
        "first_reading",
        "last_reading",
        F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
    )
