"""From raw logger lines to typed readings.

Two parsing modes share one line classifier:

* strict: only lines whose number fields are decimals or missing tokens
  (empty, NA, nan in any case) are readings; missing tokens become null.
* coerce: any five-field line with a real date-time is a reading; number text
  that is not a plain decimal (junk, NaN, infinities) becomes null.

Blank and header lines are skipped silently in both modes; every other
non-reading line is quarantined with its status.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions import parsing as P

MEASURES = ("temp", "humid", "pressure")
READING_COLUMNS = ("line_id", "station_id", "file_id", "line_no", "datetime", *MEASURES)
# Coerce mode accepts lines whose only fault is unreadable number text.
COERCE_READING_STATUSES = (P.READING, P.BAD_NUMBER)
SILENT_STATUSES = (P.BLANK, P.HEADER)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add the strict status, the missing-token count and the parsed fields.

    Adds ``status``, ``n_missing`` (0 unless the line is a strict reading),
    ``datetime`` and the three measures parsed as decimals (null otherwise).
    """
    # The line is split once per row and each field read once, in projections that
    # Spark keeps apart because later ones use their columns several times. The
    # parsed values then come out of a one-element ``inline``: filters on them
    # cannot be pushed below a generator, so they never re-inline the split and
    # regex work into a Filter.
    clean = P.clean_line(F.col("line"))
    parts = P.fields(clean)
    staged = lines.select(
        *lines.columns,
        clean.alias("_clean"),
        F.size(parts).alias("_n"),
        *[P.field(parts, i).alias(f"_f{i}") for i in range(5)],
    )
    f = [F.col(f"_f{i}") for i in range(5)]
    values = [F.col(f"_{m}") for m in MEASURES]
    staged = staged.select(
        "*", P.log_timestamp(f[0], f[1]).alias("_ts"), *[P.decimal_or_null(c).alias(f"_{m}") for c, m in zip(f[2:], MEASURES)]
    )
    numbers_ok = reduce(and_, [v.isNotNull() | P.is_missing_token(c) for v, c in zip(values, f[2:])])
    parsed = F.struct(
        P.status_from_fields(F.col("_clean"), F.col("_n"), f[0], F.col("_ts"), numbers_ok).alias("status"),
        P.missing_count_fields(f[2:]).alias("_miss"),
        F.col("_ts").alias("_time"),
        *[v.alias(m) for v, m in zip(values, MEASURES)],
    )
    out = staged.select(*lines.columns, F.inline(F.array(parsed)))
    return out.select(
        *lines.columns,
        "status",
        F.when(F.col("status") == P.READING, F.col("_miss")).otherwise(F.lit(0)).cast("int").alias("n_missing"),
        F.when(F.col("status").isin(*COERCE_READING_STATUSES), F.col("_time")).alias("datetime"),
        *MEASURES,
    )


def strict_readings(classified: DataFrame) -> DataFrame:
    """Readings under strict rules: status 'reading', missing numbers null."""
    return classified.where(F.col("status") == P.READING)


def coerce_readings(classified: DataFrame) -> DataFrame:
    """Readings under coerce rules: five fields and a real date-time."""
    return classified.where(F.col("status").isin(*COERCE_READING_STATUSES))


def strict_quarantine(classified: DataFrame) -> DataFrame:
    """Lines strict parsing rejects: everything but readings, blanks and headers."""
    return classified.where(~F.col("status").isin(P.READING, *SILENT_STATUSES)).select(
        "line_id", "station_id", "file_id", "line_no", "status", "line"
    )


def coerce_quarantine(classified: DataFrame) -> DataFrame:
    """Lines coerce parsing rejects: wrong field count or impossible date-time."""
    return classified.where(
        ~F.col("status").isin(*COERCE_READING_STATUSES, *SILENT_STATUSES)
    ).select("line_id", "station_id", "file_id", "line_no", F.col("status").alias("reason"), "line")


def complete(readings: DataFrame) -> DataFrame:
    """Keep readings with temp, humid and pressure all present."""
    return readings.where(
        F.col("temp").isNotNull() & F.col("humid").isNotNull() & F.col("pressure").isNotNull()
    )


def as_timestamp(value) -> Column:
    """A literal UTC timestamp from a ``datetime``/ISO string parameter."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.to_timestamp(F.lit(str(value)))


def since(df: DataFrame, start, col: str = "datetime") -> DataFrame:
    """Inclusive lower time bound."""
    return df.where(F.col(col) >= as_timestamp(start))


def between_times(df: DataFrame, start, end, col: str = "datetime") -> DataFrame:
    """Half-open time window ``[start, end)``."""
    return df.where((F.col(col) >= as_timestamp(start)) & (F.col(col) < as_timestamp(end)))


def reading_columns(df: DataFrame, *extra: str) -> DataFrame:
    return df.select(*READING_COLUMNS, *extra)
