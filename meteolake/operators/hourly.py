"""Hourly roll-ups of readings per station.

The trimmed hourly mean drops the hottest and the coldest reading of each
station hour (ties go to the smallest ``line_id``; when every temperature is
equal one reading goes) and averages what is left. Tasks reduce their readings to
one partial result per station hour before anything is shuffled, and a station with
many rows spreads over its hours.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.operators.hour_parts import HOUR, hour_parts, trimmed_means
from meteolake.operators.readings import MEASURES

MIN_READINGS = 3
REACH_S = 1800  # a logger's sleep between readings, and the longest time that one reading stands for
HOURLY_COLUMNS = ("station_id", "datetime", "date", "hour", "temp", "humid", "pressure")


def with_hour(readings: DataFrame, col: str = "datetime") -> DataFrame:
    """Add the UTC hour bucket ``hour_start``."""
    return readings.withColumn(HOUR, F.date_trunc("hour", F.col(col)))


def _hot(temp: Column) -> Column:
    # Highest temp; among equal temps the smallest line_id (largest -line_id).
    line = F.col("line_id")
    return F.max(F.when(temp.isNotNull(), F.struct(temp.alias("t"), (-line).alias("k"), line.alias("id"))))


def _cold(temp: Column) -> Column:
    # Lowest temp; among equal temps the smallest line_id.
    return F.min(F.when(temp.isNotNull(), F.struct(temp.alias("t"), F.col("line_id").alias("id"))))


def hour_stats(readings: DataFrame, keys=("station_id",)) -> DataFrame:
    """Per key and hour: count and both extremes.

    ``readings`` must carry ``hour_start`` (see :func:`with_hour`).
    """
    return readings.groupBy(*keys, HOUR).agg(
        F.count(F.lit(1)).alias("n"), _hot(F.col("temp")).alias("hot"), _cold(F.col("temp")).alias("cold")
    )


def hourly_trimmed_mean(readings: DataFrame, keys=("station_id",), min_readings: int = MIN_READINGS) -> DataFrame:
    """Trimmed hourly means of readings (``datetime`` plus the three measures).

    Sums are exact, so no corrupt extreme can leave rounding errors behind. Pass
    complete readings for the coerce rules, or strict readings with nulls kept for
    the strict rules: a measure's mean then skips its nulls, and an hour with any
    null mean gives no row.
    """
    return hourly_columns(trimmed_means(hour_parts(with_hour(readings), keys), keys, min_readings), keys)


def hourly_columns(hours: DataFrame, keys=("station_id",)) -> DataFrame:
    """Hours named by ``hour_start`` with their date and hour of the day."""
    return hours.select(
        *keys,
        F.col(HOUR).alias("datetime"),
        F.to_date(F.col(HOUR)).alias("date"),
        F.hour(F.col(HOUR)).alias("hour"),
        *MEASURES,
    )


def hourly_reading_counts(readings: DataFrame, keys=("station_id",), min_readings: int = MIN_READINGS) -> DataFrame:
    """Per key and hour: reading count and whether it meets the minimum."""
    return (
        with_hour(readings)
        .groupBy(*keys, HOUR)
        .agg(F.count(F.lit(1)).alias("n_readings"))
        .select(
            *keys,
            F.col(HOUR).alias("datetime"),
            "n_readings",
            (F.col("n_readings") >= min_readings).alias("eligible"),
        )
    )


def hourly_extremes(readings: DataFrame, keys=("station_id",), min_readings: int = MIN_READINGS) -> DataFrame:
    """The first hottest and first coldest reading of each eligible hour."""
    stats = hour_stats(with_hour(readings), keys)
    return stats.where((F.col("n") >= min_readings) & F.col("hot").isNotNull()).select(
        *keys,
        F.col(HOUR).alias("datetime"),
        F.col("hot.id").alias("hot_line_id"),
        F.col("hot.t").alias("max_temp"),
        F.col("cold.id").alias("cold_line_id"),
        F.col("cold.t").alias("min_temp"),
    )


def trimmed_readings(readings: DataFrame, keys=("station_id",), min_readings: int = MIN_READINGS) -> DataFrame:
    """The whole readings that survive the hourly trim.

    The extremes are window aggregates over each station hour (one shuffle on
    the hour key, no per-row ranking); rows of hours under the minimum go.
    """
    w = Window.partitionBy(*keys, HOUR)
    staged = with_hour(readings).select(
        "*",
        F.count(F.lit(1)).over(w).alias("_n"),
        _hot(F.col("temp")).over(w).getField("id").alias("_hot"),
        _cold(F.col("temp")).over(w).getField("id").alias("_cold"),
    )
    return staged.where(
        (F.col("_n") >= min_readings)
        & (F.col("line_id") != F.col("_hot"))
        & (F.col("line_id") != F.col("_cold"))
    ).select("line_id", *keys, HOUR, "datetime", *MEASURES)


def hourly_means(readings: DataFrame, keys=("station_id",)) -> DataFrame:
    """Plain (untrimmed) hourly means, one row per hour holding a reading."""
    return (
        with_hour(readings)
        .groupBy(*keys, HOUR)
        .agg(*[F.avg(m).alias(m) for m in MEASURES])
    )


def hourly_resample(readings: DataFrame, keys=("station_id",)) -> DataFrame:
    """Dense hourly grid of plain means; empty hours are rows of nulls.

    Each occupied hour also yields the empty hours up to the next one, so the
    readings are aggregated once and nothing is joined.
    """
    following = F.lead(HOUR).over(Window.partitionBy(*keys).orderBy(HOUR))
    hour = F.expr("INTERVAL 1 HOUR")
    spans = hourly_means(readings, keys).withColumn("_last", F.coalesce(following - hour, F.col(HOUR)))
    filled = spans.withColumn("datetime", F.explode(F.sequence(HOUR, "_last", hour)))
    return filled.select(
        *keys, "datetime", *[F.when(F.col("datetime") == F.col(HOUR), F.col(m)).alias(m) for m in MEASURES]
    )


def hourly_gaps(readings: DataFrame, keys=("station_id",)) -> DataFrame:
    """Maximal runs of empty hours inside each key's active span.

    Works on the distinct occupied hours (at most one row per hour and key), so
    the ordered window per key stays small however many readings an hour has.
    """
    hours = with_hour(readings).select(*keys, HOUR).distinct()
    w = Window.partitionBy(*keys).orderBy(HOUR)
    nxt = F.lead(HOUR).over(w)
    step = hours.select(*keys, HOUR, nxt.alias("_next"))
    gap_hours = (F.unix_seconds(F.col("_next")) - F.unix_seconds(F.col(HOUR))) / 3600 - 1
    return step.where(F.col("_next").isNotNull()).select(
        *keys,
        (F.col(HOUR) + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
        (F.col("_next") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
        gap_hours.cast("bigint").alias("hours"),
    ).where(F.col("hours") > 0)


def time_weighted_hourly_mean(readings: DataFrame, keys=("station_id",)) -> DataFrame:
    """Hourly means in which a reading weighs as much as the time until the next one, at most half an hour.

    That time is split at the full hour. Copies of a reading count once, and different
    readings at one instant count as one with their means. Readings of an hour's first
    half also go to the hour before, whose last reading may end there, so that a
    station with many rows spreads over its hours.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    early = F.minute("datetime") * 60 + F.second("datetime") < REACH_S
    own = F.date_trunc("hour", "datetime")
    spread = readings.select(
        *keys, "datetime", *MEASURES, F.explode(F.when(early, F.array(own, own - hour)).otherwise(F.array(own))).alias(HOUR)
    )
    # One sort serves all three windows, and each holds no more than an hour's readings.
    in_hour = Window.partitionBy(*keys, HOUR).orderBy("datetime", *MEASURES)
    at_once = Window.partitionBy(*keys, HOUR, "datetime")
    copy = reduce(and_, [F.col(c).eqNullSafe(F.lag(c).over(in_hour)) for c in ("datetime", *MEASURES)])
    different = spread.withColumn("_copy", copy).where("NOT _copy")
    instants = different.select(
        *keys, HOUR, "datetime", *[F.avg(m).over(at_once).alias(m) for m in MEASURES],
        F.row_number().over(at_once.orderBy("datetime")).alias("_k"),
    ).where("_k = 1")
    following = F.lead("datetime").over(Window.partitionBy(*keys, HOUR).orderBy("datetime"))
    start, end = F.unix_seconds("datetime"), F.unix_seconds("_next")
    until = F.least(end, start + REACH_S)
    border = F.unix_seconds(F.col(HOUR) + hour)
    parts = F.array(
        F.struct(F.col(HOUR).alias("at"), (F.least(until, border) - start).alias("s")),
        F.struct((F.col(HOUR) + hour).alias("at"), (until - border).alias("s")),
    )
    covered = (
        instants.withColumn("_next", following)
        .where(own == F.col(HOUR))
        .select(*keys, *MEASURES, F.inline(parts))
        .where("s > 0")
    )
    return covered.groupBy(*keys, F.col("at").alias("datetime")).agg(
        F.sum("s").alias("covered_s"), *[(F.sum(F.col(m) * F.col("s")) / F.sum("s")).alias(m) for m in MEASURES]
    )
