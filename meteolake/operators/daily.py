"""Daily roll-ups and previous-day features per station."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.operators.hourly import HOUR, MIN_READINGS, with_hour

DAILY_COLUMNS = ("station_id", "date", "tmean", "hmean", "pmean", "pmax", "pmin", "pvar")
LAG_COLUMNS = ("station_id", "date", "tmean_l1", "hmean_l1", "pmean_l1", "pvar_l1", "p_diff")


def daily_summary(hourly: DataFrame, keys=("station_id",)) -> DataFrame:
    """Per key and day: means of the hourly means, pressure extremes and range.

    Every surviving hour weighs the same; ``pmax``/``pmin`` are extremes of
    hourly means, and ``pvar`` is their range, not a variance.
    """
    return (
        hourly.groupBy(*keys, "date")
        .agg(
            F.avg("temp").alias("tmean"),
            F.avg("humid").alias("hmean"),
            F.avg("pressure").alias("pmean"),
            F.max("pressure").alias("pmax"),
            F.min("pressure").alias("pmin"),
        )
        .withColumn("pvar", F.col("pmax") - F.col("pmin"))
    )


def lag_features(daily: DataFrame, keys=("station_id",), order=("date",)) -> DataFrame:
    """Previous present day's values and the pressure trend of the two days before.

    Lags count rows, not calendar days. Each key's days form one ordered window;
    a key holds one row per day, so the window stays small at any data size.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return daily.select(
        *keys,
        "date",
        F.lag("tmean", 1).over(w).alias("tmean_l1"),
        F.lag("hmean", 1).over(w).alias("hmean_l1"),
        F.lag("pmean", 1).over(w).alias("pmean_l1"),
        F.lag("pvar", 1).over(w).alias("pvar_l1"),
        (F.lag("pmean", 1).over(w) - F.lag("pmean", 2).over(w)).alias("p_diff"),
    )


def daily_coverage(readings: DataFrame, keys=("station_id",), min_readings: int = MIN_READINGS) -> DataFrame:
    """Per key and day: readings, occupied hours and hours meeting the minimum."""
    per_hour = with_hour(readings).groupBy(*keys, HOUR).agg(F.count(F.lit(1)).alias("_n"))
    return per_hour.groupBy(*keys, F.to_date(HOUR).alias("date")).agg(
        F.sum("_n").alias("n_readings"),
        F.count(F.lit(1)).cast("int").alias("hours_with_readings"),
        F.count(F.when(F.col("_n") >= min_readings, 1)).cast("int").alias("hours_eligible"),
    )


def drift_trend(comparison: DataFrame, keys=("station_id",)) -> DataFrame:
    """Per key: mean sensor-minus-feed gaps and their least-squares trend per week.

    ``comparison`` has ``date``, ``t_diff`` and ``p_gap`` per key and day. A
    logger drifting out of calibration shows a growing gap, i.e. a slope away
    from zero; a constant offset shows only in the mean. Each slope uses the
    days where its gap is present and is null with fewer than two such days.
    """
    day = F.unix_date("date").cast("double")
    return comparison.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.avg("t_diff").alias("mean_t_diff"),
        (F.regr_slope("t_diff", day) * 7).alias("t_drift_per_week"),
        F.avg("p_gap").alias("mean_p_gap"),
        (F.regr_slope("p_gap", day) * 7).alias("p_drift_per_week"),
    )


MIN_PART = 7  # days on either side of a step
SHARE_TOLERANCE = 1e-9


def drift_onset(comparison: DataFrame, keys=("station_id",)) -> DataFrame:
    """Per key and measure: the day on which the sensor-minus-feed gap most clearly stepped to another level.

    Every split into two parts of a week or more is tried. ``share`` is how much of the
    gaps' squared deviation is gone once each part has its own mean; running sums of
    the centred gaps give it for all splits at once. Of equal shares the earliest split
    counts. A series without any variation has no row. A key holds one row per day, so
    its windows stay small.
    """
    long = comparison.select(*keys, "date", F.inline(F.array(
        F.struct(F.lit("temp").alias("measure"), F.col("t_diff").alias("gap")), F.struct(F.lit("pressure").alias("measure"), F.col("p_gap").alias("gap")))))
    whole = Window.partitionBy(*keys, "measure")
    order = whole.orderBy("date")
    series = long.where(F.col("gap").isNotNull()).select(
        "*", F.avg("gap").over(whole).alias("_mean"), F.count(F.lit(1)).over(whole).alias("_n"), F.row_number().over(order).alias("_i"),
        F.lead("date").over(order).alias("onset"), (F.max("gap").over(whole) - F.min("gap").over(whole)).alias("_span"))
    gap, i, rest = F.col("gap") - F.col("_mean"), F.col("_i"), F.col("_n") - F.col("_i")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = series.where(F.col("_span") > SHARE_TOLERANCE).select("*", F.sum(gap).over(running).alias("_sum"), F.sum(gap * gap).over(whole).alias("_total"))
    share = F.col("_sum") * F.col("_sum") * F.col("_n") / (i * rest) / F.col("_total")
    splits = summed.where((i >= MIN_PART) & (rest >= MIN_PART)).select(
        *keys, "measure", "onset", (F.col("_mean") + F.col("_sum") / i).alias("mean_before"), (F.col("_mean") - F.col("_sum") / rest).alias("mean_after"),
        share.alias("share"))
    best = splits.withColumn("_best", F.max("share").over(whole)).where(F.col("share") >= F.col("_best") - SHARE_TOLERANCE)
    first = F.min(F.struct("onset", "mean_before", "mean_after", "share")).alias("_first")
    return best.groupBy(*keys, "measure").agg(first).select(*keys, "measure", "_first.*")
