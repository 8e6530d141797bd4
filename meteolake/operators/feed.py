"""The official daily station feed: normalisation, lags and quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions import parsing as P
from meteolake.operators.readings import as_timestamp

# Any precipitation at all makes a rainy feed day.
FEED_RAIN_THRESHOLD = 0.0


def feed_daily(feed: DataFrame, start, end, threshold: float = FEED_RAIN_THRESHOLD) -> DataFrame:
    """Feed rows in the closed window ``[start, end]`` under model names.

    ``tmean``/``pmean`` are ``tavg``/``pres`` with NaN as null; ``target`` is 1
    when ``prcp`` is above the threshold (null is dry). Repeated rows are kept.
    """
    in_window = (F.col("date") >= as_timestamp(start)) & (F.col("date") <= as_timestamp(end))
    return feed.where(in_window).select(
        "row_id",
        "station_id",
        F.col("date").alias("datetime"),
        F.to_date("date").alias("day"),
        P.nan_to_null(F.col("tavg")).alias("tmean"),
        P.nan_to_null(F.col("pres")).alias("pmean"),
        P.rain_flag(P.nan_to_null(F.col("prcp")), threshold).alias("target"),
    )


def feed_lags(daily: DataFrame, keys=("station_id",)) -> DataFrame:
    """Previous row's tmean and pmean, and the pressure trend of the two rows before.

    Rows are ordered by time then ``row_id``, so a repeated day lags onto its copy.
    """
    w = Window.partitionBy(*keys).orderBy("datetime", "row_id")
    return daily.select(
        "row_id",
        *keys,
        "day",
        "tmean",
        "pmean",
        "target",
        F.lag("tmean", 1).over(w).alias("tmean_l1"),
        F.lag("pmean", 1).over(w).alias("pmean_l1"),
        (F.lag("pmean", 1).over(w) - F.lag("pmean", 2).over(w)).alias("p_diff"),
    )


def feed_model_rows(lags: DataFrame) -> DataFrame:
    """Lagged rows with every model column present."""
    return lags.na.drop("any", subset=["tmean", "pmean", "tmean_l1", "pmean_l1", "p_diff"])


def feed_day_means(feed: DataFrame) -> DataFrame:
    """One row per station and UTC day: means of non-null tavg and pres, max prcp."""
    return feed.groupBy("station_id", F.to_date("date").alias("date")).agg(
        F.avg(P.nan_to_null(F.col("tavg"))).alias("tavg"),
        F.avg(P.nan_to_null(F.col("pres"))).alias("pres"),
        F.max(P.nan_to_null(F.col("prcp"))).alias("prcp"),
    )


def feed_validation(feed: DataFrame) -> DataFrame:
    """Per station: rows, days, repeated and missing days, and missing measures."""
    nulls = {
        "_null_tavg": F.count(F.when(P.nan_to_null(F.col("tavg")).isNull(), 1)),
        "_null_pres": F.count(F.when(P.nan_to_null(F.col("pres")).isNull(), 1)),
        "_null_prcp": F.count(F.when(F.col("prcp").isNull(), 1)),
    }
    per_day = feed.groupBy("station_id", F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("_n"), *[v.alias(k) for k, v in nulls.items()]
    )
    out = per_day.groupBy("station_id").agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_days"),
        F.count(F.when(F.col("_n") > 1, 1)).alias("repeated_days"),
        F.min("day").alias("_first"),
        F.max("day").alias("_last"),
        *[F.sum(k).alias(k[1:]) for k in nulls],
    )
    return out.select(
        "station_id",
        "n_rows",
        "n_days",
        "repeated_days",
        (F.datediff("_last", "_first") + 1 - F.col("n_days")).cast("bigint").alias("missing_days"),
        "null_tavg",
        "null_pres",
        "null_prcp",
    )
