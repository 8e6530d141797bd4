"""Station-feed rain forecast: the official daily feed lagged by row, pooled models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators import features as FT
from meteolake.operators import feed as FD
from meteolake.operators import models as M
from meteolake.operators import series as S
from meteolake.plans.common import FEED_CTE, FEED_END, START
from meteolake.session import checkpoint_dir
from meteolake.sources import tables

SPLIT_ORDER = ("day", "target", "row_id")
Z_FEATURES = ("z_pmean_l1",)


def station_feed_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows in the closed study window under model names, with a rain label."""
    return FD.feed_daily(tables.station_days(spark, folder), START, FEED_END)


def station_lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Previous row's tmean and pmean and the pressure trend, per station."""
    return FD.feed_lags(station_feed_daily(spark, folder))


def station_model_table(spark: SparkSession, folder: str) -> DataFrame:
    """Lagged feed rows with every model column present."""
    return FD.feed_model_rows(station_lag_features(spark, folder))


def split_rows(spark: SparkSession, folder: str) -> DataFrame:
    return FT.temporal_split(station_model_table(spark, folder), SPLIT_ORDER)


def station_temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, the first 90% of model rows in time order train, the rest test."""
    return split_rows(spark, folder).select("row_id", "station_id", "day", "seq", "split")


def model_rows(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_dir(spark)
    return FT.standardize(split_rows(spark, folder), FT.STATION_FEATURES).checkpoint(eager=True)


def station_standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    """Yesterday's pressure z-scored with the pooled training mean and population deviation."""
    return model_rows(spark, folder).select("row_id", "station_id", "day", "split", *Z_FEATURES)


def _train(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == FT.TRAIN)


def _test(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == FT.TEST)


def fit_station_logit(rows: DataFrame) -> M.LogitFit:
    return M.fit_logit(_train(rows), Z_FEATURES, FT.STATION_FEATURES)


def station_logit_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Per-term estimate and inference of the pooled station-feed logit."""
    return M.coefficient_rows(spark, fit_station_logit(model_rows(spark, folder)))


def station_logit_fit_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Model-level statistics of the station-feed logit."""
    return M.fit_stats_row(spark, fit_station_logit(model_rows(spark, folder)))


def logit_predictions(rows: DataFrame, fit: M.LogitFit) -> DataFrame:
    return _test(rows).select(
        "row_id", "station_id", "day", F.col("target").alias("real"),
        fit.probability(Z_FEATURES).alias("probability"),
    )


def station_logit_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Logit rain probability for every station-feed test row."""
    rows = model_rows(spark, folder)
    return logit_predictions(rows, fit_station_logit(rows))


def model_predictions(rows: DataFrame, model) -> DataFrame:
    scored = M.predict(model, _test(rows), FT.STATION_FEATURES)
    return scored.select("row_id", "station_id", "day", F.col("target").alias("real"), "probability")


def station_tree_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Depth-three tree on unscaled previous-row pressure: leaf rain share per test row."""
    rows = model_rows(spark, folder)
    return model_predictions(rows, M.fit_tree(_train(rows), FT.STATION_FEATURES))


def station_tree_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The station tree's pressure thresholds and leaf shares."""
    rows = model_rows(spark, folder)
    return M.tree_rules(spark, M.fit_tree(_train(rows), FT.STATION_FEATURES), FT.STATION_FEATURES)


def station_forest_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-tree bootstrap forest on previous-row pressure: mean leaf share per test row."""
    rows = model_rows(spark, folder)
    return model_predictions(rows, M.fit_forest(_train(rows), FT.STATION_FEATURES))


def station_feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: repeated days, missing days and missing measures in the feed."""
    return FD.feed_validation(tables.station_days(spark, folder))


def station_series_long(spark: SparkSession, folder: str) -> DataFrame:
    """Long series of the feed's daily mean temperature and pressure, in time order."""
    series = S.series_long(station_feed_daily(spark, folder), ["row_id", "station_id"], ["tmean", "pmean"])
    return series.orderBy("datetime", "station_id", "row_id", "metric")


# Reference SQL (DuckDB) stating what the station-feed tables hold.
STATION_FEED_DAILY_SQL = "WITH " + FEED_CTE + "\nSELECT * FROM feed"

STATION_LAG_FEATURES_SQL = "WITH " + FEED_CTE + "\nSELECT * FROM feed_lags"

STATION_MODEL_TABLE_SQL = "WITH " + FEED_CTE + "\nSELECT * FROM feed_model"

_STATION_ROWS_CTE = "WITH " + FEED_CTE + """,
split AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY station_id ORDER BY day, target, row_id) AS INTEGER) AS seq,
         count(*) OVER (PARTITION BY station_id) AS n
  FROM feed_model
),
rows AS (SELECT *, CASE WHEN seq <= floor(0.9 * n) THEN 'train' ELSE 'test' END AS split FROM split)"""

STATION_TEMPORAL_SPLIT_SQL = _STATION_ROWS_CTE + "\nSELECT row_id, station_id, day, seq, split FROM rows"

STATION_STANDARDIZED_FEATURES_SQL = _STATION_ROWS_CTE + """,
st AS (
  SELECT avg(pmean_l1) AS m, CASE WHEN stddev_pop(pmean_l1) = 0 THEN 1 ELSE stddev_pop(pmean_l1) END AS s
  FROM rows WHERE split = 'train'
)
SELECT row_id, station_id, day, split, (pmean_l1 - m) / s AS z_pmean_l1 FROM rows, st"""

STATION_SERIES_LONG_SQL = "WITH " + FEED_CTE + """
SELECT row_id, station_id, datetime, 'tmean' AS metric, tmean AS value FROM feed
UNION ALL SELECT row_id, station_id, datetime, 'pmean', pmean FROM feed"""

STATION_FEED_VALIDATION_SQL = """
WITH d AS (
  SELECT station_id, CAST(date AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n,
         count(*) FILTER (WHERE tavg IS NULL OR isnan(tavg)) AS nt,
         count(*) FILTER (WHERE pres IS NULL OR isnan(pres)) AS np,
         count(*) FILTER (WHERE prcp IS NULL) AS nr
  FROM station_days GROUP BY 1, 2
)
SELECT station_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_days,
       count(*) FILTER (WHERE n > 1) AS repeated_days,
       CAST(date_diff('day', min(day), max(day)) + 1 - count(*) AS BIGINT) AS missing_days,
       CAST(sum(nt) AS BIGINT) AS null_tavg, CAST(sum(np) AS BIGINT) AS null_pres, CAST(sum(nr) AS BIGINT) AS null_prcp
FROM d GROUP BY 1"""
