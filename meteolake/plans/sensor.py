"""Sensor rain forecast: logger-derived daily lags joined to official rain labels.

The model rows are small (one per station day and report) but sit at the end
of a long plan over every log line, so they are checkpointed once into the
shared checkpoint folder before the iterative model fits read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators import features as FT
from meteolake.operators import models as M
from meteolake.operators import rain as RN
from meteolake.plans.common import RAIN_CTE, TRIMMED_CTE
from meteolake.plans.daily import sensor_lag_features
from meteolake.session import checkpoint_dir
from meteolake.sources import tables

SPLIT_ORDER = ("date", "target", "report_id")
Z_FEATURES = tuple(f"z_{c}" for c in FT.SENSOR_LOGIT_FEATURES)
PREDICTION_COLUMNS = ("report_id", "station_id", "date", "real", "probability")


def sensor_model_table(spark: SparkSession, folder: str) -> DataFrame:
    """Complete lagged sensor features joined to every valid rain report of the day."""
    labels = RN.rain_labels(tables.rain_reports(spark, folder))
    return FT.sensor_model_table(sensor_lag_features(spark, folder), labels)


def split_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Model rows with their per-station time-ordered ``seq`` and ``split``."""
    return FT.temporal_split(sensor_model_table(spark, folder), SPLIT_ORDER)


def sensor_temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, the first 90% of model rows in time order train, the rest test."""
    return split_rows(spark, folder).select("station_id", "date", "report_id", "seq", "split")


def model_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Checkpointed split model rows with standardised logit features; the scaling reads the checkpoint."""
    checkpoint_dir(spark)
    return FT.standardize(split_rows(spark, folder).checkpoint(eager=True), FT.SENSOR_LOGIT_FEATURES)


def sensor_standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    """Logit features z-scored with the pooled training rows' mean and population deviation."""
    return model_rows(spark, folder).select("report_id", "station_id", "date", "split", *Z_FEATURES)


def _train(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == FT.TRAIN)


def _test(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == FT.TEST)


def fit_sensor_logit(rows: DataFrame) -> M.LogitFit:
    return M.fit_logit(_train(rows), Z_FEATURES, FT.SENSOR_LOGIT_FEATURES)


def sensor_logit_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Per-term estimate and inference of the pooled sensor rain logit."""
    return M.coefficient_rows(spark, fit_sensor_logit(model_rows(spark, folder)))


def sensor_logit_fit_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Sample size, likelihoods, pseudo R-squared, LR test and convergence of the sensor logit."""
    return M.fit_stats_row(spark, fit_sensor_logit(model_rows(spark, folder)))


def logit_predictions(rows: DataFrame, fit: M.LogitFit) -> DataFrame:
    return _test(rows).select(
        "report_id", "station_id", "date", F.col("target").alias("real"),
        fit.probability(Z_FEATURES).alias("probability"),
    )


def sensor_logit_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Logit rain probability for every sensor test row."""
    rows = model_rows(spark, folder)
    return logit_predictions(rows, fit_sensor_logit(rows))


def model_predictions(rows: DataFrame, model, features) -> DataFrame:
    scored = M.predict(model, _test(rows), features)
    return scored.select(
        "report_id", "station_id", "date", F.col("target").alias("real"), "probability"
    )


def sensor_tree_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Depth-three tree on the five unscaled lags: leaf rain share per test row."""
    rows = model_rows(spark, folder)
    return model_predictions(rows, M.fit_tree(_train(rows), FT.SENSOR_FEATURES), FT.SENSOR_FEATURES)


def sensor_tree_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The sensor tree's split rules and leaf shares, with feature names."""
    rows = model_rows(spark, folder)
    return M.tree_rules(spark, M.fit_tree(_train(rows), FT.SENSOR_FEATURES), FT.SENSOR_FEATURES)


def sensor_forest_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-tree bootstrap forest on the five lags: mean leaf rain share per test row."""
    rows = model_rows(spark, folder)
    return model_predictions(rows, M.fit_forest(_train(rows), FT.SENSOR_FEATURES), FT.SENSOR_FEATURES)


def rain_label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and split: model rows, rainy rows and their share."""
    return split_rows(spark, folder).groupBy("station_id", "split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("target") == 1, 1)).alias("n_rainy"),
    ).withColumn("rainy_share", F.col("n_rainy") / F.col("n_rows"))


def per_station_logit_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """A separate standardised sensor logit per station, fitted in parallel."""
    train = _train(split_rows(spark, folder))
    return M.per_group_logit(train, "station_id", FT.SENSOR_LOGIT_FEATURES, FT.SENSOR_LOGIT_FEATURES)


# Reference SQL (DuckDB) stating what the sensor model tables hold.
_SENSOR_ROWS_CTE = "WITH " + TRIMMED_CTE + "," + RAIN_CTE + """,
model AS (
  SELECT g.station_id, g.date, l.report_id, l.target, g.tmean_l1, g.hmean_l1, g.pmean_l1, g.pvar_l1, g.p_diff
  FROM labels l JOIN lags g ON g.station_id = l.station_id AND g.date = l.date
  WHERE g.tmean_l1 IS NOT NULL AND g.hmean_l1 IS NOT NULL AND g.pmean_l1 IS NOT NULL
    AND g.pvar_l1 IS NOT NULL AND g.p_diff IS NOT NULL
),
split AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY station_id ORDER BY date, target, report_id) AS INTEGER) AS seq,
         count(*) OVER (PARTITION BY station_id) AS n
  FROM model
),
rows AS (
  SELECT *, CASE WHEN seq <= floor(0.9 * n) THEN 'train' ELSE 'test' END AS split FROM split
)"""

SENSOR_MODEL_TABLE_SQL = _SENSOR_ROWS_CTE + "\nSELECT * FROM model"

SENSOR_TEMPORAL_SPLIT_SQL = _SENSOR_ROWS_CTE + "\nSELECT station_id, date, report_id, seq, split FROM rows"

RAIN_LABEL_BALANCE_SQL = _SENSOR_ROWS_CTE + """
SELECT station_id, split, count(*) AS n_rows, count(*) FILTER (WHERE target = 1) AS n_rainy,
       count(*) FILTER (WHERE target = 1) / count(*) AS rainy_share
FROM rows GROUP BY 1, 2"""

SENSOR_STANDARDIZED_FEATURES_SQL = _SENSOR_ROWS_CTE + """,
st AS (
  SELECT avg(tmean_l1) AS mt, CASE WHEN stddev_pop(tmean_l1) = 0 THEN 1 ELSE stddev_pop(tmean_l1) END AS s_t,
         avg(hmean_l1) AS mh, CASE WHEN stddev_pop(hmean_l1) = 0 THEN 1 ELSE stddev_pop(hmean_l1) END AS s_h,
         avg(pmean_l1) AS mp, CASE WHEN stddev_pop(pmean_l1) = 0 THEN 1 ELSE stddev_pop(pmean_l1) END AS s_p
  FROM rows WHERE split = 'train'
)
SELECT report_id, station_id, date, split, (tmean_l1 - mt) / s_t AS z_tmean_l1,
       (hmean_l1 - mh) / s_h AS z_hmean_l1, (pmean_l1 - mp) / s_p AS z_pmean_l1
FROM rows, st"""
