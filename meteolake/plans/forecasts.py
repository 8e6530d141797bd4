"""Whole forecast jobs: model tables, fitted models, summaries and predictions, stored.

Both jobs write their model table once and read it back, so every model fit
reads a short lineage; each then fits the logit, tree and forest on the pooled
training rows and writes one prediction row per test row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators import features as FT
from meteolake.operators import models as M
from meteolake.operators import rain as RN
from meteolake.operators import readings as R
from meteolake.plans import sensor as SN
from meteolake.plans import station as ST
from meteolake.session import run_dir
from meteolake.sources import sinks, tables


def _store_models(spark: SparkSession, out: str, fit, tree, features) -> None:
    M.coefficient_rows(spark, fit).write.mode("overwrite").parquet(os.path.join(out, "logit_coefficients"))
    M.fit_stats_row(spark, fit).write.mode("overwrite").parquet(os.path.join(out, "logit_fit_stats"))
    M.tree_rules(spark, tree, features).write.mode("overwrite").parquet(os.path.join(out, "tree_rules"))


def sensor_forecast(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Raw logs and rain reports to next-day rain probabilities from three models."""
    lines = tables.log_lines(spark, folder)
    classified = R.classify_lines(lines)
    sinks.write_table(R.coerce_quarantine(classified), os.path.join(out, "quarantine_lines"))
    sinks.write_table(RN.bad_day_reports(tables.rain_reports(spark, folder)), os.path.join(out, "quarantine_reports"))
    rows_path = os.path.join(out, "model_table")
    sinks.write_table(SN.model_rows(spark, folder), rows_path)
    rows = spark.read.parquet(rows_path)
    train = rows.where(F.col("split") == FT.TRAIN)
    fit = SN.fit_sensor_logit(rows)
    tree = M.fit_tree(train, FT.SENSOR_FEATURES)
    forest = M.fit_forest(train, FT.SENSOR_FEATURES)
    _store_models(spark, out, fit, tree, FT.SENSOR_FEATURES)
    test = rows.where(F.col("split") == FT.TEST).withColumn("logit", fit.probability(SN.Z_FEATURES))
    scored = M.predict(tree, test, FT.SENSOR_FEATURES, "tree")
    scored = M.predict(forest, scored, FT.SENSOR_FEATURES, "rf")
    predictions = scored.select(
        "report_id", "station_id", "date", F.col("target").alias("real"), "logit", "tree", "rf"
    )
    pred_path = os.path.join(out, "predictions")
    predictions.write.mode("overwrite").parquet(pred_path)
    return spark.read.parquet(pred_path)


def station_forecast(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The daily station feed to rain probabilities from three models."""
    rows_path = os.path.join(out, "model_table")
    sinks.write_table(FT.standardize(ST.split_rows(spark, folder), FT.STATION_FEATURES), rows_path)
    rows = spark.read.parquet(rows_path)
    train = rows.where(F.col("split") == FT.TRAIN)
    fit = ST.fit_station_logit(rows)
    tree = M.fit_tree(train, FT.STATION_FEATURES)
    forest = M.fit_forest(train, FT.STATION_FEATURES)
    _store_models(spark, out, fit, tree, FT.STATION_FEATURES)
    test = rows.where(F.col("split") == FT.TEST).withColumn("logit", fit.probability(ST.Z_FEATURES))
    scored = M.predict(tree, test, FT.STATION_FEATURES, "tree")
    scored = M.predict(forest, scored, FT.STATION_FEATURES, "rf")
    predictions = scored.select(
        "row_id", "station_id", "day", F.col("target").alias("real"), "logit", "tree", "rf"
    )
    pred_path = os.path.join(out, "predictions")
    predictions.write.mode("overwrite").parquet(pred_path)
    return spark.read.parquet(pred_path)


def sensor_rain_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Run the sensor forecast into a new run folder and return its predictions."""
    return sensor_forecast(spark, folder, run_dir(spark, "sensor-forecast"))


def station_rain_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Run the station-feed forecast into a new run folder and return its predictions."""
    return station_forecast(spark, folder, run_dir(spark, "station-forecast"))


# Probabilities are clipped away from 0 and 1 before taking logs.
LOG_LOSS_EPS = 1e-15


def skill(predictions: DataFrame, forecast: str) -> DataFrame:
    """Brier score, log loss and accuracy per model over a prediction table."""
    long = predictions.select(
        "real", F.inline(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("p")) for m in ("logit", "tree", "rf")]))
    )
    p = F.least(F.greatest(F.col("p"), F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS))
    loss = F.when(F.col("real") == 1, -F.log(p)).otherwise(-F.log(1 - p))
    hit = ((F.col("p") >= 0.5) == (F.col("real") == 1)).cast("double")
    return long.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("p") - F.col("real")) ** 2).alias("brier"),
        F.avg(loss).alias("log_loss"),
        F.avg(hit).alias("accuracy"),
    ).select(F.lit(forecast).alias("forecast"), "model", "n_test", "brier", "log_loss", "accuracy")


def forecast_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Score the sensor and station forecasts' models on their test rows."""
    sensor = skill(sensor_rain_forecast(spark, folder), "sensor")
    station = skill(station_rain_forecast(spark, folder), "station")
    return sensor.unionByName(station)
