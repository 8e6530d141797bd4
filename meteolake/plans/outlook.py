"""Rain forecasts in use: models trained on all labelled days, stored, loaded and applied to new ones."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml.regression import DecisionTreeRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.operators import features as FT
from meteolake.operators import models as M
from meteolake.operators import rain as RN
from meteolake.operators.daily import lag_features
from meteolake.plans.daily import daily_summary
from meteolake.plans.sensor import Z_FEATURES, sensor_model_table
from meteolake.session import run_dir
from meteolake.sources import sinks, tables

MODELS = ("logit", "tree", "rf")
OUTLOOK_COLUMNS = ("station_id", "date", *FT.SENSOR_FEATURES, *MODELS)
SKILL = "month date, n_train long, n_test long, base_brier double, logit_brier double, tree_brier double, rf_brier double"


@dataclass
class RainModels:
    """Fitted models; one that the training rows don't allow is ``None`` and forecasts null."""

    logit: M.LogitFit | None
    tree: DecisionTreeRegressionModel | None
    rf: RandomForestRegressionModel | None

    def forecast(self, days: DataFrame) -> DataFrame:
        """The days with a rain probability from each model."""
        none = F.lit(None).cast("double")
        out = days.withColumn("logit", self.logit.probability(FT.SENSOR_LOGIT_FEATURES) if self.logit else none)
        for name, model in (("tree", self.tree), ("rf", self.rf)):
            out = M.predict(model, out, FT.SENSOR_FEATURES, name) if model else out.withColumn(name, none)
        return out

    def save(self, spark: SparkSession, path: str) -> None:
        """Write each model to its own folder, with a table of those that exist."""
        rows = [(name, getattr(self, name) is not None) for name in MODELS]
        sinks.write_table(spark.createDataFrame(rows, "model string, fitted boolean"), os.path.join(path, "fitted"))
        if self.logit:
            M.coefficient_rows(spark, self.logit).write.mode("overwrite").parquet(os.path.join(path, "logit"))
        for name, model in (("tree", self.tree), ("rf", self.rf)):
            if model:
                model.write().overwrite().save(os.path.join(path, name))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RainModels:
        """The models as they were saved."""
        fitted = {r.model for r in spark.read.parquet(os.path.join(path, "fitted")).where("fitted").collect()}
        logit = None
        if "logit" in fitted:
            coef = {r.term: r.coef for r in spark.read.parquet(os.path.join(path, "logit")).collect()}
            logit = M.LogitFit([M.CONST, *FT.SENSOR_LOGIT_FEATURES], coef, {}, 0, float("nan"), float("nan"), True)
        return cls(
            logit,
            DecisionTreeRegressionModel.load(os.path.join(path, "tree")) if "tree" in fitted else None,
            RandomForestRegressionModel.load(os.path.join(path, "rf")) if "rf" in fitted else None)


def unscaled(fit: M.LogitFit, stats) -> M.LogitFit:
    """A logit fitted on standardised features, restated for the features themselves."""
    coef = {t: fit.coef[t] / stats[f"_s_{t}"] for t in fit.terms[1:]}
    coef = {M.CONST: fit.coef[M.CONST] - sum(c * stats[f"_m_{t}"] for t, c in coef.items()), **coef}
    errors = {t: fit.std_err[t] / stats[f"_s_{t}"] for t in fit.terms[1:]}
    return M.LogitFit(fit.terms, coef, {M.CONST: float("nan"), **errors}, fit.n_obs, fit.deviance, fit.null_deviance, fit.converged)


def fit_rain_models(rows: DataFrame) -> RainModels:
    """The three models on all given rows; pass stored rows, since each fit reads them many times."""
    if rows.isEmpty():
        return RainModels(None, None, None)
    scaled = FT.standardize(rows.withColumn("split", F.lit(FT.TRAIN)), FT.SENSOR_LOGIT_FEATURES)
    fit = M.fit_logit(scaled, Z_FEATURES, FT.SENSOR_LOGIT_FEATURES)
    stats = FT.scaling_stats(rows, FT.SENSOR_LOGIT_FEATURES).first()
    logit = unscaled(fit, stats) if M.has_unique_optimum(scaled, Z_FEATURES, fit) else None
    return RainModels(logit, M.fit_tree(rows, FT.SENSOR_FEATURES), M.fit_forest(rows, FT.SENSOR_FEATURES))


def next_days(daily: DataFrame) -> DataFrame:
    """Per station with two summaries or more: the day after its latest one, with that day's features."""
    latest = F.row_number().over(Window.partitionBy("station_id").orderBy(F.desc("date")))
    before = F.lag("pmean").over(Window.partitionBy("station_id").orderBy("date"))
    days = daily.select("*", latest.alias("_latest"), (F.col("pmean") - before).alias("p_diff"), F.lag("date").over(Window.partitionBy("station_id").orderBy("date")).alias("_before"))
    return days.where("_latest = 1 AND _before IS NOT NULL").select(
        "station_id", F.date_add("date", 1).alias("date"), *[F.col(c).alias(f"{c}_l1") for c in ("tmean", "hmean", "pmean", "pvar")], "p_diff")


def rain_outlook(daily: DataFrame, reports: DataFrame, out: str) -> DataFrame:
    """Train on every labelled day, store the models, and store each station's forecast for its next day."""
    spark = daily.sparkSession
    summaries, training = os.path.join(out, "daily"), os.path.join(out, "training")
    sinks.write_table(daily, summaries)
    daily = spark.read.schema(daily.schema).parquet(summaries)
    rows = FT.sensor_model_table(lag_features(daily), RN.rain_labels(reports))
    sinks.write_table(rows, training)
    models, path = os.path.join(out, "models"), os.path.join(out, "outlook")
    fit_rain_models(spark.read.schema(rows.schema).parquet(training)).save(spark, models)
    outlook = RainModels.load(spark, models).forecast(next_days(daily)).select(*OUTLOOK_COLUMNS)
    sinks.write_table(outlook, path)
    return spark.read.schema(outlook.schema).parquet(path)


def next_day_rain_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Every station's rain probabilities for the day after its latest summary, from models stored in a new run folder."""
    return rain_outlook(daily_summary(spark, folder), tables.rain_reports(spark, folder), run_dir(spark, "rain-outlook"))


def monthly_skill(rows: DataFrame) -> DataFrame:
    """Per calendar month: mean squared error of forecasts from models fitted on the days before it."""
    month = F.trunc("date", "month")
    months = sorted(r.month for r in rows.select(month.alias("month")).distinct().collect())  # as many as the calendar has
    scores = []
    for start in months[1:]:
        train, test = rows.where(F.col("date") < F.lit(start)), rows.where(month == F.lit(start))
        n, base = train.agg(F.count(F.lit(1)), F.avg("target")).first()
        error = lambda p: F.avg((p - F.col("target")) ** 2)
        forecast = fit_rain_models(train).forecast(test)
        scores.append((start, n, *forecast.agg(F.count(F.lit(1)), error(F.lit(base)), *[error(F.col(m)) for m in MODELS]).first()))
    return rows.sparkSession.createDataFrame(scores, SKILL)


def rolling_forecast_skill(spark: SparkSession, folder: str) -> DataFrame:
    """How the rain models would have done in use, refitted at the start of each month."""
    stored = os.path.join(run_dir(spark, "rolling-skill"), "rows")
    rows = sensor_model_table(spark, folder)
    sinks.write_table(rows, stored)
    return monthly_skill(spark.read.schema(rows.schema).parquet(stored))
