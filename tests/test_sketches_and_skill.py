"""Sketch summaries against exact answers, forecast scores against a brute-force count,
and the daily stream against the batch daily summary."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from meteolake.operators import approx as AP
from meteolake.operators import daily as D
from meteolake.operators import hourly as H
from meteolake.operators import readings as R
from meteolake.plans.common import START
from meteolake.plans.forecasts import skill
from meteolake.sources import tables
from meteolake.streaming import ingest as SI
from meteolake.streaming import rollups as SR
from tests.helpers import canon, close_rows


def complete(spark, folder):
    return R.since(R.complete(R.coerce_readings(R.classify_lines(tables.log_lines(spark, folder)))), START)


def test_quantiles_rank_within_one_percent(spark, odd):
    readings = complete(spark, odd)
    got = {r.station_id: r for r in AP.reading_quantiles(readings).collect()}
    pdf = readings.select("station_id", *R.MEASURES).toPandas()
    assert set(got) == set(pdf.station_id)
    for sid, part in pdf.groupby("station_id"):
        n = len(part)
        assert got[sid].n == n
        for m in R.MEASURES:
            values = np.sort(part[m].to_numpy(float))
            for q in AP.QUANTILES:
                v = got[sid][f"{m}_p{int(round(q * 100)):02d}"]
                lo = int(np.searchsorted(values, v, "left")) + 1
                hi = int(np.searchsorted(values, v, "right"))
                assert lo <= hi, (sid, m, q, v)
                target = math.ceil(q * n)
                assert lo - 0.01 * n <= target <= hi + 0.01 * n, (sid, m, q, v)


def test_daily_active_stations_close_to_exact(spark, odd):
    readings = complete(spark, odd)
    got = {r.date: (r.stations, r.n_readings) for r in AP.daily_active_stations(readings).collect()}
    exact = readings.groupBy(F.to_date("datetime").alias("date")).agg(
        F.countDistinct("station_id").alias("k"), F.count(F.lit(1)).alias("n")
    ).collect()
    assert set(got) == {r.date for r in exact}
    for r in exact:
        est, n = got[r.date]
        assert n == r.n
        assert est == r.k if r.k <= 10 else abs(est - r.k) <= 0.05 * r.k


def test_skill_scores_match_a_direct_count(spark):
    # made-up forecasts, including probabilities of exactly 0, 0.5 and 1
    rows = [(1, 0.9, 1.0, 0.7), (0, 0.2, 0.0, 0.5), (1, 0.4, 0.5, 0.6), (0, 0.5, 1.0, 0.1), (1, 1.0, 0.0, 0.49)]
    preds = spark.createDataFrame(rows, "real int, logit double, tree double, rf double")
    got = {r.model: r for r in skill(preds, "sensor").collect()}
    eps = 1e-15
    for j, model in enumerate(("logit", "tree", "rf"), start=1):
        y = np.array([r[0] for r in rows], float)
        p = np.array([r[j] for r in rows], float)
        pc = np.clip(p, eps, 1 - eps)
        assert got[model].forecast == "sensor"
        assert got[model].n_test == len(rows)
        assert math.isclose(got[model].brier, float(np.mean((p - y) ** 2)), rel_tol=1e-12)
        want_loss = float(np.mean(np.where(y == 1, -np.log(pc), -np.log(1 - pc))))
        assert math.isclose(got[model].log_loss, want_loss, rel_tol=1e-12)
        assert math.isclose(got[model].accuracy, float(np.mean((p >= 0.5) == (y == 1))), rel_tol=1e-12)


def test_daily_stream_emits_closed_on_time_days_once(spark, odd, scratch):
    lines = tables.log_lines(spark, odd)
    landing, out, ck = (os.path.join(scratch, n) for n in ("landing", "out", "ck"))
    ordered = lines.withColumn("_k", F.ntile(3).over(Window.orderBy("received_at", "line_id")))
    for k in range(1, 4):
        ordered.where(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(os.path.join(landing, f"arrival-{k:03d}"))
        stream = SI.log_line_stream(spark, os.path.join(landing, "*"), lines.schema)
        SR.run_to_parquet(SR.daily_stream(stream, START), out, ck)
    got = spark.read.parquet(out)
    assert got.count() == got.select("station_id", "date").distinct().count()
    readings = complete(spark, odd)
    on_time = readings.groupBy("station_id", F.to_date("datetime").alias("date")).agg(
        F.max("received_at").alias("_last")
    ).where(F.col("_last") <= F.col("date").cast("timestamp") + F.expr("INTERVAL 30 HOURS"))
    batch = D.daily_summary(H.hourly_trimmed_mean(readings))
    want = batch.join(on_time, ["station_id", "date"], "left_semi")
    cols = ["station_id", "date", "tmean", "hmean", "pmean", "pmax", "pmin", "pvar"]
    emitted = got.join(want.select("station_id", "date"), ["station_id", "date"], "left_semi")
    assert close_rows(canon(emitted.select(*cols).collect()), canon(want.select(*cols).collect()))
    assert got.join(batch, ["station_id", "date"], "left_anti").count() == 0
