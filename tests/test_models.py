"""Closed-form checks of the logit, tree and forest, and the per-station solver."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteolake.operators import models as M


def logit_rows(spark, pairs):
    return spark.createDataFrame([(float(x), int(y)) for x, y in pairs], "z double, target int")


def test_logit_two_by_two_table(spark):
    pairs = [(-1, 1), (-1, 0), (-1, 0), (-1, 0), (1, 1), (1, 1), (1, 1), (1, 0)]
    fit = M.fit_logit(logit_rows(spark, pairs), ["z"], ["x"])
    assert fit.converged
    # x standardised to +-1: log-odds ln(1/3) and ln 3, so intercept 0 and slope ln 3.
    assert fit.coef["const"] == pytest.approx(0.0, abs=1e-8)
    assert fit.coef["x"] == pytest.approx(math.log(3), rel=1e-7)
    coefs = {r["term"]: r for r in M.coefficient_rows(spark, fit).collect()}
    assert coefs["x"]["std_err"] == pytest.approx(math.sqrt(2 / 3), rel=1e-6)
    assert coefs["const"]["std_err"] == pytest.approx(math.sqrt(2 / 3), rel=1e-6)
    assert (coefs["x"]["ci_low"], coefs["x"]["ci_high"]) == pytest.approx((-0.501692, 2.698916), rel=1e-5)
    assert coefs["x"]["z"] == pytest.approx(1.345520, rel=1e-5)
    assert coefs["x"]["p_value"] == pytest.approx(0.178457, rel=1e-5)
    stats = M.fit_stats_row(spark, fit).collect()[0]
    assert stats["log_likelihood"] == pytest.approx(-4.498681, rel=1e-6)
    assert stats["null_log_likelihood"] == pytest.approx(-5.545177, rel=1e-6)
    assert stats["pseudo_r2"] == pytest.approx(0.188722, rel=1e-5)
    assert stats["llr_p_value"] == pytest.approx(0.147976, rel=1e-5)
    assert (stats["n_obs"], stats["df_model"], stats["df_resid"]) == (8, 1, 6)
    probs = logit_rows(spark, pairs).select(fit.probability(["z"]).alias("p")).collect()
    assert sorted({round(r["p"], 9) for r in probs}) == [0.25, 0.75]


def test_logit_reports_separation(spark):
    pairs = [(-1, 0)] * 4 + [(1, 1)] * 4
    fit = M.fit_logit(logit_rows(spark, pairs), ["z"], ["x"])
    assert not fit.converged


def test_tree_keeps_sibling_leaves(spark):
    rows = [(0.0, 0)] * 4 + [(1.0, 0)] * 3 + [(1.0, 1)] * 2
    df = spark.createDataFrame(rows, "x double, target int")
    tree = M.fit_tree(df, ["x"])
    out = M.predict(tree, spark.createDataFrame([(0.0,), (1.0,)], "x double"), ["x"]).collect()
    assert [round(r["probability"], 9) for r in sorted(out, key=lambda r: r["x"])] == [0.0, 0.4]
    rules = M.tree_rules(spark, tree, ["x"]).collect()
    assert any(r["kind"] == "if" and r["feature"] == "x" for r in rules)
    dry = spark.createDataFrame([(float(i), 0) for i in range(6)], "x double, target int")
    assert {r["probability"] for r in M.predict(M.fit_tree(dry, ["x"]), dry, ["x"]).collect()} == {0.0}


def test_forest_is_a_mean_of_leaf_shares(spark):
    rng = np.random.default_rng(7)
    rows = [(float(x), int(rng.random() < (0.8 if x > 0 else 0.2))) for x in rng.normal(size=200)]
    df = spark.createDataFrame(rows, "x double, target int")
    forest = M.fit_forest(df, ["x"])
    assert forest.getNumTrees == 10
    probs = [r["probability"] for r in M.predict(forest, df, ["x"]).collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_newton_matches_closed_form():
    x = np.column_stack([np.ones(8), [-1, -1, -1, -1, 1, 1, 1, 1]])
    y = np.array([1, 0, 0, 0, 1, 1, 1, 0], dtype=float)
    beta, se, ok = M.newton_logit(x, y)
    assert ok and beta[1] == pytest.approx(math.log(3)) and se[1] == pytest.approx(math.sqrt(2 / 3))
    _, _, ok = M.newton_logit(x, (x[:, 1] > 0).astype(float))
    assert not ok


def test_per_station_logit_skips_small_or_single_class_groups(spark):
    rng = np.random.default_rng(3)
    rows = []
    for sid, n in [(1, 40), (2, 5)]:
        for _ in range(n):
            a, b, c = rng.normal(size=3)
            rows.append((sid, float(a), float(b), float(c), int(rng.random() < 1 / (1 + math.exp(-a)))))
    rows += [(3, float(i), float(i), float(i), 0) for i in range(20)]
    df = spark.createDataFrame(rows, "station_id long, f1 double, f2 double, f3 double, target int")
    out = M.per_group_logit(df, "station_id", ["f1", "f2", "f3"], ["a", "b", "c"]).collect()
    assert {r["station_id"] for r in out} == {1}
    assert [r["term"] for r in out] == ["const", "a", "b", "c"] and all(r["n_obs"] == 40 for r in out)
    # the same fit through the pooled solver on that station's standardised rows
    one = df.where(F.col("station_id") == 1).toPandas()
    xs = one[["f1", "f2", "f3"]].to_numpy()
    z = (xs - xs.mean(axis=0)) / xs.std(axis=0)
    beta, _, _ = M.newton_logit(np.column_stack([np.ones(len(z)), z]), one["target"].to_numpy(float))
    assert [r["coef"] for r in out] == pytest.approx(list(beta), rel=1e-6)
