"""Rain models: unpenalised logit, depth-limited tree and bootstrap forest.

Pooled models are fitted by MLlib over the training rows of every station, as
distributed jobs; only fitted parameters come back to the driver. Per-station
logits run as one small Newton solve per station inside ``applyInPandas``; a
station holds one row per day, so each group is small.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GeneralizedLinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.stats import Z_95, chi2_sf, normal_two_sided_p

CONST = "const"
LOGIT_MAX_ITER = 100
LOGIT_TOL = 1e-10
TREE_DEPTH = 3
FOREST_TREES = 10
SEED = 42
# Candidate thresholds per continuous feature; a large value approaches an
# exhaustive split search.
MAX_BINS = 1024

COEF_SCHEMA = "term string, coef double, std_err double, z double, p_value double, ci_low double, ci_high double"
FIT_STATS_SCHEMA = (
    "n_obs bigint, df_model int, df_resid bigint, log_likelihood double, "
    "null_log_likelihood double, pseudo_r2 double, llr_p_value double, converged boolean"
)


@dataclass
class LogitFit:
    """A fitted logit: coefficients by term (``const`` first) and fit statistics."""

    terms: list
    coef: dict
    std_err: dict
    n_obs: int
    deviance: float
    null_deviance: float
    converged: bool
    extra: dict = field(default_factory=dict)

    def linear(self, features) -> Column:
        """The linear predictor over columns named like the feature terms."""
        eta = F.lit(float(self.coef[CONST]))
        for term, col in zip(self.terms[1:], features):
            eta = eta + F.lit(float(self.coef[term])) * F.col(col)
        return eta

    def probability(self, features) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.linear(features)))


def _assemble(df: DataFrame, features, out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


def fit_logit(train: DataFrame, features, terms, label: str = "target") -> LogitFit:
    """Unpenalised maximum-likelihood logit with intercept (IRLS in MLlib).

    ``terms`` names the features in the summary. ``converged`` is false when
    the iteration cap is hit, as under perfect separation.
    """
    data = _assemble(train.select(*features, F.col(label).cast("double").alias("label")), features)
    glr = GeneralizedLinearRegression(
        family="binomial", link="logit", regParam=0.0, fitIntercept=True,
        maxIter=LOGIT_MAX_ITER, tol=LOGIT_TOL, labelCol="label", featuresCol="features",
    )
    names = [CONST, *terms]
    try:
        model = glr.fit(data)
        summary = model.summary
        se = list(summary.coefficientStandardErrors)
        coefs = [float(model.intercept), *[float(c) for c in model.coefficients]]
        errs = [float(se[-1]), *[float(s) for s in se[:-1]]]
        deviance, null_dev = float(summary.deviance), float(summary.nullDeviance)
        iters = int(summary.numIterations)
        converged = iters < LOGIT_MAX_ITER and all(math.isfinite(v) for v in coefs + errs + [deviance])
        n_obs = int(summary.numInstances)
    except Exception as err:
        n_obs = train.count()
        if n_obs and not re.search("singular|positive definite|no std. error", str(err), re.IGNORECASE):
            raise  # only a singular system, as under separation, is a fit that did not converge
        coefs = [float("nan")] * len(names)
        errs = [float("nan")] * len(names)
        deviance = null_dev = float("nan")
        converged = False
        iters = -1
        if n_obs == 0:
            raise ValueError("no training rows to fit the logit on") from err
    return LogitFit(names, dict(zip(names, coefs)), dict(zip(names, errs)), n_obs, deviance, null_dev,
                    converged, {"iterations": iters})


# Below this mean curvature a logit's optimum can't be told from a flat direction.
LEAST_CURVATURE = 1e-10


def has_unique_optimum(train: DataFrame, features, fit: LogitFit, label: str = "target") -> bool:
    """Whether the likelihood has one finite maximum, which a fit has come close to.

    Separated or linearly dependent data have none, yet a solver may stop at some large
    coefficients. The logistic loss is self-concordant: where its slope at a point is
    small against its curvature there, it has exactly one minimum, close by (Bach 2010,
    "Self-concordant analysis for logistic regression"). Without a minimum, no point
    passes. Slope and curvature are sums over the rows, taken in one pass.
    """
    if not all(math.isfinite(c) for c in fit.coef.values()):
        return False
    x = [F.lit(1.0), *map(F.col, features)]
    k = len(x)
    p = fit.probability(features)
    norm = sum((c * c for c in x[1:]), F.lit(1.0))
    slopes = [F.sum((F.col(label) - p) * c) for c in x]
    curves = [F.sum(p * (1 - p) * x[i] * x[j]) for i in range(k) for j in range(i, k)]
    n, largest, *sums = train.agg(F.count(F.lit(1)), F.max(norm), *slopes, *curves).first()
    if not n:
        return False
    slope, curve = np.array(sums[:k]), np.zeros((k, k))
    curve[np.triu_indices(k)] = sums[k:]
    curve = curve + np.triu(curve, 1).T
    least = float(np.linalg.eigvalsh(curve)[0])
    return least > LEAST_CURVATURE * n and float(slope @ np.linalg.solve(curve, slope)) <= least / (4 * largest)


def coefficient_rows(spark: SparkSession, fit: LogitFit) -> DataFrame:
    """One row per term: estimate, standard error, z, two-sided p and 95% interval."""
    rows = []
    for t in fit.terms:
        c, s = fit.coef[t], fit.std_err[t]
        z = c / s if s and math.isfinite(s) and s > 0 else float("nan")
        p = normal_two_sided_p(z) if math.isfinite(z) else float("nan")
        rows.append((t, c, s, z, p, c - Z_95 * s, c + Z_95 * s))
    return spark.createDataFrame(rows, COEF_SCHEMA)


def fit_stats_row(spark: SparkSession, fit: LogitFit) -> DataFrame:
    """One row of model-level statistics of a logit fit."""
    k = len(fit.terms) - 1
    ll = -fit.deviance / 2.0
    ll0 = -fit.null_deviance / 2.0
    r2 = 1.0 - ll / ll0 if ll0 not in (0.0,) and math.isfinite(ll0) else float("nan")
    lr = 2.0 * (ll - ll0)
    p = chi2_sf(lr, k) if math.isfinite(lr) else float("nan")
    row = (fit.n_obs, k, fit.n_obs - k - 1, ll, ll0, r2, p, bool(fit.converged))
    return spark.createDataFrame([row], FIT_STATS_SCHEMA)


def _regressor_input(df: DataFrame, features, label: str = "target") -> DataFrame:
    return _assemble(df.withColumn("label", F.col(label).cast("double")), features)


def fit_tree(train: DataFrame, features, seed: int = SEED, max_depth: int = TREE_DEPTH):
    """Depth-limited regression tree on a 0/1 label: leaf values are rain shares.

    Variance reduction on a 0/1 label ranks splits exactly as Gini does, and a
    regression tree keeps sibling leaves with different shares apart.
    """
    dt = DecisionTreeRegressor(maxDepth=max_depth, maxBins=MAX_BINS, seed=seed,
                               labelCol="label", featuresCol="features")
    return dt.fit(_regressor_input(train, features))


def fit_forest(train: DataFrame, features, seed: int = SEED, trees: int = FOREST_TREES,
               max_depth: int = TREE_DEPTH):
    """Bootstrap forest of regression trees; each split tries ``isqrt(p)`` features."""
    per_split = max(1, math.isqrt(len(features)))
    rf = RandomForestRegressor(
        numTrees=trees, maxDepth=max_depth, maxBins=MAX_BINS, seed=seed, bootstrap=True,
        subsamplingRate=1.0, featureSubsetStrategy=str(per_split),
        labelCol="label", featuresCol="features",
    )
    return rf.fit(_regressor_input(train, features))


def predict(model, df: DataFrame, features, out: str = "probability") -> DataFrame:
    """Apply a fitted tree or forest; the prediction is the leaf rain share."""
    scored = model.setPredictionCol(out).transform(_assemble(df, features, "features"))
    return scored.drop("features")


_SPLIT = re.compile(r"^(\s*)(If|Else) \(feature (\d+) (<=|>|in|not in) (.+)\)$")
_LEAF = re.compile(r"^(\s*)Predict: (.+)$")
RULES_SCHEMA = (
    "line int, depth int, kind string, feature string, operator string, "
    "threshold double, value double, text string"
)


def tree_rules(spark: SparkSession, model, features, tree: int | None = None) -> DataFrame:
    """The fitted tree's splits and leaf values with feature names, one row per line."""
    names = list(features)
    text = model.toDebugString
    rows = []
    for line in text.splitlines()[1:]:
        m = _SPLIT.match(line)
        if m:
            indent, kind, idx, op, value = m.groups()
            name = names[int(idx)]
            depth = (len(indent) - 2) + 1 if tree is None else len(indent) - 3
            thr = float(value) if op in ("<=", ">") else None
            rows.append((len(rows) + 1, depth, kind.lower(), name, op, thr, None,
                         f"{kind} ({name} {op} {value})"))
            continue
        m = _LEAF.match(line)
        if m:
            indent, value = m.groups()
            depth = (len(indent) - 2) + 1 if tree is None else len(indent) - 3
            rows.append((len(rows) + 1, depth, "leaf", None, None, None, float(value),
                         f"Predict: {value}"))
    return spark.createDataFrame(rows, RULES_SCHEMA)


PER_STATION_SCHEMA = "station_id bigint, term string, n_obs bigint, coef double, std_err double, converged boolean"


def newton_logit(x: np.ndarray, y: np.ndarray, max_iter: int = LOGIT_MAX_ITER, tol: float = LOGIT_TOL):
    """Newton-Raphson for an unpenalised logit; ``x`` already holds the intercept column.

    Returns (coefficients, standard errors, converged).
    """
    beta = np.zeros(x.shape[1])
    for _ in range(max_iter):
        eta = x @ beta
        p = 1.0 / (1.0 + np.exp(-eta))
        w = p * (1.0 - p)
        hess = x.T @ (x * w[:, None])
        grad = x.T @ (y - p)
        try:
            step = np.linalg.solve(hess, grad)
        except np.linalg.LinAlgError:
            return beta, np.full(x.shape[1], np.nan), False
        beta = beta + step
        if not np.all(np.isfinite(beta)):
            return beta, np.full(x.shape[1], np.nan), False
        if np.max(np.abs(step)) < tol * (1.0 + np.max(np.abs(beta))):
            eta = x @ beta
            p = 1.0 / (1.0 + np.exp(-eta))
            hess = x.T @ (x * (p * (1.0 - p))[:, None])
            try:
                se = np.sqrt(np.diag(np.linalg.inv(hess)))
            except np.linalg.LinAlgError:
                return beta, np.full(x.shape[1], np.nan), False
            return beta, se, bool(np.all(np.isfinite(se)))
    return beta, np.full(x.shape[1], np.nan), False


def per_group_logit(rows: DataFrame, group: str, features, terms, label: str = "target",
                    min_rows: int = 10) -> DataFrame:
    """A separate standardised logit per group (one Newton solve per group).

    Each group's features are standardised with its own mean and population
    deviation (1 when 0). Groups with fewer than ``min_rows`` rows or a single
    label value give no rows.
    """
    feats = list(features)
    names = [CONST, *terms]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf[label].to_numpy(dtype=float)
        if len(pdf) < min_rows or np.unique(y).size < 2:
            return pd.DataFrame(columns=["station_id", "term", "n_obs", "coef", "std_err", "converged"])
        xs = pdf[feats].to_numpy(dtype=float)
        m = xs.mean(axis=0)
        s = xs.std(axis=0)
        s[s == 0] = 1.0
        x = np.column_stack([np.ones(len(pdf)), (xs - m) / s])
        beta, se, ok = newton_logit(x, y)
        gid = int(pdf[group].iloc[0])
        return pd.DataFrame({
            "station_id": [gid] * len(names), "term": names, "n_obs": [len(pdf)] * len(names),
            "coef": beta.astype(float), "std_err": se.astype(float), "converged": [ok] * len(names),
        })

    return rows.select(group, *feats, label).groupBy(group).applyInPandas(fit, PER_STATION_SCHEMA)
