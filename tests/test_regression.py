"""Regression fits against a row-level NumPy IRLS (no cells, no Spark)."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.plans import common, regression


def irls(X, y, w, tol=1e-10):
    beta = np.zeros(X.shape[1])
    for _ in range(100):
        mu = 1 / (1 + np.exp(-X @ beta))
        H = (X * (w * mu * (1 - mu))[:, None]).T @ X
        g = X.T @ (w * (y - mu))
        step = np.linalg.solve(H, g)
        beta += step
        if np.max(np.abs(step)) < tol:
            break
    mu = 1 / (1 + np.exp(-X @ beta))
    H = (X * (w * mu * (1 - mu))[:, None]).T @ X
    return beta, np.sqrt(np.diag(np.linalg.inv(H)))


def test_weighted_logit_matches_numpy(spark, sf001):
    got = {r["term"]: r for r in regression.weighted_logit(spark, sf001).collect()}
    terms = regression.WEIGHTED_LOGIT_TERMS
    rows = regression._complete(common.binary_rows(spark, sf001), terms).select("y", "w", *terms).toPandas()
    X = rows[terms].astype(float).to_numpy()
    for j, t in enumerate(terms):
        if t in regression.WEIGHTED_LOGIT_SCALED:
            X[:, j] = (X[:, j] - X[:, j].mean()) / X[:, j].std(ddof=1)
    X = np.column_stack([np.ones(len(X)), X])
    w = rows["w"].to_numpy()
    w = w * w.sum() / (w * w).sum()
    beta, se = irls(X, rows["y"].to_numpy().astype(float), w)
    for j, t in enumerate(["intercept"] + terms):
        assert got[t]["coef"] == pytest.approx(beta[j], rel=1e-5, abs=1e-7)
        assert got[t]["se"] == pytest.approx(se[j], rel=1e-4)
        assert got[t]["or"] == pytest.approx(math.exp(beta[j]), rel=1e-5)


def test_single_binary_predictor_closed_form(spark):
    # With one 0/1 predictor, the fitted OR equals the 2x2 cross-product ratio.
    rows = [(1, 1)] * 30 + [(1, 0)] * 70 + [(0, 1)] * 10 + [(0, 0)] * 90
    df = spark.createDataFrame(rows, "x int, y int").withColumn("w", F.lit(1.0))
    fits = regression._fit(df, ["x"], weight_scale="none")
    r = {x["term"]: x for x in fits["all"].rows()}["x"]
    assert r["or"] == pytest.approx(30 * 90 / (70 * 10), rel=1e-6)
    assert r["se"] == pytest.approx(math.sqrt(1 / 30 + 1 / 70 + 1 / 10 + 1 / 90), rel=1e-6)


def test_evalue_formula(spark, sf001):
    out = regression.evalue_table(spark, sf001).collect()
    assert {r["exposure"] for r in out} == set(regression.EXPOSURES)
    for r in out:
        o = max(r["or"], 1 / r["or"])
        assert r["e_value"] == pytest.approx(o + math.sqrt(o * (o - 1)))
        assert r["e_value_ci"] >= 1.0
        assert r["e_value_ci"] <= r["e_value"] + 1e-12


@pytest.mark.parametrize("name", ["nested_models", "proportional_odds_check", "class_contrasts",
                                  "population_or_compare", "adjusted_effects", "calibration_slope", "recalibrate",
                                  "refute_effect"])
def test_regression_queries_run(spark, sf001, name):
    rows = getattr(regression, name)(spark, sf001).collect()
    assert rows
    for r in rows:
        for k, v in r.asDict().items():
            if isinstance(v, float):
                assert math.isfinite(v), (k, v)
