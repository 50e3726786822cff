import json
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators.scorecard import strict_json_safe, write_strict_json
from riskframe.plans import scorecard
from riskframe.plans.estimates import policy_panel


def test_scorecard_points_and_bands(spark, sf001):
    card = {(r["variable"], r["level"]): r for r in scorecard.scorecard_build(spark, sf001).collect()}
    assert len(card) == sum(len(v) for v in scorecard.LEVELS.values())
    for v, lvls in scorecard.LEVELS.items():
        assert card[(v, lvls[0])]["points"] == 0 and card[(v, lvls[0])]["coef"] == 0.0
    positive = [r["coef"] for r in card.values() if r["coef"] > 0]
    unit = min(positive) if positive else 1.0
    for r in card.values():
        assert r["points"] == round(r["coef"] / unit)
    applied = scorecard.scorecard_apply(spark, sf001)
    rows = scorecard.scorecard_rows(spark, sf001).join(applied, "record_id").collect()
    for r in rows[:2000]:
        levels = [r[v] for v in scorecard.LEVELS]
        if any(x is None for x in levels):
            assert r["total"] is None and r["band"] is None and r["risk"] is None
        else:
            assert r["total"] == sum(card[(v, r[v])]["points"] for v in scorecard.LEVELS)
    bands = scorecard.scorecard_risk_bands(spark, sf001).orderBy("band").collect()
    assert bands[0]["lo"] == float("-inf") and bands[-1]["hi"] == float("inf")
    train_with_total = [r for r in rows if r["record_id"] % 5 != 0 and r["total"] is not None]
    assert sum(b["n"] for b in bands) == len(train_with_total)


def test_strict_json_mapping(spark, scratch):
    # Made-up values exercising the special doubles, also nested.
    df = spark.createDataFrame([(float("inf"), [float("-inf"), float("nan"), 1.5], (float("nan"), 2.0))],
                               "a double, b array<double>, c struct<x: double, y: double>")
    r = strict_json_safe(df).first()
    assert r["a"] == 1e12 and r["b"][0] == -1e12 and r["b"][1] is None and r["b"][2] == 1.5
    assert r["c"]["x"] is None and r["c"]["y"] == 2.0
    again = strict_json_safe(strict_json_safe(df)).first()
    assert again == r
    out = os.path.join(scratch, "json")
    write_strict_json(df, out)
    lines = [l for f in os.listdir(out) if f.endswith(".json") for l in open(os.path.join(out, f))]
    parsed = json.loads(lines[0])
    assert parsed["a"] == 1e12 and "c" in parsed


def _ols_cluster(X, y, g):
    XtX = X.T @ X
    inv = np.linalg.inv(XtX)
    b = inv @ X.T @ y
    e = y - X @ b
    groups = sorted(set(g))
    S = np.array([X[np.array(g) == k].T @ e[np.array(g) == k] for k in groups])
    n, k = X.shape
    G = len(groups)
    cov = (G / (G - 1)) * ((n - 1) / (n - k)) * inv @ (S.T @ S) @ inv
    return b, np.sqrt(np.diag(cov))
