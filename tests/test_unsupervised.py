import numpy as np
import pandas as pd
import pytest

from riskframe.plans import common, unsupervised


def test_mca_inertia_matches_indicator_svd(spark, sf0001):
    got = unsupervised.mca_inertia(spark, sf0001).collect()
    pdf = common.extract(spark, sf0001).select(*unsupervised.MCA_VARIABLES).toPandas()
    Z = pd.get_dummies(pdf.astype(str)).to_numpy(dtype=float)
    n, q = len(pdf), len(unsupervised.MCA_VARIABLES)
    P = Z / (n * q)
    r, c = P.sum(1), P.sum(0)
    S = (P - np.outer(r, c)) / np.sqrt(np.outer(r, c))
    sv = np.linalg.svd(S, compute_uv=False) ** 2
    for row in got:
        assert row["inertia"] == pytest.approx(sv[row["axis"] - 1], rel=1e-8, abs=1e-12)


def test_outcome_rules_brute_force(spark, sf0001):
    rules = unsupervised.outcome_rules(spark, sf0001).collect()
    ext = common.extract(spark, sf0001)
    tx = [set(r[0]) for r in ext.select(
        __import__("pyspark.sql.functions", fromlist=["F"]).array_compact(
            __import__("pyspark.sql.functions", fromlist=["F"]).array(
                *[__import__("pyspark.sql.functions", fromlist=["F"]).when(c, n)
                  for n, c in unsupervised.rule_items().items()]))).collect()]
    n = len(tx)
    prev = sum("diabetes" in t for t in tx) / n
    assert len(rules) <= 15
    for r in rules:
        a = set(r["antecedent"])
        assert len(a) >= 2 and r["antecedent"] == sorted(r["antecedent"])
        sup_a = sum(a <= t for t in tx) / n
        sup_ad = sum((a | {"diabetes"}) <= t for t in tx) / n
        assert r["support"] == pytest.approx(sup_ad)
        assert r["confidence"] == pytest.approx(sup_ad / sup_a)
        assert r["lift"] == pytest.approx(sup_ad / sup_a / prev)
    lifts = [r["lift"] for r in rules]
    assert lifts == sorted(lifts, reverse=True)


def test_phenotypes_laws(spark, sf0001):
    out = unsupervised.phenotypes(spark, sf0001).collect()
    clusters = {r["cluster"]: r["size"] for r in out}
    assert len(clusters) == 5
    assert sum(clusters.values()) == common.extract(spark, sf0001).count()
    assert all(0 < r["mode_share"] <= 1 for r in out)


def test_phenotypes_are_fitted_on_combinations_of_answers(spark, sf0001, monkeypatch):
    fit, points = unsupervised.KMeans.fit, []
    monkeypatch.setattr(unsupervised.KMeans, "fit", lambda self, data: points.append(data.count()) or fit(self, data))
    unsupervised.phenotypes(spark, sf0001, starts=2)
    assert points == 2 * [common.extract(spark, sf0001).select(*unsupervised.MCA_VARIABLES).distinct().count()]
