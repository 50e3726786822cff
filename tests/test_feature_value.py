import numpy as np
import pytest

from riskframe.operators.isolation import isolation_score
from riskframe.plans import contrasts, unsupervised


def test_isolation_finds_the_odd_row(spark):
    rows = [(i, float(i % 7), float(i % 5), None) for i in range(300)] + [(300, 90.0, 80.0, None), (301, None, 2.0, None)]
    table = spark.createDataFrame(rows, "id long, a double, b double, c double")
    got = isolation_score(table, ["a", "b", "c"], "id", trees=50).toPandas().set_index("id").score
    assert got.idxmax() == 300 and got[300] > 0.7 and got.drop(300).median() < 0.55 and got.notna().all()
    again = isolation_score(table.repartition(7), ["a", "b", "c"], "id", trees=50).toPandas().set_index("id").score
    assert np.allclose(again[got.index], got, atol=1e-12)
    assert isolation_score(table.limit(0), ["a", "b"], "id").count() == 0


def test_the_most_unusual_twentieth_is_flagged(spark, sf0001):
    got = unsupervised.isolation_scores(spark, sf0001).toPandas()
    assert (got.unusual == (got.score >= got.score.quantile(0.95))).all() and got.record_id.is_unique


def _average_precision(y, p):
    found = sorted(set(p), reverse=True)
    taken = [(y[p >= t].sum(), (p >= t).sum()) for t in found]
    return sum((hit - before) * hit / n for (hit, n), (before, _) in zip(taken, [(0, 0), *taken])) / y.sum()


def test_contrast_grid_counts_its_cells(spark, sf0001):
    got = contrasts.contrast_grid(spark, sf0001, contrasts.BoostSettings(max_iter=5)).toPandas()
    cells = contrasts._cells(spark, sf0001).where("holdout").groupBy("pair", "subpopulation").count().toPandas()
    want = cells.set_index(["pair", "subpopulation"])["count"]
    assert all(want[r.pair, r.subpopulation] == r.n for r in got.itertuples())
    assert got.auc.dropna().between(0, 1).all() and (got.lift.dropna() >= 0).all() and set(got.feature_set) == set(contrasts.FEATURE_SETS)
