import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.plans import explainable, modeling, release


def test_exported_tables_score_like_the_model(spark, sf0001, scratch):
    explainable.write_additive_model(spark, sf0001, f"{scratch}/model")
    terms = spark.read.parquet(f"{scratch}/model/parquet").toPandas()
    assert all(len(s) == np.prod(n) for s, n in zip(terms.scores, terms["shape"]))
    rows = modeling._wide(spark, sf0001).where("holdout").toPandas()
    logit = np.full(len(rows), terms.intercept[0])
    for t in terms.itertuples():
        at = np.zeros(len(rows), int)
        for v, cuts, size in zip(t.vars, t.cuts, t.shape):
            x = rows[v].astype(float).to_numpy()
            at = at * size + np.where(np.isnan(x), 0, 1 + (x[:, None] >= cuts).sum(1))
        logit += np.array(t.scores)[at]
    metrics = spark.read.parquet(f"{scratch}/model/metrics").toPandas()
    pairs = np.subtract.outer(logit[rows.y == 1], logit[rows.y == 0])
    assert metrics.n[0] == len(rows) and metrics.auc[0] == pytest.approx(((pairs > 1e-12) + 0.5 * (abs(pairs) <= 1e-12)).mean(), abs=1e-6)
    as_json = spark.read.schema(explainable.TERMS).json(f"{scratch}/model/json")
    assert as_json.exceptAll(spark.read.parquet(f"{scratch}/model/parquet")).count() == 0


def test_bags_are_averaged(spark, sf0001):
    train = modeling._wide(spark, sf0001).where("not holdout")
    one, three = (explainable.fit_additive(train, ["bmi", "age_band", "sex_code"], bags=b) for b in (1, 3))
    assert [f for f, _ in one.terms] == [f for f, _ in three.terms] and not np.allclose(one.terms[0][1], three.terms[0][1])
    assert np.allclose(one.terms[0][1], three.terms[0][1], atol=1.5)


def test_a_release_is_complete_or_absent(spark, sf0001, scratch):
    def quick(train, features):
        return explainable.fit_additive(train, features, bags=1)

    first = release.publish_release(spark, sf0001, scratch, quick)
    assert release.current_release(spark, scratch).endswith(first)
    got = spark.read.parquet(f"{release.current_release(spark, scratch)}/scores").toPandas()
    rows = modeling._wide(spark, sf0001).toPandas().set_index("record_id").loc[got.record_id].reset_index()
    assert len(got) == len(rows) and got.record_id.is_unique and (got.holdout == rows.holdout).all()
    weight = np.where(rows.holdout & (rows.final_weight > 0), rows.final_weight, 0.0)
    for i in range(0, len(got), 97):
        assert got.percentile[i] == pytest.approx(100 * weight[got.p <= got.p[i]].sum() / weight.sum())
    alike = got.groupby([rows[f].astype(float).fillna(-1) for f in release.FEATURES])
    assert (alike.p.nunique() == 1).all()

    class Spoilt(explainable.ShapeModel):
        def logit(self, x):
            return super().logit(x) + 1e-6

    def spoilt(train, features):
        model = quick(train, features)
        return Spoilt(model.names, model.cuts, model.intercept, model.terms)

    with pytest.raises(ValueError, match="previous release stays"):
        release.publish_release(spark, sf0001, scratch, spoilt)
    assert release.current_release(spark, scratch).endswith(first)


def test_monotone_cost(spark, sf0001):
    got = explainable.monotone_boosting(spark, sf0001).toPandas().set_index("variant")
    assert got.loc["free", "ap_cost"] == 0 and got.loc["monotone", "ap_cost"] == pytest.approx(got.ap["free"] - got.ap["monotone"])
    assert got.auc.between(0, 1).all()


def test_a_block_that_carries_the_outcome_is_missed_most(spark, sf0001, monkeypatch):
    monkeypatch.setattr(modeling, "SETTINGS", modeling.BoostSettings(max_iter=20))
    wide = modeling._wide(spark, sf0001)
    told = wide.withColumn("walk_code", F.when(F.col("record_id") % 10 > 0, F.col("y")).otherwise(1 - F.col("y")))
    monkeypatch.setattr(modeling, "_wide", lambda *_: told)
    got = modeling.feature_block_ablation(spark, sf0001).toPandas().set_index("feature_set")
    assert got.loc["minus_health", "rank"] == 1 and got.loc["minus_health", "ap_loss"] > 0.3 and got.loc["all", "ap_loss"] == 0
    importance = modeling.permutation_importance(spark, sf0001).toPandas()
    assert importance.feature[0] == "walk" and importance.block[0] == "health" and importance.mean_drop[0] > 0.2


def test_drift_is_seen_and_costs_accuracy(spark, sf0001, monkeypatch):
    monkeypatch.setattr(modeling, "SETTINGS", modeling.BoostSettings(max_iter=20, min_leaf=5))
    plain = modeling.common.keep_all(spark, sf0001)
    flipped = plain.withColumn("bp", F.when(F.col("wave") == 2016, 1 - (F.col("diabetes") == 2).cast("int")).otherwise((F.col("diabetes") == 2).cast("int")))
    monkeypatch.setattr(modeling.common, "keep_all", lambda *_: flipped)
    got = modeling.temporal_validation(spark, sf0001).toPandas().set_index("scenario")
    assert got.auc["old_on_old"] > 0.99 and got.auc["new_on_new"] > 0.99 and got.auc["old_on_new"] < 0.1
    monkeypatch.setattr(modeling.common, "keep_all", lambda *_: plain.withColumn("bmi", F.col("bmi") + 100 * (F.col("wave") == 2016).cast("int")))
    assert modeling.domain_classifier(spark, sf0001).first().auc > 0.95
