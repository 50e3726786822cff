"""Predictive models of diabetes risk: access-corrected risk, drift between waves, feature value."""

from __future__ import annotations

from statistics import mean, stdev

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.codes import FEATURE_COLUMNS
from riskframe.operators import evaluation as ev
from riskframe.operators.learners import BoostSettings, boosted_score, fit_boosted, fit_calibrated_boosting, fit_calibrated_sets, shuffled_scores
from riskframe.operators.regression import design_cells, fit_logistic
from riskframe.plans import common
from riskframe.plans.evaluation import pu_rows
from riskframe.plans.extract import wide_feature_build
from riskframe.session import saved

# Feature blocks of the wide table; reported names drop the _code suffix.
BLOCKS = {
    "clinical": ["bp_code", "chol_high_code", "chol_check_code", "bmi", "stroke_code", "heart_code"],
    "habits": ["smoked_code", "active_code", "fruit_code", "veg_code", "heavy_drink_code"],
    "access": ["insured_code", "cost_barrier_code", "screened_code"],
    "health": ["gen_health_code", "mental_days", "physical_days", "walk_code"],
    "demographic": ["sex_code", "age_band", "education_code", "income_code", "race_code"],
}
WIDE_FEATURES = [f for fs in BLOCKS.values() for f in fs]
SETTINGS = BoostSettings()


def _short(name: str) -> str:
    return name[:-5] if name.endswith("_code") else name


def _holdout(col="record_id", seed: int = 42):
    return (F.abs(F.xxhash64(F.col(col), F.lit(seed))) % 5) == 0


def _metrics(scored: DataFrame, keys, score="p", label="y") -> DataFrame:
    hist = ev.histogram(scored.select(*keys, F.col(score).alias("p"), F.col(label).alias("y")), keys)
    auc = ev.auc_from_histogram(hist, keys)
    ap = ev.ap_from_histogram(hist, keys)
    out = auc.join(ap, keys) if keys else auc.crossJoin(ap)
    return out.select(*keys, F.col("rows").alias("n"), "auc", "ap")


# ---- access-corrected risk ---------------------------------------------------

ACCESS = ["insured_code", "cost_barrier_code", "chol_check_code", "income_code"]


def propensity_correction(spark: SparkSession, root: str, c_mean: float = 0.7) -> DataFrame:
    """Diagnosis propensity from access answers rescales diagnosed risk into true risk per person."""
    rows = pu_rows(spark, root, keep=(*ACCESS, "screened_code"))
    levels = {a: sorted(r[0] for r in rows.select(a).distinct().dropna().collect()) for a in ACCESS}
    dummies = {f"{a}={v}": F.when(F.col(a).isNull(), 0.0).otherwise((F.col(a) == v).cast("double"))
               for a in ACCESS for v in levels[a][1:]}
    nulls = {f"{a}=null": F.col(a).isNull().cast("double") for a in ACCESS}
    design = {**dummies, **nulls}
    train = rows.filter(F.col("screened_code").isin(1, 2)).select(
        (F.col("screened_code") == 1).cast("int").alias("y"), *[e.alias(n) for n, e in design.items()])
    fit = fit_logistic(design_cells(train, list(design), weight=None), list(design))["all"]
    terms = dict(zip(fit.terms, fit.coef[1:]))
    eta = F.lit(float(fit.coef[0]))
    for n, e in design.items():
        if n in terms:
            eta = eta + F.lit(float(terms[n])) * e
    scored = rows.withColumn("e", 1 / (1 + F.exp(-eta)))
    m = scored.agg((F.sum(F.col("p_s") * F.col("e")) / F.sum("p_s")).alias("m")).first()["m"]
    c_x = F.least(F.greatest(F.col("e") * F.lit(c_mean / m), F.lit(0.5)), F.lit(0.95))
    return scored.withColumn("c_x", c_x).select("record_id", "c_x", F.least(F.col("p_s") / F.col("c_x"), F.lit(1.0)).alias("p_y"))


# ---- drift between waves -----------------------------------------------------

def _two_waves(spark, root, old, new):
    rows = common.keep_all(spark, root).filter(F.col("wave").isin(old, new))
    return rows


def domain_classifier(spark: SparkSession, root: str, old: int = 2015, new: int = 2016) -> DataFrame:
    """AUC of a boosted classifier telling new-wave from old-wave rows by features alone."""
    rows = _two_waves(spark, root, old, new).withColumn("label", (F.col("wave") == new).cast("int"))
    test = F.col("record_id") % 5 == 0
    model = fit_boosted(rows.filter(~test), FEATURE_COLUMNS, "label", "record_id", SETTINGS)
    scored = boosted_score(model, rows.filter(test), FEATURE_COLUMNS, "p")
    m = _metrics(scored, [], label="label")
    return m.select(F.col("n").alias("n_test"), "auc")


def temporal_validation(spark: SparkSession, root: str, old: int = 2015, new: int = 2016) -> DataFrame:
    """An old-wave model on its own holdout and on the new wave, against a model trained on the new wave."""
    rows = _two_waves(spark, root, old, new).filter(F.col("diabetes").isin(0, 2)) \
        .withColumn("y", (F.col("diabetes") == 2).cast("int"))
    hold = F.col("record_id") % 5 == 0
    old_rows, new_rows = rows.filter(F.col("wave") == old), rows.filter(F.col("wave") == new)
    m_old = fit_calibrated_boosting(old_rows.filter(~hold), FEATURE_COLUMNS, "y", "record_id", SETTINGS)
    m_new = fit_calibrated_boosting(new_rows.filter(~hold), FEATURE_COLUMNS, "y", "record_id", SETTINGS)
    parts = [m_old.score(old_rows.filter(hold)).withColumn("scenario", F.lit("old_on_old")),
             m_old.score(new_rows.filter(hold)).withColumn("scenario", F.lit("old_on_new")),
             m_new.score(new_rows.filter(hold)).withColumn("scenario", F.lit("new_on_new"))]
    scored = parts[0].unionByName(parts[1]).unionByName(parts[2]).select("scenario", "p", "y")
    hist = ev.histogram(scored, ["scenario"])
    return _metrics(scored, ["scenario"]).join(ev.ece_from_histogram(hist, ["scenario"]), "scenario") \
        .select("scenario", "n", "auc", "ap", "ece")


# ---- value of features -------------------------------------------------------

def _wide(spark, root):
    return wide_feature_build(spark, root).withColumn("holdout", _holdout()).withColumn("y", F.col("y").cast("int"))


def feature_block_ablation(spark: SparkSession, root: str) -> DataFrame:
    """Holdout AP and AUC of the calibrated learner with all features and without each block."""
    wide = _wide(spark, root).persist()
    sets = {"all": WIDE_FEATURES}
    for b, fs in BLOCKS.items():
        sets[f"minus_{b}"] = [f for f in WIDE_FEATURES if f not in fs]
    models = fit_calibrated_sets(wide.filter(~F.col("holdout")), sets, "y", "record_id", SETTINGS)
    parts = [model.score(wide.filter("holdout")).select(F.lit(name).alias("feature_set"), "p", "y") for name, model in models.items()]
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    m = _metrics(scored, ["feature_set"]).collect()
    wide.unpersist()
    ap_all = next(r["ap"] for r in m if r["feature_set"] == "all")
    rows = [(r["feature_set"], r["ap"], r["auc"], ap_all - r["ap"], (ap_all - r["ap"]) / ap_all) for r in m]
    ranked = sorted(rows, key=lambda r: (-r[3], r[0]))
    out = [(*r, i + 1) for i, r in enumerate(ranked)]
    return spark.createDataFrame(out, "feature_set string, ap double, auc double, ap_loss double, rel_loss double, rank int")


def permutation_importance(spark: SparkSession, root: str, repeats: int = 3, top: int = 15) -> DataFrame:
    """Mean drop in holdout AUC when one column is shuffled across holdout rows, over three shuffles."""
    wide = _wide(spark, root).persist()
    model = fit_calibrated_boosting(wide.where("not holdout"), WIDE_FEATURES, "y", "record_id", SETTINGS)
    scores = shuffled_scores(model, wide.where("holdout"), "record_id", "y", repeats)
    keys = ["repeat", "feature"]
    hist = saved(ev.histogram(scores.fillna("", ["feature"]), keys))
    auc = {(r.repeat, r.feature): r.auc for r in ev.auc_from_histogram(hist, keys).collect()}
    wide.unpersist()
    drops = {f: [auc[r, ""] - auc[r, f] for r in range(1, repeats + 1)] for f in WIDE_FEATURES}
    block_of = {f: b for b, fs in BLOCKS.items() for f in fs}
    ranked = sorted(drops, key=lambda f: (-mean(drops[f]), f))[:top]
    rows = [(_short(f), block_of[f], mean(drops[f]), stdev(drops[f]), i + 1) for i, f in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, block string, mean_drop double, sd_drop double, rank int")
