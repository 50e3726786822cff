"""Explanatory and causal models: adjusted odds ratios, nested and contrasted fits, E-values, calibration fits."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import evaluation as ev
from riskframe.operators.ordered import exact_ranks_by
from riskframe.operators.regression import design_cells, fit_logistic, fits_frame, standardize_cells
from riskframe.plans import common
from riskframe.plans.harmonize import harmonize_abroad
from riskframe.session import saved


def _complete(rows: DataFrame, cols) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return rows.filter(cond)


def _fit(rows, terms, scaled=(), key=None, weight_scale="n_eff", terms_by_key=None, label="y", weight="w"):
    cells = design_cells(rows, terms, key=key, label=label, weight=weight)
    cells, scales = standardize_cells(cells, list(scaled))
    return fit_logistic(cells, terms, terms_by_key=terms_by_key, weight_scale=weight_scale, scales=scales)


WEIGHTED_LOGIT_TERMS = ["bp", "chol_high", "smoked", "active", "sex", "bmi", "age_band", "income"]
WEIGHTED_LOGIT_SCALED = ["bmi", "age_band", "income"]


def weighted_logit(spark: SparkSession, root: str) -> DataFrame:
    """Adjusted odds ratios from a survey-weighted logistic model with standardized continuous terms."""
    rows = _complete(common.binary_rows(spark, root), WEIGHTED_LOGIT_TERMS)
    fits = _fit(rows, WEIGHTED_LOGIT_TERMS, WEIGHTED_LOGIT_SCALED)
    return fits_frame(spark, fits).select("term", "coef", "se", "or", "lo", "hi", "z", "mean", "sd")


NESTED_SPECS = {
    "m1": ["bp", "chol_high", "bmi"],
    "m2": ["bp", "chol_high", "bmi", "smoked", "active", "heavy_drink"],
    "m3": ["bp", "chol_high", "bmi", "smoked", "active", "heavy_drink", "age_band", "sex", "income", "education"],
}
NESTED_SCALED = ["bmi", "age_band", "income", "education"]


def _stack_specs(rows: DataFrame, specs: dict, all_terms: list[str]) -> DataFrame:
    """One copy of each spec's complete-case rows, terms outside the spec set to 0."""
    out = None
    for name, terms in specs.items():
        part = _complete(rows, terms).select(
            F.lit(name).alias("spec"), "y", "w",
            *[(F.col(t) if t in terms else F.lit(0)).cast("double").alias(t) for t in all_terms])
        out = part if out is None else out.unionByName(part)
    return out


def nested_models(spark: SparkSession, root: str) -> DataFrame:
    """Odds ratios as adjustment grows over nested specifications, each on its own complete cases."""
    all_terms = NESTED_SPECS["m3"]
    rows = _stack_specs(common.binary_rows(spark, root), NESTED_SPECS, all_terms)
    fits = _fit(rows, all_terms, NESTED_SCALED, key="spec", terms_by_key=NESTED_SPECS)
    return fits_frame(spark, fits, "spec").select("spec", "term", "n", "coef", "or", "lo", "hi")


def _three_class_rows(spark, root, terms):
    rows = common.keep_all(spark, root).filter(F.col("diabetes").isin(0, 1, 2) & (F.col("final_weight") > 0)) \
        .withColumn("w", F.col("final_weight"))
    return _complete(rows, terms)


PO_TERMS = ["bp", "chol_high", "bmi", "age_band", "sex"]


def _compare(fits: dict, a: str, b: str) -> list[tuple]:
    ra = {r["term"]: r for r in fits[a].rows()}
    rb = {r["term"]: r for r in fits[b].rows()}
    out = []
    for t in ra:
        if t == "intercept" or t not in rb:
            continue
        out.append((t, ra[t], rb[t]))
    return out


def proportional_odds_check(spark: SparkSession, root: str) -> DataFrame:
    """Odds ratios of the cumulative logits diabetes >= 1 and >= 2, their ratio and interval overlap."""
    rows = _three_class_rows(spark, root, PO_TERMS)
    cuts = F.explode(F.array(F.lit("ge1"), F.lit("ge2"))).alias("cut")
    long = rows.select("*", cuts).withColumn(
        "y", F.when(F.col("cut") == "ge1", F.col("diabetes") >= 1).otherwise(F.col("diabetes") >= 2).cast("int"))
    fits = _fit(long, PO_TERMS, ["bmi", "age_band"], key="cut")
    out = []
    for t, a, b in _compare(fits, "ge1", "ge2"):
        ratio = b["or"] / a["or"]
        out.append((t, a["or"], b["or"], ratio, abs(math.log(ratio)), a["lo"] <= b["hi"] and b["lo"] <= a["hi"]))
    return spark.createDataFrame(out, "term string, or_ge1 double, or_ge2 double, ratio double, "
                                      "log_divergence double, overlap boolean")


def class_contrasts(spark: SparkSession, root: str) -> DataFrame:
    """Pre-diabetes and diabetes each against no diabetes in separate weighted logits."""
    rows = _three_class_rows(spark, root, PO_TERMS)
    pre = rows.filter(F.col("diabetes").isin(0, 1)).withColumn("contrast", F.lit("pre")) \
        .withColumn("y", (F.col("diabetes") == 1).cast("int"))
    diab = rows.filter(F.col("diabetes").isin(0, 2)).withColumn("contrast", F.lit("diab")) \
        .withColumn("y", (F.col("diabetes") == 2).cast("int"))
    fits = _fit(pre.unionByName(diab), PO_TERMS, ["bmi", "age_band"], key="contrast")
    out = []
    for t, a, b in _compare(fits, "pre", "diab"):
        out.append((t, a["or"], b["or"], a["or"] / b["or"], a["lo"] <= b["hi"] and b["lo"] <= a["hi"]))
    return spark.createDataFrame(out, "term string, or_pre double, or_diab double, ratio double, overlap boolean")


def population_or_compare(spark: SparkSession, root: str) -> DataFrame:
    """One weighted model fitted in both countries' harmonized data, compared term by term."""
    rows = _complete(harmonize_abroad(spark, root), ["diabetes", "bmi", "sex", "bp", "w"]) \
        .filter(F.col("w") > 0).withColumn("bmi5", F.col("bmi") / 5.0).withColumnRenamed("diabetes", "y")
    fits = _fit(rows, ["bmi5", "sex", "bp"], key="source")
    out = []
    for t, h, a in _compare(fits, "home", "abroad"):
        out.append((t, h["or"], h["lo"], h["hi"], a["or"], a["lo"], a["hi"], a["or"] / h["or"],
                    (h["or"] - 1) * (a["or"] - 1) > 0, h["lo"] <= a["hi"] and a["lo"] <= h["hi"]))
    return spark.createDataFrame(out, "term string, or_home double, lo_home double, hi_home double, or_abroad double, "
                                      "lo_abroad double, hi_abroad double, ratio double, same_direction boolean, "
                                      "overlap boolean")


RACE_LEVELS = list(range(2, 9))
RACE_DUMMIES = [f"race_{k}" for k in RACE_LEVELS]
CONFOUNDERS = ["age_band", "sex", "income", "education", *RACE_DUMMIES]
ADJUSTMENT_SETS = {
    "none": ["active"],
    "confounders": ["active", *CONFOUNDERS],
    "mediators": ["active", *CONFOUNDERS, "bmi", "bp", "chol_high"],
    "consequences": ["active", *CONFOUNDERS, "bmi", "bp", "chol_high", "gen_health", "walk", "physical_days"],
}


def causal_rows(spark: SparkSession, root: str) -> DataFrame:
    """Binary-outcome rows with race dummies against level 1 (codes 9 and null are missing)."""
    rows = common.keep_all(spark, root, extra=[F.col("race_code")])
    rows = rows.filter(F.col("diabetes").isin(0, 2) & (F.col("final_weight") > 0)) \
        .withColumn("y", (F.col("diabetes") == 2).cast("int")).withColumn("w", F.col("final_weight"))
    race = F.when(F.col("race_code").between(1, 8), F.col("race_code"))
    return rows.select("*", *[F.when(race.isNull(), None).otherwise((race == k).cast("int")).alias(f"race_{k}")
                              for k in RACE_LEVELS])


def adjusted_effects(spark: SparkSession, root: str) -> DataFrame:
    """Treatment odds ratio (physical activity) under cumulative adjustment sets."""
    all_terms = ADJUSTMENT_SETS["consequences"]
    rows = _stack_specs(causal_rows(spark, root), ADJUSTMENT_SETS, all_terms).withColumnRenamed("spec", "adjustment")
    fits = _fit(rows, all_terms, key="adjustment", weight_scale="mean1", terms_by_key=ADJUSTMENT_SETS)
    out = []
    for name in ADJUSTMENT_SETS:
        r = {x["term"]: x for x in fits[name].rows()}["active"]
        out.append((name, r["n"], r["or"], r["lo"], r["hi"]))
    return spark.createDataFrame(out, "adjustment string, n bigint, `or` double, lo double, hi double")


EXPOSURES = ["bp", "chol_high", "smoked", "active", "heavy_drink"]


def e_value(r: float) -> float:
    r = max(r, 1 / r)
    return r + math.sqrt(r * (r - 1))


def evalue_table(spark: SparkSession, root: str) -> DataFrame:
    """Confounder-adjusted odds ratio of each modifiable exposure with its E-value."""
    rows = causal_rows(spark, root)
    stacked = None
    for e in EXPOSURES:
        part = _complete(rows, [e, *CONFOUNDERS]).select(
            F.lit(e).alias("exposure"), "y", "w", F.col(e).cast("double").alias("x_exposure"),
            *[F.col(c).cast("double").alias(c) for c in CONFOUNDERS])
        stacked = part if stacked is None else stacked.unionByName(part)
    terms = ["x_exposure", *CONFOUNDERS]
    fits = _fit(stacked, terms, key="exposure", weight_scale="mean1")
    out = []
    for e in EXPOSURES:
        r = {x["term"]: x for x in fits[e].rows()}["x_exposure"]
        o, lo, hi = r["or"], r["lo"], r["hi"]
        if lo <= 1 <= hi:
            e_ci = 1.0
        else:
            e_ci = e_value(lo if o > 1 else hi)
        out.append((e, r["n"], o, lo, hi, e_value(o), e_ci))
    return spark.createDataFrame(out, "exposure string, n bigint, `or` double, lo double, hi double, "
                                      "e_value double, e_value_ci double")


def _logit_p(col="p"):
    q = F.least(F.greatest(F.col(col), F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(q / (1 - q))


def calibration_slope(spark: SparkSession, root: str) -> DataFrame:
    """Weighted observed against predicted rate per wave, and the slope and intercept on the score's logit."""
    rows = common.scored(spark, root, keep=("final_weight",)).filter(F.col("final_weight") > 0) \
        .withColumn("w", F.col("final_weight")).withColumn("lp", _logit_p())
    fits = _fit(rows, ["lp"], key="wave", weight_scale="none")
    coef = [(int(k), float(f.coef[1]), float(f.coef[0])) for k, f in fits.items()]
    cdf = spark.createDataFrame(coef, "wave int, slope double, intercept double")
    w = F.col("w")
    agg = rows.groupBy("wave").agg((F.sum(w * F.col("y")) / F.sum(w)).alias("observed"),
                                   (F.sum(w * F.col("p")) / F.sum(w)).alias("predicted"))
    return agg.join(cdf, "wave").select("wave", "observed", "predicted",
                                        (F.col("observed") / F.col("predicted")).alias("ratio"),
                                        (F.col("observed") - F.col("predicted")).alias("gap"), "slope", "intercept")


def recalibrate(spark: SparkSession, root: str, wave: int = 2016) -> DataFrame:
    """Refit intercept and slope of the score's logit on a fifth of a new wave; calibration before and after."""
    rows = common.scored(spark, root).filter(F.col("wave") == wave).withColumn("lp", _logit_p())
    fit_rows = rows.filter(F.col("record_id") % 5 == 0)
    fit = _fit(fit_rows, ["lp"], weight=None, weight_scale="none")["all"]
    a, b = float(fit.coef[0]), float(fit.coef[1])
    ev_rows = rows.filter(F.col("record_id") % 5 != 0).withColumn(
        "p_new", F.lit(1.0) / (1 + F.exp(-(F.lit(a) + F.lit(b) * F.col("lp")))))
    versions = ev_rows.select("y", F.explode(F.array(
        F.struct(F.lit("before").alias("version"), F.col("p").alias("q")),
        F.struct(F.lit("after").alias("version"), F.col("p_new").alias("q")))).alias("v")) \
        .select("y", "v.version", F.col("v.q").alias("p"))
    hist = ev.histogram(versions, ["version"])
    e = ev.ece_from_histogram(hist, ["version"])
    means = versions.groupBy("version").agg(F.avg("p").alias("mean_risk"), F.avg("y").alias("observed"))
    return means.join(e, "version").select("version", "mean_risk", "observed", "ece",
                                           F.lit(a).alias("a"), F.lit(b).alias("b"))


def _uniform(tag: str):
    """A uniform draw in (0, 1) from a hash of the record id (independent of partitioning)."""
    return (F.abs(F.xxhash64(F.col("record_id"), F.lit(tag))) % 1_000_000_000 + 0.5) / 1e9


def with_shuffled(rows: DataFrame, column: str, tag: str) -> DataFrame:
    """Hand every value of ``column`` on to another record, the next one in a random order that ``tag`` sets."""
    ranked = saved(exact_ranks_by(rows.select("record_id", column), F.xxhash64("record_id", F.lit(tag))))
    n = max(ranked.count(), 1)
    donors = ranked.select(((F.col("rank") + 1) % n).alias("rank"), F.col(column).alias("_given"))
    given = ranked.select("record_id", "rank").join(donors, "rank").select("record_id", F.col("_given").alias(column))
    return rows.drop(column).join(given, "record_id")


def refute_effect(spark: SparkSession, root: str) -> DataFrame:
    """Stress tests of the confounder-adjusted activity effect.

    'placebo' shuffles activity among the records (pass:
    OR within 0.03 of 1); 'noise' adds a standard normal covariate (pass: OR
    within 2% of the adjusted OR); 'half' refits on a random half (pass:
    within 10%).  Draws are hashes of the record id.
    """
    terms = ADJUSTMENT_SETS["confounders"]
    rows = _complete(causal_rows(spark, root), terms).select("record_id", "y", "w", *terms)
    z = F.sqrt(-2 * F.log(_uniform("noise-a"))) * F.cos(2 * 3.141592653589793 * _uniform("noise-b"))
    variants = {
        "adjusted": rows,
        "placebo": with_shuffled(rows, "active", "placebo"),
        "noise": rows.withColumn("noise", z),
        "half": rows.filter(_uniform("half") < 0.5),
    }
    all_terms = [*terms, "noise"]
    stacked = None
    for name, df in variants.items():
        part = df.select(F.lit(name).alias("test"), "y", "w",
                         *[(F.col(t) if t in df.columns else F.lit(0.0)).cast("double").alias(t) for t in all_terms])
        stacked = part if stacked is None else stacked.unionByName(part)
    by_key = {k: terms + (["noise"] if k == "noise" else []) for k in variants}
    fits = _fit(stacked, all_terms, key="test", weight_scale="mean1", terms_by_key=by_key)
    ref = {x["term"]: x for x in fits["adjusted"].rows()}["active"]["or"]
    out = []
    for name in variants:
        r = {x["term"]: x for x in fits[name].rows()}["active"]
        if name == "placebo":
            ok = abs(r["or"] - 1) <= 0.03
        elif name == "noise":
            ok = abs(r["or"] / ref - 1) <= 0.02
        elif name == "half":
            ok = abs(r["or"] / ref - 1) <= 0.10
        else:
            ok = True
        out.append((name, r["n"], r["or"], r["lo"], r["hi"], ref, ok))
    return spark.createDataFrame(out, "test string, n bigint, `or` double, lo double, hi double, "
                                      "adjusted_or double, passed boolean")
