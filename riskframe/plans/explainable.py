"""Risk models that can be read: additive lookup tables, and boosting that may only rise or fall."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import additive
from riskframe.operators.learners import BoostSettings, fit_calibrated_sets, fit_in_tasks
from riskframe.operators.scorecard import write_strict_json
from riskframe.operators.shape_boosting import ShapeModel, fit_shapes
from riskframe.plans.modeling import WIDE_FEATURES, _metrics, _wide
from riskframe.session import saved

MODEL_ID = 1
BAGS, PAIRS, BINS = 8, 8, 62
MAX_ROWS = 200_000

# how risk may move with a feature's code; the others are free
# (most yes/no answers are coded 1 yes, 2 no; bp_code is 1 no, 2 yes)
DIRECTIONS = {
    "bmi": 1, "age_band": 1, "bp_code": 1, "chol_high_code": -1, "gen_health_code": 1, "walk_code": -1, "stroke_code": -1,
    "heart_code": -1, "active_code": 1, "income_code": -1, "education_code": -1,
}

TERMS = ("model_id bigint, term string, vars array<string>, cuts array<array<double>>, shape array<int>, "
         "scores array<double>, intercept double")


def fit_additive(train: DataFrame, features: list[str], bags: int = BAGS, max_rows: int = MAX_ROWS) -> ShapeModel:
    """Average of ``bags`` additive models, each fitted on a random half-and-more of at most ``max_rows`` rows.

    The bags share cut points and pair terms, so their tables can be averaged
    bin by bin and the result is again one set of tables.
    """
    def fit(bag: int, pairs: int | list[tuple[int, int]], rows: pd.DataFrame) -> ShapeModel:
        x, y = rows[features].to_numpy(float), rows["y"].to_numpy()
        drawn = np.random.default_rng(bag).multinomial(len(y), np.full(len(y), 1 / len(y))).astype(float) if bag else None
        return fit_shapes(x, y, features, drawn, BINS, pairs)

    rows = saved(train.select("record_id", F.col("y").cast("double").alias("y"), *[F.col(f).cast("double").alias(f) for f in features]))
    whole = fit_in_tasks(rows, "record_id", {"0": partial(fit, 0, PAIRS)}, max_rows)["0"]
    pairs = [f for f, _ in whole.terms if len(f) == 2]
    others = fit_in_tasks(rows, "record_id", {str(b): partial(fit, b, pairs) for b in range(1, bags)}, max_rows) if bags > 1 else {}
    fitted = [whole, *others.values()]
    tables = [dict(m.terms) for m in fitted]
    return ShapeModel(features, whole.cuts, sum(m.intercept for m in fitted) / bags,
                      [(f, sum(t[f] for t in tables) / bags) for f in tables[0]])


def exported_terms(spark: SparkSession, model: ShapeModel) -> DataFrame:
    """The model's lookup tables, one row per term."""
    rows = [(MODEL_ID, " x ".join(model.names[i] for i in f), [model.names[i] for i in f],
             [model.cuts[i].tolist() for i in f], [len(model.cuts[i]) + 2 for i in f], scores.tolist(), model.intercept)
            for f, scores in model.terms]
    return spark.createDataFrame(rows, TERMS)


def additive_model_fit(spark: SparkSession, root: str) -> DataFrame:
    """Lookup tables of an additive risk model fitted on the training rows, one row per term."""
    return exported_terms(spark, fit_additive(_wide(spark, root).where("not holdout"), WIDE_FEATURES))


def write_additive_model(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write the lookup tables (``json``, ``parquet``) and their holdout ``metrics`` to a new folder."""
    terms = additive_model_fit(spark, root)
    write_strict_json(terms, f"{out_dir}/json")
    terms.write.parquet(f"{out_dir}/parquet")
    (stored,) = additive.load_models(spark.read.parquet(f"{out_dir}/parquet")).values()
    scored = _wide(spark, root).where("holdout").select("y", additive.probability(stored).alias("p"))
    _metrics(scored, []).write.parquet(f"{out_dir}/metrics")


def monotone_scores(spark: SparkSession, root: str) -> DataFrame:
    """Holdout scores ``p`` of the free and the monotone model: ``variant``, ``record_id``, ``y``, ``p``."""
    wide = _wide(spark, root)
    models = fit_calibrated_sets(wide.where("not holdout"), {"free": WIDE_FEATURES, "monotone": WIDE_FEATURES}, "y", "record_id",
                                 BoostSettings(), directions={"monotone": DIRECTIONS})
    parts = [model.score(wide.where("holdout")).select(F.lit(variant).alias("variant"), "record_id", "y", "p") for variant, model in models.items()]
    return parts[0].unionByName(parts[1])


def monotone_boosting(spark: SparkSession, root: str) -> DataFrame:
    """What it costs in average precision to let risk only rise, or only fall, with chosen features."""
    found = {r.variant: r for r in _metrics(monotone_scores(spark, root), ["variant"]).collect()}
    rows = [(v, r.ap, r.auc, found["free"].ap - r.ap) for v, r in sorted(found.items())]
    return spark.createDataFrame(rows, "variant string, ap double, auc double, ap_cost double")


def write_monotone_scores(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write the holdout scores of the free and the monotone model to a new folder."""
    monotone_scores(spark, root).write.partitionBy("variant").parquet(out_dir)
