"""Releases of the public risk calculator: model, scores and percentiles that appear together or not at all.

A release is written to a folder of its own.  Only when everything in it is
complete and the exported tables have proved exact is its name entered in the
list of published releases, and readers go by that list.  A job that fails or is
stopped therefore leaves the previous release in force.
"""

from __future__ import annotations

from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import additive
from riskframe.operators import evaluation as ev
from riskframe.operators.ordered import prefix_sums
from riskframe.operators.scorecard import write_strict_json
from riskframe.operators.shape_boosting import ShapeModel
from riskframe.plans.explainable import TERMS, exported_terms, fit_additive
from riskframe.plans.modeling import _wide
from riskframe.plans.stored_models import risk_tier
from riskframe.session import checkpoint_dir, saved

# answers that anyone can give
FEATURES = ["age_band", "bmi", "gen_health_code", "bp_code", "sex_code", "chol_high_code", "walk_code", "income_code", "race_code"]
TOLERANCE = 1e-9


def export_gap(rows: DataFrame, model: ShapeModel, stored: additive.AdditiveModel) -> float:
    """Largest difference between the fitted model's probability and that of its stored tables."""
    @F.pandas_udf("double")
    def fitted(table: pd.DataFrame) -> pd.Series:
        return pd.Series(1 / (1 + np.exp(-model.logit(table.to_numpy(float)))))

    answers = F.struct(*[F.col(f).cast("double").alias(f) for f in model.names])
    gap = F.abs(fitted(answers) - additive.probability(stored))
    # a score that is no number must not pass for a small gap
    return rows.agg(F.max(F.coalesce(gap, F.lit(float("inf"))))).first()[0] or 0.0


def with_percentile(scored: DataFrame) -> DataFrame:
    """Add ``percentile``: the share of the holdout's weight with a probability of at most ``p``, in percent."""
    weight = F.when(F.col("holdout") & (F.col("final_weight") > 0), F.col("final_weight")).otherwise(0.0)
    hist = saved(scored.groupBy("p").agg(F.sum(weight).alias("w")))
    total = hist.agg(F.sum("w")).first()[0]
    places = prefix_sums(hist, [], "p", ["w"]).select("p", F.try_divide(100 * F.col("cum_w"), F.lit(total)).alias("percentile"))
    return scored.join(places, "p")


def publish_release(spark: SparkSession, root: str, out_dir: str, fit=fit_additive) -> str:
    """Fit, export, check, score and publish; returns the release's name.

    Writes ``releases/<name>`` with the lookup tables (``model``, strict JSON), ``scores``
    by record and the holdout's ``metrics``.  Raises an error, and publishes nothing, if
    any holdout probability from the tables read back differs from the model's.
    """
    name = uuid4().hex
    folder = f"{out_dir}/releases/{name}"
    rows = saved(_wide(spark, root).select("record_id", "holdout", "y", "final_weight", *FEATURES))
    model = fit(rows.where("not holdout"), FEATURES)
    write_strict_json(exported_terms(spark, model), f"{folder}/model")
    (stored,) = additive.load_models(spark.read.schema(TERMS).json(f"{folder}/model")).values()
    gap = export_gap(rows.where("holdout"), model, stored)
    if not gap < TOLERANCE:
        raise ValueError(f"the exported tables miss the fitted model by {gap}; the previous release stays in force")
    scored = saved(rows.select("record_id", "holdout", "y", "final_weight", additive.probability(stored).alias("p")))
    with_percentile(scored).select("record_id", "holdout", "p", "percentile", risk_tier("p").alias("tier")).write.parquet(f"{folder}/scores")
    hist = saved(ev.histogram(scored.where("holdout"), []))
    ev.auc_from_histogram(hist, []).select("auc").crossJoin(ev.ap_from_histogram(hist, []).select("rows", "ap")).write.parquet(f"{folder}/metrics")
    spark.range(1).select(F.lit(name).alias("name"), F.current_timestamp().alias("published")).write.mode("append").parquet(f"{out_dir}/published")
    return name


def current_release(spark: SparkSession, out_dir: str) -> str:
    """Folder of the release in force."""
    latest = spark.read.parquet(f"{out_dir}/published").orderBy(F.desc("published"), "name").first()
    return f"{out_dir}/releases/{latest.name}"


def risk_model_release(spark: SparkSession, root: str) -> DataFrame:
    """Publish a release beside the checkpoints and return its scores."""
    out_dir = f"{checkpoint_dir(spark)}/calculator-{uuid4().hex}"
    publish_release(spark, root, out_dir)
    return spark.read.parquet(f"{current_release(spark, out_dir)}/scores")
