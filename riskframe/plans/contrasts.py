"""How well pairs of diabetes classes separate, by feature block and subpopulation."""

from __future__ import annotations

import pickle

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import evaluation as ev
from riskframe.operators.learners import BoostSettings, calibrated_boosting
from riskframe.plans import common
from riskframe.plans.extract import wide_answers
from riskframe.plans.modeling import BLOCKS, WIDE_FEATURES, _holdout
from riskframe.session import saved

FEATURE_SETS = {"all": WIDE_FEATURES, **BLOCKS}
PAIRS = {"1v0": (1, 0), "2v0": (2, 0), "2v1": (2, 1)}
SUBPOPULATIONS = {"screened": 1, "unscreened": 2}  # by screened_code, beside "all"
CELL = ["pair", "subpopulation"]


def _cells(spark: SparkSession, root: str) -> DataFrame:
    """Every respondent once per class pair and subpopulation that they belong to."""
    classes = F.when(F.col("diabetes_code").isin(2, 3), 0).when(F.col("diabetes_code") == 4, 1).when(F.col("diabetes_code") == 1, 2)
    rows = common.current(spark, root).select("record_id", _holdout().alias("holdout"), classes.alias("class"), *wide_answers())
    pairs = F.array(*[F.when(F.col("class").isin(high, low), F.struct(F.lit(name).alias("pair"), (F.col("class") == high).cast("int").alias("y")))
                      for name, (high, low) in PAIRS.items()])
    groups = F.array(F.lit("all"), *[F.when(F.col("screened_code") == code, name) for name, code in SUBPOPULATIONS.items()])
    return (rows.where(F.col("class").isNotNull()).withColumn("_pair", F.explode(F.array_compact(pairs)))
            .withColumn("subpopulation", F.explode(F.array_compact(groups)))
            .select("_pair.*", "subpopulation", "record_id", "holdout", *[F.col(f).cast("double").alias(f) for f in WIDE_FEATURES]))


def contrast_models(train: DataFrame, settings: BoostSettings) -> dict[tuple[str, str, str], object]:
    """One calibrated learner per (pair, subpopulation, feature set), fitted side by side in Spark tasks.

    Each learns from about ``settings.max_rows`` rows of its cell at most,
    those with the lowest hashes.
    """
    share = F.pmod(F.xxhash64("record_id", F.lit(7)), F.lit(1 << 40)) / float(1 << 40)
    sizes = train.groupBy(*CELL).agg(F.count("*").alias("_n"))  # at most nine rows
    sample = train.withColumn("_h", share).join(F.broadcast(sizes), CELL).where(F.col("_h") * F.col("_n") < settings.max_rows)

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_h", "record_id"])
        features, y = FEATURE_SETS[key[2]], rows["y"].to_numpy(float)
        model = calibrated_boosting(rows[features].to_numpy(float), y, y * 0 + 1, features, settings)
        return pd.DataFrame({"pair": [key[0]], "subpopulation": [key[1]], "feature_set": [key[2]], "model": [pickle.dumps(model)]})

    sets = F.explode(F.array(*map(F.lit, FEATURE_SETS)))
    tasks = len(PAIRS) * (len(SUBPOPULATIONS) + 1) * len(FEATURE_SETS)
    keys = [*CELL, "feature_set"]
    fitted = sample.withColumn("feature_set", sets).repartition(tasks, *keys).groupBy(*keys).applyInPandas(
        fit, "pair string, subpopulation string, feature_set string, model binary")
    return {(r.pair, r.subpopulation, r.feature_set): pickle.loads(r.model) for r in fitted.collect()}


def contrast_grid(spark: SparkSession, root: str, settings: BoostSettings = BoostSettings()) -> DataFrame:
    """Holdout AUC, average precision and lift per class pair, feature set and subpopulation."""
    cells = _cells(spark, root).persist()
    models = contrast_models(cells.where("not holdout"), settings)

    @F.pandas_udf("array<double>")
    def score(pair: pd.Series, group: pd.Series, table: pd.DataFrame) -> pd.Series:
        out = pd.Series([None] * len(pair), dtype=object)
        for (p, g), rows in table.groupby([pair, group]):
            by_set = [models[p, g, s].predict(rows[f].to_numpy(float)) if (p, g, s) in models else [None] * len(rows)
                      for s, f in FEATURE_SETS.items()]
            out[rows.index] = pd.Series([list(v) for v in zip(*by_set)], index=rows.index)
        return out

    names = F.array(*map(F.lit, FEATURE_SETS))
    scored = cells.where("holdout").select(*CELL, "y", score(*CELL, F.struct(*WIDE_FEATURES)).alias("p"))
    scored = scored.select(*CELL, "y", F.explode(F.arrays_zip(names.alias("feature_set"), F.col("p").alias("p"))).alias("s"))
    keys = ["pair", "feature_set", "subpopulation"]
    hist = saved(ev.histogram(scored.select(*CELL, "y", "s.*").where("p IS NOT NULL"), keys))
    cells.unpersist()
    return ev.auc_from_histogram(hist, keys).join(ev.ap_from_histogram(hist, keys).drop("positives"), keys).select(
        *keys, F.col("rows").alias("n"), (F.col("positives") / F.col("rows")).alias("prevalence"), "auc", "ap", F.col("gain").alias("lift"))
