"""How few questions are enough: features added one at a time to a logistic risk model."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.codes import FEATURE_COLUMNS
from riskframe.operators import evaluation as ev
from riskframe.operators.subset_models import answer_cells, fit_subsets
from riskframe.plans.ladder import HOLDOUT, _rows
from riskframe.session import saved

CHOOSING_FOLD = 0


def _precisions(rows: DataFrame, train: DataFrame, feature_sets: list[list[str]]) -> list[float]:
    """Average precision on the cells ``rows`` of one logistic model per feature set, all scored in one pass."""
    models = fit_subsets(train, FEATURE_COLUMNS, feature_sets)

    @F.pandas_udf("array<double>")
    def score(table: pd.DataFrame) -> pd.Series:
        return pd.Series(list(np.column_stack([m.predict(table) for m in models])))

    scored = rows.select("pos", "neg", F.posexplode(score(F.struct(*FEATURE_COLUMNS))).alias("set", "p"))
    hist = saved(scored.groupBy("set", "p").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    found = {r.set: r.ap for r in ev.ap_from_histogram(hist, ["set"]).collect()}
    return [found.get(i) or 0.0 for i in range(len(feature_sets))]


def forward_selection(spark: SparkSession, root: str, steps: int = 8) -> DataFrame:
    """Features in the order in which they help most, and the share of the full model's precision reached.

    Candidates are fitted without the choosing fold and compared on it; the
    holdout only measures the chosen sets.  All models learn from all rows.
    """
    cells = saved(answer_cells(_rows(spark, root), ["fold"], FEATURE_COLUMNS))
    train, choosing = saved(cells.where(~F.col("fold").isin(HOLDOUT, CHOOSING_FOLD))), saved(cells.where(F.col("fold") == CHOOSING_FOLD))
    chosen: list[str] = []
    for _ in range(steps):
        left = [f for f in FEATURE_COLUMNS if f not in chosen]
        found = _precisions(choosing, train, [[*chosen, f] for f in left])
        # sums of different order differ in their last digits: that is still a tie
        chosen.append(max(zip(left, found), key=lambda pair: round(pair[1], 12))[0])
    *reached, ceiling = _precisions(cells.where(F.col("fold") == HOLDOUT), cells.where(F.col("fold") != HOLDOUT),
                                    [*[chosen[:i + 1] for i in range(steps)], FEATURE_COLUMNS])
    return spark.createDataFrame([(i + 1, f, ap, ap / ceiling if ceiling else None) for i, (f, ap) in enumerate(zip(chosen, reached))],
                                 "step int, feature string, ap_holdout double, share double")
