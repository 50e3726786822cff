"""Ridge logistic regressions on many feature subsets, all fitted from one table of answer cells.

Every Newton step is one pass: a task adds up the slopes and curvatures of all
subsets over its cells, Spark sums them over the tasks, and the driver solves
one small system per subset.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTIALS = "subset int, place int, value double"


@dataclass
class SubsetModel:
    """Coefficients on standardized features; the first is the intercept."""

    features: list[str]
    middle: np.ndarray
    spread: np.ndarray
    beta: np.ndarray

    def predict(self, table: pd.DataFrame) -> np.ndarray:
        z = (table[self.features].to_numpy(float) - self.middle) / self.spread
        return 1 / (1 + np.exp(-self.beta[0] - z @ self.beta[1:]))


def answer_cells(rows: DataFrame, keys: list[str], features: list[str], label: str = "y") -> DataFrame:
    """Rows with and without the outcome (``pos``, ``neg``) per distinct combination of answers."""
    return rows.groupBy(*keys, *features).agg(F.sum(label).cast("double").alias("pos"), F.sum(1 - F.col(label)).cast("double").alias("neg"))


def _partials(features: list[str], subsets: list[list[int]], todo: list[int], betas: list[np.ndarray], middle: np.ndarray, spread: np.ndarray,
              for_pos: float, for_neg: float):
    """Per subset the loss, the slopes and the curvatures at ``betas``, as rows of numbered values."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            z = np.column_stack([np.ones(len(batch)), (batch[features].to_numpy(float) - middle) / spread])
            pos, neg = for_pos * batch["pos"].to_numpy(), for_neg * batch["neg"].to_numpy()
            for s in todo:
                x = z[:, [0, *(i + 1 for i in subsets[s])]]
                eta = x @ betas[s]
                p = 1 / (1 + np.exp(-eta))
                loss = (pos + neg) @ np.logaddexp(0, eta) - pos @ eta
                values = np.concatenate(([loss], x.T @ ((pos + neg) * p - pos), ((x * ((pos + neg) * p * (1 - p))[:, None]).T @ x).ravel()))
                sums[s] = sums.get(s, 0) + values
        for s, values in sums.items():
            yield pd.DataFrame({"subset": s, "place": np.arange(len(values)), "value": values})

    return add


def fit_subsets(cells: DataFrame, features: list[str], subsets: list[list[str]], c: float = 1.0) -> list[SubsetModel]:
    """One model per subset of ``features``, with both outcomes weighing the same in total and penalty 1 / ``c``.

    ``cells`` come from :func:`answer_cells` and hold no nulls.  Each pass reads
    them once, so they should be stored.
    """
    n = F.col("pos") + F.col("neg")
    first = cells.agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), *[(F.sum(n * F.col(f)) / F.sum(n)).alias(f) for f in features]).first()
    middle = np.array([first[f] for f in features], float)
    squares = cells.agg(*[(F.sum(n * (F.col(f) - m) ** 2) / F.sum(n)).alias(f) for f, m in zip(features, middle.tolist())]).first()
    spread = np.sqrt(np.array(squares, float))
    spread = np.where(spread > 0, spread, 1.0)
    share = np.clip(first.pos / (first.pos + first.neg), 1e-9, 1 - 1e-9)
    places = [[features.index(f) for f in s] for s in subsets]
    ridges = [np.append(1e-9, np.full(len(s), 1 / c)) for s in subsets]
    betas = [np.zeros(len(s) + 1) for s in subsets]
    steps, losses = [np.zeros(len(s) + 1) for s in subsets], [np.inf] * len(subsets)
    todo = list(range(len(subsets)))
    while todo:
        add = _partials(features, places, todo, betas, middle, spread, 0.5 / share, 0.5 / (1 - share))
        sums = cells.mapInPandas(add, PARTIALS).groupBy("subset", "place").agg(F.sum("value").alias("value")).toPandas()
        found = {s: part.sort_values("place")["value"].to_numpy() for s, part in sums.groupby("subset")}
        for s in list(todo):
            size, ridge = len(betas[s]), ridges[s]
            loss = found[s][0] + ridge @ betas[s] ** 2 / 2
            if loss > losses[s] * (1 + 1e-12):  # overshot: go back half of the last step
                steps[s] = steps[s] / 2
            else:
                slope, curve = found[s][1:size + 1] + ridge * betas[s], found[s][size + 1:].reshape(size, size) + np.diag(ridge)
                losses[s], steps[s] = loss, np.linalg.solve(curve, slope)
            if np.abs(steps[s]).max() < 1e-7:
                todo.remove(s)
            betas[s] = betas[s] + steps[s] if loss > losses[s] else betas[s] - steps[s]
    return [SubsetModel(s, middle[p], spread[p], b) for s, p, b in zip(subsets, places, betas)]
