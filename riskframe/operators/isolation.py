"""Isolation forest: how few random cuts set a row apart from the others."""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.trees import leaf_values
from riskframe.session import saved


def _mean_depth(n: int) -> float:
    """Expected depth at which random cuts isolate one of ``n`` rows."""
    return 0.0 if n < 2 else 2 * sum(1 / i for i in range(1, n)) - 2 * (n - 1) / n


def _isolation_tree(x: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
    """A tree of random cuts; a leaf holds its depth plus what its rows would still need."""
    limit, nodes = int(np.ceil(np.log2(max(len(x), 2)))), []

    def add(rows: np.ndarray, depth: int) -> int:
        me = len(nodes)
        nodes.append([0, 0.0, me, me, depth + _mean_depth(len(rows))])
        low, high = rows.min(0), rows.max(0)
        uneven = np.flatnonzero(high > low)
        if depth < limit and len(uneven):
            f = rng.choice(uneven)
            cut = rng.uniform(low[f], high[f])
            left = rows[:, f] <= cut
            nodes[me][:4] = [f, cut, add(rows[left], depth + 1), add(rows[~left], depth + 1)]
        return me

    add(x, 0)
    return tuple(np.array(column) for column in zip(*nodes))


def _grown(columns: list[str], middle: dict[str, float], seed: int):
    """Grow one tree on the rows that were drawn for it."""
    def grow(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        x = rows.sort_values("_key")[columns].fillna(middle).to_numpy(float)
        tree = _isolation_tree(x, np.random.default_rng([seed, key[0]]))
        return pd.DataFrame({"tree": [key[0]], "usual": [_mean_depth(len(x))], "nodes": [pickle.dumps(tree)]})

    return grow


def isolation_score(rows: DataFrame, features: list[str], key: str, trees: int = 200, tree_rows: int = 256, seed: int = 1) -> DataFrame:
    """Add ``score``: near 1 for rows that few cuts isolate, below 0.5 for ordinary ones.

    A hash of ``key`` and the tree's number decides which trees a row helps to
    grow, about ``tree_rows`` rows each, and every tree grows in a task of its
    own, so the scores don't depend on how the rows are partitioned.  Every row
    is scored.  A missing value counts as the median of its column among the
    drawn rows.
    """
    columns = [F.col(f).cast("double").alias(f) for f in features]
    share = min(1.0, tree_rows / max(rows.count(), 1))
    drawn = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: F.pmod(F.xxhash64(key, F.lit(seed), t), F.lit(1 << 40)) < int(share * (1 << 40)))
    sample = saved(rows.select(F.col(key).alias("_key"), *columns, F.explode(drawn).alias("_tree")))
    middle = {f: m or 0.0 for f, m in sample.agg(*[F.median(f).alias(f) for f in features]).first().asDict().items()}
    found = sorted(sample.groupBy("_tree").applyInPandas(_grown(features, middle, seed), "tree int, usual double, nodes binary").collect())
    forest = [pickle.loads(t.nodes) for t in found]
    usual = max(sum(t.usual for t in found), 1e-9)

    @F.pandas_udf("double")
    def score(table: pd.DataFrame) -> pd.Series:
        values = table.fillna(middle).to_numpy(float)
        return pd.Series(2.0 ** (-sum((leaf_values(t, values) for t in forest), np.zeros(len(values))) / usual))

    return rows.withColumn("score", score(F.struct(*columns)))
