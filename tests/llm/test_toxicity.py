"""Insults and labels are made up for the tests."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskframe.llm.toxicity import fit_chain, logistic_fit, score, without_toxic

CATEGORIES = ["insult", "threat", "toxic"]


def sample(n, seed):
    rng, rows = random.Random(seed), []
    for i in range(n):
        words = ["".join(rng.choice("aeioulmnrst") for _ in range(6)) for _ in range(rng.randint(5, 60))]
        insult, threat = rng.random() < 0.2, rng.random() < 0.1
        if insult:
            words.insert(rng.randrange(len(words)), rng.choice(["zwidiot", "zwclown"]))
        if threat:
            words.insert(rng.randrange(len(words)), "krakk" + rng.choice("abcdefgh") * 3)
        rows.append((i, " ".join(words), int(insult), int(threat), int(insult or threat)))
    return rows


@pytest.fixture(scope="module")
def chain(spark):
    return fit_chain(spark.createDataFrame(sample(1500, 1), ["doc_id", "text", *CATEGORIES]), CATEGORIES)


def test_unseen_texts_are_judged_right(spark, chain):
    rows = sample(500, 2)
    p = chain.predict(pd.Series([r[1] for r in rows]))
    assert ((p > 0.5) == np.array([r[2:] for r in rows], bool)).mean() > 0.99
    assert [len(w) - len(chain.terms) for w in chain.weights] == [0, 1, 2]


def test_later_models_use_earlier_ones(chain):
    assert chain.weights[2][-2:].max() > 0.1


def test_newton_steps_reach_the_optimum():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 3))
    y = (rng.random(400) < 1 / (1 + np.exp(-x @ [2, -1, 0]))).astype(float)
    beta = logistic_fit(x, y, 0.5)
    p = 1 / (1 + np.exp(-(beta[0] + x @ beta[1:])))
    assert np.abs(x.T @ (p - y) + 0.5 * beta[1:]).max() < 1e-4


def test_odd_rows_and_no_labels(spark, chain):
    rows = [(1, None, 7), (None, "", 7), (2, "nothing here", 7), (3, "You zwidiot! " + "la " * 100_000, 7), (3, "a krakkzzz", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    kept = without_toxic(docs, chain)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2]
    assert without_toxic(docs.where("false"), chain).count() == 0
    empty = fit_chain(docs.select("text", F.lit(None).cast("int").alias("toxic")), ["toxic"])
    assert {r.p.toxic for r in docs.select(score(docs, empty).alias("p")).collect()} == {0.5}
