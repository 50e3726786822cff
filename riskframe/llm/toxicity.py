"""Toxicity scores from a chain of linear classifiers.

The categories are predicted one after the other.  Each model is a logistic
regression over the presence of telling words and word beginnings, and also
sees the log-odds that the models before it gave.  In training those log-odds
come from models that did not see the row ("out of fold"), so a later model
learns to trust an earlier one only as far as it deserves on new texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import read_table, saved

WORD = re.compile(r"\w+")
BEGINNINGS = (3, 4, 5, 6)
FOLDS = 5
PENALTY = 0.3


def signals(text: str | None) -> set[str]:
    """Distinct lower-case words and word beginnings ("begin*") of a whole text."""
    found = set(WORD.findall((text or "").lower()))
    return found | {w[:n] + "*" for n in BEGINNINGS for w in found if len(w) > n}


@dataclass
class Chain:
    """Fitted chain: category names, terms, and per category an intercept and weights.

    A category's weights cover the terms and then the log-odds of the
    categories before it.
    """

    categories: list[str]
    terms: list[str]
    intercepts: list[float]
    weights: list[np.ndarray]

    def predict(self, texts: pd.Series) -> np.ndarray:
        """Probability of every category for each text, one column per category."""
        at = {t: i for i, t in enumerate(self.terms)}
        words = {t for t in at if not t.endswith("*")}
        begins = {n: {t[:-1]: i for t, i in at.items() if t.endswith("*") and len(t) == n + 1} for n in BEGINNINGS}
        odds = np.empty((len(texts), len(self.categories)))
        for row, text in enumerate(texts):
            found = set(WORD.findall((text or "").lower()))
            hits = {at[w] for w in found & words}
            for n, known in begins.items():
                if known:
                    hits |= {known[w[:n]] for w in found if len(w) > n and w[:n] in known}
            hits = sorted(hits)
            for c, (bias, weight) in enumerate(zip(self.intercepts, self.weights)):
                odds[row, c] = bias + weight[hits].sum() + odds[row, :c] @ weight[len(self.terms):]
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def logistic_fit(x: np.ndarray, y: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the intercept comes first and is not shrunk."""
    x = np.column_stack([np.ones(len(x)), x])
    ridge = np.full(x.shape[1], penalty)
    ridge[0] = 1e-3
    beta = np.zeros(x.shape[1])

    def loss(b: np.ndarray) -> float:
        z = x @ b
        return np.logaddexp(0, z).sum() - y @ z + ridge @ b ** 2 / 2

    while True:
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (p - y) + ridge * beta
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        size = 1.0
        while size > 1e-6 and loss(beta - size * step) > loss(beta):
            size /= 2
        beta = beta - size * step
        if np.abs(size * step).max() < 1e-6 or size <= 1e-6:
            return beta


def fit_chain(labelled: DataFrame, categories: list[str], max_rows: int = 10_000, terms: int = 256) -> Chain:
    """Fit the chain on ``text`` and 0/1 columns named by ``categories``.

    ``max_rows`` bounds the rows used for fitting, taken in hash order of the
    text, and ``terms`` the words per category, the most telling ones by the
    likelihood ratio of their document counts.  Rows with a null label are
    left out.  Without any labelled row every score is 0.5.
    """
    labelled = labelled.select("text", *[F.col(c).cast("int").alias(c) for c in categories]).dropna(subset=categories)
    chosen = labelled.orderBy(F.xxhash64("text"), "text").limit(max_rows)

    @F.pandas_udf("array<string>")
    def signal_lists(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(signals(t)) for t in texts])

    # a text has many signals, so no task takes more than a few hundred texts
    numbered = chosen.withColumn("row", F.monotonically_increasing_id()).repartition(max_rows // 250 + 1)
    rows = saved(numbered.select("row", *categories, signal_lists("text").alias("signals")))
    labels = rows.select("row", *categories).orderBy("row").toPandas()
    if labels.empty:
        return Chain(categories, [], [0.0] * len(categories), [np.zeros(i) for i in range(len(categories))])
    said = rows.select("row", *categories, F.explode("signals").alias("term"))
    counts = said.groupBy("term").agg(F.count("*").alias("n"), *[F.sum(c).alias(f"in_{c}") for c in categories]).where("n > 1")
    known = None
    for c in categories:
        share = max(labels[c].mean(), 1e-9)
        ratio = F.expr(f"in_{c} * ln(in_{c} / (n * {share})) + if(n > in_{c}, (n - in_{c}) * ln((n - in_{c}) / (n * {1 - share + 1e-9})), 0)")
        best = (counts.where(f"in_{c} > n * {share}").withColumn("ratio", ratio).where("ratio > 3")
                .orderBy(F.desc("ratio"), "term").limit(terms).select("term"))
        known = best if known is None else known.union(best)
    # at most `terms` rows per category
    known = saved(known.distinct())
    vocabulary = sorted(r.term for r in known.collect())
    at, row_at = {t: i for i, t in enumerate(vocabulary)}, {r: i for i, r in enumerate(labels["row"])}
    hits = said.select("row", "term").join(F.broadcast(known), "term").toPandas()
    x = np.zeros((len(labels), len(vocabulary)))
    x[hits["row"].map(row_at).to_numpy(int), hits["term"].map(at).to_numpy(int)] = 1
    fold = np.arange(len(labels)) % FOLDS
    chain = Chain(categories, vocabulary, [], [])
    for c in categories:
        y = labels[c].to_numpy(float)
        beta = logistic_fit(x, y)
        chain.intercepts.append(float(beta[0]))
        chain.weights.append(beta[1:])
        unseen = np.zeros(len(y))
        for f in range(FOLDS):
            held = fold == f
            if held.any() and not held.all():
                part = logistic_fit(x[~held], y[~held])
                unseen[held] = part[0] + x[held] @ part[1:]
        x = np.column_stack([x, unseen])
    return chain


def score(docs: DataFrame, chain: Chain) -> Column:
    """Column of structs with the probability of each category for ``docs.text``."""
    @F.pandas_udf(", ".join(f"`{c}` double" for c in chain.categories))
    def probabilities(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(chain.predict(texts), columns=chain.categories)

    return probabilities(docs["text"])


def corpus_chain(spark: SparkSession, table_dir: str) -> Chain:
    """The production chain, fitted on the labelled documents: first junk, then toxic."""
    labels = read_table(spark, table_dir, "labels").where("quality is not null and toxic is not null")
    # the narrow label rows are cut to the bound before any text is read
    some = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(10_000)
    texts = read_table(spark, table_dir, "documents").select("doc_id", "text").join(F.broadcast(some), "doc_id")
    return fit_chain(texts.select("text", (1 - F.col("quality")).alias("junk"), "toxic"), ["junk", "toxic"])


def toxic_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Probability of each category and the verdict for every document.

    Returns ``doc_id``, ``junk``, ``toxicity`` and ``toxic`` (probability 0.5
    or more), one row per input row.  A null text scores like an empty one.
    """
    docs = read_table(spark, table_dir, "documents")
    scores = docs.select("doc_id", score(docs, corpus_chain(spark, table_dir)).alias("p"))
    return scores.select("doc_id", "p.junk", F.col("p.toxic").alias("toxicity"), (F.col("p.toxic") >= 0.5).alias("toxic"))


def without_toxic(docs: DataFrame, chain: Chain, limit: float = 0.5) -> DataFrame:
    """The documents whose last category scores below ``limit``, all columns kept."""
    last = chain.categories[-1]
    whole = docs.select(F.struct("*").alias("row"), "text")
    return whole.where(score(whole, chain)[last] < limit).select("row.*")
