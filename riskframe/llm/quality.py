"""Text quality scores from an additive model of text statistics.

The model is a sum of lookup tables over binned statistics and pairs of them,
fitted by cyclic boosting of shallow trees.  A text is scored by finding its
bins and adding up their scores, so every score can be read off the tables.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import read_table
from riskframe.operators.shape_boosting import ShapeModel, fit_shapes

STATISTICS = ["words", "mean_word", "distinct", "repeats", "longest_run", "upper", "digits", "symbols", "bars", "marks",
              "stops", "lines", "repeated_lines"]


def statistics(text: str | None) -> list[float]:
    """The text's values of :data:`STATISTICS`; shares are missing for a text without words.

    They cover the whole text: word count (log), bytes per word, share of
    distinct words, share of words equal to the one before, longest such run
    (log), shares of bytes that are capitals, digits, symbols, vertical bars,
    exclamation or question marks, sentence stops per word, words per line
    (log) and the share of repeated lines.
    """
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0.0] + [np.nan] * (len(STATISTICS) - 1)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n, size = len(words), sum(map(len, words))
    same = np.fromiter((a == b for a, b in zip(words, words[1:])), bool, n - 1)
    edges = np.flatnonzero(np.concatenate(([True], ~same, [True])))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return [np.log1p(n), size / n, len(set(words)) / n, same.mean() if n > 1 else 0.0, float(np.log(np.diff(edges).max())),
            counts[65:91].sum() / size, counts[48:58].sum() / size, counts[[35, 36, 37, 38, 42, 60, 62, 64, 94, 126]].sum() / size,
            counts[124] / size, counts[[33, 63]].sum() / size, counts[46] / n, float(np.log(n / len(lines))),
            1 - len(set(lines)) / len(lines)]


def measured(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def values(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    return values(text)


def fit_quality(labelled: DataFrame, max_rows: int = 20_000) -> ShapeModel:
    """Fit on ``text`` and the 0/1 column ``label``; at most ``max_rows`` rows, in hash order of the text."""
    rows = (labelled.dropna(subset=["label"]).select("label", F.xxhash64("text").alias("h"), measured(F.col("text")).alias("x"))
            .orderBy("h", "label").limit(max_rows).toPandas())
    if rows.empty:
        return ShapeModel(STATISTICS, [np.array([])] * len(STATISTICS))
    x = np.array([[np.nan if v is None else v for v in row] for row in rows["x"]], float)
    return fit_shapes(x, rows["label"].to_numpy(float), STATISTICS)


def quality_score(text: Column, model: ShapeModel) -> Column:
    """Probability that a text has label 1."""
    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        x = np.array([statistics(t) for t in texts], float).reshape(-1, len(STATISTICS))
        return pd.Series(1 / (1 + np.exp(-np.clip(model.logit(x), -30, 30))))

    return scores(text)


def scored_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality of every document, from labels outside the held-out fifth.

    Returns ``doc_id``, ``held_out`` (checksum of the id divisible by 5; such
    labels are never learned from), ``score`` and ``predicted`` (1 from a
    score of 0.3).  Null and empty texts get the score of a text without
    words; a null ``doc_id`` is not held out.
    """
    docs = read_table(spark, table_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, table_dir, "labels").where(~held_out & F.col("quality").isNotNull())
    # the narrow label rows are cut to the bound before any text is read
    some = labels.select("doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(20_000)
    model = fit_quality(docs.select("doc_id", "text").join(F.broadcast(some), "doc_id"))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
