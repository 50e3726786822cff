import os
import random

import numpy as np
import pandas as pd

from riskframe.llm.quality import fit_quality, quality_score, scored_documents, statistics


def test_statistics_of_odd_texts():
    assert statistics(None)[0] == 0 and np.isnan(statistics(" \n")[1:]).all()
    assert np.isfinite(statistics("a")).all() and np.isfinite(statistics("é" * 100_000)).all()
    assert statistics("x x x y")[3:5] == [2 / 3, np.log(3)]


def test_learns_from_small_rows(spark):
    rng, rows = random.Random(3), []
    for i in range(600):
        words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(10, 80))]
        good = rng.random() < 0.7
        rows.append((i, " ".join(words if good else rng.choice([[w + "##" for w in words], [words[0]] * 30])), int(good)))
    table = spark.createDataFrame(rows + [(700, None, None)], "doc_id long, text string, label int")
    model = fit_quality(table.where("doc_id < 400"))
    got = table.select("doc_id", "label", quality_score(table.text, model).alias("s")).toPandas()
    new = got[got.doc_id.between(400, 699)]
    assert len(got) == 601 and ((new.s >= 0.3) == (new.label == 1)).mean() > 0.97
    assert got.s.between(0, 1).all()
    assert fit_quality(table.where("false")).logit(np.full((1, 13), np.nan)) == [0.0]


def test_held_out_labels_are_predicted(spark, sf001):
    got = scored_documents(spark, sf001).toPandas()
    labels = pd.read_parquet(os.path.join(sf001, "labels.parquet"))
    both = got.merge(labels, on="doc_id")
    held = both[both.held_out]
    assert 0.1 < got.held_out.mean() < 0.3 and (held.predicted == held.quality).mean() > 0.93
