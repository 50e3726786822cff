"""Hard negatives against brute force."""

import numpy as np
import pytest

from riskframe.llm import hard_negatives
from riskframe.llm.hard_negatives import labelled_vectors, mine, pairs_above


def brute_force(ids, labels, cells, anchors, k=5, share=80):
    scores = cells @ cells.T
    out = []
    for a in anchors:
        order = [j for j in np.lexsort((ids, -scores[a])) if j != a]
        for p in [j for j in order if labels[j] == labels[a]][:k]:
            top = scores[a, p]
            hard = [j for j in order if labels[j] != labels[a] and share * top <= 100 * scores[a, j] <= 100 * top][:k]
            out += [(ids[a], ids[p], n + 1, ids[j], top, scores[a, j]) for n, j in enumerate(hard)]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.mark.parametrize("scale", [9, 1 << 20, 1 << 26])
@pytest.mark.parametrize("small", [False, True])
def test_matches_brute_force(spark, monkeypatch, scale, small):
    if small:
        for name, size in (("ROWS", 7), ("ANCHORS", 3), ("BLOCKS", 2)):
            monkeypatch.setattr(hard_negatives, name, size)
    rng = np.random.default_rng(scale)
    cells = rng.integers(-scale, scale, (160, 11))
    cells[40:90] = cells[40]  # many equal vectors
    cells[100] = 0
    cells[110:120, 6:] = 0
    ids, labels = rng.permutation(160) * 5, rng.integers(0, 3, 160)
    labels[:2] = 7, 8  # a label of its own has no positives
    table = spark.createDataFrame([(int(i), int(c), v.tolist()) for i, c, v in zip(ids, labels, cells)], "vec_id long, label long, v array<long>")
    got = mine(table.repartition(5), table.where("vec_id % 20 = 0")).collect()
    assert sorted(map(tuple, got)) == brute_force(ids, labels, cells, np.flatnonzero(ids % 20 == 0))


@pytest.mark.parametrize("floor", [-10**6, 0, 800, 5000, 10**6])
def test_threshold_join_misses_no_pair(floor):
    rng = np.random.default_rng(1)
    a, x = rng.integers(-20, 20, (30, 37)), rng.integers(-20, 20, (200, 30)) * (rng.random(30) ** 3)
    x = x.astype(np.int64)
    floors = np.full(30, floor) + rng.integers(0, 50, 30)
    rows, cols, scores = pairs_above(a, x, floors)
    full = a[:, :30] @ x.T
    assert set(zip(rows.tolist(), cols.tolist())) == set(zip(*(i.tolist() for i in np.nonzero(full >= floors[:, None]))))
    assert (scores == full[rows, cols]).all()


def test_unusable_and_repeated_rows(spark):
    nan, inf = float("nan"), float("-inf")
    rows = [(1, [0.5, -0.01], 3), (1, [0.5, -0.01], 3), (2, None, 1), (3, [None, 1.0], 1), (4, [nan], 1), (5, [inf], 1), (None, [1.0], 1),
            (6, [1.0], None), (7, [0.25], 2), (7, [0.5], 1)]
    got = labelled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 as v", "2 as row"))
    assert sorted(map(tuple, got.collect())) == [(1, 3, [128, -3]), (7, 1, [128])]
    assert mine(got.where("false"), got.where("false")).count() == 0
