import numpy as np
import pytest

from riskframe.llm.topk import quantized, top_k


@pytest.mark.parametrize("rows,query_rows", [(4096, 1024), (7, 5)])
def test_matches_brute_force_with_ties(spark, rows, query_rows):
    rng = np.random.default_rng(3)
    cells = rng.integers(-9, 9, (150, 6))
    cells[60:110] = cells[60]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(cells)], "vec_id long, v array<long>")
    got = top_k(table.repartition(4), table.where("vec_id % 10 = 0"), 12, rows, query_rows).collect()
    scores = cells @ cells.T
    want = [(q, n + 1, int(j), int(scores[q, j])) for q in range(0, 150, 10)
            for n, j in enumerate([j for j in np.lexsort((np.arange(150), -scores[q])) if j != q][:12])]
    assert sorted(map(tuple, got)) == want


def test_fewer_candidates_than_asked_and_large_values(spark):
    table = spark.createDataFrame([(0, [1 << 28, 3]), (20, [1 << 28]), (5, [-1, 1]), (7, [])], "vec_id long, v array<long>")
    got = sorted(map(tuple, top_k(table, table.where("vec_id % 20 = 0")).collect()))
    assert got == [(0, 1, 20, 1 << 56), (0, 2, 7, 0), (0, 3, 5, 3 - (1 << 28)),
                   (20, 1, 0, 1 << 56), (20, 2, 7, 0), (20, 3, 5, -(1 << 28))]


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, [0.5, -0.01]), (1, [0.5, -0.01]), (2, None), (3, [None, 1.0]), (4, [float("nan")]), (5, [float("-inf")]), (None, [1.0])]
    got = quantized(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert [tuple(r) for r in got.collect()] == [(1, [32, -1])]
    assert top_k(got.where("false"), got.where("false")).count() == 0
