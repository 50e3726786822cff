import random
from collections import Counter

import pytest

from riskframe.llm.mixing import mix, mix_report


def expected_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Fill by weight again and again until no target is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed, total = {}, share * sum(sizes.values())
    while True:
        free = [s for s in names if s not in fixed]
        left = total - sum(fixed.values())
        target = fixed | {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if target[s] > most * sizes[s]]
        if not over:
            return target
        fixed |= {s: most * sizes[s] for s in over}


def test_sources_come_near_their_targets(spark):
    rng = random.Random(5)
    rows = [(i, " ".join("w" * rng.randint(1, 5) for _ in range(rng.randint(0, 40))),
             rng.choice(["a", "a", "a", "a", "b", "c", "é", None]), i) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target long")
    got = mix_report(docs).collect()
    assert len(got) == len(rows) and got[0].__fields__ == ["doc_id", "size", "source_size", "target", "taken"]
    source, sizes, taken = {r[0]: r[2] for r in rows}, Counter(), Counter()
    for r in got:
        assert r.size == len(rows[r.doc_id][1].split()) and r.taken <= 2 * r.size and r.taken % max(r.size, 1) == 0
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
    want = expected_targets(sizes)
    for r in got:
        assert r.source_size == sizes[source[r.doc_id]] and r.target == pytest.approx(want[source[r.doc_id]])
    assert all(abs(taken[s] - want[s]) <= 40 for s in want)
    assert sorted(got) == sorted(mix_report(docs.repartition(7)).collect())
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    copies = Counter(r.doc_id for r in mixed.collect())
    assert all(copies[r.doc_id] * r.size == r.taken for r in got if r.size)


def test_odd_tables(spark):
    schema = "doc_id long, text string, source string"
    assert mix_report(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, None, "a"), (None, "one two", None), (2, "x y z", "b"), (2, "x y z", "b"), (3, "", "a")]
    got = mix_report(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.size) for r in got) == [(0, 2), (1, 0), (2, 3), (2, 3), (3, 0)]
    assert {r.target for r in got if r.doc_id in (1, 3)} == {0.0}
    assert len({r.taken for r in got if r.doc_id == 2}) == 1
