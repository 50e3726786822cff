"""Phrases against a plain recount, and counting quotient filters against their laws."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskframe.llm.collocations import collocations
from riskframe.llm.quotient_filter import counted, merged, ngrams, packed, unpacked


def recount(rows, least, first, covered=80):
    total, found = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = lang or "und"
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                found[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in found.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {p[i:i + n] for p, a in phrases.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                  if 100 * a >= covered * f[p[i:i + n]]}
        scored = []
        for p, a in phrases.items():
            if p not in hidden:
                score, _, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:first])]
    return sorted(out)


@pytest.mark.parametrize("first", [2000, 7])
def test_matches_a_plain_recount(spark, first):
    rng = random.Random(4)
    words = ["New", "york", "the", "of", "Été", "漢字", "x\x00y", "a'b", " ", "city"]
    rows = [(rng.choice(["en", "de", None, "und"]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ", ", ".", "\r\n"])
                                                              for _ in range(rng.randrange(60)))) for _ in range(300)]
    rows += [("en", "the city of New York"), ("en", "the city of New York")] * 40 + [("en", None), (None, ""), ("fr", " ,. "), ("fr", "seul")]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as id", "2 as word", "3 as a")
    assert sorted(map(tuple, collocations(docs.repartition(5), 6, first).collect())) == recount(rows, 6, first)


def test_no_phrases(spark):
    docs = spark.createDataFrame([("en", "one two three")], "lang string, text string")
    assert collocations(docs).count() == collocations(docs.where("false")).count() == 0


@pytest.mark.parametrize("bits,most", [(4, 3), (17, 90_000), (32, (1 << 32) - 1)])
def test_filters_lose_nothing(bits, most):
    rng = np.random.default_rng(bits)
    ids = rng.integers(0, most, 3000, endpoint=True)
    ids[:900] = np.tile([1, 2, 3], 300)
    want = Counter(tuple(ids[i:i + n].tolist()) + (0,) * (4 - n) for n in (2, 3, 4) for i in range(len(ids) - n + 1) if ids[i:i + n].all())
    whole = counted(ids, bits)
    spans = (whole.left >> np.uint64(2 * bits - 2)).astype(int)
    parts = [unpacked(packed(whole.part(spans == s), 2 * bits, 2), 2 * bits, 2, s) for s in range(4)]
    twice = merged([*parts, whole])
    assert {tuple(g): n for g, n in zip(ngrams(twice, bits).tolist(), twice.count.tolist())} == {g: 2 * n for g, n in want.items()}
    assert sum(len(v) for v in packed(whole, 2 * bits, 1).values() if isinstance(v, bytes)) < 17 * len(whole) + 9 * (whole.count > 254).sum()
