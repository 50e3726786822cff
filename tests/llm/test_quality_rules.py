import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from riskframe.llm.quality_rules import CONSISTENCY, CORE, FEATURES, judge, robust_estimates, text_counts


def brute_counts(text):
    text = text or ""
    lines = text.split("\n")
    tokens = [w for w in "".join(" " if c in "\t\n\x0b\f\r" else c for c in text).split(" ") if w]
    seen, covered = defaultdict(list), set()
    for i in range(len(tokens) - 7):
        seen[tuple(tokens[i:i + 8])].append(i)
    for starts in seen.values():
        if len(starts) > 1:
            covered |= {i + j for i in starts for j in range(8)}
    with_words = [x for x in lines if x.strip(" \t\n\x0b\f\r")]
    return (len(tokens), sum(map(len, tokens)), sum(c in "#*$%&|<>" for c in text), len(with_words) - len(set(with_words)), len(covered))


def test_counts_match_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "a b c d e f g h", "é😀 x y\n\n|é😀 x y\r", "w " * 9, "w " * 8]
    texts += ["".join(rng.choice("ab") + rng.choice(["", "", " ", "\n", "\t#"]) for _ in range(rng.randint(5, 400))) for _ in range(60)]
    texts.append(" ".join(str(i % 7000) for i in range(20_000)))
    rows = [(i, t, "en", "s") for i, t in enumerate(texts)]
    for r in text_counts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_counts(texts[r.doc_id]), texts[r.doc_id]


def test_estimates_ignore_outliers_and_match_numpy(spark):
    rng = np.random.default_rng(0)
    mix = np.array([[1, 0, 0, 0, 0], [.5, 1, 0, 0, 0], [.3, .2, 1, 0, 0], [0, .4, 0, 1, 0], [.1, 0, .3, 0, 1]])
    good = rng.normal(size=(900, 5)) @ mix.T + 5
    x = np.vstack([good, rng.normal(size=(100, 5)) * 0.1 + 30])
    rows = spark.createDataFrame(x.tolist(), list(FEATURES)).withColumn("kind", F.lit("k"))
    found = robust_estimates(rows).first()
    mean = np.array([found[f"m{i}"] for i in range(5)])
    factor = np.array([[found[f"l{i}{j}"] if j <= i else 0 for j in range(5)] for i in range(5)])
    assert np.abs(mean - good.mean(0)).max() < 0.15
    distance = (np.linalg.solve(factor, (x - mean).T) ** 2).sum(0)
    core = x[np.argsort(distance)[:int(CORE * len(x))]]
    assert np.allclose(factor @ factor.T, CONSISTENCY * np.cov(core.T, bias=True), atol=0.15)
    assert distance[900:].min() > 200


def test_odd_rows(spark):
    rng = random.Random(1)
    plain = [(i, " ".join(rng.choice("the quick brown fox jumps over a lazy dog again today".split()) for _ in range(rng.randint(40, 200))),
              "en", "web", "x") for i in range(300)]
    odd = [(900, None, None, None, "x"), (901, "too short", "en", "web", "x"), (902, "same words in a row again and again " * 20, "en", None, "x"),
           (None, " ".join(f"{w}$$$%%%" for w in plain[0][1].split()), "en", "web", None)]
    docs = spark.createDataFrame(plain + odd, "doc_id long, text string, lang string, source string, kind string")
    got = {r.doc_id: r for r in judge(docs).collect()}
    assert len(got) == len(plain) + len(odd)
    assert [got[i].base_failed for i in (900, 901, 902, None)] == [True, True, True, False]
    assert not any(got[i].kept for i in (900, 901, 902, None))
    assert all(got[i].kept for i in range(300))
    assert judge(docs.where("false")).count() == 0


def test_rejects_table_cells_among_plain_texts(spark):
    rng = random.Random(2)
    fox = "the quick brown fox jumps over a lazy dog again today".split()
    plain = [[rng.choice(fox) for _ in range(rng.randint(60, 200))] for _ in range(300)]
    cells = [[w + " |" * (i % 2) for i, w in enumerate(t)] for t in plain[:5]]
    one_symbol = [["&", *t] for t in plain[5:10]]
    rows = [(i, " ".join(t), "en", "web") for i, t in enumerate(plain + cells + one_symbol)]
    got = {r.doc_id: r for r in judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not any(got[i].base_failed for i in got)
    assert sorted(i for i in got if not got[i].kept) == [300, 301, 302, 303, 304]
